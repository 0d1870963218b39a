"""Queries that inspect uploaded workbooks directly from the table of raw file bytes."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.queries import inputs
from lapsewatch.sources import workbooks


def _load_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.decode(inputs.workbooks(spark, data_dir))


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each workbook's readability, dimensions and headers before processing."""
    return workbooks.audit(_load_sheet_rows(spark, data_dir)).drop("reason")


def cell_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile cell types by header to detect identifier columns that mix numbers and text."""
    return workbooks.cell_type_census(_load_sheet_rows(spark, data_dir))


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all complete workbooks into typed invoice lines, with extra columns as JSON."""
    lines = workbooks.extract_invoice_lines(
        workbooks.parse(_load_sheet_rows(spark, data_dir))
    )
    return lines.selectExpr(
        "* EXCEPT (extra_cells)", "to_json(extra_cells) AS extra_cells"
    )


def identifier_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice numbers and stock codes as strings, with their source cell types."""
    return workbooks.extract_invoice_cells(_load_sheet_rows(spark, data_dir)).select(
        "file_path",
        "sheet_row",
        "invoice_no",
        "invoice_no_kind",
        "stock_code",
        "stock_code_kind",
    )


def workbook_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw date value (Excel serial or text) and its parsed timestamp."""
    cells = workbooks.extract_invoice_cells(_load_sheet_rows(spark, data_dir))
    return cells.select(
        "file_path",
        "sheet_row",
        cells.invoice_date_kind.alias("cell_type"),
        cells.invoice_date.alias("cell_text"),
        workbooks.build_typed_columns()["invoice_date"].alias("invoice_date"),
    )
