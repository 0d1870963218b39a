"""Jobs that ingest a folder of uploaded workbooks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.concurrency import run_concurrently
from lapsewatch.errors import DataError
from lapsewatch.operators.ordering import preview
from lapsewatch.plans.processing import compute_batch_sizes, publish_valid_lines
from lapsewatch.plans.result import JobResult, finished, collect_records
from lapsewatch.schemas import RAW_LINES
from lapsewatch.scratch import ScratchScope, materialize
from lapsewatch.sources import workbooks
from lapsewatch.sources.zones import Zones, rebalance_by_ingest_date

_IDENTIFIER_COLUMNS = ("invoice_no", "stock_code", "customer_id")


def _count_by_value(df: DataFrame, column: str) -> dict[str, int]:
    return dict(sorted(df.groupBy(column).count().collect()))


def ingest_workbooks(spark: SparkSession, folder: str) -> JobResult:
    """Load all workbooks under `folder`, or a single workbook, into a typed invoice line table.

    Side tables hold the rejected files, the cells with unparseable dates or numbers, and the
    lines together with the values of any extra columns.
    """
    parsed_df = materialize(workbooks.parse(workbooks.read_sheet_rows(spark, folder)))
    with_extras_df = workbooks.extract_invoice_lines(parsed_df)
    lines_df = with_extras_df.drop("extra_cells")
    parse_errors_df = workbooks.unreadable_cells(parsed_df)
    report = run_concurrently(
        spark,
        {
            "files": lambda: _count_by_value(workbooks.audit(parsed_df), "status"),
            "n_rows": lines_df.count,
            "unreadable_cells": lambda: _count_by_value(parse_errors_df, "column_name"),
            "preview": lambda: collect_records(preview(lines_df)),
        },
    )
    return finished(
        "ingest",
        lines_df,
        {**report, "column_types": dict(lines_df.dtypes)},
        rejected_files=workbooks.rejected_files(parsed_df),
        unreadable_cells=parse_errors_df,
        lines_with_extra_cells=with_extras_df,
    )


def process_workbooks(
    spark: SparkSession, root: str, dates: Sequence[date] | None = None
) -> JobResult:
    """Publish the valid workbook lines for the given ingest dates (all dates by default).

    Each line retains its `file_path`, its `sheet_row` and any extra columns in `extra_cells`. A
    rerun overwrites only the partitions for its dates, in both the processed zone and quarantine.
    """
    zones = Zones(spark, root)
    uploaded_dates = zones.workbooks.dates()
    dates = uploaded_dates if dates is None else sorted(set(dates))
    missing_dates = [str(day) for day in dates if day not in uploaded_dates]
    if missing_dates:
        raise DataError(
            f"{zones.workbooks.path} has no folder for {', '.join(missing_dates)}"
        )

    sheet_rows_df = workbooks.read_sheet_rows(
        spark, root, [*map(zones.workbooks.folder, dates)]
    )
    with ScratchScope(spark):
        parsed_df = materialize(workbooks.parse(sheet_rows_df))
        lines_df = workbooks.extract_invoice_lines(parsed_df)
        raw_df = lines_df.select(*RAW_LINES, "file_path", "sheet_row", "extra_cells")
        rejected_df = rebalance_by_ingest_date(workbooks.rejected_files(parsed_df))
        results = run_concurrently(
            spark,
            {
                "lines": lambda: publish_valid_lines(
                    raw_df, root, compute_batch_sizes(raw_df, dates).rows
                ),
                "rejected": lambda: zones.quarantine("workbooks").publish(
                    rejected_df, dates
                ),
                "files": lambda: _count_by_value(workbooks.audit(parsed_df), "status"),
            },
        )
    published = results["lines"]
    report = {
        "files": results["files"],
        **published.report,
        "identifier_types": {
            n: t for n, t in published.table.dtypes if n in _IDENTIFIER_COLUMNS
        },
    }
    return finished(
        "process",
        published.table,
        report,
        rejected_files=results["rejected"],
        **published.side_tables,
    )
