"""Tests for workbook ingestion. All files, including the corrupt ones, are synthetic."""

from collections import Counter
from datetime import date, datetime

import pytest

from lapsewatch.errors import DataError
from lapsewatch.plans.ingest import ingest_workbooks, process_workbooks
from lapsewatch.queries import uploads
from lapsewatch.schemas import WORKBOOKS
from lapsewatch.sources.workbooks import explode_extra_cells
from lapsewatch.sources.zones import Zones
from tests import plain_reader
from tests.spreadsheets import (
    HEADER_ROW,
    Cell,
    make_files_with_edge_case_names,
    inline_string_cell,
    number,
    sale_row,
    upload,
    workbook,
)
from tests.support import (
    collect_multiset,
    list_parquet_files,
    read_stored_table,
    write_parquet,
)

JANUARY = date(2024, 1, 3)
FEBRUARY = date(2024, 2, 3)
NOON = datetime(2024, 1, 1, 12)
RICH_TEXT_CELL = Cell(
    't="inlineStr"',
    "<is><r><t>Vel</t></r><r><t>doria</t></r><rPh><t>hint</t></rPh></is>",
)
ERROR = Cell('t="e"', "<v>#VALUE!</v>")
FORMULA_CELL = Cell("", "<f>2*3</f><v>6</v>")
TEXT_FORMULA_CELL = Cell('t="str"', '<f>"x"</f><v>x</v>')
CUSTOM_DATE = number(45292.5, style=2)
WORDY_PRICE = number(2.5, style=3)
EMPTY_CELL = Cell('s="3"', "")

MIXED_TYPES_WORKBOOK = workbook(
    [
        [*HEADER_ROW, "Till", "Country"],
        [
            number("8.0E9"),
            "007",
            " a\tb_x000D_ ",
            FORMULA_CELL,
            CUSTOM_DATE,
            WORDY_PRICE,
            17,
            RICH_TEXT_CELL,
            4,
        ],
        [EMPTY_CELL, EMPTY_CELL],
        [
            inline_string_cell("C9"),
            number("1.5E-7"),
            True,
            "3.0",
            "2024-01-01T12:00:00",
            "1e1",
            " 17 ",
            "NA",
        ],
        [
            ERROR,
            None,
            TEXT_FORMULA_CELL,
            1.5,
            "45292",
            "ask",
            17.5,
            inline_string_cell(""),
            None,
            "second",
        ],
    ]
)
EXPECTED_MIXED_LINES = [
    (2, "8000000000", "007", " a\tb\r ", 6, NOON, 2.5, "17", "Veldoria"),
    (4, "C9", "0.00000015", "True", 3, NOON, 10.0, " 17 ", None),
    (5, None, None, "x", None, None, None, "17.5", None),
]
PADDING = [None] * 25
WORKBOOK_FILES = {
    "mixed é+ [1] %20.xlsx": MIXED_TYPES_WORKBOOK,
    "reordered.xlsx": workbook(
        [PADDING + HEADER_ROW[::-1], PADDING + sale_row(when=number(43830.5, 1))[::-1]],
        from_1904=True,
    ),
    "header only.xlsx": workbook([HEADER_ROW]),
    "misspelled.xlsx": workbook(
        [[*HEADER_ROW[:5], "Unit Price", "CustomerID"], sale_row()[:7]]
    ),
    "cut off.xlsx": MIXED_TYPES_WORKBOOK[: len(MIXED_TYPES_WORKBOOK) // 2],
    "broken late.xlsx": workbook(
        [HEADER_ROW, *[sale_row()] * 6000], edit_sheet=lambda xml: xml[:-40]
    ),
    "note.xlsx": b"upload did not finish",
    "empty é.xlsx": b"",
}


@pytest.fixture(scope="module")
def upload_table(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("uploads")
    rows = [(name, JANUARY, content) for name, content in WORKBOOK_FILES.items()]
    write_parquet(data_dir / "workbooks.parquet", rows, WORKBOOKS)
    return str(data_dir)


def test_ingest_parses_all_cell_types_and_reports_every_file(spark, root):
    upload(root, JANUARY, WORKBOOK_FILES)
    result = ingest_workbooks(spark, root)
    partition_dir = f"raw/invoices/dt={JANUARY}/"
    reordered_line = ("1001", "A1", "Cork ladle", 2, NOON, 2.5, "17", "Veldoria")
    assert sorted(map(tuple, result.table.collect())) == [
        *(
            (partition_dir + "mixed é+ [1] %20.xlsx", sheet_row, JANUARY, *line)
            for sheet_row, *line in EXPECTED_MIXED_LINES
        ),
        (partition_dir + "reordered.xlsx", 2, JANUARY, *reordered_line),
    ]
    assert result.report["files"] == {"missing_columns": 1, "ok": 3, "unreadable": 4}
    assert (result.report["n_rows"], len(result.report["preview"])) == (4, 4)

    side_rows = {name: df.collect() for name, df in result.side_tables.items()}
    reasons = {
        row.file_path.removeprefix(partition_dir): row.reason
        for row in side_rows["rejected_files"]
    }
    assert reasons.pop("misspelled.xlsx") == "lacks headers UnitPrice,Country"
    assert sorted(reasons) == [
        "broken late.xlsx",
        "cut off.xlsx",
        "empty é.xlsx",
        "note.xlsx",
    ]
    unreadable_cells = side_rows["unreadable_cells"]
    assert {
        (row.sheet_row, row.column_name, row.cell_text) for row in unreadable_cells
    } == {
        (5, "quantity", "1.5"),
        (5, "invoice_date", "45292"),
        (5, "unit_price", "ask"),
    }
    assert min(
        side_rows["lines_with_extra_cells"], key=lambda row: row[:2]
    ).extra_cells == {"Till": "4"}


def test_single_workbook_gets_date_from_partition_path(spark, root):
    upload(root, JANUARY, WORKBOOK_FILES)
    result = ingest_workbooks(spark, f"{root}/raw/invoices/dt={JANUARY}/reordered.xlsx")
    assert result.report["files"] == {"ok": 1}
    assert result.table.first()[:3] == ("reordered.xlsx", 2, JANUARY)


def test_workbook_audit(spark, upload_table):
    audit = uploads.workbook_audit(spark, upload_table).collect()
    assert {row.file_path: row[2:] for row in audit} == {
        **dict.fromkeys(WORKBOOK_FILES, ("unreadable", None, None, None, None, None)),
        "mixed é+ [1] %20.xlsx": ("ok", 2, 10, 3, "", "Till"),
        "reordered.xlsx": ("ok", 2, 8, 1, "", ""),
        "header only.xlsx": ("ok", 2, 8, 0, "", ""),
        "misspelled.xlsx": (
            "missing_columns",
            2,
            7,
            1,
            "UnitPrice,Country",
            "Unit Price",
        ),
    }


def test_cell_type_counts_include_files_with_missing_or_duplicate_headers(
    spark, upload_table
):
    type_counts = uploads.cell_type_census(spark, upload_table).collect()

    def get_type_counts(header):
        return {
            row.cell_type: row.n for row in type_counts if row.column_name == header
        }

    assert get_type_counts("InvoiceNo") == {"integer": 3, "text": 1, "missing": 1}
    assert get_type_counts("Description") == {"text": 4, "boolean": 1}
    assert get_type_counts("InvoiceDate") == {"datetime": 3, "text": 2}
    assert get_type_counts("UnitPrice") == {"float": 2, "text": 2}
    assert get_type_counts("Country") == {"text": 3, "missing": 4}
    assert all(
        row.share == row.n / sum(get_type_counts(row.column_name).values())
        for row in type_counts
    )


def test_cell_level_views(spark, upload_table):
    def collect_mixed_workbook_rows(query):
        df = (
            query(spark, upload_table)
            .filter("file_path LIKE 'mixed%'")
            .drop("file_path", "dt")
        )
        return sorted(map(tuple, df.collect()))

    assert [
        row[:-1] for row in collect_mixed_workbook_rows(uploads.workbook_scan)
    ] == EXPECTED_MIXED_LINES
    assert collect_mixed_workbook_rows(uploads.identifier_to_string) == [
        (2, "8000000000", "integer", "007", "text"),
        (4, "C9", "text", "0.00000015", "float"),
        (5, None, "missing", None, "missing"),
    ]
    assert collect_mixed_workbook_rows(uploads.workbook_dates) == [
        (2, "datetime", "45292.5", NOON),
        (4, "text", "2024-01-01T12:00:00", NOON),
        (5, "text", "45292", None),
    ]


def test_realistic_workbooks_match_reference_reader(spark, sample_shop):
    expected_lines = Counter()
    expected_type_counts = Counter()
    expected_row_counts = {}
    for path, day, content in read_stored_table(sample_shop, "workbooks").itertuples(
        index=False
    ):
        rows = plain_reader.read_first_sheet(content)
        expected_row_counts[path] = None if rows is None else len(rows)
        for sheet_row, row in (rows or {}).items():
            expected_type_counts.update(
                (header, cell_type) for header, (cell_type, _) in row.items()
            )
            if row.keys() >= set(HEADER_ROW):
                expected_lines[
                    path, sheet_row, day, *plain_reader.parse_invoice_line(row)
                ] += 1
    assert (
        collect_multiset(uploads.workbook_scan(spark, sample_shop).drop("extra_cells"))
        == expected_lines
    )
    type_counts = uploads.cell_type_census(spark, sample_shop).collect()
    assert {
        (row.column_name, row.cell_type): row.n for row in type_counts
    } == expected_type_counts
    audit = uploads.workbook_audit(spark, sample_shop).collect()
    assert {row.file_path: row.n_rows for row in audit} == expected_row_counts


def test_processing_partitions_by_date_and_rerun_overwrites_only_requested_dates(
    spark, root
):
    sales = [
        sale_row(),
        sale_row(),
        sale_row("C5"),
        sale_row(customer=17.5),
        sale_row(when=None, customer="1.8e1"),
    ]
    upload(root, JANUARY, {"a.xlsx": workbook([HEADER_ROW, *sales]), "b.xlsx": b""})
    upload(root, FEBRUARY, {"long.xlsx": workbook([HEADER_ROW, *[sale_row()] * 5001])})
    first_run = process_workbooks(spark, root)
    assert collect_multiset(
        first_run.table.select("dt", "customer_id", "invoice_date", "line_amount")
    ) == {
        (JANUARY, 17, NOON, 5.0): 2,
        (JANUARY, 18, None, 5.0): 1,
        (FEBRUARY, 17, NOON, 5.0): 5001,
    }
    assert (first_run.report["rows_in"], first_run.report["rows_out"]) == (5006, 5004)
    assert first_run.report["identifier_types"]["customer_id"] == "bigint"
    assert [
        row.customer_id for row in first_run.side_tables["quarantined"].collect()
    ] == ["17.5"]
    assert [
        row.status for row in first_run.side_tables["rejected_files"].collect()
    ] == ["unreadable"]

    dataset = Zones(spark, root).transactions
    february_files = list_parquet_files(dataset.folder(FEBRUARY))
    corrected = workbook([HEADER_ROW, sale_row("C5")])
    upload(root, JANUARY, {"a.xlsx": corrected, "b.xlsx": corrected})
    second_run = process_workbooks(spark, root, [JANUARY])
    assert collect_multiset(dataset.read().select("dt")) == {(FEBRUARY,): 5001}
    assert list_parquet_files(dataset.folder(FEBRUARY)) == february_files
    assert all(
        df.isEmpty() for df in (second_run.table, *second_run.side_tables.values())
    )


def test_processing_missing_date_partition_fails(spark, root):
    with pytest.raises(DataError, match="no folder for 2024-01-03"):
        process_workbooks(spark, root, [JANUARY])


@pytest.mark.parametrize("job", [ingest_workbooks, process_workbooks])
def test_files_with_edge_case_names_are_loaded_or_rejected(spark, root, job):
    *readable_names, empty_name = files = make_files_with_edge_case_names()
    upload(root, JANUARY, files)
    result = job(spark, root)
    partition_dir = f"raw/invoices/dt={JANUARY}/"
    assert collect_multiset(result.table.select("file_path")) == {
        (partition_dir + name,): 1 for name in readable_names
    }
    (rejected,) = result.side_tables["rejected_files"].collect()
    assert (
        rejected.file_path == partition_dir + empty_name
        and "not a zip file" in rejected.reason
    )


def test_deliveries_with_different_extra_columns_read_back_as_one_table(spark, root):
    sheet_rows = [
        [*HEADER_ROW, "Till", "till ", "Till"],
        [*sale_row(), 4, "NA", 5],
        [*sale_row("C1"), 6],
    ]
    upload(root, JANUARY, {"a.xlsx": workbook(sheet_rows)})
    upload(root, FEBRUARY, {"b.xlsx": workbook([HEADER_ROW, sale_row()])})
    for day in (JANUARY, FEBRUARY):
        process_workbooks(spark, root, [day])
    cells_df = explode_extra_cells(Zones(spark, root).transactions.read())
    assert sorted(
        cells_df.select("dt", "sheet_row", "column_name", "column_value").collect()
    ) == [
        (JANUARY, 2, "Till", "4"),
        (JANUARY, 2, "till ", None),
        (FEBRUARY, 2, "", None),
    ]


def test_processing_empty_root_returns_no_lines(spark, root):
    assert process_workbooks(spark, root).table.isEmpty()
