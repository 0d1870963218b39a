"""CLI tests, from workbook ingestion through campaign pricing."""

import json
from datetime import date

import pytest

from lapsewatch.cli import main
from lapsewatch.queries import inputs
from lapsewatch.queries.catalog import all_queries
from lapsewatch.schemas import PROCESSED_LINES, SNAPSHOT
from tests.made_up_shop import customer, purchase
from tests.spreadsheets import HEADER_ROW, sale_row, upload, workbook
from tests.support import write_parquet


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        assert main([*map(str, args), "--show", "0"], spark) == 0
        return json.loads(capsys.readouterr().out)

    return run_cli


def test_prices_campaign_from_workbooks_end_to_end(spark, run, root, tmp_path):
    early_sales = [
        sale_row(n, quantity=40 * n, when=f"2024-01-0{n}", customer=n)
        for n in (1, 2, 3, 4)
    ]
    sheet_rows = [
        HEADER_ROW,
        *early_sales,
        sale_row("C5"),
        sale_row(6, when="2024-01-11", customer=4),
    ]
    upload(root, date(2024, 2, 3), {"january.xlsx": workbook(sheet_rows)})
    assert run("process", root)["rows_out"] == 5
    snapshot_report = run("snapshot", root, "--horizon", 7)
    assert (snapshot_report["reference_date"], snapshot_report["rows_out"]) == (
        "2024-01-04",
        4,
    )
    terms_args = [
        arg
        for segment in ("low", "mid", "high")
        for arg in ("--terms", "call", segment, 2.5, 0.2)
    ]
    run(
        "price",
        snapshot_report["location"],
        "--capacities",
        1,
        9,
        *terms_args,
        "--output",
        tmp_path / "curve",
    )
    # The highest-risk customer has a score of 0.78125 and a total spend of 100.
    assert spark.read.parquet(str(tmp_path / "curve")).collect() == [
        (1, pytest.approx(13.125))
    ]


def test_ingest_writes_rejected_files_to_side_table(spark, run, root, tmp_path):
    upload(root, date(2024, 2, 3), {"empty.xlsx": b""})
    assert run("ingest", root, "--side-tables", tmp_path / "side")["files"] == {
        "unreadable": 1
    }
    (rejected,) = spark.read.parquet(
        str(tmp_path / "side" / "rejected_files")
    ).collect()
    assert "not a zip file" in rejected.reason


def test_targets_uses_custom_weights(spark, run, tmp_path):
    lines = [
        purchase(1, "2024-01-01", amount=90.0),
        purchase(2, "2024-01-09", amount=1.0),
    ]
    input_path = write_parquet(tmp_path / "lines.parquet", lines, PROCESSED_LINES)
    report = run(
        "targets",
        input_path,
        "--top",
        1,
        "--weights",
        0,
        0,
        100,
        "--output",
        tmp_path / "k",
    )
    assert report["reference_date"] == "2024-01-09"
    assert [
        row.customer_id for row in spark.read.parquet(str(tmp_path / "k")).collect()
    ] == [2]


def test_drift_reports_only_shifted_features(run, tmp_path):
    baseline_path, current_path = (
        write_parquet(
            tmp_path / name,
            [customer(n, recency_offset + n) for n in range(50)],
            SNAPSHOT,
        )
        for name, recency_offset in (("earlier", 0), ("later", 100))
    )
    assert run("drift", baseline_path, current_path) == {
        "shifted": {"recency_days": "major"}
    }


def test_runs_query_by_name(spark, awkward_shop, capsys):
    assert main(["query", "base_rate", awkward_shop], spark) == 0
    assert "|n_customers|" in capsys.readouterr().out


def test_lists_all_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: query.__doc__ for name, query in all_queries().items()
    }


@pytest.mark.parametrize(
    "table, message",
    [("raw_lines", "lacks required columns"), ("absent", "does not exist")],
)
def test_invalid_input_prints_error_and_returns_exit_code_1(
    spark, awkward_shop, capsys, table, message
):
    assert main(["explore", inputs.location(awkward_shop, table)], spark) == 1
    assert message in capsys.readouterr().err
