"""Batch publishing tests: input scan counts, reprocessing and string date parsing."""

import math
from datetime import date, datetime
from pathlib import Path

import pytest

from lapsewatch.cli import main
from lapsewatch.errors import DataError
from lapsewatch.plans import end_to_end, processing
from lapsewatch.schemas import RAW_LINES
from lapsewatch.sources.zones import Zones
from tests.made_up_shop import raw_line
from tests.support import (
    SimulatedCrash,
    collect_multiset,
    make_df,
    collect_by_key,
    list_parquet_files,
    plan_of,
    crash_before_commit,
    watching_writes,
    write_parquet,
)

JANUARY, FEBRUARY, MARCH = DATES = [date(2024, month, 3) for month in (1, 2, 3)]
STRING_DATE_SCHEMA = RAW_LINES | {"invoice_date": "string"}
MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def raw_sale(customer_id, timestamp, dt):
    return raw_line(
        customer_id=customer_id, invoice_date=datetime.fromisoformat(timestamp), dt=dt
    )


@pytest.fixture
def watched(spark):
    """Return raw lines with three dates in each of eight partitions, and a scan count getter."""
    lines = [
        raw_line(dt=dt, customer_id=customer_id)
        for dt in DATES
        for customer_id in ("1", "1.5")
    ] * 16
    raw_df = make_df(spark, lines, RAW_LINES).repartition(8)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return raw_df.mapInArrow(count_rows, raw_df.schema), lambda: rows_read.value / len(
        lines
    )


def test_cleaning_and_collecting_result_scans_input_twice(watched, root):
    raw_df, get_scan_count = watched
    assert len(processing.clean_and_quarantine(raw_df, root).table.collect()) == 48
    assert get_scan_count() == 2


def test_publish_scans_input_once_and_writes_one_file_per_date(watched, root):
    raw_df, get_scan_count = watched
    result = processing.publish_valid_lines(raw_df, root, dict.fromkeys(DATES, 32))
    assert (result.table.count(), result.side_tables["quarantined"].count()) == (48, 48)
    assert get_scan_count() == 1
    assert sorted(str(Path(file).parent) for file in list_parquet_files(root)) == [
        f"{dataset}/dt={dt}"
        for dataset in ("processed/transactions", "quarantine/fractional_customers")
        for dt in DATES
    ]


def test_input_clustered_by_date_is_not_shuffled_or_sorted(spark, root, tmp_path):
    for dt in DATES:
        write_parquet(
            tmp_path / "raw" / f"{dt}.parquet", [raw_line(dt=dt)] * 200, RAW_LINES
        )
    raw_df = spark.read.parquet(str(tmp_path / "raw"))
    with watching_writes(
        lambda df: (plan_of(df), int(spark.conf.get(MAX_WRITERS_KEY)))
    ) as writes:
        result = processing.backfill_batches(raw_df, root)
    plan, max_writers = writes[0]
    assert "Exchange" not in plan and max_writers > 2 * len(DATES)
    assert collect_by_key(result.table) == dict.fromkeys(DATES, (200, 200, 1000))
    assert len(list_parquet_files(root)) == len(DATES)


def test_unclustered_input_is_written_as_one_file_per_date(watched, root):
    raw_df, get_scan_count = watched
    processing.backfill_batches(raw_df, root)
    assert (len(list_parquet_files(root)), get_scan_count()) == (2 * len(DATES), 2)


def test_repartitioning_depends_on_file_size_and_count():
    sizes = processing.BatchSizes(
        {JANUARY: 10**9, MARCH: 10**4}, {JANUARY: 80, MARCH: 80}
    )
    assert (sizes.need_regrouping([JANUARY]), sizes.need_regrouping([MARCH])) == (
        False,
        True,
    )
    daily_counts = {date.fromordinal(JANUARY.toordinal() + n): 1 for n in range(365)}
    assert processing.BatchSizes(daily_counts, daily_counts).need_regrouping(
        list(daily_counts)
    )


def test_edge_case_output_is_identical_with_and_without_repartitioning(spark, tmp_path):
    lines_with_nulls = [raw_line(**{name: None}) for name in RAW_LINES if name != "dt"]
    invalid_lines = [
        raw_line(dt=JANUARY, quantity=0),
        raw_line(dt=MARCH, customer_id="1.5"),
    ]
    raw_df = make_df(
        spark,
        [*lines_with_nulls, raw_line(description=""), *invalid_lines] * 2,
        RAW_LINES,
    )
    clustered = processing.backfill_batches(
        raw_df.coalesce(1), str(tmp_path / "together")
    )
    unclustered = processing.backfill_batches(
        raw_df.repartition(8), str(tmp_path / "scattered")
    )
    assert collect_by_key(clustered.table) == {
        JANUARY: (2, 0, 0),
        FEBRUARY: (18, 12, 60),
        MARCH: (2, 0, 0),
    }
    assert (clustered.report, collect_multiset(clustered.table)) == (
        unclustered.report,
        collect_multiset(unclustered.table),
    )
    for dataset in ("processed/transactions", "quarantine/fractional_customers"):
        clustered_path, unclustered_path = (
            f"{tmp_path}/{name}/{dataset}" for name in ("together", "scattered")
        )
        assert collect_multiset(spark.read.parquet(clustered_path)) == collect_multiset(
            spark.read.parquet(unclustered_path)
        )


def test_unparseable_date_aborts_unshuffled_write_and_restores_spark_conf(spark, root):
    raw_df = make_df(
        spark, [raw_line(invoice_date="soon")], STRING_DATE_SCHEMA
    ).coalesce(1)
    original_max_writers = spark.conf.get(MAX_WRITERS_KEY)
    with pytest.raises(DataError, match="soon"):
        processing.backfill_batches(raw_df, root)
    assert (list_parquet_files(root), spark.conf.get(MAX_WRITERS_KEY)) == (
        set(),
        original_max_writers,
    )


@pytest.mark.parametrize("n_lines", [0, 2])
def test_cleaning_reports_row_counts_when_nothing_is_quarantined(spark, root, n_lines):
    result = processing.clean_and_quarantine(
        make_df(spark, [raw_line()] * n_lines, RAW_LINES), root
    )
    assert result.report == {
        "rows_in": n_lines,
        "rows_out": n_lines,
        "rows_quarantined": 0,
    }


def test_quarantined_line_is_stored_unchanged(spark, root):
    # This corrupted line is synthetic test data.
    corrupted_line = raw_line(
        customer_id="7.5", description='"\\\n\x00🌿', country=None, unit_price=math.inf
    )
    corrupted_line |= {
        "invoice_date": datetime(2023, 3, 12, 2, 30, 0, 123456),
        "till": 2**62,
    }
    raw_df = make_df(spark, [corrupted_line], RAW_LINES | {"till": "bigint"})
    result = processing.publish_valid_lines(raw_df, root, {FEBRUARY: 1})
    assert [row.asDict() for row in result.side_tables["quarantined"].collect()] == [
        corrupted_line
    ]


def test_reprocessing_overwrites_only_requested_batches_even_if_empty(spark, root):
    original_lines = [
        raw_line(dt=dt, customer_id=customer_id)
        for dt in DATES
        for customer_id in ("1", "1.5")
    ]
    processing.backfill_batches(make_df(spark, original_lines, RAW_LINES), root)
    january_files = {file for file in list_parquet_files(root) if str(JANUARY) in file}
    corrected_df = make_df(
        spark, [*original_lines[:2], *[raw_line(dt=FEBRUARY)] * 3], RAW_LINES
    )
    assert processing.backfill_batches(corrected_df, root).report["published_now"] == []
    with pytest.raises(DataError, match="no delivery to redo for 2020-01-01"):
        processing.backfill_batches(
            corrected_df, root, redo=[JANUARY, date(2020, 1, 1)]
        )

    result = processing.backfill_batches(corrected_df, root, redo=[FEBRUARY, MARCH])
    assert collect_by_key(result.table) == {
        JANUARY: (2, 1, 5),
        FEBRUARY: (3, 3, 15),
        MARCH: (0, 0, 0),
    }
    assert result.report["redone"][str(FEBRUARY)] == {
        "before": {"rows_in": 2, "rows_out": 1, "rows_quarantined": 1},
        "after": {"rows_in": 3, "rows_out": 3, "rows_quarantined": 0},
    }
    quarantined_df = Zones(spark, root).quarantine("fractional_customers").read()
    assert [row.dt for row in quarantined_df.collect()] == [JANUARY]
    assert january_files < list_parquet_files(root)


def test_interrupted_reprocessing_resumes_on_restart(spark, root):
    def collect_churn_labels(result):
        return collect_by_key(
            result.table.select("customer_id", "reference_date", "churn_60d")
        )

    raw_zone = Zones(spark, root).raw_lines
    early_sales = [
        raw_sale("1", "2023-10-01", JANUARY),
        raw_sale("2", "2023-12-01", JANUARY),
    ]
    raw_zone.publish(
        make_df(spark, [*early_sales, raw_sale("3", "2024-03-01", FEBRUARY)], RAW_LINES)
    )
    end_to_end.run_all_stages(spark, root)
    uncorrected_labels = dict.fromkeys((1, 2), (date(2024, 1, 1), 1))
    assert (
        collect_churn_labels(end_to_end.read_latest_run(spark, root))
        == uncorrected_labels
    )

    raw_zone.publish(make_df(spark, [raw_sale("1", "2024-01-01", FEBRUARY)], RAW_LINES))
    with pytest.raises(SimulatedCrash), crash_before_commit(f"transactions/{FEBRUARY}"):
        end_to_end.run_all_stages(spark, root, redo=[FEBRUARY])
    with pytest.raises(DataError, match="no whole run"):
        end_to_end.read_latest_run(spark, root)
    resumed = end_to_end.run_all_stages(spark, root)
    assert resumed.report["skipped"] == []
    assert list(resumed.report["lines"]["redone"]) == [str(FEBRUARY)]
    assert collect_churn_labels(end_to_end.read_latest_run(spark, root)) == {
        1: (date(2023, 11, 2), 0)
    }

    files_before_restart = list_parquet_files(root)
    restarted = end_to_end.run_all_stages(spark, root)
    assert restarted.report["skipped"] == ["snapshot", "scores", "curves"]
    assert list_parquet_files(root) == files_before_restart


def test_string_dates_are_parsed_with_pattern_only_for_valid_lines(spark, root, capsys):
    date_strings = ["3/7/2024 8:05", "3/10/2024 2:30", "12/1/2023 23:59", None]
    invalid_lines = [
        raw_line(invoice_date="soon", customer_id=customer_id)
        for customer_id in ("guest", "1.5")
    ]
    lines = [*(raw_line(invoice_date=text) for text in date_strings), *invalid_lines]
    write_parquet(
        f"{Zones(spark, root).raw_lines.path}/all.parquet", lines, STRING_DATE_SCHEMA
    )
    assert main(["prepare", root, "--date-pattern", "M/d/yyyy H:mm"], spark) == 0
    assert '"reference_date": "2024-01-10"' in capsys.readouterr().out
    assert {
        row.invoice_date for row in Zones(spark, root).transactions.read().collect()
    } == {
        datetime(2024, 3, 7, 8, 5),
        datetime(2024, 3, 10, 2, 30),
        datetime(2023, 12, 1, 23, 59),
        None,
    }


@pytest.mark.parametrize("text", ["13/1/2024 8:05", "1/1/2024 8:05:09"])
def test_unparseable_date_is_reported_and_nothing_is_published(spark, root, text):
    raw_df = make_df(
        spark, [raw_line(invoice_date=text)], STRING_DATE_SCHEMA
    ).repartition(2)
    with pytest.raises(DataError, match=text):
        processing.backfill_batches(raw_df, root, date_pattern="M/d/yyyy H:mm")
    assert not list_parquet_files(root)
