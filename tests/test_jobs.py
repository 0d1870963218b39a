"""Tests for the output tables, reports and crash recovery of publishing jobs."""

from datetime import date, datetime
from pathlib import Path

import pandas as pd
import pytest

from lapsewatch.errors import DataError, SchemaError
from lapsewatch.operators import pricing
from lapsewatch.operators.snapshot import SnapshotWindows
from lapsewatch.plans import campaigns, end_to_end, merges, processing, reports
from lapsewatch.queries import inputs
from lapsewatch.queries.campaigns import (
    BEST_OFFER_PER_CUSTOMER_SQL,
    RAW_TO_CAMPAIGN_JOB_SQL,
    best_offer_per_customer,
)
from lapsewatch.queries.snapshots import SNAPSHOT_BACKFILL_SQL, snapshot_backfill
from lapsewatch.schemas import (
    HEADERS,
    POLICY_TERMS,
    PROCESSED_LINES,
    RAW_LINES,
    SNAPSHOT,
)
from lapsewatch.sources.tables import read_snapshot
from lapsewatch.sources.versioned import VersionedTable
from lapsewatch.sources.zones import Zones
from tests.made_up_shop import customer, policy_terms, purchase, raw_line
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    collect_multiset,
    make_df,
    list_parquet_files,
    crash_before_commit,
    write_parquet,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 3) for month in (1, 2, 3))
DELIVERIES = [
    raw_line(dt=JANUARY),
    raw_line(dt=JANUARY),
    raw_line(dt=JANUARY, customer_id="17.5"),
    raw_line(dt=FEBRUARY, quantity=4),
    raw_line(dt=MARCH, invoice_no="C1"),
]


@pytest.fixture
def raw(spark):
    return make_df(spark, DELIVERIES, RAW_LINES)


def test_cleaning_reports_counts_and_quarantines_invalid_rows(raw, root):
    result = processing.clean_and_quarantine(raw, root)
    assert result.report == {"rows_in": 5, "rows_out": 3, "rows_quarantined": 1}
    assert [row.asDict() for row in result.side_tables["quarantined"].collect()] == [
        DELIVERIES[2]
    ]


def test_rejected_lines_are_stored_unchanged_with_their_outcome(raw, root):
    result = processing.audit_line_outcomes(raw, root)
    assert collect_multiset(result.side_tables["rejected"]) == {
        (*DELIVERIES[2].values(), "no_customer"): 1,
        (*DELIVERIES[4].values(), "cancelled"): 1,
    }
    latest_rows = sorted(result.table.collect())[-2:]
    assert latest_rows == [(FEBRUARY, "kept", 1, 1), (MARCH, "cancelled", 1, 1)]


def test_invalid_raw_input_fails_before_any_write(spark, raw, root):
    with pytest.raises(SchemaError, match="lacks required columns: quantity, country"):
        processing.clean_and_quarantine(raw.drop("quantity", "country"), root)
    with pytest.raises(DataError, match="no ingest date"):
        processing.backfill_batches(
            make_df(spark, [raw_line(dt=None)], RAW_LINES), root
        )
    with pytest.raises(SchemaError, match="dt is string, not date"):
        processing.audit_line_outcomes(
            raw.withColumn("dt", raw.dt.cast("string")), root
        )
    assert not Path(root).exists()


def test_backfill_resumes_without_losing_or_duplicating_batches(spark, raw, root):
    published = Zones(spark, root).transactions
    with pytest.raises(SimulatedCrash), crash_before_commit(str(FEBRUARY)):
        processing.backfill_batches(raw, root, deliveries_per_step=1)
    committed, uncommitted = (
        list_parquet_files(published.folder(day)) for day in (JANUARY, FEBRUARY)
    )

    resumed = processing.backfill_batches(raw, root)
    expected = [(JANUARY, 3, 2, 10.0), (FEBRUARY, 1, 1, 10.0), (MARCH, 1, 0, 0.0)]
    assert sorted(resumed.table.collect()) == expected
    assert resumed.report["published_now"] == [FEBRUARY, MARCH]
    assert list_parquet_files(published.folder(JANUARY)) == committed
    assert uncommitted and not uncommitted & list_parquet_files(
        published.folder(FEBRUARY)
    )

    files_before_rerun = list_parquet_files(root)
    assert sorted(processing.backfill_batches(raw, root).table.collect()) == expected
    assert list_parquet_files(root) == files_before_rerun


def test_backfill_of_empty_input_returns_no_rows(raw, root):
    assert processing.backfill_batches(raw.limit(0), root).table.isEmpty()


def test_imports_pandas_parquet_with_microsecond_precision(spark, tmp_path, root):
    lines = [purchase(1, "2024-03-10 02:30:00.123456"), purchase(2, None)]
    partition_dir = tmp_path / "old" / f"dt={FEBRUARY}"
    partition_dir.mkdir(parents=True)
    headers = {name: header for header, name in HEADERS.items()}
    pdf = (
        pd.DataFrame(lines)
        .astype({"invoice_date": "datetime64[ns]"})
        .drop(columns="dt")
    )
    pdf.rename(columns=headers).to_parquet(partition_dir / "lines.parquet")
    imported = processing.import_nanosecond_lines(
        spark, str(partition_dir.parent), root
    ).table
    assert [row.asDict() for row in imported.orderBy("customer_id").collect()] == lines


def test_reads_snapshot_written_by_pandas(spark, tmp_path):
    rows = [customer(1), customer(2, frequency=0)]
    date_dtypes = dict.fromkeys(
        ("last_purchase_date", "reference_date"), "datetime64[ns]"
    )
    pdf = (
        pd.DataFrame(rows)
        .astype(date_dtypes)
        .rename(columns={"customer_id": "CustomerID"})
    )
    pdf.to_parquet(tmp_path / "old.parquet")
    actual = read_snapshot(spark, str(tmp_path / "old.parquet"))
    assert [row.asDict() for row in actual.collect()] == rows


def test_snapshot_backfill_handles_outlier_dates(spark, tmp_path):
    days = ("1970-01-01", "1999-12-31", "2023-06-01", "2023-11-02", "2024-01-01")
    lines = [purchase(index % 2, day) for index, day in enumerate(days)]
    write_parquet(tmp_path / "processed_lines.parquet", lines, PROCESSED_LINES)
    assert_matches_sql(
        snapshot_backfill(spark, tmp_path), SNAPSHOT_BACKFILL_SQL, tmp_path
    )


def test_merge_is_atomic_and_idempotent(spark, root):
    day = "2023-12-24"
    late = [
        purchase(1, day, "7"),
        purchase(1, day, "8"),
        purchase(1, day, None),
        purchase(2, None),
    ]
    lines = make_df(spark, [purchase(1, day, "7", dt=JANUARY), *late], PROCESSED_LINES)
    before = merges.merge_batches(lines, root, [JANUARY]).table.collect()
    with pytest.raises(SimulatedCrash), crash_before_commit("customer_days/versions"):
        merges.merge_batches(lines, root)
    assert merges.customer_days(spark, root).read().collect() == before
    for expected_batches in ([str(FEBRUARY)], []):
        result = merges.merge_batches(lines, root)
        assert result.report["merged_now"] == expected_batches
        assert result.table.collect() == [
            (1, date.fromisoformat(day), 4, 2, 40.0, FEBRUARY)
        ]


def test_missing_batch_is_merged_once_it_arrives(spark, root):
    lines = make_df(spark, [purchase(1, "2024-01-09")], PROCESSED_LINES)
    assert merges.merge_batches(lines.limit(0), root, [FEBRUARY]).table.isEmpty()
    assert merges.merge_batches(lines, root, [FEBRUARY]).table.count() == 1


def test_upsert_replaces_whole_rows_and_ignores_stale_updates(spark, root):
    def make_snapshot(*rows):
        return make_df(spark, rows, SNAPSHOT)

    stale_row = customer(2, spend=1.0) | {"reference_date": date(2020, 1, 1)}
    updates = make_snapshot(stale_row, customer(3, frequency=0), customer(4))
    before = collect_multiset(
        merges.upsert_snapshot(make_snapshot(*map(customer, (1, 2, 3))), root).table
    )
    with pytest.raises(SimulatedCrash), crash_before_commit("customers/versions"):
        merges.upsert_snapshot(updates, root)
    assert collect_multiset(merges.customers(spark, root).read()) == before
    result = merges.upsert_snapshot(updates, root)
    assert sorted(
        result.table.select("customer_id", "aov_180d", "merge_action").collect()
    ) == [
        (1, 100.0, "kept"),
        (2, 100.0, "kept"),
        (3, None, "updated"),
        (4, 100.0, "inserted"),
    ]
    assert result.report == {"inserted": 1, "updated": 1, "kept": 2, "version": 2}


def test_versioned_table_opens_at_latest_version(spark, root):
    for version in range(7):
        table = VersionedTable(spark, root, {"id": "bigint"})
        assert table.version == len(table.parts) == version
        table.add_part(str(version), spark.range(1, numPartitions=1))


def test_second_writer_fails_on_version_conflict(spark, root):
    first, second = (VersionedTable(spark, root, {"id": "bigint"}) for _ in range(2))
    first.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second.replace(spark.range(5))
    current = VersionedTable(spark, root, {"id": "bigint"})
    assert current.read().count() == 1
    assert spark.read.parquet(*current.superseded_folders()).count() == 5


def test_expire_removes_only_superseded_directories_from_current_run(spark, root):
    other_run_file = write_parquet(
        f"{root}/data/0000000001-earlier/rows.parquet", [], {"id": "bigint"}
    )
    table = VersionedTable(spark, root, {"id": "bigint"})
    for size in (1, 2):
        table.replace(spark.range(size))
    table.add_part("more", spark.range(3))
    table.expire()
    assert table.superseded_folders() == [str(Path(other_run_file).parent)]
    assert table.read().count() == 5


def test_interrupted_run_resumes_at_first_incomplete_stage(spark, awkward_shop, root):
    source = inputs.location(awkward_shop, "raw_lines")
    with pytest.raises(SimulatedCrash), crash_before_commit("scores-"):
        end_to_end.run_all_stages(spark, root, source)
    committed = {
        file for file in list_parquet_files(root) if not file.startswith("campaign")
    }
    resumed = end_to_end.run_all_stages(spark, root, source)
    assert resumed.report["skipped"] == ["snapshot"]
    assert committed < list_parquet_files(root)
    assert_matches_sql(resumed.table, RAW_TO_CAMPAIGN_JOB_SQL, awkward_shop)

    rerun = end_to_end.run_all_stages(spark, root, source, ks=[3, 9])
    assert rerun.report["skipped"] == ["snapshot", "scores"]
    assert sorted(row.k for row in rerun.side_tables["curves"].collect()) == [3, 9]


def test_pricing_fails_on_duplicate_segment_edges_or_missing_terms(spark, tmp_path):
    tied_rows = [
        customer(n, spend=spend) for n, spend in enumerate([1.0, 1.0, 1.0, 1.001, 3.0])
    ]
    path = write_parquet(tmp_path / "tied.parquet", tied_rows, SNAPSHOT)
    with pytest.raises(DataError, match="edges coincide at a spend of 1.0"):
        campaigns.price_campaign(spark, path)
    incomplete_policy = {"low": pricing.OfferTerms(1, 0.1)}
    with pytest.raises(DataError, match="no terms for segments: mid, high"):
        campaigns.price_campaign(spark, path, policies={"draft": incomplete_policy})


def test_pricing_accepts_close_but_distinct_segment_edges(spark, tmp_path):
    rows = [customer(n, spend=100 + n * 1e-9) for n in range(7)]
    path = write_parquet(tmp_path / "close.parquet", rows, SNAPSHOT)
    priced = campaigns.price_campaign(spark, path).side_tables["priced"]
    assert collect_multiset(priced.select("value_segment")) == {
        ("low",): 3,
        ("mid",): 2,
        ("high",): 2,
    }


def test_all_incomplete_policies_are_stored_and_counted(
    spark, awkward_shop, tmp_path, root
):
    drafts = [(f"draft {index}", "mid", 1.0, 0.1) for index in range(149)]
    terms_path = write_parquet(
        tmp_path / "terms.parquet", policy_terms() + drafts, POLICY_TERMS
    )
    snapshot_path = inputs.snapshot_location(awkward_shop)
    report = campaigns.compare_policies(spark, snapshot_path, terms_path, root).report
    assert report["n_rejected_policies"] == 150
    rejected = dict(spark.read.parquet(report["rejected_policies_location"]).collect())
    assert rejected == {"draft": "mid,high"} | {name: "low,high" for name, *_ in drafts}


def test_best_offer_falls_back_to_join_above_inline_limit(
    spark, awkward_shop, monkeypatch
):
    monkeypatch.setattr(pricing, "MAX_INLINE_OFFERS", 3)
    offers = best_offer_per_customer(spark, awkward_shop)
    assert_matches_sql(offers, BEST_OFFER_PER_CUSTOMER_SQL, awkward_shop)


def test_explore_snapshot_reports_summary_and_rule_metrics(spark, tmp_path):
    rows = [
        customer(1, 90, 0, 5.0, 1),
        customer(2, 30, 1, 50.0, 0),
        customer(3, 0, 4, 500.0, 0),
    ]
    path = write_parquet(tmp_path / "three.parquet", rows, SNAPSHOT)
    report = reports.explore_snapshot(spark, path).report
    assert report["shape"] == {"n_rows": 3, "n_columns": 11}
    assert (report["column_types"], report["preview"]) == (SNAPSHOT, rows)
    assert report["missing"][0]["column_name"] == "aov_180d"
    assert [row["n"] for row in report["labels"]] == [2, 1]
    assert [row["p50"] for row in report["percentiles"]] == [30, 1, 50, 87.5]
    assert report["rule"]["statistics"]["mean"] == pytest.approx(0.5)
    assert [row["lift"] for row in report["rule"]["lift"]] == [1, 1, 1, 1]


def test_profiling_reports_shape_and_samples(spark, tmp_path):
    lines = [raw_line(invoice_date=datetime(1970, 1, 2), unit_price=float("nan"))]
    source = write_parquet(tmp_path / "one.parquet", lines, RAW_LINES)
    result = reports.profile_raw_lines(spark, source)
    assert result.report["samples"] == {"invoice_no": ["1001"], "stock_code": ["A1"]}
    assert (result.report["n_rows"], result.report["column_types"]) == (1, RAW_LINES)
    actual = {
        row.column_name: (row.n_missing, row.p50, row.std)
        for row in result.table.collect()
    }
    assert (actual["invoice_date"], actual["unit_price"]) == (
        (0, 86_400, None),
        (1, None, None),
    )
