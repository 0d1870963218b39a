"""Tests that streams match batch results regardless of arrival order or restart point."""

import time
import uuid
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from lapsewatch.schemas import PROCESSED_LINES, RAW_LINES
from lapsewatch.streaming import batch_log
from lapsewatch.streaming.customers import CustomerFeatureStream, LapseAlertStream
from lapsewatch.streaming.lines import CleaningStream, DailyQualityStream
from lapsewatch.streaming.uploads import WorkbookStream
from tests.made_up_shop import purchase, raw_line
from tests.spreadsheets import (
    HEADER_ROW,
    make_files_with_edge_case_names,
    sale_row,
    upload,
    workbook,
)
from tests.support import (
    collect_multiset,
    crash_after_commit,
    crash_before_commit,
    write_parquet,
)

JANUARY_DATE = date(2024, 1, 3)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return str(tmp_path / "landing")


@pytest.fixture
def frequent_folds(monkeypatch):
    monkeypatch.setattr(batch_log, "BATCHES_PER_FOLD", 2)


def deliver(stream, lines, schema=PROCESSED_LINES):
    write_parquet(f"{stream.landing}/{uuid.uuid4().hex}.parquet", lines, schema)
    stream.run()


def collect_sorted_strings(df):
    return sorted(" ".join(map(str, row)) for row in df.collect())


@pytest.mark.parametrize(
    "kind",
    [
        CleaningStream,
        DailyQualityStream,
        CustomerFeatureStream,
        LapseAlertStream,
        WorkbookStream,
    ],
)
def test_stream_output_is_empty_before_first_batch(spark, landing, root, kind):
    assert kind(spark, landing, root).read().isEmpty()


def test_each_valid_line_is_appended_once_across_restarts(spark, landing, root):
    first_batch = [raw_line(), raw_line(customer_id="1.5"), raw_line(quantity=0)]
    second_batch = [
        raw_line(),
        raw_line(customer_id="1.8e1", invoice_date=None, dt=JANUARY_DATE),
    ]
    for lines in (first_batch, second_batch):
        stream = CleaningStream(spark, landing, root)
        deliver(stream, lines, RAW_LINES)
    assert collect_multiset(stream.read().select("customer_id", "line_amount")) == {
        (17, 5.0): 2,
        (18, 5.0): 1,
    }
    assert [row.asDict() for row in stream.quarantined().collect()] == [first_batch[1]]


def test_stream_run_leaves_session_state_unchanged(spark, landing, root):
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    original_value = spark.conf.get(conf_key)
    CleaningStream(spark, landing, root).run()
    assert (spark.conf.get(conf_key), spark.streams.active) == (original_value, [])


def test_daily_quality_counts_replayed_batch_once(spark, landing, root):
    stream = DailyQualityStream(spark, landing, root)
    deliver(stream, [raw_line(), raw_line(invoice_date=None)], RAW_LINES)
    assert collect_sorted_strings(stream.read()) == ["2024-01-01 1 0 0 0 0 1 5.0"]
    with pytest.raises(StreamingQueryException), crash_after_commit("daily_quality"):
        deliver(stream, [raw_line(), raw_line(invoice_no="C1", quantity=-1)], RAW_LINES)
    stream.run()
    assert collect_sorted_strings(stream.read()) == ["2024-01-01 3 1 1 0 0 2 10.0"]


def test_features_track_event_time_across_replay_and_compaction(
    spark, landing, root, frequent_folds
):
    stream = CustomerFeatureStream(spark, landing, root)

    def collect_features():
        columns = ("customer_id", "recency_days", "frequency_180d", "monetary_180d")
        return sorted(stream.read().select(*columns).collect())

    deliver(
        stream,
        [purchase(1, "2024-01-01"), purchase(2, "2024-01-02"), purchase(9, None)],
    )
    with pytest.raises(StreamingQueryException), crash_after_commit("recent_purchases"):
        deliver(stream, [purchase(2, "2024-01-02"), purchase(2, "2023-12-01", "late")])
    stream.run()
    assert collect_features() == [(1, 1, 1, 10.0), (2, 0, 2, 30.0)]
    deliver(stream, [purchase(3, "2024-06-30", None)])
    assert collect_features() == [(2, 180, 1, 20.0), (3, 0, 0, 10.0)]


def test_lapse_alerts_are_raised_closed_and_retracted(
    spark, landing, root, frequent_folds
):
    stream = LapseAlertStream(spark, landing, root)
    initial_purchases = [purchase(1, "2024-01-01"), purchase(2, "2024-01-01")]
    deliver(stream, [*initial_purchases, purchase(3, "2024-02-29")])
    assert collect_sorted_strings(stream.read()) == []
    with pytest.raises(StreamingQueryException), crash_after_commit("lapses"):
        deliver(stream, [purchase(3, "2024-03-01")])
    stream.run()
    assert collect_sorted_strings(stream.read()) == [
        f"{customer_id} 2024-01-01 2024-03-01 None" for customer_id in (1, 2)
    ]
    deliver(stream, [purchase(1, "2024-03-02"), purchase(2, "2024-02-15")])
    assert collect_sorted_strings(stream.read()) == [
        "1 2024-01-01 2024-03-01 2024-03-02"
    ]
    deliver(stream, [purchase(1, "2024-03-01 23:59:59")])
    assert collect_sorted_strings(stream.read()) == []


def test_uncommitted_workbook_batch_is_not_visible_until_replayed(spark, landing, root):
    stream = WorkbookStream(spark, landing, root)
    content = workbook([HEADER_ROW, sale_row(), sale_row("C9")])
    upload(landing, JANUARY_DATE, {"a.xlsx": content, "empty.xlsx": b""})
    stream.run()
    # The truncated file is synthetic test data.
    upload(landing, JANUARY_DATE, {"copy of a.xlsx": content, "cut.xlsx": content[:99]})
    with pytest.raises(StreamingQueryException), crash_before_commit("upload_log"):
        stream.run()
    assert stream.lines().count() == 1
    stream.run()
    log_entries = stream.read().collect()
    assert sorted(
        (row.file_path.rpartition("/")[2], *row[2:]) for row in log_entries
    ) == [
        ("a.xlsx", True, 2, 1, 5.0),
        ("copy of a.xlsx", True, 2, 1, 5.0),
        ("cut.xlsx", False, 0, 0, 0.0),
        ("empty.xlsx", False, 0, 0, 0.0),
    ]
    assert stream.rejected_files().filter("reason IS NOT NULL").count() == 2


def test_uploads_with_edge_case_names_are_logged_once_across_batches(
    spark, landing, root
):
    stream = WorkbookStream(spark, landing, root, files_per_batch=3)
    files = make_files_with_edge_case_names()
    upload(landing, JANUARY_DATE, files)
    with pytest.raises(StreamingQueryException), crash_after_commit("upload_log"):
        stream.run()
    upload(
        landing,
        JANUARY_DATE,
        {".late.xlsx": workbook([[*HEADER_ROW, "Till"], [*sale_row(), 4]])},
    )
    stream.run()
    log_entries = [
        (row.file_path.rpartition("/")[2], row.rows_out)
        for row in stream.read().collect()
    ]
    expected = [(name, int(bool(content))) for name, content in files.items()]
    assert sorted(log_entries) == sorted([*expected, (".late.xlsx", 1)])
    assert stream.lines().filter("extra_cells.Till = '4'").count() == 1


def test_workbook_batches_match_checkpointed_micro_batches(spark, landing, root):
    stream = WorkbookStream(spark, landing, root, files_per_batch=1)
    upload(
        landing,
        JANUARY_DATE,
        dict.fromkeys(["a.xlsx", "_b.xlsx"], workbook([HEADER_ROW, sale_row()])),
    )
    (query,) = stream.start()
    query.awaitTermination()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 2
    assert stream.lines().count() == 2


def test_stream_with_new_checkpoint_resumes_from_log_and_stays_active(
    spark, landing, root, monkeypatch
):
    stream = WorkbookStream(spark, landing, root)
    content = workbook([HEADER_ROW, sale_row()])
    upload(landing, JANUARY_DATE, {"a.xlsx": content})
    stream.run()
    monkeypatch.setattr("lapsewatch.streaming.uploads._CHECKPOINT", "another")
    upload(landing, JANUARY_DATE, {".b.xlsx": content})
    queries = stream.start("2 seconds")
    deadline = time.monotonic() + 60
    try:
        while stream.lines().count() < 2 and time.monotonic() < deadline:
            time.sleep(0.5)
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()
    assert [row.rows_out for row in stream.read().collect()] == [1, 1]
