"""Jobs that clean raw invoice lines and publish them to the processed zone."""

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import nullcontext
from datetime import date
from itertools import batched
from typing import NamedTuple

from pyspark.errors import (
    DateTimeException,
    SparkRuntimeException,
    SparkUpgradeException,
)
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    isnull,
    spark_partition_id,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from lapsewatch.bounded import local_table
from lapsewatch.concurrency import run_concurrently
from lapsewatch.errors import DataError, SchemaError
from lapsewatch.operators import cleaning
from lapsewatch.plans.result import JobResult, finished
from lapsewatch.schemas import (
    PROCESSED_LINES,
    RAW_LINES,
    conform_to_schema,
    require_columns,
)
from lapsewatch.scratch import ScratchScope, materialize
from lapsewatch.session import open_files_per_task
from lapsewatch.sources.ledger import DeliveryLedger
from lapsewatch.sources.nanosecond import read_nanosecond_parquet
from lapsewatch.sources.zones import (
    Dataset,
    Zones,
    rebalance_by_ingest_date,
    is_delivered_on,
)

_ROW_COUNT_KEYS = ("rows_in", "rows_out", "rows_quarantined")
_QUARANTINE_NAME = "fractional_customers"
_MISSING_INGEST_DATE_MESSAGE = "some lines have no ingest date in dt"
_DATE_ERRORS = {
    "CANNOT_PARSE_TIMESTAMP",
    "CAST_INVALID_INPUT",
    "INCONSISTENT_BEHAVIOR_CROSS_VERSION",
    "USER_RAISED_EXCEPTION",
}
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Roughly 1 MB of Parquet. Below this size, compacting the files is worth a shuffle.
_MIN_LINES_PER_FILE = 100_000
_MAX_OPEN_FILES = 64


class BatchSizes(NamedTuple):
    """Number of `rows` per ingest date, oldest first, and number of `tasks` reading each date."""

    rows: dict[date, int]
    tasks: dict[date, int]

    def need_regrouping(self, dates: Sequence[date]) -> bool:
        """Return whether writing these batches without rebalancing would create too many files.

        Each task opens up to two files per batch: one for valid and one for quarantined lines.
        """
        n_files = sum(self.tasks[day] for day in dates)
        max_files = (
            len(dates) + sum(self.rows[day] for day in dates) // _MIN_LINES_PER_FILE
        )
        return n_files > max_files or 2 * len(dates) >= _MAX_OPEN_FILES


def _sum_row_counts(batch_counts: Iterable[Mapping[str, int]]) -> dict[str, int]:
    all_counts = list(batch_counts)
    return {
        name: sum(counts[name] for counts in all_counts) for name in _ROW_COUNT_KEYS
    }


def _validate_ingest_dates(lines_df: DataFrame) -> None:
    if (actual_type := dict(lines_df.dtypes)["dt"]) != "date":
        raise SchemaError(f"the ingest date dt is {actual_type}, not date")


def compute_batch_sizes(
    lines_df: DataFrame, expected_dates: Iterable[date] = ()
) -> BatchSizes:
    """Count the rows and input tasks for each ingest date, reading only the `dt` column.

    `expected_dates` are included even if they have no rows.
    """
    _validate_ingest_dates(lines_df)
    per_task = lines_df.select("dt", spark_partition_id().alias("task")).groupBy(
        "dt", "task"
    )
    batch_stats = (
        per_task.count().groupBy("dt").agg(F.sum("count"), count("*")).collect()
    )
    zero_counts = dict.fromkeys(expected_dates, 0)
    row_counts = zero_counts | {day: n_rows for day, n_rows, _ in batch_stats}
    task_counts = zero_counts | {day: n_tasks for day, _, n_tasks in batch_stats}
    if None in row_counts:
        raise DataError(_MISSING_INGEST_DATE_MESSAGE)
    return BatchSizes(dict(sorted(row_counts.items())), task_counts)


def list_batch_dates(lines_df: DataFrame) -> list[date]:
    """Return the distinct ingest dates in ascending order."""
    return list(compute_batch_sizes(lines_df).rows)


def clean_and_quarantine(
    raw_df: DataFrame, root: str, date_pattern: str | None = None
) -> JobResult:
    """Quarantine lines with a fractional customer ID and return the valid lines unpublished.

    Row counts are collected as observed metrics in the same pass that selects lines to quarantine.
    """
    require_columns(raw_df, RAW_LINES, "raw lines")
    _validate_ingest_dates(raw_df)
    observation = Observation()
    flags = {
        "_valid": cleaning.is_valid(raw_df),
        "_fractional": cleaning.has_fractional_customer_id(raw_df),
    }
    observed_df = raw_df.withColumns(flags).observe(
        observation,
        expr("count(*) AS rows_in"),
        expr("count_if(_valid) AS rows_out"),
        expr("count_if(_fractional) AS rows_quarantined"),
        expr("count(dt) AS dated"),
        expr("to_json(collect_set(dt)) AS dates"),
    )
    with ScratchScope(raw_df.sparkSession):
        # Materialize before shuffling: Spark loses metrics observed upstream of an empty shuffle.
        fractional_df = materialize(observed_df.filter("_fractional").drop(*flags))
        if observation.get["dated"] < observation.get["rows_in"]:
            raise DataError(_MISSING_INGEST_DATE_MESSAGE)
        dates = list(map(date.fromisoformat, json.loads(observation.get["dates"])))
        quarantine = Zones(raw_df.sparkSession, root).quarantine(_QUARANTINE_NAME)
        quarantined_df = quarantine.publish(
            rebalance_by_ingest_date(fractional_df), dates
        )
    report = {name: observation.get[name] for name in _ROW_COUNT_KEYS}
    return finished(
        "screen",
        cleaning.clean(raw_df, date_pattern),
        report,
        quarantined=quarantined_df,
    )


def _stage_lines(
    raw_df: DataFrame, staging_path: str, date_pattern: str | None, rebalance: bool
) -> None:
    """Write valid and quarantined lines in one pass, partitioned by `quarantined` and `dt`.

    Both must share one schema, so each quarantined line is preserved as JSON in `description`.
    Without `rebalance`, each task keeps its output files open concurrently to avoid sorting its
    entire input by the partition columns.
    """
    has_fractional_id = isnull("_customer") & cleaning.has_fractional_customer_id(
        raw_df
    )
    raw_json = to_json(
        expr("struct(* EXCEPT (_customer))"), _MICROSECOND_TIMESTAMP_OPTIONS
    )
    flagged_df = cleaning.with_parsed_customer_id(raw_df, "_customer").withColumns(
        {
            "description": when(has_fractional_id, raw_json).otherwise(
                cleaning.cast_to_string(raw_df, "description")
            ),
            "invoice_date": when(~has_fractional_id, col("invoice_date")),
            "customer_id": col("_customer"),
            "quarantined": has_fractional_id,
        }
    )
    filtered_df = flagged_df.filter(
        cleaning.is_valid(flagged_df) | col("quarantined")
    ).drop("_customer")
    lines_df = cleaning.normalize_with_line_amount(filtered_df, date_pattern)
    if rebalance:
        lines_df = rebalance_by_ingest_date(lines_df)
    try:
        with (
            nullcontext()
            if rebalance
            else open_files_per_task(raw_df.sparkSession, _MAX_OPEN_FILES)
        ):
            lines_df.write.partitionBy("quarantined", "dt").parquet(staging_path)
    except (DateTimeException, SparkRuntimeException, SparkUpgradeException) as error:
        if (error.getCondition() or "").partition(".")[0] not in _DATE_ERRORS:
            raise
        raise DataError(
            f"unreadable invoice_date on a valid line: {error.getMessage()}"
        ) from error


def _count_staged_lines(
    spark: SparkSession, staging_path: str
) -> dict[tuple[bool, date], int]:
    """Count staged lines by quarantine flag and ingest date, using only Parquet metadata."""
    staged_df = spark.read.schema("quarantined boolean, dt date").parquet(staging_path)
    return {
        (flag, day): n
        for flag, day, n in staged_df.groupBy(*staged_df.columns).count().collect()
    }


def _parse_quarantined_lines(
    staged: Dataset, dates: Sequence[date], schema: StructType
) -> DataFrame:
    json_df = staged.read(dates, StructType.fromDDL("description string, dt date"))
    parsed_line = from_json(
        "description", schema, _MICROSECOND_TIMESTAMP_OPTIONS | {"mode": "FAILFAST"}
    )
    return json_df.select(parsed_line.alias("line")).select("line.*")


def publish_valid_lines(
    raw_df: DataFrame,
    root: str,
    row_counts: Mapping[date, int],
    date_pattern: str | None = None,
    rebalance: bool = True,
) -> JobResult:
    """Clean batches in one pass and overwrite their processed and quarantine partitions.

    `row_counts` lists the batches to process (see `compute_batch_sizes`). The number of output
    files scales with batch size.

    Disable `rebalance` for input already clustered by ingest date, to avoid shuffling valid lines.
    """
    spark = raw_df.sparkSession
    dates = list(row_counts)
    zones = Zones(spark, root)
    with zones.transactions.staging() as staging_path:
        _stage_lines(
            raw_df.filter(is_delivered_on(dates)), staging_path, date_pattern, rebalance
        )
        valid, quarantined = (
            Dataset(spark, f"{staging_path}/quarantined={flag}")
            for flag in ("false", "true")
        )
        fractional_df = _parse_quarantined_lines(quarantined, dates, raw_df.schema)
        if not rebalance:
            fractional_df = rebalance_by_ingest_date(fractional_df)
        results = run_concurrently(
            spark,
            {
                "counts": lambda: _count_staged_lines(spark, staging_path),
                "quarantined": lambda: zones.quarantine(_QUARANTINE_NAME).publish(
                    fractional_df, dates
                ),
            },
        )
        published_df = zones.transactions.adopt(
            valid, dates, cleaning.normalize_with_line_amount(raw_df).schema
        )
    batch_counts = {
        str(day): {
            "rows_in": n_rows,
            "rows_out": results["counts"].get((False, day), 0),
            "rows_quarantined": results["counts"].get((True, day), 0),
        }
        for day, n_rows in row_counts.items()
    }
    report = {**_sum_row_counts(batch_counts.values()), "deliveries": batch_counts}
    return finished(
        "publish lines", published_df, report, quarantined=results["quarantined"]
    )


def audit_line_outcomes(raw_df: DataFrame, root: str) -> JobResult:
    """Count each batch's lines by validation outcome and quarantine rejected lines unchanged."""
    spark = raw_df.sparkSession
    require_columns(raw_df, RAW_LINES, "raw lines")
    row_counts = compute_batch_sizes(raw_df).rows
    quarantine = Zones(spark, root).quarantine("rejected_lines")
    rejected_df = quarantine.publish(
        rebalance_by_ingest_date(cleaning.rejected_lines(raw_df)), list(row_counts)
    )
    batches_df = local_table(
        spark, row_counts.items(), {"dt": "date", "n_lines": "bigint"}
    )
    report = {"rows_in": sum(row_counts.values()), "quarantine": quarantine.path}
    return finished(
        "funnel", cleaning.funnel(batches_df, rejected_df), report, rejected=rejected_df
    )


def backfill_batches(
    raw_df: DataFrame,
    root: str,
    deliveries_per_step: int = 16,
    max_deliveries: int | None = None,
    redo: Collection[date] = (),
    date_pattern: str | None = None,
) -> JobResult:
    """Publish every batch in `raw_df` that is not yet marked as complete, oldest first.

    Batches are checkpointed after their step is written. An interruption loses at most the current
    step, whose partitions the next run fully overwrites. `max_deliveries` caps the number of
    batches per run. Dates in `redo` are reprocessed from their current raw lines. That request is
    persisted first, so any later run completes it after an interruption.

    The result table holds each completed batch's `rows_in`, plus `rows_out` and `amount` computed
    from the published data.
    """
    spark = raw_df.sparkSession
    require_columns(raw_df, RAW_LINES, "raw lines")
    zones = Zones(spark, root)
    ledger = DeliveryLedger(zones)
    skipped_dates = ledger.finished().keys() - set(redo)
    known_dates = (ledger.finished() | ledger.superseded()).keys()
    batch_sizes = compute_batch_sizes(
        raw_df.filter(~is_delivered_on(skipped_dates)), known_dates - skipped_dates
    )
    pending = batch_sizes.rows
    if unknown_dates := sorted(set(redo) - pending.keys()):
        raise DataError(
            f"there is no delivery to redo for {', '.join(map(str, unknown_dates))}"
        )
    ledger.ask_for_redo(redo)
    superseded = ledger.superseded()
    selected_dates = list(pending)[:max_deliveries]
    for dates in batched(selected_dates, deliveries_per_step):
        row_counts = {day: pending[day] for day in dates}
        result = publish_valid_lines(
            raw_df, root, row_counts, date_pattern, batch_sizes.need_regrouping(dates)
        )
        for day in dates:
            ledger.finish(day, result.report["deliveries"][str(day)])

    completed = ledger.finished()
    published_df = zones.transactions.read(
        list(completed), cleaning.normalize_with_line_amount(raw_df).schema
    )
    input_counts = [(day, counts["rows_in"]) for day, counts in completed.items()]
    input_counts_df = local_table(
        spark, input_counts, {"dt": "date", "rows_in": "bigint"}
    )
    output_totals_df = published_df.groupBy("dt").agg(
        count("*").alias("rows_out"), F.sum("line_amount").alias("amount")
    )
    summary_df = input_counts_df.join(output_totals_df, "dt", "left")
    report = {
        **_sum_row_counts(completed.values()),
        "finished": list(completed),
        "revisions": ledger.state(),
        "published_now": selected_dates,
        "redone": {
            str(day): {"before": superseded[day], "after": completed[day]}
            for day in selected_dates
            if day in superseded
        },
        "still_waiting": list(pending)[len(selected_dates) :],
    }
    return finished("backfill", summary_df.fillna(0), report, published=published_df)


def import_nanosecond_lines(spark: SparkSession, source: str, root: str) -> JobResult:
    """Import processed files into the processed zone, converting nanoseconds to microseconds.

    The ingest date may be a column in the files or come from their `dt=` partition directories.
    """
    source_df = read_nanosecond_parquet(spark, source, PROCESSED_LINES)
    lines_df = conform_to_schema(source_df, PROCESSED_LINES, source)
    dates = list_batch_dates(lines_df)
    imported_df = Zones(spark, root).transactions.publish(lines_df, dates)
    report = {"deliveries": dates, "column_types": dict(imported_df.dtypes)}
    return finished("import", imported_df, report)
