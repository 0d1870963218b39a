"""Resumable end-to-end pipeline from raw invoice lines to priced, ranked customers.

A stage is checkpointed only after its output is fully written, and downstream stages read only
checkpointed outputs. Checkpoints are keyed by a hash of all the stage's inputs, so a new or
reprocessed batch, or a parameter change, rebuilds only the affected stages.
"""

import hashlib
import json
from collections.abc import Callable, Collection, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.errors import DataError
from lapsewatch.operators.campaign import CAPACITIES, compute_value_curves
from lapsewatch.operators.pricing import (
    STANDARD_POLICIES,
    Policies,
    price_customers,
    validate_policies,
)
from lapsewatch.operators.scoring import RuleWeights, rank_by_risk
from lapsewatch.operators.snapshot import SnapshotWindows
from lapsewatch.plans.processing import backfill_batches
from lapsewatch.plans.result import JobResult, finished
from lapsewatch.plans.snapshots import store_snapshot
from lapsewatch.schemas import LABEL, PROCESSED_LINES, require_columns
from lapsewatch.scratch import ScratchScope
from lapsewatch.sources.ledger import DeliveryLedger
from lapsewatch.sources.progress import ProgressTracker
from lapsewatch.sources.tables import read_raw_lines, read_snapshot, write_table
from lapsewatch.sources.zones import Zones

StageMetadata = dict[str, Any]
_SNAPSHOT_COLUMNS = (
    "customer_id",
    "reference_date",
    "recency_days",
    "frequency_180d",
    "monetary_180d",
    LABEL,
)


class _StageRunner:
    """Runs each stage at most once per set of inputs, including those of upstream stages."""

    def __init__(self, progress: ProgressTracker):
        self._progress, self._inputs = progress, []
        self.facts: dict[str, StageMetadata] = {}
        self.skipped: list[str] = []

    def run(
        self, stage: str, inputs: Any, build: Callable[[str], StageMetadata]
    ) -> StageMetadata:
        self._inputs.append(inputs)
        serialized_inputs = json.dumps(self._inputs, default=str).encode()
        version = hashlib.sha256(serialized_inputs).hexdigest()[:12]
        checkpoint_key = f"{stage}-{version}"
        if self._progress.is_finished(checkpoint_key):
            self.skipped.append(stage)
        else:
            self._progress.finish(checkpoint_key, build(version))
        self.facts[stage] = self._progress.facts(checkpoint_key)
        return self.facts[stage]


def _publish_scores(
    spark: SparkSession,
    snapshot: StageMetadata,
    policies: Policies,
    weights: RuleWeights,
    path: str,
) -> StageMetadata:
    priced_df = price_customers(
        read_snapshot(spark, snapshot["location"]), policies, weights
    )
    value_columns = ("value_segment", *(f"ev_{name}" for name in policies))
    with ScratchScope(spark):
        ranked = rank_by_risk(
            priced_df.select(*_SNAPSHOT_COLUMNS, "risk_score", *value_columns)
        )
        output_columns = (
            *_SNAPSHOT_COLUMNS,
            "risk_score",
            "risk_position",
            *value_columns,
        )
        write_table(ranked.rows.select(*output_columns), path)
    return {"location": path, "rows_in": snapshot["rows_out"], "rows_out": ranked.size}


def _publish_curves(
    spark: SparkSession,
    scores: StageMetadata,
    policies: Policies,
    ks: Sequence[int],
    path: str,
) -> StageMetadata:
    ranked_df = spark.read.parquet(scores["location"])
    required = [
        "customer_id",
        "risk_score",
        "risk_position",
        *(f"ev_{name}" for name in policies),
    ]
    require_columns(ranked_df, required, scores["location"])
    curves_df = compute_value_curves(
        ranked_df.filter(ranked_df.risk_position <= max(ks)), policies, ks
    )
    n_points = write_table(curves_df, path).count()
    return {"location": path, "rows_in": scores["rows_out"], "rows_out": n_points}


def _load_completed_runs(
    zones: Zones,
) -> tuple[ProgressTracker, int, StageMetadata | None]:
    """Return the run tracker, the number of completed runs and the latest run's metadata."""
    tracker = ProgressTracker(zones.spark, zones.path("progress", "campaign_runs"))
    run_ids = tracker.finished()
    return tracker, len(run_ids), tracker.facts(run_ids[-1]) if run_ids else None


def _read_run_outputs(spark: SparkSession, run: StageMetadata) -> dict[str, DataFrame]:
    return {
        "table": spark.read.parquet(run["scores"]["location"]),
        "curves": spark.read.parquet(run["curves"]["location"]),
    }


def read_latest_run(spark: SparkSession, root: str) -> JobResult:
    """Return the latest completed run's scored customers, curves and stage output locations.

    Raises `DataError` if there is no completed run, or if it is stale because a batch has since
    been added or marked for reprocessing.
    """
    zones = Zones(spark, root)
    _, _, run = _load_completed_runs(zones)
    if run is None or run["revisions"] != DeliveryLedger(zones).state():
        raise DataError(f"no whole run under {root} covers its present deliveries")
    return finished("current", report=run, **_read_run_outputs(spark, run))


def run_all_stages(
    spark: SparkSession,
    root: str,
    source: str | None = None,
    windows: SnapshotWindows = SnapshotWindows(),
    policies: Policies = STANDARD_POLICIES,
    ks: Sequence[int] = CAPACITIES,
    weights: RuleWeights = RuleWeights(),
    redo: Collection[date] = (),
    date_pattern: str | None = None,
) -> JobResult:
    """Publish valid lines, the snapshot, scored customers and the value curves under `root`.

    Raw lines are read from the raw zone unless `source` specifies another table. Batches in `redo`
    are reprocessed from their current raw lines, and all downstream stages are rebuilt.
    """
    validate_policies(policies)
    zones = Zones(spark, root)
    runner = _StageRunner(ProgressTracker(spark, zones.path("progress", "campaign")))
    raw_df = read_raw_lines(spark, source or zones.raw_lines.path)
    backfill = backfill_batches(raw_df, root, redo=redo, date_pattern=date_pattern)

    def build_snapshot(_version: str) -> StageMetadata:
        published_df = backfill.side_tables["published"]
        require_columns(published_df, PROCESSED_LINES, zones.transactions.path)
        result = store_snapshot(published_df, root, windows)
        return {**result.report, "rows_out": result.table.count()}

    snapshot = runner.run(
        "snapshot", (backfill.report["revisions"], windows), build_snapshot
    )

    def get_output_path(dataset_name: str, version: str) -> str:
        dataset = zones.dataset("campaign", dataset_name).within(snapshot["dt"], "ref")
        return f"{dataset.folder(snapshot['reference_date'])}/run={version}"

    def build_scores(version: str) -> StageMetadata:
        return _publish_scores(
            spark, snapshot, policies, weights, get_output_path("customers", version)
        )

    scores = runner.run("scores", (policies, weights), build_scores)

    def build_curves(version: str) -> StageMetadata:
        return _publish_curves(
            spark, scores, policies, ks, get_output_path("curves", version)
        )

    runner.run("curves", sorted(ks), build_curves)
    run = {"revisions": backfill.report["revisions"], **runner.facts}
    tracker, n_runs, last_run = _load_completed_runs(zones)
    if run != last_run:
        tracker.finish(f"{n_runs + 1:010d}", run)
    report = {"lines": backfill.report, **runner.facts, "skipped": runner.skipped}
    return finished("all stages", report=report, **_read_run_outputs(spark, run))


def publish_lines_and_snapshot(
    spark: SparkSession,
    root: str,
    date_pattern: str | None = None,
    source: str | None = None,
    windows: SnapshotWindows = SnapshotWindows(),
) -> JobResult:
    """Run only the first two stages and return the published lines with a `snapshot` side table.

    `date_pattern`, such as `M/d/yyyy H:mm`, is used to parse non-ISO invoice date strings.
    """
    raw_df = read_raw_lines(spark, source or Zones(spark, root).raw_lines.path)
    backfill = backfill_batches(raw_df, root, date_pattern=date_pattern)
    published_df = backfill.side_tables["published"]
    snapshot = store_snapshot(published_df, root, windows)
    report = {"lines": backfill.report, "snapshot": snapshot.report}
    return finished("lines and snapshot", published_df, report, snapshot=snapshot.table)
