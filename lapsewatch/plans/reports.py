"""Read-only jobs that profile raw lines and stored snapshots."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.concurrency import run_concurrently
from lapsewatch.models.clusters import fit_clusters
from lapsewatch.operators import profiling
from lapsewatch.operators.drift import compute_feature_drift
from lapsewatch.operators.evaluation import label_balance, lift_at_k
from lapsewatch.operators.ordering import preview
from lapsewatch.operators.sampling import SEED, sample_values
from lapsewatch.operators.scoring import with_risk_score
from lapsewatch.operators.segments import churn_by_feature
from lapsewatch.plans.result import JobResult, finished, collect_records
from lapsewatch.schemas import LABEL
from lapsewatch.scratch import materialize
from lapsewatch.sources.tables import read_raw_lines, read_snapshot, with_row_id

IDENTIFIER_COLUMNS = ("invoice_no", "stock_code")
FEATURE_COLUMNS = ("recency_days", "frequency_180d", "monetary_180d", "aov_180d")


def sample_identifiers(scan_df: DataFrame, n: int = 20, seed: int = SEED) -> DataFrame:
    """Randomly sample raw values of each identifier column in a Parquet scan for manual review."""
    return sample_values(
        with_row_id(scan_df, "_row"), IDENTIFIER_COLUMNS, "_row", n, seed
    )


def profile_raw_lines(spark: SparkSession, source: str, seed: int = SEED) -> JobResult:
    """Profile uncleaned raw lines for missing values, mixed identifiers and numeric ranges."""
    raw_df = read_raw_lines(spark, source)
    results = run_concurrently(
        spark,
        {
            "profile": lambda: profiling.profile(raw_df.drop("dt")).toArrow(),
            "drawn": lambda: sorted(sample_identifiers(raw_df, seed=seed).collect()),
        },
    )
    samples = {
        name: [row.sampled_value for row in results["drawn"] if row.column_name == name]
        for name in IDENTIFIER_COLUMNS
    }
    report = {
        "n_rows": results["profile"]["n_rows"][0].as_py(),
        "n_columns": len(raw_df.columns),
        "column_types": dict(raw_df.dtypes),
        "samples": samples,
    }
    return finished("profile", spark.createDataFrame(results["profile"]), report)


def _build_rule_report(snapshot_df: DataFrame) -> dict:
    scored_df = materialize(
        with_risk_score(snapshot_df).select("customer_id", "risk_score", LABEL)
    )
    return run_concurrently(
        snapshot_df.sparkSession,
        {
            "statistics": lambda: collect_records(
                profiling.describe(scored_df, ["risk_score"])
            )[0],
            "lift": lambda: sorted(
                collect_records(lift_at_k(scored_df)), key=lambda row: row["k"]
            ),
        },
    )


def explore_snapshot(spark: SparkSession, location: str) -> JobResult:
    """Break down churn by feature. The report includes the lift of the rule-based risk score."""
    snapshot_df = read_snapshot(spark, location)
    percentiles = profiling.TAIL_PERCENTILES
    report = run_concurrently(
        spark,
        {
            "rule": lambda: _build_rule_report(snapshot_df),
            "table": lambda: churn_by_feature(snapshot_df),
            "shape": lambda: collect_records(profiling.shape(snapshot_df))[0],
            "preview": lambda: collect_records(preview(snapshot_df)),
            "missing": lambda: collect_records(profiling.worst_missing(snapshot_df)),
            "labels": lambda: collect_records(label_balance(snapshot_df)),
            "percentiles": lambda: collect_records(
                profiling.describe(snapshot_df, FEATURE_COLUMNS, percentiles)
            ),
        },
    )
    churn_df = report.pop("table")
    return finished(
        "explore", churn_df, {"column_types": dict(snapshot_df.dtypes), **report}
    )


def compare_snapshots(
    spark: SparkSession, baseline_path: str, current_path: str
) -> JobResult:
    """Measure feature drift between two snapshots. The report lists the features that drifted."""
    snapshots = (
        read_snapshot(spark, location) for location in (baseline_path, current_path)
    )
    drift_df = materialize(compute_feature_drift(*snapshots, FEATURE_COLUMNS))
    drifted_features = dict(
        drift_df.filter("shift != 'none'").select("feature", "shift").collect()
    )
    return finished("drift", drift_df, {"shifted": drifted_features})


def cluster_snapshot(
    spark: SparkSession, location: str, k: int = 4, seed: int = SEED
) -> JobResult:
    """Cluster customers into behavioural segments and report whether the fit converged."""
    assignments_df, clustering = fit_clusters(
        read_snapshot(spark, location), k, seed=seed
    )
    report = {
        "converged": clustering.converged,
        "misplaced_share": clustering.misplaced_share,
        "total_squared_distance": clustering.cost,
    }
    return finished("clusters", assignments_df, report)
