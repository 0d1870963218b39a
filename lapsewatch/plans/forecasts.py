"""Job that trains and evaluates a customer value model and publishes its forecasts."""

from pyspark.sql import SparkSession

from lapsewatch.concurrency import run_concurrently
from lapsewatch.models.spend import (
    fit_spend_model,
    evaluate_forecast,
    with_future_spend,
)
from lapsewatch.operators.sampling import with_random_split
from lapsewatch.operators.segments import SPEND
from lapsewatch.operators.snapshot import (
    SnapshotWindows,
    to_purchases,
    compute_coverage,
    build_features_as_of,
)
from lapsewatch.plans.result import JobResult, finished
from lapsewatch.plans.training import HoldOut
from lapsewatch.scratch import materialize
from lapsewatch.sources.tables import read_processed_lines, write_table
from lapsewatch.sources.zones import Zones

FORECAST_DAYS = 180


def forecast_value(
    spark: SparkSession,
    root: str,
    forecast_days: int = FORECAST_DAYS,
    hold_out: HoldOut = HoldOut(),
    source: str | None = None,
) -> JobResult:
    """Train and validate a model of customer spend over the next `forecast_days`.

    Training uses the latest reference date with a complete label window. The result table holds
    that date's customers with their actual and predicted spend. The same model then scores
    currently active customers. These forecasts are published with their features, so pricing can
    read them as a snapshot and use `predicted_spend` as the customer value.
    """
    zones = Zones(spark, root)
    windows = SnapshotWindows(horizon_days=forecast_days)
    lines_df = read_processed_lines(spark, source or zones.transactions.path)
    coverage = compute_coverage(lines_df)
    reference_date = coverage.reference_date(windows)
    labelled_df = materialize(with_future_spend(lines_df, reference_date, windows))
    customers_df = with_random_split(labelled_df, *hold_out)
    model = fit_spend_model(customers_df.filter("split_name = 'train'"))
    predictions_df = model.predict(customers_df)

    active_df = build_features_as_of(to_purchases(lines_df), coverage.last_day, windows)
    dataset = zones.dataset("features", f"value_forecast_{forecast_days}d")
    location = dataset.within(coverage.latest_dt, "ref").folder(coverage.last_day)
    results = run_concurrently(
        spark,
        {
            "forecasts": lambda: write_table(model.predict(active_df), location),
            "validation": lambda: evaluate_forecast(
                predictions_df.filter("split_name = 'validation'")
            ),
        },
    )
    report = {
        "reference_date": reference_date,
        "converged": model.converged,
        "validation": results["validation"],
        "location": location,
    }
    output_df = predictions_df.select(
        "customer_id", "split_name", SPEND, "future_spend", "predicted_spend"
    )
    return finished("forecast", output_df, report, forecasts=results["forecasts"])
