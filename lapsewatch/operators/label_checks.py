"""Churn label checks: window sensitivity, late-arriving data and customer reactivation."""

import math
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_date

from lapsewatch.bounded import local_table
from lapsewatch.functions.bins import recency_bin
from lapsewatch.functions.money import amount_from_parts
from lapsewatch.operators.snapshot import (
    SnapshotWindows,
    to_purchases,
    filter_date_range,
)
from lapsewatch.schemas import LABEL

_MAX_CANDIDATES = 63
_SENSITIVITY_SCHEMA = {
    "lookback_days": "int",
    "horizon_days": "int",
    "reference_date": "date",
    "n_customers": "bigint",
    "n_churned": "bigint",
    "churn_rate": "double",
    "mean_frequency": "double",
    "mean_spend": "double",
}
_MEASURE_TYPES = {
    "recency": "bigint",
    "frequency": "bigint",
    "monetary": "double",
    "churn": "int",
}
_RESTATED_SCHEMA = {"customer_id": "bigint"} | {
    f"{view}_{measure}": data_type
    for measure, data_type in _MEASURE_TYPES.items()
    for view in ("old", "new")
}

Period = tuple[date, date]


def _period_bitmask(periods: Sequence[Period]) -> Column:
    """Aggregate a group into a bitmask with one bit set for each period in which it has a line."""
    bit_exprs = (
        f"if(order_date BETWEEN DATE '{start}' AND DATE '{end}', {1 << bit}L, 0L)"
        for bit, (start, end) in enumerate(periods)
    )
    return expr(f"bit_or({' | '.join(bit_exprs)})")


def _aggregate_customer_periods(
    lines: DataFrame, lookbacks: Sequence[Period], horizons: Sequence[Period]
) -> DataFrame:
    """Return each customer's purchase bitmasks for the `lookbacks` and `horizons`, and their
    number of `invoices` in each lookback."""
    min_date = min(start for start, _ in lookbacks)
    max_date = max(end for _, end in horizons)
    purchases = to_purchases(filter_date_range(lines, min_date, max_date))
    by_invoice = purchases.groupBy("customer_id", "invoice_no").agg(
        _period_bitmask(lookbacks).alias("lookbacks"),
        _period_bitmask(horizons).alias("horizons"),
    )
    count_exprs = (
        f"sum(if(invoice_no IS NULL, 0, getbit(lookbacks, {bit})))"
        for bit in range(len(lookbacks))
    )
    return by_invoice.groupBy("customer_id").agg(
        expr("bit_or(lookbacks) AS lookbacks"),
        expr("bit_or(horizons) AS horizons"),
        expr(f"array({', '.join(count_exprs)}) AS invoices"),
    )


def compute_window_sensitivity(
    lines: DataFrame, candidates: Sequence[SnapshotWindows]
) -> DataFrame:
    """Compute the customer count, churn rate and feature means for each lookback/horizon pair.

    Each pair is encoded as one bit, so evaluating all of them shuffles no more data than a single
    snapshot. Mean spend is derived from daily totals alone.
    """
    if not 0 < len(candidates) <= _MAX_CANDIDATES:
        raise ValueError(
            f"need 1 to {_MAX_CANDIDATES} pairs of windows, got {len(candidates)}"
        )
    by_day = lines.filter("invoice_date IS NOT NULL").groupBy(to_date("invoice_date"))
    daily_revenue = dict(by_day.sum("line_amount").collect())
    if not daily_revenue:
        return local_table(lines.sparkSession, [], _SENSITIVITY_SCHEMA)

    reference_dates = [
        max(daily_revenue) - timedelta(windows.horizon_days) for windows in candidates
    ]
    dated_candidates = list(zip(candidates, reference_dates))
    lookbacks = [(windows.first_day(day), day) for windows, day in dated_candidates]
    horizons = [
        (day + timedelta(1), windows.last_day(day)) for windows, day in dated_candidates
    ]
    summary_exprs = []
    for bit, (windows, (start, reference_date)) in enumerate(
        zip(candidates, lookbacks)
    ):
        spend = math.fsum(
            amount
            for day, amount in daily_revenue.items()
            if start <= day <= reference_date
        )
        churned = f"if(getbit(lookbacks, {bit}) = 1, 1 - getbit(horizons, {bit}), NULL)"
        summary_exprs.append(f"""struct(
                {windows.lookback_days}, {windows.horizon_days}, DATE '{reference_date}',
                count({churned}), coalesce(sum({churned}), 0), avg({churned}),
                try_divide(sum(invoices[{bit}]), count({churned})),
                try_divide(double('{spend}'), count({churned})))""")
    customers = _aggregate_customer_periods(lines, lookbacks, horizons)
    return customers.selectExpr(f"inline(array({', '.join(summary_exprs)}))").toDF(
        *_SENSITIVITY_SCHEMA
    )


def _build_snapshot_views(
    lines: DataFrame,
    reference_date: date,
    windows: SnapshotWindows,
    view_filters: Mapping[str, str],
) -> DataFrame:
    """Build one snapshot per `view: SQL predicate on lines` entry in a single scan.

    Each customer gets `<view>_recency`, `_frequency`, `_monetary` and `_churn`, which are null
    if the customer is not in that view's snapshot.
    """
    age = f"datediff(DATE '{reference_date}', order_date)"
    invoice_aggs, customer_aggs = [], []
    for name, predicate in view_filters.items():
        in_lookback = f"({predicate}) AND {age} >= 0"
        invoice_aggs += [
            expr(f"min(if({in_lookback}, {age}, NULL)) AS {name}_age"),
            expr(f"sum(if({in_lookback}, units, NULL)) AS {name}_units"),
            expr(f"sum(if({in_lookback}, billionths, NULL)) AS {name}_billionths"),
            expr(f"bool_or(({predicate}) AND {age} < 0) AS {name}_returned"),
        ]
        is_active = f"min({name}_age) IS NOT NULL"
        invoice_count = f"count_if({name}_age IS NOT NULL AND invoice_no IS NOT NULL)"
        spend = amount_from_parts(F.sum(f"{name}_units"), F.sum(f"{name}_billionths"))
        customer_aggs += [
            expr(f"bigint(min({name}_age)) AS {name}_recency"),
            expr(f"if({is_active}, {invoice_count}, NULL) AS {name}_frequency"),
            spend.alias(f"{name}_monetary"),
            expr(
                f"if({is_active}, int(NOT bool_or({name}_returned)), NULL) AS {name}_churn"
            ),
        ]
    lines_in_range = filter_date_range(
        lines, windows.first_day(reference_date), windows.last_day(reference_date)
    )
    by_invoice = (
        to_purchases(lines_in_range)
        .groupBy("customer_id", "invoice_no")
        .agg(*invoice_aggs)
    )
    return by_invoice.groupBy("customer_id").agg(*customer_aggs)


def find_restated_customers(
    lines: DataFrame, windows: SnapshotWindows = SnapshotWindows()
) -> DataFrame:
    """Return the customers that the latest delivery adds to or changes in the previous snapshot."""
    deliveries = sorted(
        lines.groupBy("dt").agg(expr("date(max(invoice_date))")).collect()
    )
    previous_max_date = max((day for _, day in deliveries[:-1] if day), default=None)
    if previous_max_date is None:
        return local_table(lines.sparkSession, [], _RESTATED_SCHEMA)

    reference_date = previous_max_date - timedelta(windows.horizon_days)
    view_filters = {"old": f"dt < DATE '{deliveries[-1].dt}'", "new": "true"}
    is_unchanged = " AND ".join(
        f"old_{measure} <=> new_{measure}" for measure in _MEASURE_TYPES
    )
    snapshots = _build_snapshot_views(lines, reference_date, windows, view_filters)
    return snapshots.filter(f"NOT ({is_unchanged})").select(*_RESTATED_SCHEMA)


def compute_reactivation_rates(snapshot: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute post-horizon return rate, days to return and spend per label and recency bin.

    Lines are pre-aggregated before the join, which limits each customer to one row per day.
    """
    daily_spend = lines.groupBy(
        "customer_id", to_date("invoice_date").alias("order_date")
    ).agg(F.sum("line_amount").alias("amount"))
    labelled = snapshot.select(
        "customer_id",
        LABEL,
        recency_bin().alias("recency_bin"),
        expr("date_add(reference_date, horizon_days) AS label_end"),
    )
    join_condition = expr(
        "c.customer_id = d.customer_id AND d.order_date > c.label_end"
    )
    joined = labelled.alias("c").join(daily_spend.alias("d"), join_condition, "left")
    customers = joined.groupBy("c.customer_id", LABEL, "recency_bin").agg(
        expr("min(datediff(order_date, label_end)) AS wait"),
        expr("sum(amount) AS spend"),
    )
    return customers.groupBy(LABEL, "recency_bin").agg(
        expr("count(*) AS n_customers"),
        expr("count(wait) AS n_returned"),
        expr("count(wait) / count(*) AS return_rate"),
        expr("avg(wait) AS mean_days_to_return"),
        expr("coalesce(sum(spend), 0D) AS later_spend"),
    )
