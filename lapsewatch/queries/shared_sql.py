"""Shared CTEs and fragments for the reference SQL queries, in the DuckDB dialect.

These define expected results as simply as possible, using unpartitioned windows and range joins.
They are intended for validation on small datasets and are never run on Spark.
"""

# `tested` flags each raw line against the cleaning rules; `valid` keeps the lines that pass.
CLEANING_CTES = r"""
tested AS (
    SELECT *,
        CASE WHEN regexp_full_match(
                customer_id, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             THEN TRY_CAST(trim(customer_id) AS DECIMAL(38, 18)) END AS numeral,
        CASE WHEN numeral = trunc(numeral) THEN TRY_CAST(numeral AS BIGINT) END AS customer_number,
        coalesce(starts_with(invoice_no, 'C'), false) AS cancelled,
        NOT coalesce(quantity > 0, false) AS bad_quantity,
        NOT coalesce(unit_price > 0 AND NOT isnan(unit_price), false) AS bad_price,
        customer_number IS NULL AS no_customer,
        NOT (cancelled OR bad_quantity OR bad_price OR no_customer) AS is_valid
    FROM raw_lines),
valid AS (
    SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price,
        customer_number AS customer_id, country, quantity * unit_price AS line_amount, dt
    FROM tested WHERE is_valid)"""

RECENCY_BIN = (
    "len(list_filter([7, 14, 30, 60, 90, 120], lambda edge: edge < recency_days))::INT"
)
LIFT_CAPACITIES = "(SELECT unnest([100, 200, 500, 1000])::BIGINT AS k)"
VALUE_CAPACITIES = (
    "(SELECT unnest([50, 100, 200, 300, 500, 800, 1000, 1500, 2000])::BIGINT AS k)"
)

LATEST_LABELLED_DATE = "SELECT max(order_date) - 60 AS reference_date FROM dated"
LAST_ORDER_DATE = "SELECT max(order_date) AS reference_date FROM dated"
BACKFILL_DATES = """
    SELECT last_day - 60 - back::INT AS reference_date
    FROM (SELECT max(order_date) AS last_day, min(order_date) AS first_day FROM dated),
        unnest(generate_series(0, greatest(last_day - first_day - 240, 0), 30)) steps(back)"""


def dated(lines: str = "processed_lines") -> str:
    """Build the `dated` CTE, which drops lines with a null `invoice_date` and adds `order_date`."""
    return f"""
dated AS (SELECT *, invoice_date::DATE AS order_date FROM {lines} WHERE invoice_date IS NOT NULL)"""


def snapshot(
    dates_sql: str = LATEST_LABELLED_DATE, lines: str = "dated", name: str = "snapshot"
) -> str:
    """Build a CTE with a customer snapshot for each reference date returned by `dates_sql`."""
    return f"""
{name} AS (
    SELECT customer_id,
        max(order_date) FILTER (order_date <= reference_date) AS last_purchase_date,
        count(DISTINCT invoice_no) FILTER (order_date <= reference_date) AS frequency_180d,
        round(sum(line_amount::DECIMAL(38, 9)) FILTER (order_date <= reference_date), 6)
            ::VARCHAR::DOUBLE AS monetary_180d,
        count(DISTINCT order_date) FILTER (order_date <= reference_date) AS days_active_180d,
        reference_date - last_purchase_date AS recency_days,
        monetary_180d / nullif(frequency_180d, 0) AS aov_180d,
        (max(order_date) <= reference_date)::INT AS churn_60d,
        reference_date, 180 AS lookback_days, 60 AS horizon_days
    FROM {lines} JOIN ({dates_sql}) ON order_date BETWEEN reference_date - 180 AND reference_date + 60
    GROUP BY customer_id, reference_date
    HAVING last_purchase_date IS NOT NULL)"""


def doubled_rank(column: str, partition_clause: str = "") -> str:
    """Build an expression for twice the average ascending rank (min plus max rank of tied rows)."""
    window = f"({partition_clause} ORDER BY {column} NULLS LAST)"
    return f"(rank() OVER {window} + count(*) OVER {window})"


def scored(customers: str = "customer_features", partition_by: str = "") -> str:
    """Build the `scored` CTE, which adds `risk_score`, its integer `points` and `risk_position`."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return f"""
ranked AS (
    SELECT *, count(*) OVER ({partition_clause}) AS n_customers,
        {doubled_rank("recency_days", partition_clause)} AS r,
        2 * n_customers - {doubled_rank("frequency_180d", partition_clause)} AS f,
        2 * n_customers - {doubled_rank("monetary_180d", partition_clause)} AS m
    FROM {customers}),
scored AS (
    SELECT *, 2 * r + f + m AS points, points / (8 * n_customers) AS risk_score,
        row_number() OVER ({partition_clause} ORDER BY 2 * r + f + m DESC, customer_id) AS risk_position
    FROM ranked)"""


def quantile_edges(
    n_bins: int, column: str = "monetary_180d", customers: str = "customer_features"
) -> str:
    """Build a subquery of quantile edges (`i`, `edge`), interpolated at i * (N - 1) / n_bins."""
    return f"""(
    SELECT i, low + (high - low) * (i * (n - 1) % {n_bins} / {n_bins}) AS edge
    FROM (
        SELECT i, len(sorted) AS n, sorted[i * (n - 1) // {n_bins} + 1] AS low,
            coalesce(sorted[i * (n - 1) // {n_bins} + 2], low) AS high
        FROM (SELECT list({column} ORDER BY {column}) AS sorted
              FROM {customers} WHERE {column} IS NOT NULL),
            range({n_bins + 1}) steps(i)))"""


def segmented(customers: str = "customer_features", name: str = "segmented") -> str:
    """Build a CTE that adds each customer's spend tercile and its edges."""
    return f"""
{name} AS (
    SELECT *, 1 + (monetary_180d > edges[2])::INT + (monetary_180d > edges[3])::INT AS tercile,
        ['low', 'mid', 'high'][tercile] AS value_segment,
        edges[tercile] AS segment_lower, edges[tercile + 1] AS segment_upper
    FROM (
        SELECT *,
            (SELECT list(edge ORDER BY i) FROM {quantile_edges(3, customers=customers)}) AS edges
        FROM {customers}))"""


def priced(customers: str = "customer_features") -> str:
    """Build the `priced` CTE (scored, segmented customers with expected value under both standard
    policies) and `by_policy` (one row per customer and policy, with running totals in risk order).
    """
    return f"""{scored(customers)}, {segmented("scored")},
priced AS (
    SELECT *, [5, 5, 10][tercile]::DOUBLE AS unit_cost, [0.05, 0.1, 0.3][tercile]::DOUBLE AS uplift,
        risk_score * 0.1 * monetary_180d - 5 AS ev_uniform,
        risk_score * uplift * monetary_180d - unit_cost AS ev_segmented
    FROM segmented),
by_policy AS (
    SELECT *, sum(ev) OVER earlier AS cum_ev, sum(cost) OVER earlier AS total_cost
    FROM (
        SELECT 'uniform' AS policy_name, risk_position, 5::DOUBLE AS cost, ev_uniform AS ev
        FROM priced
        UNION ALL SELECT 'segmented', risk_position, unit_cost, ev_segmented FROM priced)
    WINDOW earlier AS (PARTITION BY policy_name ORDER BY risk_position))"""


def statistics(expr: str, percentiles: tuple[int, ...] = (25, 50, 75)) -> str:
    """Build a SELECT list of summary statistics for a numeric expression."""
    numeric_expr = f"CASE WHEN NOT isnan({expr}::DOUBLE) THEN {expr}::DOUBLE END"
    percentiles_sql = ", ".join(
        f"quantile_cont({numeric_expr}, {p / 100}) AS p{p}" for p in percentiles
    )
    return f"""avg({numeric_expr}) AS mean, stddev_samp({numeric_expr}) AS std, min({numeric_expr}) AS min_value,
        {percentiles_sql}, max({numeric_expr}) AS max_value"""


def union_all(statements) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)
