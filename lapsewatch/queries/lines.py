"""Cleaning queries for raw lines: the full pipeline, and each rule alone to inspect its effect."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import cleaning
from lapsewatch.plans import processing
from lapsewatch.queries import inputs
from lapsewatch.queries.shared_sql import CLEANING_CTES
from lapsewatch.schemas import RAW_LINES
from lapsewatch.scratch import create_scratch_dir


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid purchases by identified customers, with line amounts."""
    raw_df = inputs.raw_lines(spark, data_dir)
    return processing.clean_and_quarantine(
        raw_df, create_scratch_dir(spark, "cleaning")
    ).table


CLEAN_TRANSACTIONS_SQL = f"WITH {CLEANING_CTES} SELECT * FROM valid"


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's lines by outcome: kept, or the rule that rejected them."""
    raw_df = inputs.raw_lines(spark, data_dir)
    return processing.audit_line_outcomes(
        raw_df, create_scratch_dir(spark, "funnel")
    ).table


CLEANING_FUNNEL_SQL = f"""
WITH {CLEANING_CTES}
SELECT dt,
    CASE WHEN cancelled THEN 'cancelled' WHEN bad_quantity THEN 'bad_quantity'
         WHEN bad_price THEN 'bad_price' WHEN no_customer THEN 'no_customer'
         ELSE 'kept' END AS outcome,
    count(*) AS n_lines, count(*) / sum(count(*)) OVER (PARTITION BY dt) AS share
FROM tested GROUP BY dt, outcome"""


def normalize_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all raw lines to their declared types and add the customer ID parse status."""
    return cleaning.normalize_with_status(inputs.raw_lines(spark, data_dir))


NORMALIZE_RAW_LINES_SQL = f"""
WITH {CLEANING_CTES}
SELECT invoice_no, stock_code, description, quantity, invoice_date,
    CASE WHEN NOT isnan(unit_price) THEN unit_price END AS unit_price,
    customer_number AS customer_id, country, dt,
    CASE WHEN tested.customer_id IS NULL THEN 'missing' WHEN NOT no_customer THEN 'ok'
         WHEN numeral != trunc(numeral) THEN 'fraction' ELSE 'junk' END AS customer_status
FROM tested"""


def normalize_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all raw lines to their declared types without adding columns."""
    return cleaning.normalize(inputs.raw_lines(spark, data_dir))


NORMALIZE_SCHEMA_SQL = (
    f"SELECT * EXCLUDE (customer_status) FROM ({NORMALIZE_RAW_LINES_SQL})"
)


def text_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the free-text columns after normalisation, which preserves whitespace and case."""
    return normalize_schema(spark, data_dir).select(
        "invoice_no", "description", "country"
    )


TEXT_CAST_SQL = "SELECT invoice_no, description, country FROM raw_lines"


def coerce_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw customer ID with its parsed value and line count."""
    counts_df = inputs.raw_lines(spark, data_dir).groupBy("customer_id").count()
    return counts_df.select(
        counts_df.customer_id.alias("spelling"),
        cleaning.customer_number(counts_df).alias("customer_id"),
        counts_df["count"].alias("n_lines"),
    )


COERCE_CUSTOMER_ID_SQL = f"""
WITH {CLEANING_CTES}
SELECT customer_id AS spelling, customer_number AS customer_id, count(*) AS n_lines
FROM tested GROUP BY 1, 2"""


def _filter_by_rule(spark: SparkSession, data_dir: str, rule_name: str) -> DataFrame:
    raw_df = inputs.raw_lines(spark, data_dir)
    return raw_df.filter(cleaning.validation_rules(raw_df)[rule_name])


def _filter_by_rule_sql(rule_name: str) -> str:
    return f"WITH {CLEANING_CTES} SELECT {', '.join(RAW_LINES)} FROM tested WHERE NOT {rule_name}"


def drop_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter cancellations out of the raw lines. Lines with a null invoice number are kept."""
    return _filter_by_rule(spark, data_dir, "cancelled")


DROP_CANCELLATIONS_SQL = _filter_by_rule_sql("cancelled")


def positive_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines with a positive quantity."""
    return _filter_by_rule(spark, data_dir, "bad_quantity")


POSITIVE_QUANTITY_SQL = _filter_by_rule_sql("bad_quantity")


def positive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines with a positive unit price. NaN is treated as missing."""
    return _filter_by_rule(spark, data_dir, "bad_price")


POSITIVE_PRICE_SQL = _filter_by_rule_sql("bad_price")


def drop_missing_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines whose customer ID parses to an integer."""
    return _filter_by_rule(spark, data_dir, "no_customer")


DROP_MISSING_CUSTOMER_SQL = _filter_by_rule_sql("no_customer")


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed amount of every raw line, including returns and cancellations."""
    amount = cleaning.line_amount().alias("line_amount")
    return normalize_schema(spark, data_dir).select(
        "invoice_no", "quantity", "unit_price", amount
    )


LINE_AMOUNT_SQL = f"""
SELECT invoice_no, quantity, unit_price, quantity * unit_price AS line_amount
FROM ({NORMALIZE_RAW_LINES_SQL})"""
