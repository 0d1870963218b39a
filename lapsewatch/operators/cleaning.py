"""Clean and validate raw invoice lines. Every cleaning step is row-level and supports streaming."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    to_date,
    when,
)
from pyspark.sql.types import FractionalType, IntegralType, StringType

from lapsewatch.functions.dates import parse_timestamp
from lapsewatch.functions.numerals import (
    identifier_text,
    is_fraction,
    nan_to_null,
    parse_integer,
)
from lapsewatch.schemas import INVOICE_LINE, require_columns

# An invoice number with this prefix is a cancellation.
CANCELLATION_PREFIX = "C"
KEPT = "kept"
_TEXT_COLUMNS = ("invoice_no", "stock_code", "description", "country")


def cast_to_string(lines: DataFrame, col_name: str) -> Column:
    """Cast to string without trimming. Whole numbers become plain digits and NaN becomes null."""
    if isinstance(lines.schema[col_name].dataType, FractionalType):
        return identifier_text(col(col_name))
    return col(col_name).cast("string")


def customer_number(lines: DataFrame) -> Column:
    """Parse `customer_id` as a bigint, returning null if it is not a whole number."""
    if isinstance(lines.schema["customer_id"].dataType, IntegralType):
        return col("customer_id").cast("bigint")
    return parse_integer(cast_to_string(lines, "customer_id"))


def with_parsed_customer_id(
    lines: DataFrame, output_col: str = "customer_id"
) -> DataFrame:
    """Add the parsed customer ID as `output_col`, evaluating `customer_number` once per row.

    Predicate pushdown inlines a regular expression into every filter that references it. Wrapping
    it in a generator (`explode`) prevents that.
    """
    require_columns(lines, INVOICE_LINE, "raw lines")
    return lines.withColumn(output_col, explode(array(customer_number(lines))))


def has_fractional_customer_id(lines: DataFrame) -> Column:
    """Flag IDs such as 17.5. They indicate a corrupt export, and rounding would merge customers."""
    return is_fraction(cast_to_string(lines, "customer_id"))


def normalize(lines: DataFrame, date_pattern: str | None = None) -> DataFrame:
    """Cast raw lines to their declared types. No rows are dropped and extra columns pass through.

    Use `date_pattern` for sources whose `invoice_date` is a string in a non-ISO format.
    """
    require_columns(lines, INVOICE_LINE, "raw lines")
    cast_exprs = {name: cast_to_string(lines, name) for name in _TEXT_COLUMNS}
    cast_exprs["unit_price"] = nan_to_null(col("unit_price").cast("double"))
    cast_exprs["customer_id"] = customer_number(lines)
    if isinstance(lines.schema["invoice_date"].dataType, StringType):
        cast_exprs["invoice_date"] = parse_timestamp(col("invoice_date"), date_pattern)
    return lines.withColumns(cast_exprs)


def normalize_with_status(lines: DataFrame) -> DataFrame:
    """Apply `normalize` and add a `customer_status` of 'ok', 'missing', 'fraction' or 'junk'."""
    require_columns(lines, INVOICE_LINE, "raw lines")
    normalized = normalize(
        lines.withColumn("_spelling", cast_to_string(lines, "customer_id"))
    )
    status = (
        when(expr("customer_id IS NOT NULL"), "ok")
        .when(expr("_spelling IS NULL"), "missing")
        .when(is_fraction(col("_spelling")), "fraction")
        .otherwise("junk")
    )
    return normalized.withColumn("customer_status", status).drop("_spelling")


def validation_rules(lines: DataFrame) -> dict[str, Column]:
    """Map rejection reasons, in the order applied, to non-null predicates that valid lines pass."""
    require_columns(lines, INVOICE_LINE, "raw lines")
    is_cancelled = cast_to_string(lines, "invoice_no").startswith(CANCELLATION_PREFIX)
    return {
        "cancelled": ~coalesce(is_cancelled, lit(False)),
        "bad_quantity": _is_positive("quantity"),
        "bad_price": _is_positive("unit_price"),
        "no_customer": customer_number(lines).isNotNull(),
    }


def _is_positive(col_name: str) -> Column:
    return expr(f"{col_name} IS NOT NULL AND {col_name} > 0 AND NOT isnan({col_name})")


def is_valid(lines: DataFrame) -> Column:
    return reduce(and_, validation_rules(lines).values())


def line_amount() -> Column:
    return expr("quantity * double(unit_price)")


def normalize_with_line_amount(
    lines: DataFrame, date_pattern: str | None = None
) -> DataFrame:
    """Apply `normalize` and add `line_amount` after the invoice columns."""
    extra_cols = [
        name for name in lines.columns if name not in (*INVOICE_LINE, "line_amount")
    ]
    normalized = normalize(lines, date_pattern).withColumn("line_amount", line_amount())
    return normalized.selectExpr(
        *(f"`{name}`" for name in (*INVOICE_LINE, "line_amount", *extra_cols))
    )


def clean(lines: DataFrame, date_pattern: str | None = None) -> DataFrame:
    """Return valid purchases by identified customers, with their `line_amount`.

    Duplicates and null dates are kept. Cancellations and returns are dropped, not netted. String
    dates are parsed as ISO or with `date_pattern`; a malformed date on a valid line is an error.
    """
    parsed = with_parsed_customer_id(lines)
    return normalize_with_line_amount(parsed.filter(is_valid(parsed)), date_pattern)


def with_validation_outcome(lines: DataFrame) -> DataFrame:
    """Add `outcome`: the first validation rule that a line fails, or 'kept'."""
    failures = [
        when(~predicate, name) for name, predicate in validation_rules(lines).items()
    ]
    return lines.withColumn("outcome", coalesce(*failures, lit(KEPT)))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation, unchanged, with their `outcome`."""
    return with_validation_outcome(lines).filter(col("outcome") != KEPT)


def filter_fractional_customer_ids(lines: DataFrame) -> DataFrame:
    """Return the lines with a fractional customer ID, unchanged, for quarantine."""
    return lines.filter(has_fractional_customer_id(lines))


def funnel(batches: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count lines by batch and validation outcome, with each outcome's share of the batch.

    `batches` holds `n_lines` for each `dt`. The kept count is that total minus the batch's
    `rejected_lines`, which avoids validating any line twice.
    """
    rejected_counts = rejected.groupBy("dt", "outcome").agg(expr("count(*) AS n_lines"))
    deltas = rejected_counts.selectExpr(
        "dt", f"stack(2, outcome, n_lines, '{KEPT}', -n_lines)"
    )
    combined = batches.selectExpr("dt", f"'{KEPT}' AS outcome", "n_lines").union(deltas)
    counts = combined.groupBy("dt", "outcome").agg(expr("sum(n_lines) AS n_lines"))
    share = expr("n_lines / sum(n_lines) OVER (PARTITION BY dt)")
    return counts.filter("n_lines > 0").withColumn("share", share)


def daily_quality(lines: DataFrame) -> DataFrame:
    """Compute daily failures per rule (a line can fail several), valid line counts and revenue."""
    rules = validation_rules(lines)
    flags = lines.filter("invoice_date IS NOT NULL").select(
        to_date("invoice_date").alias("order_date"),
        line_amount().alias("amount"),
        *((~predicate).alias(name) for name, predicate in rules.items()),
    )
    valid_expr = f"NOT ({' OR '.join(rules)})"
    return flags.groupBy("order_date").agg(
        expr("count(*) AS n_lines"),
        *(expr(f"count_if({name}) AS n_{name}") for name in rules),
        expr(f"count_if({valid_expr}) AS n_valid"),
        expr(f"sum(if({valid_expr}, amount, 0D)) AS revenue"),
    )
