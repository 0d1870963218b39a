"""Parse numbers from untrusted text and format numeric identifiers as strings.

A plain cast is not enough for identifiers: it rejects '17.0', accepts '17d', and rounds or
truncates fractions, which would merge different customers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnan,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    substring_index,
    when,
)

_NUMERAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
# Up to 18 digits always fit in 64 bits.
_PLAIN_INTEGER_PATTERN = r"\A[0-9]{1,18}+(?:\.0)?\z"


def is_numeral(text: Column) -> Column:
    """Check for an ASCII decimal number, allowing surrounding spaces, a sign and an exponent."""
    return text.rlike(_NUMERAL_PATTERN)


def _is_zero(numeric_text: Column) -> Column:
    return ~numeric_text.rlike(r"\A[^eE]*[1-9]")


def _has_no_fractional_digits(numeric_text: Column) -> Column:
    """Check whether the exponent leaves the last non-zero digit left of the decimal point.

    Counting digits is exact at any length, whereas casting to double or decimal would round.
    """
    mantissa = regexp_extract(numeric_text, "[0-9.]+", 0)
    significant_digits = length(regexp_replace(mantissa, r"[0.]++\z|\.", ""))
    decimal_places = significant_digits - length(substring_index(mantissa, ".", 1))
    exponent = regexp_substr(numeric_text, lit("(?<=[eE])[-+0-9]+")).try_cast("double")
    return decimal_places <= coalesce(exponent, lit(0.0))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer ('17', ' 017 ', '17.0', '1.7e1'). Return null if invalid.

    Nearly all values are plain digits and take a fast path of one regex match and one cast.
    """
    # A very large exponent makes even `try_cast` to decimal fail, so check the magnitude first.
    may_fit = F.abs(text.try_cast("double")) < 1e19
    slow_path = when(_is_zero(text), 0).when(
        may_fit & _has_no_fractional_digits(text),
        text.try_cast("decimal(20,0)").try_cast("bigint"),
    )
    fast_path = substring_index(text, ".", 1).try_cast("bigint")
    return when(text.rlike(_PLAIN_INTEGER_PATTERN), fast_path).when(
        is_numeral(text), slow_path
    )


def is_fraction(text: Column) -> Column:
    """Check whether text is a non-integer number. Return false for null and non-numeric text."""
    may_be_fraction = (text.contains(".") & ~text.endswith(".0")) | text.contains("-")
    is_integer = _is_zero(text) | _has_no_fractional_digits(text)
    return when(may_be_fraction & is_numeral(text), ~is_integer).otherwise(False)


def decimal_number(text: Column) -> Column:
    """Parse text as a finite double. Return null if invalid."""
    number = text.try_cast("double")
    return when(is_numeral(text) & (F.abs(number) < float("inf")), number)


def identifier_text(number: Column) -> Column:
    """Format a floating-point ID as a string: 12345678.0 gives '12345678', and NaN gives null."""
    digits = when(number % 1 == 0, number.try_cast("decimal(38,0)").cast("string"))
    return coalesce(digits, nan_to_null(number).cast("string"))


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null. Spark would otherwise sort it above every number."""
    return when(~isnan(number), number)
