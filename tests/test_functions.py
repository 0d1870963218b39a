import math
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import DateTimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from lapsewatch.functions import dates, money, numerals
from lapsewatch.functions.bins import RECENCY_EDGES, bin_index
from tests.support import evaluate, make_df

INTEGER_CASES = {
    "17": 17,
    "17.0": 17,
    " 17 ": 17,
    "0017": 17,
    "+17.000": 17,
    "-17": -17,
    "17.": 17,
    "1.7e1": 17,
    "1700E-2": 17,
    ".0": 0,
    "0e999": 0,
    "5.000000123E9": 5_000_000_123,
    "9223372036854775807": 2**63 - 1,
    "-9223372036854775808.0": -(2**63),
    "0" * 50 + "17." + "0" * 50: 17,
}
FRACTIONAL_STRINGS = [
    "1.5",
    " -.5 ",
    "17e-1",
    "1e-999999999",
    "17." + "0" * 60 + "1",
    "9" * 30 + ".5",
]
# Synthetic, deliberately invalid customer IDs.
INVALID_STRINGS = [
    "",
    " ",
    ".",
    "guest",
    "nan",
    "1,000",
    "17d",
    "0x1F",
    "５",
    "\t17",
    "17\n",
    "1e",
    "1e30",
]
INVALID_STRINGS += [
    "9223372036854775808",
    "K-5",
    "17.5.0",
    "17.0.0",
    "1e999999999",
    "1e2147483647",
    None,
]
NUMERIC_LIKE_STRINGS = st.from_regex(
    r" ?-?[019]{0,20}\.?[05]{0,4}(e-?[0-2]?[0-9])?", fullmatch=True
)


def read_number(text):
    return struct(numerals.parse_integer(text), numerals.is_fraction(text))


def test_parses_customer_id_formats(spark):
    actual = evaluate(
        spark, read_number, [*INTEGER_CASES, *FRACTIONAL_STRINGS, *INVALID_STRINGS]
    )
    expected = [(number, False) for number in INTEGER_CASES.values()]
    expected += [(None, True)] * len(FRACTIONAL_STRINGS) + [(None, False)] * len(
        INVALID_STRINGS
    )
    assert [tuple(pair) for pair in actual] == expected


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(NUMERIC_LIKE_STRINGS, min_size=30))
def test_numeric_parsing_matches_exact_fractions(spark, texts):
    def parse_exact(text):
        if not re.match(r" ?-?\.?[0-9]", text):
            return None, False
        value = Fraction(Decimal(text))
        is_int64 = value.denominator == 1 and -(2**63) <= value < 2**63
        return int(value) if is_int64 else None, value.denominator != 1

    assert [tuple(pair) for pair in evaluate(spark, read_number, texts)] == list(
        map(parse_exact, texts)
    )


def test_decimal_parsing_accepts_only_finite_numbers(spark):
    texts = ["2.55", " -1e2 ", "1e999", "Infinity", "NaN", "2.5d", "ask"]
    assert (
        evaluate(spark, numerals.decimal_number, texts) == [2.55, -100.0] + [None] * 5
    )


def test_integral_identifiers_are_formatted_without_decimal_point(spark):
    actual = evaluate(
        spark, numerals.identifier_text, [12345678.0, 2.5, math.nan, None], "double"
    )
    assert actual == ["12345678", "2.5", None, None]


def test_iso_parsing_accepts_only_valid_naive_timestamps(spark):
    texts = ["2024-03-10", "2024-03-10T02:30", "2024-03-10 02:30:15"]
    texts += [
        "2024-02-30 10:15:00",
        "2024-03-10T02:30:00Z",
        "2024",
        "0000-01-01",
        "to follow",
    ]
    valid = [
        datetime(2024, 3, 10),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 2, 30, 15),
    ]
    assert evaluate(spark, dates.iso_timestamp, texts) == valid + [None] * 5


def test_strict_parsing_accepts_pattern_and_raises_on_invalid_input(spark):
    parse_mdy = partial(dates.parse_timestamp, pattern="M/d/yyyy H:mm")
    assert evaluate(spark, parse_mdy, ["12/1/2010 8:26"]) == [
        datetime(2010, 12, 1, 8, 26)
    ]
    with pytest.raises(DateTimeException):
        evaluate(spark, dates.parse_timestamp, ["soon"])


@pytest.mark.parametrize(
    "from_1904, expected",
    [
        (
            False,
            {
                45292.5: "2024-01-01 12:00",
                45292.999999: "2024-01-02",
                1.0: "1900-01-01",
            },
        ),
        (
            True,
            {43830.5: "2024-01-01 12:00", 0.0: "1904-01-01", 1e300: None, -1e9: None},
        ),
    ],
)
def test_converts_excel_serial_dates(spark, from_1904, expected):
    convert = partial(dates.serial_timestamp, from_1904=lit(from_1904))
    actual = evaluate(spark, convert, expected, "double")
    assert actual == [
        text and datetime.fromisoformat(text) for text in expected.values()
    ]


def test_nanoseconds_round_down_before_and_after_epoch(spark):
    nanoseconds = [1_710_037_800_123_456_999, -1, None]
    assert evaluate(spark, dates.nanosecond_timestamp, nanoseconds, "bigint") == [
        datetime(2024, 3, 10, 2, 30, 0, 123_456),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        None,
    ]


def test_epoch_seconds_ignore_daylight_saving(spark):
    timestamps = [datetime(2024, 3, 10, 2, 30, 0, 250_000)]
    assert evaluate(spark, dates.epoch_seconds, timestamps, "timestamp_ntz") == [
        1_710_037_800.25
    ]


def test_bins_are_closed_on_the_right(spark):
    days = [-1, 0, 7, 8, 180, 181, None]
    actual = evaluate(
        spark, lambda value: bin_index(value, RECENCY_EDGES), days, "bigint"
    )
    assert actual == [None, 0, 0, 1, 6, None, None]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.decimals(0, 100_000, places=7), min_size=1, max_size=60))
def test_money_totals_equal_decimal_totals(spark, amounts):
    lines = make_df(
        spark, [(float(amount),) for amount in amounts], {"amount": "double"}
    )
    total = money.amount_from_parts(*map(F.sum, money.amount_parts(lines.amount)))
    expected = sum(amounts).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    assert lines.agg(total).first()[0] == float(expected)
