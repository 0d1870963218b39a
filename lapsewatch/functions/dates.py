"""Conversions to and from TIMESTAMP_NTZ, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    expr,
    lit,
    pmod,
    raise_error,
    rint,
    to_timestamp_ntz,
    when,
)

SECONDS_PER_DAY = 86_400

_ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME = r"[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
_ISO_TEXT = rf"\A{_ISO_DATE}(?:[T ]{_ISO_TIME})?\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# The supported range (years 1 to 9999), in epoch seconds.
_CALENDAR_SECONDS = (-62_135_596_800, 253_402_300_799)
# The serial number of 1970-01-01 in each of the two Excel date systems.
_EPOCH_SERIAL_1900 = 25_569
_EPOCH_SERIAL_1904 = 24_107
# The 1900 date system assigns this serial to the nonexistent date 1900-02-29.
_PHANTOM_LEAP_DAY = 60


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO date or datetime ('T' or space) with no time zone. Return null if invalid."""
    return when(text.rlike(_ISO_TEXT), text.try_cast("timestamp_ntz"))


def parse_timestamp(text: Column, pattern: str | None = None) -> Column:
    """Parse a timestamp using `pattern` (default: ISO). Preserve nulls and fail on invalid text."""
    parsed = to_timestamp_ntz(text, lit(pattern) if pattern else None)
    # Raise explicitly because Spark returns null for invalid text outside ANSI mode.
    parse_error = raise_error(concat(lit("cannot read the date '"), text, lit("'")))
    return coalesce(parsed, when(text.isNotNull(), parse_error))


def serial_timestamp(serial: Column, from_1904: Column) -> Column:
    """Convert an Excel date serial, rounding to the second. Return null outside years 1 to 9999."""
    epoch_serial = (
        when(from_1904, _EPOCH_SERIAL_1904)
        .when((serial > 0) & (serial < _PHANTOM_LEAP_DAY), _EPOCH_SERIAL_1900 - 1)
        .otherwise(_EPOCH_SERIAL_1900)
    )
    seconds = rint(serial * SECONDS_PER_DAY) - epoch_serial * float(SECONDS_PER_DAY)
    return when(
        seconds.between(*_CALENDAR_SECONDS),
        expr(_EPOCH) + expr("INTERVAL 1 SECOND") * seconds.cast("bigint"),
    )


def nanosecond_timestamp(nanoseconds: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounding down to the microsecond."""
    micros = call_function("div", nanoseconds - pmod(nanoseconds, lit(1000)), lit(1000))
    return expr(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * micros


def time_since_epoch(timestamp: Column) -> Column:
    """Return the exact interval from 1970-01-01 00:00 to a TIMESTAMP_NTZ."""
    return timestamp - expr(_EPOCH)


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to fractional seconds since 1970-01-01 00:00."""
    micros = call_function(
        "div", time_since_epoch(timestamp), expr("INTERVAL 1 MICROSECOND")
    )
    return micros / 1e6
