"""Timestamp parsing and formatting. Strings are UTC regardless of session or system time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

# Event timestamp format: Y-M-D H:M:S.F with a four-digit year and one to six fractional digits.
_EVENT_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\.\d{1,6}\z"
# Result date format: yyyy-MM-dd HH:mm:ss.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_event_time(text: Column) -> Column:
    """Parse an event's ``timestamp`` field, returning null if it is invalid."""
    return _parse_timestamp(text, _EVENT_TIME_PATTERN)


def parse_date(text: Column) -> Column:
    """Parse a result's ``date`` field as a timestamp, returning null if it is invalid."""
    return _parse_timestamp(text, _DATE_PATTERN)


def _parse_timestamp(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def format_date(epoch_seconds: Column) -> Column:
    """Format epoch seconds as yyyy-MM-dd HH:mm:ss."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", epoch_seconds, epoch).cast("string")


def format_event_time(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss.SSSSSS."""
    micros = F.pmod(F.unix_micros(timestamp), F.lit(1_000_000)).cast("string")
    return F.concat(
        format_date(F.unix_seconds(timestamp)), F.lit("."), F.lpad(micros, 6, "0")
    )


def units_since_epoch(timestamp: Column, unit_seconds: int) -> Column:
    """Return the number of ``unit_seconds`` intervals since the epoch, rounded down."""
    return F.floor(F.unix_seconds(timestamp) / unit_seconds)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(units_since_epoch(timestamp, DAY).cast("int"))
