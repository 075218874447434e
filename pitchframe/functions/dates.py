"""Date and age helpers.

Timestamps are ``timestamp_ntz`` in UTC, so results are independent of the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchframe.functions.columns import ColumnOrName, as_column, matches_fully

DAY_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_TIME_SUFFIX_PATTERN = rf"[ T]{TIME_PATTERN}(?:\.\d+)?"
_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_OFFSET_LENGTH = len("+02:00")

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR
_DAYS_PER_YEAR = 365.25


def parse_instant(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd`` with optional time, fractional seconds and offset as a UTC timestamp.

    The time defaults to midnight and the offset to UTC. Other formats and invalid dates return
    null. The format is validated first because Spark's cast also accepts ``2024``, ``now``, etc.
    """
    text = as_column(text)
    local_ts = F.left(text, F.length(text) - _OFFSET_LENGTH).try_cast("timestamp_ntz")
    offset = F.right(text, F.lit(_OFFSET_LENGTH)).try_cast("interval hour to minute")
    is_utc = matches_fully(text, f"{DAY_PATTERN}(?:{_TIME_SUFFIX_PATTERN}Z?)?")
    has_offset = matches_fully(
        text, DAY_PATTERN + _TIME_SUFFIX_PATTERN + _OFFSET_PATTERN
    )
    return F.when(is_utc, text.try_cast("timestamp_ntz")).when(
        has_offset, local_ts - offset
    )


def parse_day(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date, or return null."""
    return F.when(matches_fully(text, DAY_PATTERN), as_column(text).try_cast("date"))


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a UTC ``timestamp_ntz`` literal. Naive datetimes are assumed to be in UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds between two timestamps or dates."""
    elapsed = as_column(end).cast("timestamp_ntz") - as_column(start).cast(
        "timestamp_ntz"
    )
    return F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch, for use in window range frames."""
    return micros_between(timestamp_literal(datetime(1970, 1, 1)), timestamp)


def age_years(birth_date: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return the age in 365.25-day years, rounded half to even rather than truncated."""
    return F.rint(
        micros_between(birth_date, as_of) / (_DAYS_PER_YEAR * _MICROS_PER_DAY)
    ).cast("long")


def days_and_hours_between(
    start: ColumnOrName, end: ColumnOrName
) -> tuple[Column, Column]:
    """Return the elapsed days, rounded down, and the remaining whole hours (0 to 23)."""
    elapsed = micros_between(start, end)
    remainder = F.pmod(elapsed, _MICROS_PER_DAY)
    return ((elapsed - remainder) / _MICROS_PER_DAY).cast("int"), (
        remainder / _MICROS_PER_HOUR
    ).cast("int")
