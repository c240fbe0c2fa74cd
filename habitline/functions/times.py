"""Timestamp and date expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_from_unix_date,
    date_part,
    expr,
    floor,
    hour,
    lit,
    minute,
    timestamp_add,
    trunc,
    unix_date,
    unix_micros,
    when,
)

from habitline.functions.text import is_integer

HOUR_S = 3600
DAY_S = 86400
UTC = "UTC"

# Valid range: 0001-01-02 to 9999-12-30 UTC, so that the year has four digits in every time zone.
MIN_EPOCH_S = -62135510400
MAX_EPOCH_S = 253402214399

_EPOCH_START = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def valid_epoch(text: Column) -> Column:
    """Parse the log's time field as epoch seconds; null if it is malformed or out of range."""
    seconds = text.try_cast("long")
    return when(is_integer(text) & seconds.between(MIN_EPOCH_S, MAX_EPOCH_S), seconds)


def period_index(epoch_s: Column, period_s: int) -> Column:
    """Return the index of the epoch-aligned ``period_s``-second bucket; negative before 1970."""
    return floor(epoch_s / period_s)


def calendar_day(epoch_s: Column, time_zone: str = UTC) -> Column:
    """Convert epoch seconds to a date in ``time_zone``, using the UTC offset at that instant."""
    if time_zone == UTC:
        return date_from_unix_date(period_index(epoch_s, DAY_S).cast("int"))
    utc_clock = timestamp_add("SECOND", epoch_s, expr(_EPOCH_START))
    return convert_timezone(lit(UTC), lit(time_zone), utc_clock).cast("date")


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_EPOCH_START))


def epoch_micros(utc_clock: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ``, assumed to be in UTC, to epoch microseconds."""
    days = unix_date(utc_clock.cast("date")).cast("long")
    minutes = (days * 24 + hour(utc_clock)) * 60 + minute(utc_clock)
    micros = date_part(lit("SECOND"), utc_clock) * 1_000_000
    return minutes * 60_000_000 + micros.cast("long")
