"""Instants, days and the date-plus-hour-text timestamps of the workforce tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from switchboard.config import SERVER_CLOCK_AHEAD_HOURS

# A valid hour of day as stored in the workforce tables: exactly HH:MM:SS.
HOUR_TEXT_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def instant(value) -> Column:
    """A wall-clock instant (``TIMESTAMP_NTZ``) from text such as ``2024-01-15 18:00:00``."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")


def server_to_local(ts: Column) -> Column:
    """A change feed's server time as the sources' local time."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(SERVER_CLOCK_AHEAD_HOURS))


def day_of(ts: Column) -> Column:
    return F.to_date(ts)


def on_day(ts: Column, as_of) -> Column:
    """``ts`` falls on ``as_of``'s calendar day.

    Written as a half-open range on the raw column so the filter reaches the
    Parquet scan (and JDBC sources) as a pushed range predicate.
    """
    start = F.to_date(instant(as_of)).cast("timestamp_ntz")
    return (ts >= start) & (ts < start + F.expr("INTERVAL 1 DAY"))


def date_hour_text(d: Column, hour: Column) -> Column:
    """``yyyy-MM-dd`` of a date, one space, the hour text as stored; NULL if either is NULL."""
    return F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(" "), hour)


def is_valid_hour(hour: Column) -> Column:
    """The hour text is exactly ``HH:MM:SS`` with HH 00-23 and MM, SS 00-59."""
    return hour.rlike(HOUR_TEXT_PATTERN)


def date_hour_timestamp(d: Column, hour: Column) -> Column:
    """A date and an hour text read as a timestamp; NULL if either is NULL or the hour is malformed."""
    return F.when(
        d.isNotNull() & is_valid_hour(hour),
        d.cast("timestamp_ntz")
        + F.make_dt_interval(F.lit(0), F.substring(hour, 1, 2).cast("int"),
                             F.substring(hour, 4, 2).cast("int"),
                             F.substring(hour, 7, 2).cast("decimal(8,6)")),
    )


def text_timestamp(text: Column) -> Column:
    """Text read as ``yyyy-MM-dd HH:mm:ss``; NULL unless it is exactly such a valid timestamp."""
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ") & (F.length(text) == 19),
        date_hour_timestamp(F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"), F.substring(text, 12, 8)),
    )


def floor_to_minutes(ts: Column, minutes: int) -> Column:
    """``ts`` rounded down to a multiple of ``minutes`` past the hour (wall-clock, stays NTZ).

    ``minutes`` must divide 60; 60 floors to the hour.
    """
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts) % F.lit(minutes),
                                   F.extract(F.lit("SECOND"), ts))
