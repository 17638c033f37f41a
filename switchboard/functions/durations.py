"""Elapsed times and the board's ``Tiempo`` text.

Durations stay signed whole seconds until the last projection, so the rounding,
the 24-hour wrap and the sign rules are applied in one place.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from switchboard.functions.clock import instant

SECONDS_PER_DAY = 86400


def elapsed_micros(since: Column, as_of) -> Column:
    """Microseconds from ``since`` until ``as_of`` (negative when ``since`` is later)."""
    return F.timestamp_diff("MICROSECOND", since, instant(as_of))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds with microsecond precision, as a double."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def rounded_seconds(micros: Column) -> Column:
    """Microseconds to whole seconds, halves to even."""
    return F.bround(micros / F.lit(1_000_000.0), 0).cast("long")


def elapsed_seconds(since: Column, as_of) -> Column:
    """Whole seconds from ``since`` until ``as_of``, rounded half to even, not wrapped."""
    return rounded_seconds(elapsed_micros(since, as_of))


def clock_text(seconds: Column) -> Column:
    """``HH:MM:SS`` of ``seconds`` modulo one day (whole days are dropped)."""
    s = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    return F.format_string("%02d:%02d:%02d", (s / 3600).cast("int"), ((s % 3600) / 60).cast("int"), (s % 60).cast("int"))


def time_on_call(seconds: Column) -> Column:
    """On-call ``Tiempo``: a negative duration shows as ``00:00:00``."""
    return F.when(seconds < 0, F.lit("00:00:00")).otherwise(clock_text(seconds))


def time_in_state(seconds: Column) -> Column:
    """Paused or available ``Tiempo``: ``NaT`` when unknown, ``+`` before a negative one."""
    return (F.when(seconds.isNull(), F.lit("NaT"))
            .when(seconds < 0, F.concat(F.lit("+"), clock_text(seconds)))
            .otherwise(clock_text(seconds)))
