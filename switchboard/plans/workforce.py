"""Jobs behind the workforce reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchboard.config import DEFAULT_AS_OF
from switchboard.operators import workforce as W
from switchboard.sources.parquet import load_tables


def clock_record_facts(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return W.clock_record_facts(t.ciu, t.schedule_types, t.schedule, t.candidates)


def pause_time_daily(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return W.pause_time_daily(t.ciu, t.schedule_types, t.schedule)


def long_open_pauses(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, root)
    return W.long_open_pauses(t.ciu, t.schedule_types, t.schedule, t.candidates, as_of)


def stale_open_pauses(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, root)
    return W.stale_open_pauses(t.ciu, t.schedule_types, t.schedule, as_of)


def schedule_adherence_daily(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return W.schedule_adherence_daily(t.schedule, t.ciu, t.schedule_types)


def scheduled_absent(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, root)
    return W.scheduled_absent(t.schedule, t.candidates, t.usersv2, as_of)


def connected_unscheduled(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, root)
    return W.connected_unscheduled(t.usersv2, t.schedule, t.candidates, as_of)


def shift_coverage_hourly(spark: SparkSession, root: str, first="2024-01-08 00:00:00",
                          last=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, root)
    return W.shift_coverage_hourly(spark, t.schedule, t.ciu, t.schedule_types, first, last)
