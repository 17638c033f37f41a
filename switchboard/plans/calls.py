"""Jobs behind the call reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchboard.config import DEFAULT_AS_OF
from switchboard.operators import callers as K
from switchboard.operators import calls as C
from switchboard.sources.parquet import load_tables


def call_facts(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return C.call_facts(t.calls, t.campaigns, t.operations)


def transfer_facts(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return C.transfer_facts(t.transfers, t.calls, t.campaigns, t.operations)


def calls_per_interval(spark: SparkSession, root: str) -> DataFrame:
    return C.calls_per_interval(load_tables(spark, root).calls)


def handle_time_daily(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return C.handle_time_daily(t.calls, t.campaigns)


def agent_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return C.agent_daily_activity(t.calls, t.transfers)


def concurrent_calls_peak(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return C.concurrent_calls_peak(load_tables(spark, root).calls, as_of)


def transfer_rate_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return C.transfer_rate_by_campaign(t.calls, t.transfers, t.campaigns)


def repeat_callers(spark: SparkSession, root: str) -> DataFrame:
    return C.repeat_callers(load_tables(spark, root).calls)


def last_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return C.last_activity_daily(t.calls, t.transfers)


def stale_open_calls(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return C.stale_open_calls(load_tables(spark, root).calls, as_of)


def longest_calls_now(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, root)
    return C.longest_calls_now(t.calls, t.campaigns, as_of)


def approx_distinct_callers(spark: SparkSession, root: str) -> DataFrame:
    return C.approx_distinct_callers(load_tables(spark, root).calls)


def approx_talk_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return C.approx_talk_time_quantiles(load_tables(spark, root).calls)


def approx_active_agents_hourly(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return C.approx_active_agents_hourly(t.calls, t.transfers, t.campaigns, t.operations)


def call_volume_forecast(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return C.call_volume_forecast(load_tables(spark, root).calls, as_of)


def contact_episodes(spark: SparkSession, root: str) -> DataFrame:
    return K.contact_episodes(load_tables(spark, root).calls)


def first_contact_resolution(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return K.first_contact_resolution(load_tables(spark, root).calls, as_of)
