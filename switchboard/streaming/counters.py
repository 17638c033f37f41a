"""Live counters over the calls stream: arrivals per campaign and interval, and
today's open calls per campaign.  Both are streaming aggregations whose changed
rows are upserted by key into a published table after every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from switchboard.config import DEFAULT_AS_OF, DIALER_ACCOUNT_ID
from switchboard.functions.clock import floor_to_minutes
from switchboard.operators.relations import active_calls, call_dimensions
from switchboard.sources.parquet import read_stream
from switchboard.streaming.landing import Versions, reset_table, upsert

INTERVAL_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.LongType()), T.StructField("interval_start", T.TimestampNTZType()),
    T.StructField("calls", T.LongType()), T.StructField("open_calls", T.LongType()),
    T.StructField("distinct_accounts", T.LongType())])

OPEN_CALLS_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.LongType()), T.StructField("Skill", T.StringType()),
    T.StructField("Campana", T.StringType()), T.StructField("open_calls", T.LongType()),
    T.StructField("dialer_calls", T.LongType()), T.StructField("oldest_start", T.TimestampNTZType())])


def interval_counts(calls: DataFrame, minutes: int = 15, lateness: str | None = None) -> DataFrame:
    """Streaming counts per campaign and interval.

    With ``lateness`` (such as ``"3 days"``), intervals that far behind the latest one are finished and leave the
    state store, and rows that arrive later still are dropped: it must exceed the worst delivery delay. Without it
    every late row counts, and the store keeps all intervals. Distinct accounts are kept as a set per interval,
    bounded by the accounts active in it.
    """
    timed = calls.withColumn("_interval", floor_to_minutes(F.col("start"), minutes).cast("timestamp"))
    if lateness:    # on the grouping column itself, as only that lets finished groups go
        timed = timed.withWatermark("_interval", lateness)
    return (timed.groupBy("campaign_id", "_interval")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if(F.col("end").isNull()).alias("open_calls"),
                 F.size(F.collect_set("user_id")).cast("long").alias("distinct_accounts"))
            .select("campaign_id", F.col("_interval").cast("timestamp_ntz").alias("interval_start"),
                    "calls", "open_calls", "distinct_accounts"))


def start_calls_per_interval(spark: SparkSession, source_root: str, work_root: str, table: str, *,
                             minutes: int = 15, lateness: str | None = None, trigger: dict | None = None,
                             reset: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    work_root = work_root.rstrip("/")
    out_root = f"{work_root}/published/{table}"
    versions = Versions(spark)
    if reset:
        versions.add(table, reset_table(spark, table, INTERVAL_SCHEMA, out_root))
    counts = interval_counts(read_stream(spark, source_root, "calls", max_files_per_trigger), minutes, lateness)

    def on_batch(changed, epoch_id):
        versions.add(table, upsert(changed, table, ["campaign_id", "interval_start"], out_root))

    return (counts.writeStream.outputMode("update").foreachBatch(on_batch)
            .option("checkpointLocation", f"{work_root}/progress")
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def open_call_counts(calls: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Streaming count of today's open calls per campaign id; names, which may change, are added when publishing."""
    return (active_calls(calls, as_of).groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("open_calls"),
                 F.count_if(F.col("user_id") == DIALER_ACCOUNT_ID).alias("dialer_calls"),
                 F.min("start").alias("oldest_start")))


def start_open_calls_by_campaign(spark: SparkSession, source_root: str, work_root: str, table: str,
                                 campaigns: DataFrame, operations: DataFrame, *, as_of=DEFAULT_AS_OF,
                                 trigger: dict | None = None, reset: bool = False,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    work_root = work_root.rstrip("/")
    out_root = f"{work_root}/published/{table}"
    versions = Versions(spark)
    if reset:
        versions.add(table, reset_table(spark, table, OPEN_CALLS_SCHEMA, out_root))
    counts = open_call_counts(read_stream(spark, source_root, "calls", max_files_per_trigger), as_of)

    def on_batch(changed, epoch_id):
        named = changed.join(call_dimensions(campaigns, operations), "campaign_id", "left")
        versions.add(table, upsert(named, table, ["campaign_id"], out_root))

    return (counts.writeStream.outputMode("update").foreachBatch(on_batch)
            .option("checkpointLocation", f"{work_root}/progress")
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


# Today's open calls per campaign, as DuckDB SQL over the raw tables.
STREAM_OPEN_CALLS_BY_CAMPAIGN_SQL = """
SELECT c.campaign_id, cp.name AS Skill, o.name AS Campana, count(*) AS open_calls,
       count(*) FILTER (WHERE c.user_id = 1) AS dialer_calls, min(c.start) AS oldest_start
FROM calls c LEFT JOIN campaigns cp ON c.campaign_id = cp.id LEFT JOIN operations o ON cp.operation_id = o.id
WHERE c."end" IS NULL AND CAST(c.start AS DATE) = DATE '2024-01-15'
GROUP BY ALL
"""
