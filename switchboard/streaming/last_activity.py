"""Each account's latest call end of the day, kept current as calls and transfers arrive.

Calls and transfers arrive in any order (a transfer may precede its call). A stream-stream join keeps
both in the state store by call, so each transfer meets its call once, whichever comes later, and a
micro-batch looks up only the calls that it names. Owners of calls need no join.

The per-account maxima of a batch are merged into the output table with ``greatest``, which makes
replays and repeated transfer rows harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from switchboard.config import DEFAULT_AS_OF
from switchboard.functions.clock import on_day
from switchboard.sinks.publish import publish_table
from switchboard.sources.parquet import read_stream
from switchboard.streaming.landing import Versions, reset_table

OUTPUT_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("start", T.TimestampNTZType())])


def call_ends(calls: DataFrame, transfers: DataFrame, as_of) -> DataFrame:
    """``user_id, end`` for each account that owned a call which ended on the day, or received it."""
    ended = calls.where(F.col("end").isNotNull() & on_day(F.col("end"), as_of))
    received = (transfers.where(F.col("user_id").isNotNull())
                .join(ended.select(F.col("id").alias("call_id"), "end"), "call_id").select("user_id", "end"))
    return ended.where(F.col("user_id").isNotNull()).select("user_id", "end").unionByName(received)


def start_last_activity(spark: SparkSession, source_root: str, work_root: str, table: str, *,
                        as_of=DEFAULT_AS_OF, trigger: dict | None = None, reset: bool = False,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream; ``table`` (kept below ``work_root``) holds one row per account."""
    work_root = work_root.rstrip("/")
    out_root = f"{work_root}/published/{table}"
    versions = Versions(spark)
    if reset:
        versions.add(table, reset_table(spark, table, OUTPUT_SCHEMA, out_root))

    def on_batch(batch, epoch_id):
        latest = batch.groupBy("user_id").agg(F.max("end").alias("end"))
        merged = (spark.table(table).join(latest, "user_id", "full_outer")
                  .select("user_id", F.greatest(F.col("start"), F.col("end")).alias("start")))
        versions.add(table, publish_table(merged, table, out_root))

    calls, transfers = (read_stream(spark, source_root, name, max_files_per_trigger) for name in ("calls", "transfers"))
    return (call_ends(calls, transfers, as_of).writeStream
            .foreachBatch(on_batch).option("checkpointLocation", f"{work_root}/progress")
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())
