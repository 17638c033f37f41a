"""Streams over the clock-in/out records: a clean, deduplicated ingest with a
quarantine for malformed hours, and once-only alerts for overrunning pauses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from switchboard.config import DEFAULT_AS_OF
from switchboard.functions.clock import is_valid_hour
from switchboard.operators.relations import paused_records
from switchboard.operators.workforce import overrunning_pauses
from switchboard.sources.parquet import read_stream
from switchboard.sources.schemas import SCHEMAS

CIU_COLUMNS = SCHEMAS["ciu"].fieldNames()


def malformed_hours() -> F.Column:
    """A start hour that is not exactly HH:MM:SS, or an end hour that is present and not."""
    return ~F.coalesce(is_valid_hour(F.col("hour_start")), F.lit(False)) | (
        F.col("hour_end").isNotNull() & ~is_valid_hour(F.col("hour_end")))


def start_clock_ingest(spark: SparkSession, source_root: str, work_root: str, *, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Ingest clock records into ``<work_root>/clean`` and ``<work_root>/quarantine``.

    Repeated submissions are dropped by a streaming deduplication over all seven
    columns (NULL equal to NULL), whose state survives restarts; each batch is
    written to its own folder, overwritten on replay, so no row is written twice.
    """
    work_root = work_root.rstrip("/")
    records = (read_stream(spark, source_root, "ciu", max_files_per_trigger)
               .dropDuplicates(CIU_COLUMNS)
               .withColumn("_malformed", malformed_hours()))

    def on_batch(batch: DataFrame, epoch_id):
        batch.where(~F.col("_malformed")).drop("_malformed").write.mode("overwrite").parquet(
            f"{work_root}/clean/batch={epoch_id}")
        (batch.where(F.col("_malformed")).drop("_malformed")
         .withColumn("problem", F.lit("hour_format"))
         .write.mode("overwrite").parquet(f"{work_root}/quarantine/batch={epoch_id}"))

    return (records.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{work_root}/progress")
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def read_clean(spark: SparkSession, work_root: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["ciu"]).parquet(f"{work_root.rstrip('/')}/clean").select(*CIU_COLUMNS)


ALERT_COLUMNS = ["id_candidates", "Cedula", "Nombre", "Estado", "fecha_inicio_pausa",
                 "elapsed_seconds", "limit_seconds"]


def pause_alerts(ciu: DataFrame, schedule_types: DataFrame, schedule: DataFrame, candidates: DataFrame,
                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """Streaming alerts: open pauses of ``as_of``'s day past their limit, each alert once."""
    paused = paused_records(ciu, schedule_types, schedule, candidates, as_of).drop("created_at")
    return overrunning_pauses(paused.dropDuplicates(paused.columns), as_of)


def start_pause_alerts(spark: SparkSession, source_root: str, work_root: str, schedule_types: DataFrame,
                       schedule: DataFrame, candidates: DataFrame, *, as_of=DEFAULT_AS_OF,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append alerts to ``<work_root>/alerts`` with the exactly-once Parquet file sink."""
    work_root = work_root.rstrip("/")
    alerts = pause_alerts(read_stream(spark, source_root, "ciu", max_files_per_trigger),
                          schedule_types, schedule, candidates, as_of)
    return (alerts.writeStream.format("parquet").outputMode("append")
            .option("path", f"{work_root}/alerts").option("checkpointLocation", f"{work_root}/progress")
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def read_alerts(spark: SparkSession, work_root: str) -> DataFrame:
    return spark.read.parquet(f"{work_root.rstrip('/')}/alerts").select(*ALERT_COLUMNS)


# The distinct well-formed clock records, as DuckDB SQL over the raw table.
STREAM_CLOCK_INGEST_SQL = """
SELECT DISTINCT * FROM ciu
WHERE regexp_full_match(hour_start, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  AND (hour_end IS NULL OR regexp_full_match(hour_end, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
"""
