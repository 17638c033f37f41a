"""Current copies of source tables, kept by key as changes stream in.

A copy lies in parts, each for a range of keys. Keys are given out in order, so recent changes fall into
few parts, and a micro-batch rewrites only those. It writes their new versions to one folder; readers take
the latest whole version of each part, so they see all of a batch or nothing.

The copy remembers the number of each row's latest change, and deleted rows too. So changes may come late, in
any order and more than once: the one with the greatest number wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from switchboard.functions.clock import server_to_local
from switchboard.session import discard
from switchboard.sources.parquet import read_stream, read_table
from switchboard.sources.schemas import SCHEMAS
from switchboard.streaming.landing import batch_folder, written_parts

PART_KEYS = 5_000_000
STARTING_ROWS = 0         # the number under which they are written; the first micro-batch has the next


class KeyedCopy:
    """The rows of ``schema`` by their column ``key``, a whole number, below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, part_keys: int = PART_KEYS):
        self.spark, self.root, self.key, self.part_keys = spark, root.rstrip("/"), key, part_keys
        self.columns = schema.fieldNames()
        self.schema = T.StructType([*schema.fields, T.StructField("modified_at", T.TimestampNTZType()),
                                    T.StructField("_change", T.LongType()), T.StructField("_deleted", T.BooleanType())])
        self._replaced: list[str] = []

    def start(self, rows: DataFrame) -> None:
        """Begin with ``rows``, unless the copy has begun before."""
        if STARTING_ROWS not in written_parts(self.spark, self.root, "part"):
            self._write(rows.select(*self.columns, F.lit(None).cast("timestamp_ntz").alias("modified_at"),
                                    F.lit(None).cast("long").alias("_change"), F.lit(False).alias("_deleted")), STARTING_ROWS)

    def apply(self, changes: DataFrame, epoch_id: int) -> None:
        """Take in a micro-batch of a change feed. Changes without a key or a time are ignored."""
        version = epoch_id + 1
        before = written_parts(self.spark, self.root, "part")
        if version in before:                         # the batch comes again after a stop
            return
        deleted = F.coalesce("deleted", F.lit(False)) if "deleted" in changes.columns else F.lit(False)
        news = changes.where(F.col(self.key).isNotNull() & F.col("changed_at").isNotNull()).select(
            *self.columns, server_to_local(F.col("changed_at")).alias("modified_at"), F.col("change_id").alias("_change"),
            deleted.alias("_deleted")).persist()
        try:
            touched = {str(r.part) for r in news.select(self._part()).distinct().collect()}
            if not touched:
                return
            held = self._latest(before)
            rows = self._read([path for part, path in held.items() if part in touched]).unionByName(news)
            latest = rows.groupBy(F.col(self.key).alias("_key")).agg(
                F.max_by(F.struct(*self.schema.fieldNames()), F.struct("_change")).alias("row")).select("row.*")
            self._write(latest, version)
        finally:
            news.unpersist()
        # Readers may still be on the versions just replaced; those replaced a batch earlier can go.
        discard(self.spark, self._replaced)
        live = {path.rsplit("/", 1)[0] for path in self._latest(written_parts(self.spark, self.root, "part")).values()}
        self._replaced = [folder for folder in {path.rsplit("/", 1)[0] for path in held.values()} if folder not in live]

    def rows(self) -> DataFrame:
        """The current rows, with ``modified_at``: the local time of their latest change, if any."""
        held = self._latest(written_parts(self.spark, self.root, "part"))
        return self._read(list(held.values())).where("NOT _deleted").drop("_change", "_deleted")

    def _part(self):
        return F.floor(F.col(self.key) / self.part_keys).alias("part")

    def _write(self, rows: DataFrame, version: int) -> None:
        (rows.select("*", self._part()).repartition("part").write.partitionBy("part")
         .parquet(batch_folder(self.root, version)))

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    @staticmethod
    def _latest(versions: dict[int, dict[str, str]]) -> dict[str, str]:
        latest: dict[str, str] = {}
        for _, parts in sorted(versions.items()):
            latest.update(parts)
        return latest


def call_copy(spark: SparkSession, work_root: str, part_keys: int = PART_KEYS) -> KeyedCopy:
    """The copy of the calls that ``start_call_sync`` keeps below ``work_root``."""
    return KeyedCopy(spark, f"{work_root.rstrip('/')}/calls", SCHEMAS["calls"], "id", part_keys)


def start_call_sync(spark: SparkSession, source_root: str, work_root: str, *, trigger: dict | None = None,
                    max_files_per_trigger: int | None = None, part_keys: int = PART_KEYS) -> StreamingQuery:
    """Start with the calls of ``source_root`` and follow its stream of call changes; read with ``call_copy(...).rows()``."""
    copy = call_copy(spark, work_root, part_keys)
    copy.start(read_table(spark, source_root, "calls"))
    return (read_stream(spark, source_root, "call_changes", max_files_per_trigger).writeStream
            .foreachBatch(copy.apply).option("checkpointLocation", f"{work_root.rstrip('/')}/progress")
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


# The calls after all changes, as DuckDB SQL over the raw tables.
CALL_SYNC_SQL = """
WITH latest AS (
  SELECT * FROM call_changes WHERE id IS NOT NULL AND changed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
)
SELECT id, user_id, campaign_id, state_id, phone_number, start, "end", changed_at - INTERVAL 5 HOUR AS modified_at
FROM latest WHERE NOT coalesce(deleted, false)
UNION ALL
SELECT *, NULL FROM calls WHERE id NOT IN (SELECT id FROM latest)
"""
