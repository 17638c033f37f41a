"""Landing source rows that arrive as streams, and keyed upserts into published tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchboard.session import discard, made_here
from switchboard.sinks.publish import create_table, publish_table
from switchboard.sources.parquet import Tables, read_stream
from switchboard.sources.schemas import DECLARED


def source_stream(spark: SparkSession, root: str, names, max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream carrying the rows of several source tables.

    Each table contributes a struct column named after it (NULL on the other
    tables' rows), so one streaming query, with one progress log, reads them all
    and every micro-batch sees the rows of every table that arrived in it.
    """
    parts = [read_stream(spark, root, name, max_files_per_trigger)
             .select(F.struct(*DECLARED[name].fieldNames()).alias(name)) for name in names]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def rows_of(batch: DataFrame, name: str) -> DataFrame:
    """The rows of table ``name`` in a micro-batch of ``source_stream``."""
    return batch.where(F.col(name).isNotNull()).select(f"{name}.*")


def batch_folder(root: str, epoch_id: int) -> str:
    """A new folder below ``root`` for what a micro-batch writes."""
    return made_here(f"{root.rstrip('/')}/batch-{epoch_id:012d}-{uuid.uuid4().hex}")


def written_parts(spark: SparkSession, root: str, column: str) -> dict[int, dict[str, str]]:
    """``{epoch: {value of column: folder}}`` for the micro-batches below ``root`` that were written to their end.

    Each batch is written to a folder of its own, partitioned by ``column``. What a failed attempt left behind
    doesn't count, and of a batch written twice the first folder does.
    """
    jvm = spark.sparkContext._jvm
    files = jvm.org.apache.hadoop.fs.Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def found(pattern: str) -> list[str]:
        return sorted(str(s.getPath().toString()) for s in files.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{pattern}")) or ())

    whole: dict[int, str] = {}
    for marker in found("batch-*/_SUCCESS"):
        folder = marker.rsplit("/", 1)[0]
        whole.setdefault(int(folder.rsplit("/", 1)[1].split("-")[1]), folder)
    parts: dict[int, dict[str, str]] = {epoch: {} for epoch in whole}
    for path in found(f"batch-*/{column}=*"):
        folder, part = path.rsplit("/", 1)
        epoch = int(folder.rsplit("/", 1)[1].split("-")[1])
        if whole.get(epoch) == folder:
            parts[epoch][part.split("=", 1)[1]] = path
    return parts


def land_batch(batch: DataFrame, landed_root: str, epoch_id: int, names) -> None:
    """Keep a micro-batch's rows, written once and partitioned by table. A batch that comes again changes nothing."""
    table = F.coalesce(*[F.when(F.col(name).isNotNull(), F.lit(name)) for name in names])
    rows = batch.select(*names, table.alias("source")).where("source IS NOT NULL")
    if epoch_id not in written_parts(batch.sparkSession, landed_root, "source") and not rows.isEmpty():
        rows.write.partitionBy("source").parquet(batch_folder(landed_root, epoch_id))


def landed_tables(spark: SparkSession, landed_root: str, names) -> Tables:
    """All rows landed so far, per table, under the declared schemas."""
    parts = written_parts(spark, landed_root, "source")
    frames = {}
    for name in names:
        paths = [tables[name] for _, tables in sorted(parts.items()) if name in tables]
        frames[name] = (spark.read.schema(T.StructType([T.StructField(name, DECLARED[name])])).parquet(*paths).select(f"{name}.*")
                        if paths else spark.createDataFrame([], DECLARED[name]))
    return Tables(spark, None, frames)


class Versions:
    """Published folders a stream wrote, per table.

    A stream publishes a new version of its tables on every micro-batch; the
    version just replaced is kept for readers still on it, and older versions
    this process wrote are deleted, so storage does not grow with the run.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.kept: dict[str, list] = {}

    def add(self, table: str, location: str) -> None:
        kept = self.kept.setdefault(table, [])
        kept.append(location)
        discard(self.spark, kept[:-2])
        del kept[:-2]


def reset_table(spark: SparkSession, table: str, schema, root: str) -> str:
    """Create ``table`` if needed and publish it empty, for a run that starts without progress."""
    create_table(spark, table, schema, root)
    return publish_table(spark.createDataFrame([], schema), table, root)


def upsert(updates: DataFrame, table: str, keys, root: str) -> str:
    """Replace the rows of ``table`` whose key (NULL equal to NULL) appears in ``updates``, add new keys.

    The merged table is published whole, so readers never see a half-applied
    batch.  Returns the new version's folder.
    """
    current = updates.sparkSession.table(table)
    incoming = updates.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    match = reduce(lambda a, b: a & b, [current[k].eqNullSafe(incoming[f"_k_{k}"]) for k in keys])
    kept = current.join(incoming, match, "left_anti")
    return publish_table(kept.unionByName(updates.select(*current.columns)), table, root)
