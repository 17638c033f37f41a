"""Session settings the jobs are tuned for, and the shared folder they write state to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution (runtime re-planning, skew-join
# splitting, coalescing of small shuffle partitions) and a fixed session zone so
# that wall-clock TIMESTAMP_NTZ values and dates never shift.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Streaming state (deduplication keys, per-interval counts) can outgrow memory;
    # RocksDB keeps it on local disk and checkpoints it with the query's progress.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_job_settings(spark: SparkSession) -> SparkSession:
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming progress or stage published tables
    write below it, so their state survives the loss of any executor.  When the
    setting is absent the session's warehouse folder, which the catalog
    already requires to be shared, is used instead.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_switchboard_state"
    path = path.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path + "/checkpoints")
    return path


def state_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return "/".join([shared_dir(spark), *parts])


# Folders this process wrote itself; only these may be removed by ``discard``.
_MADE_HERE: set[str] = set()


def stage(df, label: str = "stage"):
    """Write ``df`` as Parquet to a new folder below the shared folder and read it back.

    This cuts the lineage like a checkpoint, but in the columnar format, so the
    write and the re-read are cheap.  The folder is kept until ``discard``.
    """
    return stage_with_path(df, label)[0]


def stage_with_path(df, label: str = "stage"):
    """``stage``, also returning the folder written."""
    spark = df.sparkSession
    path = state_dir(spark, "staged", f"{label}-{uuid.uuid4().hex}")
    made_here(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def made_here(path: str) -> str:
    """Record that this process is about to write ``path`` itself."""
    _MADE_HERE.add(path)
    return path


def discard(spark: SparkSession, paths) -> None:
    """Delete folders that this process wrote itself; any other path is left alone."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in paths:
        if p in _MADE_HERE:
            folder = jvm.org.apache.hadoop.fs.Path(p)
            folder.getFileSystem(conf).delete(folder, True)
            _MADE_HERE.discard(p)
