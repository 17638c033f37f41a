"""Reading the source tables from Parquet extracts, batch or streaming."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from switchboard.sources.schemas import DECLARED, TABLES, check_schema


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table and check it against its declared schema.

    The file's own schema is checked, not coerced: a column stored with another
    type fails the read.  Only the declared columns are kept, in declared order,
    so Catalyst prunes everything else at the scan.
    """
    df = spark.read.parquet(table_path(root, name))
    check_schema(name, df.schema)
    if df.columns == DECLARED[name].fieldNames():
        return df
    return df.select(*DECLARED[name].fieldNames())


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one source table's files as they land in ``root``.

    An extract folder holds ``calls.parquet`` and any later deliveries named
    ``calls.<anything>.parquet``, each a file or, as Spark writes it, a folder of part
    files; a stream follows both, and files that are added to such folders.  The
    declared schema is enforced up front, as a streaming file source requires.
    A table without any file is an error, as its stream would wait in silence.
    """
    pattern = f"{root.rstrip('/')}/{{{name}.parquet,{name}.*.parquet}}"
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place)
    if not found:
        raise FileNotFoundError(f"no Parquet data for table {name} in {root}")
    reader = spark.readStream.schema(DECLARED[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


class Tables:
    """The ten source tables of one extract, read lazily and at most once each."""

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.root = root
        self._frames = dict(frames or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"no source given for table {name}")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def preload(self, names) -> "Tables":
        """Read and check ``names`` now, concurrently (each read is driver-side metadata work)."""
        missing = [n for n in names if n not in self._frames]
        if missing and self.root is not None:
            with ThreadPoolExecutor(max_workers=len(missing)) as pool:
                frames = list(pool.map(lambda n: read_table(self.spark, self.root, n), missing))
            self._frames.update(zip(missing, frames))
        return self

    def with_frames(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)


def load_tables(spark: SparkSession, root: str, *preload: str) -> Tables:
    """The source tables of the extract folder ``root``; ``preload`` names tables to read up front."""
    return Tables(spark, root).preload(preload)
