"""Where a refresh gets its source tables from.

Each kind of source gives a stream of what arrives, if it has one, takes in the rows of each micro-batch,
and hands out the telephony and the workforce/HR tables as they stand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from switchboard.sources.parquet import load_tables
from switchboard.sources.schemas import CHANGE_FEEDS, SCHEMAS, TABLES
from switchboard.streaming.copies import PART_KEYS, KeyedCopy
from switchboard.streaming.landing import land_batch, landed_tables, rows_of, source_stream


class Deliveries:
    """Files that bring more rows of the ten tables to the folder ``root``. Rows once delivered stay as they are."""

    def __init__(self, spark: SparkSession, root: str, work_root: str, max_files_per_trigger: int | None = None):
        self.spark, self.root, self.files = spark, root, max_files_per_trigger
        self.landed = f"{work_root.rstrip('/')}/landed"

    def stream(self) -> DataFrame:
        return source_stream(self.spark, self.root, TABLES, self.files)

    def take(self, batch: DataFrame, epoch_id: int) -> None:
        land_batch(batch, self.landed, epoch_id, TABLES)

    def tables(self) -> tuple:
        t = landed_tables(self.spark, self.landed, TABLES)
        return t, t


class ChangeFeeds:
    """The tables of the folder ``root`` and the change feeds that arrive there.

    Accounts and calls are replaced and removed by ``id``. Clock records of the feed, by ``record_id``, stand beside
    those of the starting table, which have no key. Transfers are only ever added, each change once.
    """

    FOLLOWED = {"account_changes": ("usersv2", "id"), "call_changes": ("calls", "id"),
                "transfer_changes": ("transfers", "change_id"), "clock_changes": ("ciu", "record_id")}

    def __init__(self, spark: SparkSession, root: str, work_root: str, max_files_per_trigger: int | None = None,
                 part_keys: int = PART_KEYS):
        self.spark, self.root, self.files = spark, root, max_files_per_trigger
        self.start = load_tables(spark, root, *TABLES)
        self.copies = {}
        for feed, (table, key) in self.FOLLOWED.items():
            schema = SCHEMAS[table] if key in SCHEMAS[table].names else T.StructType([*SCHEMAS[table].fields, T.StructField(key, T.LongType())])
            self.copies[feed] = KeyedCopy(spark, f"{work_root.rstrip('/')}/copies/{table}", schema, key, part_keys)
            if key in self.start[table].columns:
                self.copies[feed].start(self.start[table])

    def stream(self) -> DataFrame:
        return source_stream(self.spark, self.root, CHANGE_FEEDS, self.files)

    def take(self, batch: DataFrame, epoch_id: int) -> None:
        for feed, copy in self.copies.items():
            copy.apply(rows_of(batch, feed), epoch_id)

    def tables(self) -> tuple:
        now = {}
        for feed, (table, key) in self.FOLLOWED.items():
            rows = self.copies[feed].rows().select(*self.start[table].columns)
            now[table] = rows if key in self.start[table].columns else self.start[table].unionByName(rows)
        t = self.start.with_frames(**now)
        return t, t


class Databases:
    """Source databases, read anew for each refresh.

    ``telephony`` and ``workforce`` return the tables of their database, such as ``lambda: JdbcTables(spark, url, properties)``.
    """

    def __init__(self, telephony: Callable, workforce: Callable):
        self.telephony, self.workforce = telephony, workforce

    def stream(self) -> None:
        return None

    def take(self, batch: DataFrame, epoch_id: int) -> None:
        pass

    def tables(self) -> tuple:
        return self.telephony(), self.workforce()
