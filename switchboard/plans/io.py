"""Jobs that read, extract and publish: one refresh's shared extract and a
published board snapshot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.config import DEFAULT_AS_OF
from switchboard.operators import quality as Q
from switchboard.operators.board import STATUS_BOARD_SQL, board_from
from switchboard.session import state_dir
from switchboard.sinks.publish import create_table, publish_table
from switchboard.sources.extract import extract
from switchboard.sources.parquet import load_tables
from switchboard.sources.schemas import BOARD_SCHEMA, TABLES, TELEPHONY, WORKFORCE_HR


def extract_sources(spark: SparkSession, telephony_root: str, workforce_root: str | None = None,
                    as_of=DEFAULT_AS_OF) -> DataFrame:
    """Row counts of the seven relations of one refresh, read once into the shared folder."""
    telephony = load_tables(spark, telephony_root, *TELEPHONY)
    workforce = load_tables(spark, workforce_root or telephony_root, *WORKFORCE_HR)
    return extract(telephony, workforce, as_of).materialize().row_counts()


def clean_extract(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write a copy of the extract without the rows that break the key or hour rules.

    Every table goes to ``<out>/<table>.parquet`` (a folder, which every job reads
    like the single files of an extract), so the cleaned copy can feed any job.
    Returns the row count written per table.
    """
    clean = Q.clean_tables(load_tables(spark, root, *TABLES))
    for name in TABLES:
        clean[name].write.mode("errorifexists").parquet(f"{out.rstrip('/')}/{name}.parquet")
    written = load_tables(spark, out, *TABLES)
    return reduce(DataFrame.unionByName, [
        written[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in TABLES])


def publish_snapshot(spark: SparkSession, root: str, table: str = "tb_details", as_of=DEFAULT_AS_OF,
                     excluded_documents=()) -> DataFrame:
    """Publish the board into ``table`` (created below the shared folder if missing) and read it back."""
    t = load_tables(spark, root, *TABLES)
    location = state_dir(spark, "published", table)
    create_table(spark, table, BOARD_SCHEMA, location)
    board = board_from(extract(t, t, as_of).materialize(), as_of, excluded_documents)
    publish_table(board, table, location)
    return spark.table(table)


# The published rows read back are the board's rows.
PUBLISH_SNAPSHOT_SQL = STATUS_BOARD_SQL
