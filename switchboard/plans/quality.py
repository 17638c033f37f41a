"""Jobs behind the data-quality reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from switchboard.operators import quality as Q
from switchboard.session import state_dir
from switchboard.sources.parquet import load_tables
from switchboard.sources.schemas import TABLES


def orphan_transfers(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return Q.orphan_transfers(t.transfers, t.calls, t.usersv2)


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    return Q.dangling_references(load_tables(spark, root))


def shared_documents(spark: SparkSession, root: str) -> DataFrame:
    return Q.shared_documents(load_tables(spark, root).usersv2)


def shared_hr_keys(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return Q.shared_hr_keys(t.usersv2, t.candidates)


def duplicate_hr_documents(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_hr_documents(load_tables(spark, root).candidates)


def duplicate_clock_records(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_clock_records(load_tables(spark, root).ciu)


def validate_sources(spark: SparkSession, root: str, quarantine_path: str | None = None,
                     passed_path: str | None = None) -> DataFrame:
    """Write the rule-breaking raw rows with their reasons, and count them per table, column and rule.

    The rows that keep both rules are written as well, one folder for each
    table below ``passed_path`` (by default beside the quarantine).

    The quarantine goes to ``quarantine_path`` (a new folder below the shared
    folder by default); the counts are taken from what was written.
    """
    path = quarantine_path or state_dir(spark, "quarantine", uuid.uuid4().hex)
    tables = load_tables(spark, root)
    Q.quarantine(tables).write.mode("errorifexists").parquet(path)
    for name in TABLES:
        Q.passing_rows(tables, name).write.mode("errorifexists").parquet(f"{passed_path or path + '-passed'}/{name}.parquet")
    return Q.quarantine_summary(spark.read.parquet(path))
