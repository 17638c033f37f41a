"""Jobs behind the live status screens: the source relations, the board's detail
rows, the board and the cards, at one refresh instant ``as_of``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from switchboard.config import DEFAULT_AS_OF
from switchboard.operators import board as B
from switchboard.operators import relations as R
from switchboard.sources.extract import Extract, extract
from switchboard.sources.parquet import load_tables
from switchboard.sources.schemas import TABLES


def agents_connected(spark: SparkSession, root: str) -> DataFrame:
    return R.agents_connected(load_tables(spark, root).usersv2)


def agents_on_call(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, root)
    return R.agents_on_call(t.calls, t.transfers, t.campaigns, t.operations, as_of)


def agents_paused(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, root)
    return R.agents_paused(t.ciu, t.schedule_types, t.schedule, t.candidates, as_of)


def agents_scheduled(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, root)
    return R.agents_scheduled(t.schedule, t.candidates, as_of)


def last_activity(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, root)
    return R.last_activity(t.calls, t.transfers, as_of)


def user_directory(spark: SparkSession, root: str) -> DataFrame:
    return R.user_directory(load_tables(spark, root).usersv2)


def person_directory(spark: SparkSession, root: str) -> DataFrame:
    return R.person_directory(load_tables(spark, root).candidates)


def user_operations(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return R.user_operations(t.operation_user, t.operations)


def campaign_directory(spark: SparkSession, root: str) -> DataFrame:
    return R.campaign_directory(load_tables(spark, root).campaigns)


def _extract(spark: SparkSession, root: str, as_of) -> Extract:
    t = load_tables(spark, root, *TABLES)
    return extract(t, t, as_of)


def detail_on_call(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return B.detail_on_call(_extract(spark, root, as_of), as_of)


def detail_paused(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return B.detail_paused(_extract(spark, root, as_of), as_of)


def detail_available(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return B.detail_available(_extract(spark, root, as_of), as_of)


def status_board(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                 excluded_documents: Iterable[str] = ()) -> DataFrame:
    return B.status_board(load_tables(spark, root, *TABLES), as_of, excluded_documents)


def status_cards(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return B.status_cards(load_tables(spark, root, *TABLES), as_of)
