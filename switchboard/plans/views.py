"""Jobs behind the directory, board-derived views, identity groups and board history."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from switchboard.config import DEFAULT_AS_OF
from switchboard.operators import board as B
from switchboard.operators import history as H
from switchboard.operators import identity as I
from switchboard.operators import logins as L
from switchboard.operators import timeline as TL
from switchboard.operators import views as V
from switchboard.sources.parquet import load_tables, read_table
from switchboard.sources.schemas import TABLES


def agent_directory(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return V.agent_directory(t.usersv2, t.candidates, t.operation_user, t.operations)


def cards_by_operation(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return V.cards_by_operation(B.status_board(load_tables(spark, root, *TABLES), as_of))


def state_transitions(spark: SparkSession, root: str, before="2024-01-15 17:45:00", after=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, root, *TABLES)
    return V.state_transitions(B.status_board(t, before), B.status_board(t, after))


def idle_ranking(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return V.idle_ranking(load_tables(spark, root, *TABLES), as_of)


def cards_board_reconciliation(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return V.cards_board_reconciliation(load_tables(spark, root, *TABLES), as_of)


def operation_membership_summary(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return V.operation_membership_summary(t.operation_user, t.operations, t.usersv2)


def person_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return I.person_identity_groups(t.usersv2, t.candidates)


def board_history_merge(spark: SparkSession, root: str, instants: Iterable[str] | None = None) -> DataFrame:
    """Board spells over snapshots every four hours of the week before the extract was taken, by default."""
    instants = instants or H.quarter_hours("2024-01-09 02:00:00", DEFAULT_AS_OF, minutes=240)
    return H.board_history(spark, H.states_of_extract(load_tables(spark, root, *TABLES)), instants)


def agent_state_intervals(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return TL.agent_state_intervals(load_tables(spark, root), as_of)


def occupancy_daily(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return TL.occupancy_daily(load_tables(spark, root), as_of)


def staffing_outlook(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return TL.staffing_outlook(load_tables(spark, root), as_of)


def pause_call_overlaps(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return TL.pause_call_overlaps(load_tables(spark, root), as_of)


def account_link_repair(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return I.account_link_repair(t.usersv2, t.candidates)


def login_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Log-in spells of the day after the extract was taken, from the change feeds beside it."""
    t = load_tables(spark, root)
    return L.login_sessions(t.usersv2, read_table(spark, root, "account_changes"), t.calls, read_table(spark, root, "call_changes"))
