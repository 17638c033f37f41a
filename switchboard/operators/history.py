"""A history of board states: one row per person and continuous state spell,
maintained by upserting successive board snapshots."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchboard.functions.clock import instant
from switchboard.operators.board import status_board
from switchboard.session import stage

HISTORY_SCHEMA = T.StructType([
    T.StructField("Cedula", T.StringType()), T.StructField("Estado", T.StringType()),
    T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType()),
])


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


def last_merged(history: DataFrame):
    """The latest snapshot instant already merged into ``history`` (None when empty)."""
    latest = F.max(F.greatest(F.col("valid_from"), F.coalesce(F.col("valid_to"), F.col("valid_from"))))
    return history.agg(latest).first()[0]


def merge_snapshot(history: DataFrame, states: DataFrame, at: str) -> DataFrame:
    """Upsert a snapshot of ``(Cedula, Estado)`` taken at ``at`` into the spell history.

    A person's open spell stays open while the snapshot shows the same state; it
    is closed at ``at`` when the state changes or the person is absent, and a new
    spell opens at ``at`` for a new state.  Rows without a document are ignored.
    A snapshot no later than the last merged one changes nothing, so re-applying
    a merged snapshot is harmless.
    """
    when = dt.datetime.fromisoformat(str(at))
    last = last_merged(history)
    if last is not None and when <= last:
        return history
    ts = instant(at)
    closed = history.where(F.col("valid_to").isNotNull())
    open_spells = history.where(F.col("valid_to").isNull()).select(
        "Cedula", F.col("Estado").alias("was"), F.col("valid_from").alias("since"))
    snapshot = states.where(F.col("Cedula").isNotNull()).select("Cedula", F.col("Estado").alias("now"))
    same = F.col("was").eqNullSafe(F.col("now"))
    no_ts = F.lit(None).cast("timestamp_ntz")
    spells = F.array_compact(F.array(
        F.when(F.col("was").isNotNull(),
               F.struct(F.col("was").alias("Estado"), F.col("since").alias("valid_from"),
                        F.when(same, no_ts).otherwise(ts).alias("valid_to"))),
        F.when(F.col("now").isNotNull() & ~same,
               F.struct(F.col("now").alias("Estado"), ts.alias("valid_from"), no_ts.alias("valid_to"))),
    ))
    merged = (open_spells.join(snapshot, "Cedula", "full_outer")
              .select("Cedula", F.explode(spells).alias("s"))
              .select("Cedula", "s.Estado", "s.valid_from", "s.valid_to"))
    return closed.unionByName(merged)


def board_history(spark: SparkSession, states_at: Callable[[str], DataFrame], instants: Iterable[str]) -> DataFrame:
    """Merge the board at each of ``instants`` (in time order) into a spell history.

    ``states_at`` gives the ``Cedula`` and ``Estado`` of the board at an instant, as the
    sources are then.  The history is written to the shared folder after every merge.
    """
    history = empty_history(spark)
    for at in sorted(instants, key=dt.datetime.fromisoformat):
        history = stage(merge_snapshot(history, states_at(at), at), "history")
    return history


def states_of_extract(t, excluded_documents=()) -> Callable[[str], DataFrame]:
    """Board states over one extract, whose rows no longer change.

    Its states then depend only on an instant's day (the time moves ``Tiempo`` alone),
    so each day's board is computed once and kept in the shared folder.
    """
    days: dict[dt.date, DataFrame] = {}

    def states_at(at: str) -> DataFrame:
        day = dt.datetime.fromisoformat(at).date()
        if day not in days:
            days[day] = stage(status_board(t, at, excluded_documents).select("Cedula", "Estado"), "states")
        return days[day]

    return states_at


def quarter_hours(first: str, last: str, minutes: int = 15) -> list[str]:
    """Snapshot instants every ``minutes`` from ``first`` to ``last`` inclusive, as text."""
    a, b = dt.datetime.fromisoformat(first), dt.datetime.fromisoformat(last)
    out = []
    while a <= b:
        out.append(a.isoformat(sep=" "))
        a += dt.timedelta(minutes=minutes)
    return out
