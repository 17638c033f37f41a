"""Keeping the first row per key under an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(spec) -> Column:
    """``"col"`` sorts ascending, ``"-col"`` descending; NULLs always last."""
    if isinstance(spec, Column):
        return spec
    if spec.startswith("-"):
        return F.col(spec[1:]).desc_nulls_last()
    return F.col(spec).asc_nulls_last()


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One row per ``keys`` value (NULLs forming one group): the first under ``order``.

    ``row_number() = 1`` is planned as a window group limit, which keeps the best
    row per key inside each map task before the shuffle, so a key holding a large
    share of the rows still moves only one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*[_order(o) for o in order])
    return df.select("*", F.row_number().over(w).alias("_rn")).where(F.col("_rn") == 1).drop("_rn")


def rank_within(df: DataFrame, keys: Sequence[str], by: Column, top: int, name: str = "rank") -> DataFrame:
    """Rows whose standard competition rank (1 + rows with a strictly larger ``by``) is at most ``top``.

    Ties share a rank, so a group may return more than ``top`` rows.
    """
    w = Window.partitionBy(*keys).orderBy(by.desc())
    return df.withColumn(name, F.rank().over(w)).where(F.col(name) <= top)
