"""When phone accounts were logged in, from the changes of their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchboard.config import DEFAULT_AS_OF
from switchboard.functions.clock import floor_to_minutes, instant, server_to_local
from switchboard.functions.text import is_non_blank


def current_rows(table: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """``table`` after ``changes``: of each key the change with the greatest number, else its row; deleted keys are gone."""
    latest = (changes.where(F.col(key).isNotNull() & F.col("changed_at").isNotNull())
              .groupBy(F.col(key).alias("_key")).agg(F.max_by(F.struct("deleted", *table.columns), "change_id").alias("row")))
    untouched = table.join(latest.select(F.col("_key").alias(key)), key, "left_anti")
    return untouched.unionByName(latest.where("NOT coalesce(row.deleted, false)").select("row.*").drop("deleted"))


def login_sessions(usersv2: DataFrame, account_changes: DataFrame, calls: DataFrame, call_changes: DataFrame,
                   begin=DEFAULT_AS_OF, end="2024-01-16 18:00:00") -> DataFrame:
    """Per account, the spells it was logged in between ``begin`` and ``end``, and the calls that it began in each.

    A change counts from its own time on, unless one with a greater number counts already: so a late change of an
    older state changes nothing. ``logout_at`` is NULL where a spell lasts to the end. Spells and calls meet by account
    and hour, which spreads the calls of a busy account.
    """
    begin, end = instant(begin), instant(end)
    logged_in = F.coalesce((F.col("available") == 1) & is_non_blank(F.col("extension")), F.lit(False))
    changes = account_changes.where("id IS NOT NULL AND changed_at IS NOT NULL").select(
        "id", F.greatest(server_to_local(F.col("changed_at")), begin).alias("at"), "change_id",
        (logged_in & ~F.coalesce("deleted", F.lit(False))).alias("on")).where(F.col("at") < end)
    rows = usersv2.select("id", begin.alias("at"), F.lit(None).cast("long").alias("change_id"), logged_in.alias("on"))
    by_time = Window.partitionBy("id").orderBy("at")
    states = (rows.unionByName(changes).groupBy("id", "at").agg(F.max(F.struct("change_id", "on")).alias("row"))
              .select("id", "at", F.max("row").over(by_time).getField("on").alias("on")))
    spells = (states.withColumn("before", F.coalesce(F.lag("on").over(by_time), F.lit(False))).where("on != before")
              .withColumn("logout_at", F.lead("at").over(by_time)).where("on").select("id", F.col("at").alias("login_at"), "logout_at"))

    def begun(some: DataFrame) -> DataFrame:
        return some.where((F.col("start") >= begin) & (F.col("start") < end) & F.col("user_id").isNotNull())

    # Calls whose starting row lies outside the time matter only if a change moves them into it.
    begun_calls = begun(current_rows(calls, call_changes)).select("user_id", "start", floor_to_minutes(F.col("start"), 60).alias("hour"))
    until = F.coalesce("logout_at", end)
    hours = spells.withColumn("hour", F.explode(F.sequence(
        floor_to_minutes(F.col("login_at"), 60), until - F.expr("INTERVAL 1 MICROSECOND"), F.expr("INTERVAL 1 HOUR"))))
    counts = (hours.join(begun_calls.withColumnRenamed("user_id", "id"), ["id", "hour"])
              .where((F.col("start") >= F.col("login_at")) & (F.col("start") < until))
              .groupBy("id", "login_at").agg(F.count(F.lit(1)).alias("calls")))
    return spells.join(counts, ["id", "login_at"], "left").select("id", "login_at", "logout_at", F.coalesce("calls", F.lit(0)).alias("calls"))
