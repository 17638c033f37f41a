"""Who calls again: contact episodes and contacts settled by one call.

A caller is the number they call from, however it is written. Two calls of a caller on one calendar day
start less than a day apart, so each caller's days are summed up first, before anything is shuffled. What is left
to put in order is one row for each day of a caller, also for a number that most calls come from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.config import DEFAULT_AS_OF
from switchboard.functions.clock import instant

COUNTRY_CODE = "57"


def _later(start: Column, hours: int = 24) -> Column:
    return start + F.make_dt_interval(F.lit(0), F.lit(hours))

def caller(phone_number: Column) -> Column:
    """The digits of a phone number or of the user part of a SIP address, without the country code; NULL if there are none."""
    user = F.regexp_extract(phone_number, r"(?is)^sip:([^@]*)", 1)
    digits = F.regexp_replace(F.when(phone_number.rlike("(?i)^sip:"), user).otherwise(phone_number), "[^0-9]", "")
    local = F.when((F.length(digits) == 12) & digits.startswith(COUNTRY_CODE), F.substring(digits, 3, 10)).otherwise(digits)
    return F.when(local != "", local)


def _usable(calls: DataFrame) -> DataFrame:
    return calls.select(caller(F.col("phone_number")).alias("caller"), "start", F.to_date("start").alias("day"), "campaign_id").where(
        "caller IS NOT NULL AND start IS NOT NULL")


def contact_episodes(calls: DataFrame) -> DataFrame:
    """Each caller's calls, chained as long as the next starts within 24 hours of the last.

    ``first_campaign_id`` is the campaign of the first call; of several that start together, the smallest known.
    """
    first = F.min(F.struct("start", F.col("campaign_id").isNull().alias("unknown"), "campaign_id"))
    days = _usable(calls).groupBy("caller", "day").agg(
        first.alias("first"), F.max("start").alias("last_start"), F.count(F.lit(1)).alias("calls"), F.collect_set("campaign_id").alias("campaigns"))
    by_day = Window.partitionBy("caller").orderBy("day")
    begins = F.coalesce(F.col("first.start") > _later(F.lag("last_start").over(by_day)), F.lit(True))
    return (days.withColumn("begins", begins.cast("int")).withColumn("episode", F.sum("begins").over(by_day))
            .groupBy("caller", "episode").agg(
                F.min("first").alias("first"), F.max("last_start").alias("last_start"), F.sum("calls").alias("calls"),
                F.size(F.array_distinct(F.flatten(F.collect_list("campaigns")))).cast("long").alias("campaigns"))
            .select("caller", F.col("first.start").alias("first_start"), "last_start", "calls", "campaigns",
                    F.col("first.campaign_id").alias("first_campaign_id")))


_CALLERS_SQL = """
numbers AS (
  SELECT *, regexp_replace(CASE WHEN lower(phone_number[:4]) = 'sip:' THEN split_part(phone_number[5:], '@', 1) ELSE phone_number END,
                           '[^0-9]', '', 'g') AS digits FROM calls
), usable AS (
  SELECT CASE WHEN length(digits) = 12 AND digits[:2] = '57' THEN digits[3:] ELSE digits END AS caller, start, campaign_id
  FROM numbers WHERE digits <> '' AND start IS NOT NULL
)"""

CONTACT_EPISODES_SQL = f"""
WITH {_CALLERS_SQL}, marked AS (
  SELECT *, coalesce(start > lag(start) OVER w + INTERVAL 24 HOUR, true) AS begins FROM usable WINDOW w AS (PARTITION BY caller ORDER BY start)
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY caller ORDER BY start) AS episode FROM marked
), bounds AS (
  SELECT *, min(start) OVER (PARTITION BY caller, episode) AS first_start FROM numbered
)
SELECT caller, first_start, max(start) AS last_start, count(*) AS calls, count(DISTINCT campaign_id) AS campaigns,
       min(campaign_id) FILTER (WHERE start = first_start) AS first_campaign_id
FROM bounds GROUP BY caller, episode, first_start
"""


def first_contact_resolution(calls: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per campaign and day, the calls after which the caller didn't call again, to any campaign, within 24 hours.

    Only a caller's last call of a day can be such a call, and only the first one of the next day can follow it up.
    Calls of the last 24 hours before ``as_of`` aren't judged yet.
    """
    judged = F.col("start") <= _later(instant(as_of), -24)
    starts = _usable(calls).groupBy("caller", "day", "campaign_id", "start").agg(F.count(F.lit(1)).alias("n"))
    campaigns = starts.groupBy("caller", "day", "campaign_id").agg(
        F.min("start").alias("first"), F.max(F.struct("start", "n")).alias("last"), F.sum(F.when(judged, F.col("n")).otherwise(0)).alias("calls"))
    days = campaigns.groupBy("caller", "day").agg(
        F.min("first").alias("first"), F.max("last.start").alias("last"), F.collect_list(F.struct("campaign_id", "last", "calls")).alias("campaigns"))
    again = F.lead("first").over(Window.partitionBy("caller").orderBy("day"))
    settled = (F.col("last") <= _later(instant(as_of), -24)) & (F.col("again").isNull() | (F.col("again") > _later(F.col("last"))))
    return (days.withColumn("again", again).select("day", "last", settled.alias("settled"), F.explode("campaigns").alias("c"))
            .groupBy("c.campaign_id", "day").agg(
                F.sum("c.calls").alias("calls"),
                F.sum(F.when(F.col("settled") & (F.col("c.last.start") == F.col("last")), F.col("c.last.n")).otherwise(0)).alias("resolved"))
            .where("calls > 0").withColumn("resolution_rate", F.col("resolved") / F.col("calls")))


FIRST_CONTACT_RESOLUTION_SQL = f"""
WITH {_CALLERS_SQL}, followed AS (
  SELECT *, min(start) OVER (PARTITION BY caller ORDER BY start
    RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND INTERVAL 24 HOUR FOLLOWING) AS again FROM usable
)
SELECT campaign_id, CAST(start AS DATE) AS day, count(*) AS calls, count(*) FILTER (WHERE again IS NULL) AS resolved,
       count(*) FILTER (WHERE again IS NULL) / count(*) AS resolution_rate
FROM followed WHERE start <= TIMESTAMP '2024-01-15 18:00:00' - INTERVAL 24 HOUR
GROUP BY ALL
"""
