"""Call reports: enriched call and transfer facts, arrival series, handle time,
per-account activity, concurrency peaks, transfer rates, repeat callers and
approximate distinct counts and quantiles.

All of them are grouped aggregations or equi-joins over the calls table, planned
so that the large side is scanned once, lookups are broadcast after a size
check, and every aggregation is pre-reduced on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.config import DEFAULT_AS_OF
from switchboard.functions.clock import day_of, floor_to_minutes, instant
from switchboard.functions.durations import elapsed_seconds, seconds_between
from switchboard.operators.ranking import rank_within
from switchboard.operators.relations import active_calls, call_dimensions
from switchboard.operators.tasks import tasks_for


def _completed() -> Column:
    return F.col("end").isNotNull() & (F.col("end") >= F.col("start"))


def call_facts(calls: DataFrame, campaigns: DataFrame, operations: DataFrame) -> DataFrame:
    """Every call with its campaign (``Skill``) and operation (``Campana``) names and its duration."""
    return (calls.join(call_dimensions(campaigns, operations), "campaign_id", "left")
            .select("id", "user_id", "campaign_id", "state_id", "phone_number", "start", "end",
                    "Skill", "Campana",
                    seconds_between(F.col("start"), F.col("end")).alias("duration_seconds"),
                    F.col("end").isNull().alias("is_open")))


CALL_FACTS_SQL = """
SELECT c.id, c.user_id, c.campaign_id, c.state_id, c.phone_number, c.start, c."end",
       cp.name AS Skill, o.name AS Campana,
       datediff('microsecond', c.start, c."end") / 1000000.0 AS duration_seconds,
       c."end" IS NULL AS is_open
FROM calls c LEFT JOIN campaigns cp ON c.campaign_id = cp.id
LEFT JOIN operations o ON cp.operation_id = o.id
"""


def transfer_facts(transfers: DataFrame, calls: DataFrame, campaigns: DataFrame, operations: DataFrame) -> DataFrame:
    """Every transfer row (repeats kept) with the call it hands over, when that call exists."""
    handed = calls.select(F.col("id").alias("call_id"), F.col("user_id").alias("owner_user_id"),
                          "start", "end", "campaign_id", F.lit(True).alias("_found"))
    return (transfers.join(handed, "call_id", "left")
            .join(call_dimensions(campaigns, operations), "campaign_id", "left")
            .select("call_id", "user_id",
                    F.coalesce(F.col("_found"), F.lit(False)).alias("call_found"),
                    "owner_user_id", "start", "end", "Skill", "Campana",
                    (F.col("user_id") == F.col("owner_user_id")).alias("same_as_owner")))


TRANSFER_FACTS_SQL = """
SELECT t.call_id, t.user_id, c.id IS NOT NULL AS call_found, c.user_id AS owner_user_id,
       c.start, c."end", cp.name AS Skill, o.name AS Campana,
       t.user_id = c.user_id AS same_as_owner
FROM transfers t LEFT JOIN calls c ON t.call_id = c.id
LEFT JOIN campaigns cp ON c.campaign_id = cp.id
LEFT JOIN operations o ON cp.operation_id = o.id
"""


def calls_per_interval(calls: DataFrame, minutes: int = 15) -> DataFrame:
    """Call arrivals per campaign and ``minutes``-long wall-clock interval.

    Counted in two aggregations, first per account within the interval and then
    per interval, both reduced on the map side; this avoids the row expansion
    Spark uses for a distinct count next to plain counts.
    """
    per_account = (calls.groupBy("campaign_id", floor_to_minutes(F.col("start"), minutes).alias("interval_start"),
                                 "user_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("end").isNull()).alias("n_open")))
    return (per_account.groupBy("campaign_id", "interval_start")
            .agg(F.sum("n").alias("calls"), F.sum("n_open").alias("open_calls"),
                 F.count("user_id").alias("distinct_accounts")))


CALLS_PER_INTERVAL_SQL = """
SELECT campaign_id,
       time_bucket(INTERVAL 15 MINUTE, start) AS interval_start,
       count(*) AS calls, count(*) FILTER (WHERE "end" IS NULL) AS open_calls,
       count(DISTINCT user_id) AS distinct_accounts
FROM calls GROUP BY ALL
"""


def handle_time_daily(calls: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign and start day: calls, completed calls and their talk time."""
    talk = F.when(_completed(), seconds_between(F.col("start"), F.col("end")))
    daily = (calls.groupBy("campaign_id", day_of(F.col("start")).alias("day"))
             .agg(F.count(F.lit(1)).alias("calls"),
                  F.count_if(_completed()).alias("completed"),
                  F.coalesce(F.sum(talk), F.lit(0.0)).alias("talk_seconds")))
    names = campaigns.select(F.col("id").alias("campaign_id"), F.col("name").alias("Skill"))
    return (daily.join(names, "campaign_id", "left")
            .select("campaign_id", "Skill", "day", "calls", "completed", "talk_seconds",
                    F.when(F.col("completed") > 0, F.col("talk_seconds") / F.col("completed"))
                    .alias("mean_talk_seconds")))


HANDLE_TIME_DAILY_SQL = """
WITH d AS (
  SELECT campaign_id, CAST(start AS DATE) AS day, count(*) AS calls,
         count(*) FILTER (WHERE "end" IS NOT NULL AND "end" >= start) AS completed,
         coalesce(sum(datediff('microsecond', start, "end") / 1000000.0)
                  FILTER (WHERE "end" IS NOT NULL AND "end" >= start), 0) AS talk_seconds
  FROM calls GROUP BY ALL
)
SELECT d.campaign_id, cp.name AS Skill, d.day, d.calls, d.completed, d.talk_seconds,
       CASE WHEN d.completed > 0 THEN d.talk_seconds / d.completed END AS mean_talk_seconds
FROM d LEFT JOIN campaigns cp ON d.campaign_id = cp.id
"""


def handled_calls(calls: DataFrame, transfers: DataFrame, extra: tuple = ()) -> DataFrame:
    """``(user_id, call)`` pairs: each account that owned a call or received it by transfer, once.

    Each call meets the set of accounts it was transferred to, so calls are read and dealt out once, to as many
    tasks as their number needs.
    """
    cols = ["start", "end", *extra]
    tasks = tasks_for(calls, transfers)
    received = (transfers.where(F.col("user_id").isNotNull()).select("call_id", "user_id").repartition(tasks, "call_id")
                .groupBy("call_id").agg(F.collect_set("user_id").alias("_received")))
    accounts = F.array_union(F.array("_owner"), F.coalesce("_received", F.array().cast("array<bigint>")))
    return (calls.select(F.col("id").alias("call_id"), F.col("user_id").alias("_owner"), *cols).repartition(tasks, "call_id")
            .join(received, "call_id", "left")
            .select(F.explode(accounts).alias("user_id"), "call_id", *cols)
            .where(F.col("user_id").isNotNull()))


def agent_daily_activity(calls: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per account and call-start day: calls handled, talk time, first start and last end."""
    pairs = handled_calls(calls, transfers)
    talk = F.when(_completed(), seconds_between(F.col("start"), F.col("end")))
    return (pairs.groupBy("user_id", day_of(F.col("start")).alias("day"))
            .agg(F.count(F.lit(1)).alias("calls_handled"),
                 F.coalesce(F.sum(talk), F.lit(0.0)).alias("talk_seconds"),
                 F.min("start").alias("first_start"),
                 F.max("end").alias("last_end")))


AGENT_DAILY_ACTIVITY_SQL = """
WITH pairs AS (
  SELECT DISTINCT u.user_id, c.id, c.start, c."end" FROM (
    SELECT user_id, id AS call_id FROM calls WHERE user_id IS NOT NULL
    UNION ALL
    SELECT user_id, call_id FROM transfers WHERE user_id IS NOT NULL
  ) u JOIN calls c ON u.call_id = c.id
)
SELECT user_id, CAST(start AS DATE) AS day, count(*) AS calls_handled,
       coalesce(sum(datediff('microsecond', start, "end") / 1000000.0)
                FILTER (WHERE "end" IS NOT NULL AND "end" >= start), 0) AS talk_seconds,
       min(start) AS first_start, max("end") AS last_end
FROM pairs GROUP BY ALL
"""


def concurrent_calls_peak(calls: DataFrame, as_of=DEFAULT_AS_OF, slice_minutes: int = 1) -> DataFrame:
    """Per campaign and start day, the most calls in progress at once and when that was first reached.

    A sweep over +1 (start) and -1 (end) events, run as a distributed prefix sum
    so that no campaign-day is ever sorted by a single task:

    1. events are cut into ``slice_minutes`` slices and each slice's net change
       is aggregated (map-side partial sums);
    2. a running sum over those few slice totals per campaign-day gives each
       slice's opening occupancy;
    3. inside each slice the events are swept locally, ends before starts at the
       same instant (spans are half-open), and the opening occupancy is added.
    """
    now = instant(as_of)
    stop = F.coalesce(F.col("end"), now)
    spans = (calls.where(F.col("campaign_id").isNotNull())
             .select("campaign_id", day_of(F.col("start")).alias("day"), "start", stop.alias("stop"))
             .where(F.col("stop") > F.col("start")))
    both = F.array(F.struct(F.col("start").alias("ts"), F.lit(1).alias("delta")), F.struct(F.col("stop").alias("ts"), F.lit(-1).alias("delta")))
    events = (spans.select("campaign_id", "day", F.explode(both).alias("event")).select("campaign_id", "day", "event.*")
              .withColumn("slice", floor_to_minutes(F.col("ts"), slice_minutes)))

    group = ["campaign_id", "day"]
    slice_net = events.groupBy(*group, "slice").agg(F.sum("delta").alias("net"))
    opening = slice_net.withColumn(
        "opening",
        F.sum("net").over(Window.partitionBy(*group).orderBy("slice")
                          .rowsBetween(Window.unboundedPreceding, -1))).fillna(0, ["opening"])
    local = Window.partitionBy(*group, "slice").orderBy("ts", "delta").rowsBetween(Window.unboundedPreceding, 0)
    swept = (events.withColumn("running", F.sum("delta").over(local))
             .where(F.col("delta") == 1)
             .join(opening.select(*group, "slice", "opening"), [*group, "slice"])
             .withColumn("occupancy", F.col("running") + F.col("opening")))
    return (swept.groupBy(*group)
            .agg(F.max("occupancy").cast("long").alias("peak_calls"),
                 F.min_by("ts", F.struct((-F.col("occupancy")).alias("o"), F.col("ts").alias("t"))).alias("peak_at")))


CONCURRENT_CALLS_PEAK_SQL = """
WITH spans AS (
  SELECT campaign_id, CAST(start AS DATE) AS day, start,
         coalesce("end", TIMESTAMP '2024-01-15 18:00:00') AS stop
  FROM calls WHERE campaign_id IS NOT NULL
), ev AS (
  SELECT campaign_id, day, start AS ts, 1 AS delta FROM spans WHERE stop > start
  UNION ALL
  SELECT campaign_id, day, stop AS ts, -1 AS delta FROM spans WHERE stop > start
), run AS (
  SELECT *, sum(delta) OVER (PARTITION BY campaign_id, day ORDER BY ts, delta
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS occ
  FROM ev
)
SELECT campaign_id, day, max(occ) AS peak_calls, arg_min(ts, (-occ, ts)) AS peak_at
FROM run WHERE delta = 1 GROUP BY ALL
"""


def transfer_rate_by_campaign(calls: DataFrame, transfers: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign: calls, calls handed over at least once, transfer rows, and the share handed over."""
    per_call = transfers.groupBy("call_id").agg(F.count(F.lit(1)).alias("n"))
    rates = (calls.select(F.col("id").alias("call_id"), "campaign_id")
             .join(per_call, "call_id", "left")
             .groupBy("campaign_id")
             .agg(F.count(F.lit(1)).alias("calls"),
                  F.count(F.col("n")).alias("transferred_calls"),
                  F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("transfers")))
    names = campaigns.select(F.col("id").alias("campaign_id"), F.col("name").alias("Skill"))
    return (rates.join(names, "campaign_id", "left")
            .select("campaign_id", "Skill", "calls", "transferred_calls", "transfers",
                    (F.col("transferred_calls") / F.col("calls")).alias("transfer_share")))


TRANSFER_RATE_BY_CAMPAIGN_SQL = """
WITH per_call AS (SELECT call_id, count(*) AS n FROM transfers GROUP BY call_id),
r AS (
  SELECT c.campaign_id, count(*) AS calls, count(p.n) AS transferred_calls,
         coalesce(sum(p.n), 0) AS transfers
  FROM calls c LEFT JOIN per_call p ON c.id = p.call_id GROUP BY c.campaign_id
)
SELECT r.campaign_id, cp.name AS Skill, r.calls, r.transferred_calls, r.transfers,
       r.transferred_calls / r.calls AS transfer_share
FROM r LEFT JOIN campaigns cp ON r.campaign_id = cp.id
"""


def repeat_callers(calls: DataFrame) -> DataFrame:
    """Phone numbers (exactly as stored) on two or more calls in a day."""
    per_campaign = (calls.where(F.col("phone_number").isNotNull())
                    .groupBy("phone_number", day_of(F.col("start")).alias("day"), "campaign_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.min("start").alias("a"), F.max("start").alias("b")))
    return (per_campaign.groupBy("phone_number", "day")
            .agg(F.sum("n").alias("calls"), F.count("campaign_id").alias("campaigns"),
                 F.min("a").alias("first_start"), F.max("b").alias("last_start"))
            .where(F.col("calls") >= 2))


REPEAT_CALLERS_SQL = """
SELECT phone_number, CAST(start AS DATE) AS day, count(*) AS calls,
       count(DISTINCT campaign_id) AS campaigns, min(start) AS first_start, max(start) AS last_start
FROM calls WHERE phone_number IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""


def last_activity_daily(calls: DataFrame, transfers: DataFrame) -> DataFrame:
    """For every account and end day, the latest end of a call it owned or received."""
    ended = calls.where(F.col("end").isNotNull()).select("id", "user_id", "end")
    owned = ended.where(F.col("user_id").isNotNull()).select("user_id", "end")
    via = (transfers.where(F.col("user_id").isNotNull())
           .join(ended.select(F.col("id").alias("call_id"), "end"), "call_id")
           .select("user_id", "end"))
    return (owned.unionByName(via)
            .groupBy("user_id", day_of(F.col("end")).alias("day"))
            .agg(F.max("end").alias("last_end")))


LAST_ACTIVITY_DAILY_SQL = """
WITH e AS (SELECT id, user_id, "end" FROM calls WHERE "end" IS NOT NULL)
SELECT user_id, CAST("end" AS DATE) AS day, max("end") AS last_end FROM (
  SELECT user_id, "end" FROM e WHERE user_id IS NOT NULL
  UNION ALL
  SELECT t.user_id, e."end" FROM transfers t JOIN e ON t.call_id = e.id WHERE t.user_id IS NOT NULL
) x GROUP BY ALL
"""


def stale_open_calls(calls: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Calls still open that started before ``as_of``'s day, with how many days they have been open."""
    today = F.to_date(instant(as_of))
    return (calls.where(F.col("end").isNull() & (F.col("start") < today.cast("timestamp_ntz")))
            .select("id", "user_id", "campaign_id", "state_id", "start",
                    F.datediff(today, day_of(F.col("start"))).alias("days_open")))


STALE_OPEN_CALLS_SQL = """
SELECT id, user_id, campaign_id, state_id, start,
       CAST(DATE '2024-01-15' - CAST(start AS DATE) AS INTEGER) AS days_open
FROM calls WHERE "end" IS NULL AND start < TIMESTAMP '2024-01-15 00:00:00'
"""


def longest_calls_now(calls: DataFrame, campaigns: DataFrame, as_of=DEFAULT_AS_OF, top: int = 20) -> DataFrame:
    """The active calls that have lasted longest at ``as_of``, ranked (ties share a rank).

    The global rank is planned as a window group limit: each task keeps only its
    own top rows before the single final ranking, so only a bounded number of
    rows reaches the last task.
    """
    active = active_calls(calls, as_of).select(
        "id", "user_id", "campaign_id", elapsed_seconds(F.col("start"), as_of).alias("elapsed_seconds"))
    top_rows = rank_within(active, [], F.col("elapsed_seconds"), top)
    names = campaigns.select(F.col("id").alias("campaign_id"), F.col("name").alias("Skill"))
    return (top_rows.join(names, "campaign_id", "left")
            .select("id", "user_id", "Skill", "elapsed_seconds", F.col("rank").cast("int").alias("rank")))


LONGEST_CALLS_NOW_SQL = """
WITH a AS (
  SELECT id, user_id, campaign_id,
         CAST(round_even(datediff('microsecond', start, TIMESTAMP '2024-01-15 18:00:00') / 1000000.0, 0)
              AS BIGINT) AS elapsed_seconds
  FROM calls WHERE "end" IS NULL AND CAST(start AS DATE) = DATE '2024-01-15'
), r AS (SELECT *, rank() OVER (ORDER BY elapsed_seconds DESC) AS rank FROM a)
SELECT r.id, r.user_id, cp.name AS Skill, r.elapsed_seconds, CAST(r.rank AS INTEGER) AS rank
FROM r LEFT JOIN campaigns cp ON r.campaign_id = cp.id WHERE r.rank <= 20
"""


# --- approximate aggregates ---------------------------------------------------------

def distinct_estimate(c, lg_config_k: int = 14):
    """Estimated number of distinct non-NULL values of ``c`` (an aggregate).

    Built on Spark's DataSketches HLL sketch: small sets are kept as exact
    26-bit hash coupons, so small counts are practically exact, and large ones
    have a relative standard error of about 1.04 / sqrt(2 ** lg_config_k)
    (0.8% at the default).  Sketches are small and mergeable, so the same
    aggregate can be rolled up without revisiting the rows.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k))


def approx_distinct_callers(calls: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per campaign and day: estimated distinct phone numbers and exact call count.

    Sketches skip empty text, so every number gets a prefix and an empty one counts too.
    """
    return (calls.groupBy("campaign_id", day_of(F.col("start")).alias("day"))
            .agg(distinct_estimate(F.concat(F.lit("+"), "phone_number"), lg_config_k).alias("distinct_callers"),
                 F.count(F.lit(1)).alias("calls")))


def approx_talk_time_quantiles(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per campaign: completed calls and approximate median and 90th percentile of talk time."""
    talk = seconds_between(F.col("start"), F.col("end"))
    q = F.percentile_approx(talk, [0.5, 0.9], accuracy)
    return (calls.where(_completed())
            .groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("completed"), q.alias("_q"))
            .select("campaign_id", "completed", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_active_agents_hourly(calls: DataFrame, transfers: DataFrame, campaigns: DataFrame,
                                operations: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per operation and start hour: exact call count and estimated distinct handling accounts.

    Call rows and transfer rows are stacked and counted in one aggregation; the
    sketch ignores NULL accounts.
    """
    dims = call_dimensions(campaigns, operations).select("campaign_id", "Campana")
    legs = calls.select(F.col("id").alias("call_id"), "user_id", "start", "campaign_id")
    owners = legs.select("user_id", "start", "campaign_id", F.lit(True).alias("_is_call"))
    received = (transfers.select("call_id", "user_id")
                .join(legs.select("call_id", "start", "campaign_id"), "call_id")
                .select("user_id", "start", "campaign_id", F.lit(False).alias("_is_call")))
    return (owners.unionByName(received)
            .join(dims, "campaign_id", "left")
            .groupBy("Campana", floor_to_minutes(F.col("start"), 60).alias("hour"))
            .agg(F.count_if(F.col("_is_call")).alias("calls"),
                 distinct_estimate(F.col("user_id"), lg_config_k).alias("active_accounts")))


def exact_active_agents_hourly(calls: DataFrame, transfers: DataFrame, campaigns: DataFrame,
                               operations: DataFrame) -> DataFrame:
    """The exact counterpart of ``approx_active_agents_hourly``, for checking the estimates."""
    dims = call_dimensions(campaigns, operations).select("campaign_id", "Campana")
    legs = calls.select(F.col("id").alias("call_id"), "user_id", "start", "campaign_id")
    received = (transfers.select("call_id", "user_id")
                .join(legs.select("call_id", "start", "campaign_id"), "call_id"))
    return (legs.drop("call_id").withColumn("_is_call", F.lit(True))
            .unionByName(received.drop("call_id").withColumn("_is_call", F.lit(False)))
            .join(dims, "campaign_id", "left")
            .groupBy("Campana", floor_to_minutes(F.col("start"), 60).alias("hour"))
            .agg(F.count_if(F.col("_is_call")).alias("calls"),
                 F.count_distinct("user_id").alias("active_accounts")))


# --- forecasting --------------------------------------------------------------------

def call_volume_forecast(calls: DataFrame, as_of=DEFAULT_AS_OF, history_days: int = 7,
                         minutes: int = 15) -> DataFrame:
    """Expected call arrivals per campaign and ``minutes`` interval of the day after ``as_of``.

    The forecast for a slot of the day is the mean arrivals in that slot over the
    ``history_days`` complete days before ``as_of``'s day, days without calls
    counting as zero.  Only slots with history are emitted.
    """
    today = F.to_date(instant(as_of))
    first_day = F.date_sub(today, history_days)
    slot = floor_to_minutes(F.col("start"), minutes)
    seconds_into_day = F.timestamp_diff("SECOND", F.to_date(F.col("start")).cast("timestamp_ntz"), slot)
    history = (calls.where((F.col("start") >= first_day.cast("timestamp_ntz"))
                           & (F.col("start") < today.cast("timestamp_ntz")))
               .groupBy("campaign_id", seconds_into_day.alias("slot_seconds"))
               .agg(F.count(F.lit(1)).alias("history_calls"),
                    F.count_distinct(day_of(F.col("start"))).alias("days_with_calls")))
    target = F.date_add(today, 1).cast("timestamp_ntz")
    return history.select(
        "campaign_id",
        (target + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("slot_seconds").cast("decimal(18,6)")))
        .alias("interval_start"),
        (F.col("history_calls") / F.lit(float(history_days))).alias("forecast_calls"),
        "history_calls", "days_with_calls")
