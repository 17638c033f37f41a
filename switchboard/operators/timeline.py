"""Per-person timelines: state spells through the day and occupancy.

A person's activity is a set of intervals: calls they handled (as owner or
transfer target, through any of their accounts), pauses by kind, clocked
working time, and planned shifts.  Sweeping their start (+1) and end (-1)
events gives, at every change point, how many intervals of each kind are open,
hence the state of the segment that starts there:

    on a call  >  paused  >  available (clocked in)  >  offline (inside a
    planned shift, not clocked in)

A paused segment shows, among the pause kinds open at that time, the one
started most recently (overlapping pauses are rare data errors).

Time covered by none of them is not part of any spell.  Intervals are cut at
midnight so every spell belongs to one day, open intervals run until ``as_of``,
and nothing after ``as_of`` is counted.

All of a person's day is put in order at once: intervals are dealt out by person and day in one shuffle,
which every later step keeps. A day of one person is all that a task has to sort together. The number of
tasks follows the number of records, since each holds its share in memory several times over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.config import DEFAULT_AS_OF, WORKING_SHIFT_LABEL
from switchboard.functions.clock import floor_to_minutes, instant
from switchboard.functions.text import label_is
from switchboard.operators.calls import handled_calls
from switchboard.operators.tasks import tasks_for
from switchboard.operators.workforce import completed_pauses, planned_shifts, shift_types, with_record_times

KINDS = ("call", "pause", "work", "shift")
_DAY = ("person_id", "day")
RECORDS_PER_TASK = 100_000


# --- intervals ------------------------------------------------------------------------

def _day_end(start: F.Column) -> F.Column:
    """Where a call or clock record that was never closed ends: at midnight, when the live board drops it too."""
    return F.to_date(start).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")


def person_calls(t) -> DataFrame:
    """``person_id, call_id, a, b``: the calls that put each person on a call, through any of their accounts."""
    accounts = t.usersv2.where(F.col("rrhh_id").isNotNull()).select(
        F.col("id").alias("user_id"), F.col("rrhh_id").alias("person_id"))
    return handled_calls(t.calls, t.transfers).join(accounts, "user_id").select(
        "person_id", "call_id", F.col("start").alias("a"), F.coalesce(F.col("end"), _day_end(F.col("start"))).alias("b"))


def activity_intervals(t, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``(person_id, kind, label, a, b)``: every activity interval, cut at ``as_of``.

    Calls reach a person through the HR key of the account that handled them;
    clock records and shifts through the shift's person.
    """
    now = instant(as_of)
    calls = person_calls(t).select("person_id", F.lit("call").alias("kind"), F.lit(None).cast("string").alias("label"), "a", "b")
    shifts = t.schedule.select(F.col("id").alias("schedule_id"), F.col("user_id").alias("person_id"))
    clock = t.ciu.repartition(tasks_for(t.ciu), *t.ciu.columns).distinct()
    records = (with_record_times(clock).join(shift_types(t.schedule_types), "schedule_type_id")
               .join(shifts, "schedule_id")
               .where(F.col("person_id").isNotNull() & F.col("started_at").isNotNull())
               .where(F.col("date_end").isNull() | F.col("hour_end").isNull() | F.col("ended_at").isNotNull()))
    working = label_is(F.col("type_name"), WORKING_SHIFT_LABEL)
    clocked = records.select(
        "person_id", F.when(working, F.lit("work")).otherwise(F.lit("pause")).alias("kind"),
        F.when(~working, F.col("type_name")).alias("label"),
        F.col("started_at").alias("a"), F.coalesce(F.col("ended_at"), _day_end(F.col("started_at"))).alias("b"))
    planned = planned_shifts(t.schedule).select(
        "person_id", F.lit("shift").alias("kind"), F.lit(None).cast("string").alias("label"),
        F.col("started_at").alias("a"), F.col("ended_at").alias("b"))
    return (calls.unionByName(clocked).unionByName(planned)
            .select("person_id", "kind", "label", "a", F.least(F.col("b"), now).alias("b"))
            .where(F.col("a").isNotNull() & (F.col("b") > F.col("a"))))


def _by_day(intervals: DataFrame) -> DataFrame:
    """Cut intervals at midnight: one row per day an interval touches."""
    last_instant = F.col("b") - F.expr("INTERVAL 1 MICROSECOND")
    days = F.sequence(F.to_date("a"), F.to_date(last_instant))
    cut = intervals.select("*", F.explode(days).alias("day"))
    day_start = F.col("day").cast("timestamp_ntz")
    return cut.select("person_id", "day", "kind", "label",
                      F.greatest(F.col("a"), day_start).alias("a"),
                      F.least(F.col("b"), day_start + F.expr("INTERVAL 1 DAY")).alias("b"))


# --- segments and spells --------------------------------------------------------------

def pause_labels(schedule_types: DataFrame) -> list[str]:
    """The distinct pause kinds (shift types other than the working shift), from the small lookup."""
    rows = (schedule_types.where(~label_is(F.col("name"), WORKING_SHIFT_LABEL))
            .select("name").distinct().collect())
    return sorted(r.name for r in rows)


def sweep_tasks(t) -> int:
    """How many tasks put the activity of ``t`` in order."""
    return tasks_for(t.calls, t.transfers, t.ciu, t.schedule, per_task=RECORDS_PER_TASK)


def state_segments(intervals: DataFrame, labels: Sequence[str], tasks: int | None = None) -> DataFrame:
    """Elementary segments ``[at, until)`` per person and day with the open count of each kind.

    Pause kinds are tracked separately (one open count and one latest start per
    kind in ``labels``), so a segment inside overlapping pauses shows, among the
    kinds open, the one whose latest start is most recent. ``tasks`` share the work, by default
    as many as the session shuffles to.
    """
    pause_cols = [f"_p{i}" for i in range(len(labels))]
    start_cols = [f"_s{i}" for i in range(len(labels))]
    is_start = F.col("_d") == 1
    events = (_by_day(intervals).repartition(*([tasks] if tasks else []), *_DAY)
              .select(*_DAY, "kind", "label", F.explode(F.array(
                  F.struct(F.col("a").alias("at"), F.lit(1).alias("_d")), F.struct(F.col("b").alias("at"), F.lit(-1).alias("_d")))).alias("e"))
              .select(*_DAY, "kind", "label", "e.*"))
    sums = [F.sum(F.when(F.col("kind") == k, F.col("_d")).otherwise(F.lit(0))).alias(k) for k in KINDS]
    sums += [F.sum(F.when((F.col("kind") == "pause") & (F.col("label") == label), F.col("_d"))
                   .otherwise(F.lit(0))).alias(p) for label, p in zip(labels, pause_cols)]
    starts = [F.max(F.when((F.col("kind") == "pause") & (F.col("label") == label) & is_start, F.col("at")))
              .alias(s) for label, s in zip(labels, start_cols)]
    in_order = Window.partitionBy(*_DAY).orderBy("at")
    bounded = events.groupBy(*_DAY, "at").agg(*sums, *starts).select(
        *_DAY, "at", F.lead("at").over(in_order).alias("until"), *[F.sum(c).over(in_order).alias(f"{c}_open") for c in (*KINDS, *pause_cols)],
        *[F.last(c, ignorenulls=True).over(in_order).alias(f"{c}_last") for c in start_cols])
    latest_open = F.array_max(F.array(*[F.when(F.col(f"{p}_open") > 0, F.struct(F.col(f"{s}_last").alias("t"),
                                                                         F.lit(label).alias("k")))
                               for label, p, s in zip(labels, pause_cols, start_cols)])) if labels else None
    state = (F.when(F.col("call_open") > 0, F.lit("on_call"))
             .when(F.col("pause_open") > 0, F.lit("paused"))
             .when(F.col("work_open") > 0, F.lit("available"))
             .when(F.col("shift_open") > 0, F.lit("offline")))
    kind = (F.when((F.col("call_open") == 0) & (F.col("pause_open") > 0), latest_open.getField("k"))
            if labels else F.lit(None).cast("string"))
    return (bounded.where(F.col("until").isNotNull())
            .select("person_id", "day", "at", "until", *[f"{k}_open" for k in KINDS],
                    state.alias("state"), kind.alias("pause_kind")))


def spells_from_segments(segments: DataFrame) -> DataFrame:
    """Merge consecutive segments with the same state and pause kind into spells."""
    group, in_order = list(_DAY), Window.partitionBy(*_DAY).orderBy("at")
    goes_on = (F.col("state").eqNullSafe(F.lag("state").over(in_order)) & F.col("pause_kind").eqNullSafe(F.lag("pause_kind").over(in_order))
               & F.col("at").eqNullSafe(F.lag("until").over(in_order)))
    numbered = segments.withColumn("_new", (~goes_on).cast("int")).withColumn("_new_open", F.sum("_new").over(in_order))
    return (numbered.where(F.col("state").isNotNull())
            .groupBy(*group, F.col("_new_open").alias("spell"))
            .agg(F.first("state").alias("state"), F.first("pause_kind").alias("pause_kind"),
                 F.min("at").alias("spell_start"), F.max("until").alias("spell_end"))
            .select(*group, "state", "pause_kind", "spell_start", "spell_end",
                    F.timestamp_diff("MICROSECOND", F.col("spell_start"), F.col("spell_end"))
                    .alias("_us"))
            .select("person_id", "day", "state", "pause_kind", "spell_start", "spell_end",
                    (F.col("_us") / F.lit(1_000_000.0)).alias("seconds")))


def agent_state_intervals(t, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per person and day, the spells of state (on_call, paused with its kind, available, offline)."""
    return spells_from_segments(state_segments(activity_intervals(t, as_of), pause_labels(t.schedule_types), sweep_tasks(t)))


def occupancy_daily(t, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per person and day: clocked time, pauses within it, talk time within it, and occupancy.

    Occupancy is talk time while clocked in divided by clocked time less pauses
    (pauses overlapping a call count as talk); NULL when that is not positive.
    """
    segments = state_segments(activity_intervals(t, as_of), pause_labels(t.schedule_types), sweep_tasks(t))
    length = F.timestamp_diff("MICROSECOND", F.col("at"), F.col("until")) / F.lit(1_000_000.0)
    clocked = F.col("work_open") > 0

    def total(cond: Column):
        return F.sum(F.when(cond, length).otherwise(F.lit(0.0)))

    daily = (segments.groupBy("person_id", "day")
             .agg(total(clocked).alias("clocked_seconds"),
                  total(clocked & (F.col("state") == "paused")).alias("pause_seconds"),
                  total(clocked & (F.col("state") == "on_call")).alias("talk_seconds")))
    net = F.col("clocked_seconds") - F.col("pause_seconds")
    return (daily.where(F.col("clocked_seconds") > 0)
            .select("person_id", "day", "clocked_seconds", "pause_seconds", "talk_seconds",
                    F.when(net > 0, F.col("talk_seconds") / net).alias("occupancy")))


# --- reports on the timelines ---------------------------------------------------------

def staffing_outlook(t, as_of=DEFAULT_AS_OF, minutes: int = 15, days: int = 7) -> DataFrame:
    """For each interval of the day after ``as_of``: people planned, and how many are usually on a call or paused then.

    The usual numbers are means over the ``days`` days before that of ``as_of``. A spell is shared out over the intervals
    it crosses, so they count people by the time they spend. ``spare`` is what remains of those planned.
    Of a person's shifts that overlap, each adds only the intervals that earlier ones leave free, so people count once.
    """
    today = F.to_date(instant(as_of))
    step, first = F.expr(f"INTERVAL {minutes} MINUTES"), F.date_add(today, 1).cast("timestamp_ntz")
    slots = t.usersv2.sparkSession.range(24 * 60 // minutes).select(
        F.col("id").alias("slot"), (first + F.make_dt_interval(mins=F.col("id").cast("int") * minutes)).alias("interval_start"))

    def slot(at: Column) -> Column:
        return F.floor((F.hour(at) * 60 + F.minute(at)) / minutes)

    last = first + F.expr("INTERVAL 1 DAY") - step
    shifts = planned_shifts(t.schedule).where((F.col("started_at") <= last) & (F.col("ended_at") >= first) & (F.col("ended_at") >= F.col("started_at")))
    per_slot = minutes * 60 * 1_000_000
    spans = shifts.select("person_id", F.ceil(F.timestamp_diff("MICROSECOND", first, F.greatest("started_at", first)) / per_slot).alias("a"),
                          F.floor(F.timestamp_diff("MICROSECOND", first, F.least("ended_at", last)) / per_slot).alias("b"))
    earlier = Window.partitionBy("person_id").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    planned = (spans.withColumn("a", F.greatest("a", F.max("b").over(earlier) + 1)).where("a <= b")
               .select(F.explode(F.sequence("a", "b")).alias("slot")).groupBy("slot").agg(F.count(F.lit(1)).alias("planned")))
    spells = agent_state_intervals(t, as_of).where(F.col("state").isin("on_call", "paused") & (F.col("day") < today) & (F.col("day") >= F.date_sub(today, days)))
    parts = spells.select("state", "spell_start", "spell_end", F.explode(F.sequence(
        floor_to_minutes(F.col("spell_start"), minutes), F.col("spell_end") - F.expr("INTERVAL 1 MICROSECOND"), step)).alias("at"))
    length = F.timestamp_diff("MICROSECOND", F.greatest("at", "spell_start"), F.least(F.col("at") + step, "spell_end"))
    usual = parts.groupBy(slot(F.col("at")).alias("slot")).agg(
        *[(F.sum(F.when(F.col("state") == state, length).otherwise(0)) / (days * minutes * 60 * 1_000_000.0)).alias(state) for state in ("on_call", "paused")])
    return (slots.join(planned, "slot", "left").join(usual, "slot", "left").na.fill(0)
            .select("interval_start", "planned", "on_call", "paused", (F.col("planned") - F.col("on_call") - F.col("paused")).alias("spare")))


def pause_call_overlaps(t, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pauses during which their person was on a call, with the number of calls and the time within them.

    Calls at the same time count once in ``call_seconds``. Pauses and calls meet by person and day.
    """
    def by_day(rows: DataFrame, a: str, b: str) -> DataFrame:
        return rows.withColumn("day", F.explode(F.sequence(F.to_date(a), F.to_date(b))))

    pause = ["person_id", "schedule_id", "schedule_type_id", "pause_type", "created_at", "started_at", "ended_at"]
    pauses = completed_pauses(t.ciu, t.schedule_types, t.schedule).withColumnRenamed("type_name", "pause_type").select(*pause)
    calls = person_calls(t).withColumn("b", F.least("b", instant(as_of))).where("b > a")
    shared = (by_day(pauses, "started_at", "ended_at").join(by_day(calls, "a", "b"), list(_DAY))
              .where("a < ended_at AND b > started_at AND ended_at > started_at")
              .select(*pause, "call_id", F.greatest("a", "started_at").alias("a"), F.least("b", "ended_at").alias("b")).distinct())
    earlier = Window.partitionBy(*pause).orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("a"), F.coalesce(F.max("b").over(earlier), F.col("a")))     # not yet covered by other calls
    return (shared.withColumn("us", F.greatest(F.timestamp_diff("MICROSECOND", fresh, F.col("b")), F.lit(0)))
            .groupBy(*pause).agg(F.size(F.collect_set("call_id")).cast("long").alias("calls"), (F.sum("us") / 1_000_000.0).alias("call_seconds")))


_HOUR_RE = "'([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'"

PAUSE_CALL_OVERLAPS_SQL = f"""
WITH records AS (
  SELECT DISTINCT * FROM ciu WHERE regexp_full_match(hour_start, {_HOUR_RE}) AND regexp_full_match(hour_end, {_HOUR_RE})
), pauses AS (
  SELECT s.user_id AS person_id, r.schedule_id, r.schedule_type_id, st.name AS pause_type, r.created_at,
         r.date_start + CAST(r.hour_start AS TIME) AS started_at, r.date_end + CAST(r.hour_end AS TIME) AS ended_at
  FROM records r JOIN schedule_types st ON r.schedule_type_id = st.id JOIN schedule s ON r.schedule_id = s.id
  WHERE lower(strip_accents(st.name)) <> 'jornada laboral' AND s.user_id IS NOT NULL
), handled AS (
  SELECT id, user_id, start, "end" FROM calls
  UNION SELECT c.id, t.user_id, c.start, c."end" FROM transfers t JOIN calls c ON t.call_id = c.id
), talks AS (
  SELECT DISTINCT u.rrhh_id AS person_id, h.id, h.start AS a,
         least(coalesce(h."end", CAST(h.start AS DATE) + INTERVAL 1 DAY), TIMESTAMP '2024-01-15 18:00:00') AS b
  FROM handled h JOIN usersv2 u ON h.user_id = u.id
), shared AS (
  SELECT p.*, t.id, greatest(t.a, started_at) AS a, least(t.b, ended_at) AS b
  FROM pauses p JOIN talks t ON p.person_id = t.person_id AND t.a < ended_at AND t.b > started_at AND t.b > t.a AND ended_at > started_at
), fresh AS (
  SELECT *, greatest(a, coalesce(max(b) OVER (PARTITION BY schedule_id, schedule_type_id, created_at, started_at, ended_at
                                              ORDER BY a, b, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), a)) AS since FROM shared
)
SELECT person_id, schedule_id, schedule_type_id, pause_type, created_at, started_at, ended_at, count(DISTINCT id) AS calls,
       sum(greatest(0, datediff('microsecond', since, b))) / 1e6 AS call_seconds
FROM fresh GROUP BY ALL
"""
