"""Workforce reports over the clock-in/out records and planned shifts: enriched
clock facts, pause time, pauses running too long or left open, schedule
adherence, hourly coverage, and who is scheduled but not connected (or the
reverse).

Clock records carry no key and repeat; reports that count records first reduce
them to distinct rows.  Hours are text and are read as timestamps only when
they are exactly ``HH:MM:SS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.config import (DEFAULT_AS_OF, DEFAULT_PAUSE_LIMIT_SECONDS, PAUSE_LIMIT_SECONDS,
                                PLACEHOLDER_HOUR, WORKING_SHIFT_LABEL, WORKING_SHIFT_TYPE_ID)
from switchboard.functions.clock import date_hour_timestamp, floor_to_minutes, instant, text_timestamp
from switchboard.functions.durations import elapsed_seconds, seconds_between
from switchboard.functions.text import label_is, person_name
from switchboard.operators import relations as R

_HOUR_RE = "'([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'"


def shift_types(schedule_types: DataFrame) -> DataFrame:
    """The shift-type lookup as ``(schedule_type_id, type_name)``."""
    return schedule_types.select(F.col("id").alias("schedule_type_id"), F.col("name").alias("type_name"))


def _is_open() -> Column:
    return F.col("date_end").isNull() | F.col("hour_end").isNull()


def with_record_times(df: DataFrame) -> DataFrame:
    """Add ``started_at`` and ``ended_at``: the date and hour columns read as timestamps."""
    return (df.withColumn("started_at", date_hour_timestamp(F.col("date_start"), F.col("hour_start")))
            .withColumn("ended_at", date_hour_timestamp(F.col("date_end"), F.col("hour_end"))))


def clock_record_facts(ciu: DataFrame, schedule_types: DataFrame, schedule: DataFrame,
                       candidates: DataFrame) -> DataFrame:
    """Every clock record (repeats kept) with its type, shift, person, parsed times and entry delay."""
    shifts = schedule.select(F.col("id").alias("schedule_id"), F.col("user_id").alias("person_id"))
    people = candidates.select(F.col("id").alias("person_id"), F.col("id_number").alias("Cedula"))
    return (with_record_times(ciu)
            .join(shift_types(schedule_types), "schedule_type_id", "left")
            .join(shifts, "schedule_id", "left")
            .join(people, "person_id", "left")
            .select("schedule_id", "schedule_type_id", "type_name",
                    label_is(F.col("type_name"), WORKING_SHIFT_LABEL).alias("is_working_shift"),
                    "person_id", "Cedula", "started_at", "ended_at",
                    _is_open().alias("is_open"), "created_at",
                    seconds_between(F.col("started_at"), F.col("created_at")).alias("entry_delay_seconds")))


CLOCK_RECORD_FACTS_SQL = f"""
WITH r AS (
  SELECT c.*,
    CASE WHEN regexp_full_match(c.hour_start, {_HOUR_RE})
         THEN c.date_start + CAST(c.hour_start AS TIME) END AS started_at,
    CASE WHEN c.date_end IS NOT NULL AND regexp_full_match(c.hour_end, {_HOUR_RE})
         THEN c.date_end + CAST(c.hour_end AS TIME) END AS ended_at
  FROM ciu c
)
SELECT r.schedule_id, r.schedule_type_id, st.name AS type_name,
       lower(strip_accents(st.name)) = 'jornada laboral' AS is_working_shift,
       s.user_id AS person_id, p.id_number AS Cedula, r.started_at, r.ended_at,
       (r.date_end IS NULL OR r.hour_end IS NULL) AS is_open, r.created_at,
       datediff('microsecond', r.started_at, r.created_at) / 1000000.0 AS entry_delay_seconds
FROM r LEFT JOIN schedule_types st ON r.schedule_type_id = st.id
LEFT JOIN schedule s ON r.schedule_id = s.id
LEFT JOIN candidates p ON s.user_id = p.id
"""


def completed_pauses(ciu: DataFrame, schedule_types: DataFrame, schedule: DataFrame) -> DataFrame:
    """Closed pause records with valid times, each once, with their person and the label of their kind."""
    types = shift_types(schedule_types).where(~label_is(F.col("type_name"), WORKING_SHIFT_LABEL))
    shifts = schedule.select(F.col("id").alias("schedule_id"), F.col("user_id").alias("person_id"))
    closed = ciu.where(F.col("date_end").isNotNull() & F.col("hour_end").isNotNull()).distinct()
    return (with_record_times(closed)
            .where(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
                   & (F.col("ended_at") >= F.col("started_at")))
            .join(types, "schedule_type_id")
            .join(shifts, "schedule_id")
            .where(F.col("person_id").isNotNull()))


def pause_time_daily(ciu: DataFrame, schedule_types: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per person, start day and pause label: completed pauses, their total and longest length."""
    pauses = completed_pauses(ciu, schedule_types, schedule).withColumn(
        "seconds", F.timestamp_diff("SECOND", F.col("started_at"), F.col("ended_at")))
    return (pauses.groupBy("person_id", F.col("date_start").alias("day"), F.col("type_name").alias("pause_type"))
            .agg(F.count(F.lit(1)).alias("pauses"),
                 F.sum("seconds").cast("long").alias("pause_seconds"),
                 F.max("seconds").cast("long").alias("longest_seconds")))


PAUSE_TIME_DAILY_SQL = f"""
WITH r AS (
  SELECT DISTINCT * FROM ciu WHERE date_end IS NOT NULL AND hour_end IS NOT NULL
), t AS (
  SELECT r.*, s.user_id AS person_id, st.name AS pause_type,
    CASE WHEN regexp_full_match(r.hour_start, {_HOUR_RE}) THEN r.date_start + CAST(r.hour_start AS TIME) END AS a,
    CASE WHEN regexp_full_match(r.hour_end, {_HOUR_RE}) THEN r.date_end + CAST(r.hour_end AS TIME) END AS b
  FROM r JOIN schedule_types st ON r.schedule_type_id = st.id
  JOIN schedule s ON r.schedule_id = s.id
  WHERE lower(strip_accents(st.name)) <> 'jornada laboral' AND s.user_id IS NOT NULL
)
SELECT person_id, date_start AS day, pause_type, count(*) AS pauses,
       sum(datediff('second', a, b)) AS pause_seconds, max(datediff('second', a, b)) AS longest_seconds
FROM t WHERE a IS NOT NULL AND b IS NOT NULL AND b >= a
GROUP BY ALL
"""


def pause_limit_seconds(kind: Column) -> Column:
    """Allowed length of a pause by kind, matched ignoring case and accents."""
    expr = None
    for label, seconds in PAUSE_LIMIT_SECONDS.items():
        expr = (F.when(label_is(kind, label), F.lit(seconds)) if expr is None
                else expr.when(label_is(kind, label), F.lit(seconds)))
    return expr.otherwise(F.lit(DEFAULT_PAUSE_LIMIT_SECONDS)).cast("long")


def long_open_pauses(ciu: DataFrame, schedule_types: DataFrame, schedule: DataFrame, candidates: DataFrame,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open pauses today that have run longer than their kind allows."""
    return overrunning_pauses(
        R.agents_paused(ciu, schedule_types, schedule, candidates, as_of).distinct(), as_of)


def overrunning_pauses(paused: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The rows of ``paused`` (``agents_paused`` columns) whose elapsed time exceeds their limit."""
    started = text_timestamp(F.col("fecha_inicio_pausa"))
    return (paused.where(started.isNotNull())
            .select("id_candidates", "Cedula", "Nombre", "Estado", "fecha_inicio_pausa",
                    elapsed_seconds(started, as_of).alias("elapsed_seconds"),
                    pause_limit_seconds(F.col("Estado")).alias("limit_seconds"))
            .where(F.col("elapsed_seconds") > F.col("limit_seconds")))


LONG_OPEN_PAUSES_SQL = f"""
WITH p AS (
  SELECT DISTINCT q.id AS id_candidates,
         strftime(c.date_start, '%Y-%m-%d') || ' ' || c.hour_start AS fecha_inicio_pausa,
         c.date_end, c.hour_end,
         upper(q.first_name || ' ' || q.middle_name || ' ' || q.last_name || ' ' || q.second_last_name) AS Nombre,
         q.id_number AS Cedula, st.name AS Estado,
         CASE WHEN regexp_full_match(c.hour_start, {_HOUR_RE})
              THEN c.date_start + CAST(c.hour_start AS TIME) END AS started
  FROM ciu c JOIN schedule_types st ON c.schedule_type_id = st.id
  LEFT JOIN schedule s ON c.schedule_id = s.id
  LEFT JOIN candidates q ON s.user_id = q.id
  WHERE lower(strip_accents(st.name)) <> 'jornada laboral'
    AND (c.date_end IS NULL OR c.hour_end IS NULL) AND c.date_start = DATE '2024-01-15'
), e AS (
  SELECT *,
    CAST(round_even(datediff('microsecond', started, TIMESTAMP '2024-01-15 18:00:00') / 1000000.0, 0) AS BIGINT)
      AS elapsed_seconds,
    CASE lower(strip_accents(Estado)) WHEN 'break' THEN 900 WHEN 'bano' THEN 600
         WHEN 'almuerzo' THEN 3600 ELSE 1800 END AS limit_seconds
  FROM p WHERE started IS NOT NULL
)
SELECT id_candidates, Cedula, Nombre, Estado, fecha_inicio_pausa, elapsed_seconds, limit_seconds
FROM e WHERE elapsed_seconds > limit_seconds
"""


def stale_open_pauses(ciu: DataFrame, schedule_types: DataFrame, schedule: DataFrame,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct clock records of any type left open since before ``as_of``'s day."""
    today = F.to_date(instant(as_of))
    shifts = schedule.select(F.col("id").alias("schedule_id"), F.col("user_id").alias("person_id"))
    return (ciu.where(_is_open() & (F.col("date_start") < today)).distinct()
            .join(shift_types(schedule_types), "schedule_type_id", "left")
            .join(shifts, "schedule_id", "left")
            .select("schedule_id", "schedule_type_id", "type_name", "person_id", "date_start", "hour_start",
                    "created_at", F.datediff(today, F.col("date_start")).alias("days_open")))


STALE_OPEN_PAUSES_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM ciu
  WHERE (date_end IS NULL OR hour_end IS NULL) AND date_start < DATE '2024-01-15'
)
SELECT r.schedule_id, r.schedule_type_id, st.name AS type_name, s.user_id AS person_id,
       r.date_start, r.hour_start, r.created_at,
       CAST(DATE '2024-01-15' - r.date_start AS INTEGER) AS days_open
FROM r LEFT JOIN schedule_types st ON r.schedule_type_id = st.id
LEFT JOIN schedule s ON r.schedule_id = s.id
"""


def planned_shifts(schedule: DataFrame) -> DataFrame:
    """Real working shifts with a person: type 1, not a midnight placeholder, valid times."""
    return (with_record_times(schedule.where((F.col("schedule_type_id") == WORKING_SHIFT_TYPE_ID)
                                         & F.col("user_id").isNotNull()
                                         & (F.col("hour_start") != PLACEHOLDER_HOUR)))
            .where(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
            .select(F.col("id").alias("schedule_id"), F.col("user_id").alias("person_id"),
                    "date_start", "started_at", "ended_at"))


def working_records(ciu: DataFrame, schedule_types: DataFrame) -> DataFrame:
    """Distinct clock records whose type is the working shift, with their parsed times."""
    types = shift_types(schedule_types).where(label_is(F.col("type_name"), WORKING_SHIFT_LABEL)).select(
        "schedule_type_id")
    return (with_record_times(ciu.join(types, "schedule_type_id").distinct())
            .withColumn("is_open", _is_open()))


def schedule_adherence_daily(schedule: DataFrame, ciu: DataFrame, schedule_types: DataFrame) -> DataFrame:
    """Per person and day with a planned shift: planned against clocked working time."""
    planned = planned_shifts(schedule).where(F.col("ended_at") > F.col("started_at"))
    worked = (working_records(ciu, schedule_types)
              .join(planned.select("schedule_id", "person_id"), "schedule_id")
              .where(F.col("started_at").isNotNull()
                     & (F.col("is_open") | (F.col("ended_at").isNotNull()
                                            & (F.col("ended_at") >= F.col("started_at"))))))
    planned_day = (planned.groupBy("person_id", F.col("date_start").alias("day"))
                   .agg(F.sum(F.timestamp_diff("SECOND", F.col("started_at"), F.col("ended_at")))
                        .cast("long").alias("scheduled_seconds"),
                        F.min("started_at").alias("first_planned_start")))
    closed_seconds = F.when(~F.col("is_open"), F.timestamp_diff("SECOND", F.col("started_at"), F.col("ended_at")))
    worked_day = (worked.groupBy("person_id", F.col("date_start").alias("day"))
                  .agg(F.sum(closed_seconds).alias("worked_seconds"),
                       F.min("started_at").alias("first_clock_in"),
                       F.count_if(F.col("is_open")).alias("open_records")))
    return (planned_day.join(worked_day, ["person_id", "day"], "left")
            .select("person_id", "day", "scheduled_seconds",
                    F.coalesce(F.col("worked_seconds"), F.lit(0)).cast("long").alias("worked_seconds"),
                    "first_planned_start", "first_clock_in",
                    F.coalesce(F.col("open_records"), F.lit(0)).cast("long").alias("open_records")))


SCHEDULE_ADHERENCE_DAILY_SQL = f"""
WITH planned AS (
  SELECT id, user_id AS person_id, date_start AS day,
         date_start + CAST(hour_start AS TIME) AS a, date_end + CAST(hour_end AS TIME) AS b
  FROM schedule
  WHERE schedule_type_id = 1 AND user_id IS NOT NULL AND hour_start <> '00:00:00'
    AND date_end IS NOT NULL
    AND regexp_full_match(hour_start, {_HOUR_RE}) AND regexp_full_match(hour_end, {_HOUR_RE})
), p AS (SELECT * FROM planned WHERE b > a),
w AS (
  SELECT DISTINCT c.* FROM ciu c JOIN schedule_types st ON c.schedule_type_id = st.id
  WHERE lower(strip_accents(st.name)) = 'jornada laboral'
), wt AS (
  SELECT p.person_id, w.date_start AS day,
         (w.date_end IS NULL OR w.hour_end IS NULL) AS is_open,
         CASE WHEN regexp_full_match(w.hour_start, {_HOUR_RE}) THEN w.date_start + CAST(w.hour_start AS TIME) END AS a,
         CASE WHEN w.date_end IS NOT NULL AND regexp_full_match(w.hour_end, {_HOUR_RE})
              THEN w.date_end + CAST(w.hour_end AS TIME) END AS b
  FROM w JOIN p ON w.schedule_id = p.id
), wk AS (
  SELECT person_id, day, coalesce(sum(datediff('second', a, b)) FILTER (WHERE NOT is_open), 0) AS worked_seconds,
         min(a) AS first_clock_in, count(*) FILTER (WHERE is_open) AS open_records
  FROM wt WHERE a IS NOT NULL AND (is_open OR (b IS NOT NULL AND b >= a)) GROUP BY ALL
), pd AS (
  SELECT person_id, day, sum(datediff('second', a, b)) AS scheduled_seconds, min(a) AS first_planned_start
  FROM p GROUP BY ALL
)
SELECT pd.person_id, pd.day, pd.scheduled_seconds, coalesce(wk.worked_seconds, 0) AS worked_seconds,
       pd.first_planned_start, wk.first_clock_in, coalesce(wk.open_records, 0) AS open_records
FROM pd LEFT JOIN wk ON pd.person_id = wk.person_id AND pd.day = wk.day
"""


def scheduled_absent(schedule: DataFrame, candidates: DataFrame, usersv2: DataFrame,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """People scheduled now (``agents_scheduled``) with no connected phone account."""
    connected = R.agents_connected(usersv2).select(F.col("rrhh_id").alias("id_candidates"))
    return (R.agents_scheduled(schedule, candidates, as_of)
            .where(F.col("id_candidates").isNotNull())
            .join(connected, "id_candidates", "left_anti"))


SCHEDULED_ABSENT_SQL = """
WITH s AS (""" + R.AGENTS_SCHEDULED_SQL + """)
SELECT * FROM s
WHERE id_candidates IS NOT NULL AND id_candidates NOT IN (
  SELECT rrhh_id FROM usersv2
  WHERE available = 1 AND extension IS NOT NULL AND trim(extension, ' ') <> '' AND rrhh_id IS NOT NULL)
"""


def connected_unscheduled(usersv2: DataFrame, schedule: DataFrame, candidates: DataFrame,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Connected accounts whose person has no working shift covering ``as_of``."""
    scheduled = (R.agents_scheduled(schedule, candidates, as_of)
                 .where(F.col("id_candidates").isNotNull())
                 .select(F.col("id_candidates").alias("rrhh_id")).distinct())
    people = candidates.select(F.col("id").alias("rrhh_id"), F.lit(True).alias("_person"))
    return (R.agents_connected(usersv2)
            .join(scheduled, "rrhh_id", "left_anti")
            .join(people, "rrhh_id", "left")
            .select("id", "rrhh_id", "Usuario", F.coalesce(F.col("_person"), F.lit(False)).alias("has_person")))


CONNECTED_UNSCHEDULED_SQL = """
WITH s AS (""" + R.AGENTS_SCHEDULED_SQL + """)
SELECT u.id, u.rrhh_id, u.username AS Usuario,
       EXISTS (SELECT 1 FROM candidates p WHERE p.id = u.rrhh_id) AS has_person
FROM usersv2 u
WHERE u.available = 1 AND u.extension IS NOT NULL AND trim(u.extension, ' ') <> ''
  AND (u.rrhh_id IS NULL OR u.rrhh_id NOT IN (SELECT id_candidates FROM s WHERE id_candidates IS NOT NULL))
"""


def _hour_ceil(ts: Column) -> Column:
    floor = floor_to_minutes(ts, 60)
    return F.when(floor == ts, ts).otherwise(floor + F.expr("INTERVAL 1 HOUR"))


def _covered_hours(lo: Column, hi: Column) -> Column:
    """Whole hours between ``lo`` and ``hi`` (both included), as an array; empty when none."""
    first = _hour_ceil(lo)
    last = floor_to_minutes(hi, 60)
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).otherwise(
        F.array().cast("array<timestamp_ntz>"))


def shift_coverage_hourly(spark: SparkSession, schedule: DataFrame, ciu: DataFrame, schedule_types: DataFrame,
                          first="2024-01-08 00:00:00", last=DEFAULT_AS_OF) -> DataFrame:
    """For every full hour from ``first`` to ``last``: people scheduled and people clocked in.

    Each shift and record is expanded to the hourly instants it covers, clipped
    to the reporting range (so the expansion is bounded by the range, whatever
    the data), and people are counted distinctly per instant.
    """
    lo, hi = instant(first), instant(last)
    planned = planned_shifts(schedule).select(
        "person_id", F.greatest(F.col("started_at"), lo).alias("a"), F.least(F.col("ended_at"), hi).alias("b"))
    scheduled = (planned.select("person_id", F.explode(_covered_hours(F.col("a"), F.col("b"))).alias("at"))
                 .groupBy("at").agg(F.count_distinct("person_id").alias("scheduled")))
    shifts = schedule.select(F.col("id").alias("schedule_id"), F.col("user_id").alias("person_id"))
    # A closed record counts at instants strictly before its end.
    just_before_end = F.col("ended_at") - F.expr("INTERVAL 1 MICROSECOND")
    records = (working_records(ciu, schedule_types)
               .join(shifts, "schedule_id")
               .where(F.col("person_id").isNotNull() & F.col("started_at").isNotNull()
                      & (F.col("is_open") | F.col("ended_at").isNotNull()))
               .select("person_id", F.greatest(F.col("started_at"), lo).alias("a"),
                       F.when(F.col("is_open"), hi).otherwise(F.least(just_before_end, hi)).alias("b")))
    clocked = (records.select("person_id", F.explode(_covered_hours(F.col("a"), F.col("b"))).alias("at"))
               .groupBy("at").agg(F.count_distinct("person_id").alias("clocked_in")))
    hours = spark.range(1).select(F.explode(F.sequence(_hour_ceil(lo), hi, F.expr("INTERVAL 1 HOUR"))).alias("at"))
    return (hours.join(scheduled, "at", "left").join(clocked, "at", "left")
            .select("at", F.coalesce(F.col("scheduled"), F.lit(0)).alias("scheduled"),
                    F.coalesce(F.col("clocked_in"), F.lit(0)).alias("clocked_in")))


SHIFT_COVERAGE_HOURLY_SQL = f"""
WITH hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-01-08 00:00:00', TIMESTAMP '2024-01-15 18:00:00',
                                INTERVAL 1 HOUR)) AS at
), planned AS (
  SELECT user_id AS person_id, date_start + CAST(hour_start AS TIME) AS a, date_end + CAST(hour_end AS TIME) AS b
  FROM schedule
  WHERE schedule_type_id = 1 AND user_id IS NOT NULL AND hour_start <> '00:00:00' AND date_end IS NOT NULL
    AND regexp_full_match(hour_start, {_HOUR_RE}) AND regexp_full_match(hour_end, {_HOUR_RE})
), rec AS (
  SELECT s.user_id AS person_id, (c.date_end IS NULL OR c.hour_end IS NULL) AS is_open,
    CASE WHEN regexp_full_match(c.hour_start, {_HOUR_RE}) THEN c.date_start + CAST(c.hour_start AS TIME) END AS a,
    CASE WHEN c.date_end IS NOT NULL AND regexp_full_match(c.hour_end, {_HOUR_RE})
         THEN c.date_end + CAST(c.hour_end AS TIME) END AS b
  FROM ciu c JOIN schedule_types st ON c.schedule_type_id = st.id
  JOIN schedule s ON c.schedule_id = s.id
  WHERE lower(strip_accents(st.name)) = 'jornada laboral' AND s.user_id IS NOT NULL
)
SELECT h.at,
  (SELECT count(DISTINCT person_id) FROM planned p WHERE p.a <= h.at AND h.at <= p.b) AS scheduled,
  (SELECT count(DISTINCT person_id) FROM rec r
    WHERE r.a IS NOT NULL AND r.a <= h.at AND (r.is_open OR (r.b IS NOT NULL AND r.b > h.at))) AS clocked_in
FROM hours h
"""
