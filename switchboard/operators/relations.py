"""The nine source relations a refresh reads: who is connected, on a call, paused,
scheduled, when each account last finished a call, and the directories that
name accounts, people, operations and campaigns.

Each function is a pure DataFrame transformation of the raw source tables.  The
``*_SQL`` constants beside them state the same result in DuckDB SQL over the raw
tables and serve as independent checks.

Joins to lookup tables (campaigns, operations, shift types) carry no broadcast
hint: Spark broadcasts a side only when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-checks the
measured size at run time, falling back to a shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.config import (DEFAULT_AS_OF, HANDED_OVER_STATE, PLACEHOLDER_HOUR,
                                WORKING_SHIFT_LABEL, WORKING_SHIFT_TYPE_ID)
from switchboard.functions.clock import date_hour_text, instant, on_day, text_timestamp
from switchboard.functions.text import is_non_blank, label_is, person_name


# --- directories -----------------------------------------------------------------

def user_directory(usersv2: DataFrame) -> DataFrame:
    """All phone accounts, renamed for the board."""
    return usersv2.select(
        "id", "rrhh_id", "extension",
        F.col("document").alias("Cedula_usersv2"),
        F.col("username").alias("Usuario"),
        F.col("updated_at").alias("updated_at_users"),
    )


USER_DIRECTORY_SQL = """
SELECT id, rrhh_id, extension, document AS Cedula_usersv2, username AS Usuario,
       updated_at AS updated_at_users
FROM usersv2
"""


def agents_connected(usersv2: DataFrame) -> DataFrame:
    """Accounts logged in to the phone system (``available = 1``) with a usable extension.

    Accounts sharing a document or HR key all stay: nothing is deduplicated.
    """
    return user_directory(usersv2.where((F.col("available") == 1) & is_non_blank(F.col("extension"))))


AGENTS_CONNECTED_SQL = """
SELECT id, rrhh_id, extension, document AS Cedula_usersv2, username AS Usuario,
       updated_at AS updated_at_users
FROM usersv2
WHERE available = 1 AND extension IS NOT NULL AND trim(extension, ' ') <> ''
"""


def person_directory(candidates: DataFrame) -> DataFrame:
    """All HR person records with their document and upper-case full name."""
    return candidates.select(
        F.col("id").alias("id_candidates"),
        person_name().alias("Nombre"),
        F.col("id_number").alias("Cedula"),
    )


PERSON_DIRECTORY_SQL = """
SELECT id AS id_candidates,
       upper(first_name || ' ' || middle_name || ' ' || last_name || ' ' || second_last_name) AS Nombre,
       id_number AS Cedula
FROM candidates
"""


def user_operations(operation_user: DataFrame, operations: DataFrame) -> DataFrame:
    """Each membership row (repeats and NULL accounts kept) with its operation's name."""
    ops = operations.select(F.col("id").alias("operation_id"), F.col("name").alias("Campana"))
    return (operation_user.join(ops, "operation_id", "left")
            .select(F.col("user_id").alias("user_id_operation"), "Campana"))


USER_OPERATIONS_SQL = """
SELECT ou.user_id AS user_id_operation, o.name AS Campana
FROM operation_user ou LEFT JOIN operations o ON ou.operation_id = o.id
"""


def campaign_directory(campaigns: DataFrame) -> DataFrame:
    """All campaigns as skills, with their operation id as stored."""
    return campaigns.select("id", F.col("name").alias("Skill"), "operation_id")


CAMPAIGN_DIRECTORY_SQL = "SELECT id, name AS Skill, operation_id FROM campaigns"


def call_dimensions(campaigns: DataFrame, operations: DataFrame) -> DataFrame:
    """``campaign_id -> (Skill, Campana)``: a campaign's name and its operation's name."""
    ops = operations.select(F.col("id").alias("operation_id"), F.col("name").alias("Campana"))
    dims = (campaigns.select(F.col("id").alias("campaign_id"), F.col("name").alias("Skill"), "operation_id")
            .join(ops, "operation_id", "left")
            .select("campaign_id", "Skill", "Campana"))
    return dims


# --- live relations --------------------------------------------------------------

def active_calls(calls: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Calls not ended whose start is on ``as_of``'s day (a start after ``as_of`` still counts)."""
    return calls.where(F.col("end").isNull() & on_day(F.col("start"), as_of))


def agents_on_call(calls: DataFrame, transfers: DataFrame, campaigns: DataFrame, operations: DataFrame,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accounts on a call begun today and not ended.

    Each active call contributes its owner unless the call was handed over
    (state 3, or an unknown state), plus every account it was transferred to in
    any state.  Rows are distinct over the five output columns.
    """
    active = active_calls(calls, as_of).select(
        F.col("id").alias("call_id"), "user_id", "state_id", "start",
        F.col("phone_number").alias("Telefono"), "campaign_id")
    owners = (active.where(F.col("user_id").isNotNull() & (F.col("state_id") != HANDED_OVER_STATE))
              .select("user_id", "start", "Telefono", "campaign_id"))
    targets = (transfers.where(F.col("user_id").isNotNull())
               .join(active.drop("user_id", "state_id"), "call_id")
               .select("user_id", "start", "Telefono", "campaign_id"))
    return (owners.unionByName(targets)
            .join(call_dimensions(campaigns, operations), "campaign_id", "left")
            .select("user_id", "start", "Telefono", "Campana", "Skill")
            .distinct())


AGENTS_ON_CALL_SQL = """
WITH active AS (
  SELECT * FROM calls
  WHERE "end" IS NULL AND CAST(start AS DATE) = DATE '2024-01-15'
), dims AS (
  SELECT c.id AS campaign_id, c.name AS Skill, o.name AS Campana
  FROM campaigns c LEFT JOIN operations o ON c.operation_id = o.id
), rows AS (
  SELECT user_id, start, phone_number, campaign_id FROM active
  WHERE user_id IS NOT NULL AND state_id <> 3
  UNION ALL
  SELECT t.user_id, a.start, a.phone_number, a.campaign_id
  FROM transfers t JOIN active a ON t.call_id = a.id
  WHERE t.user_id IS NOT NULL
)
SELECT DISTINCT r.user_id, r.start, r.phone_number AS Telefono, d.Campana, d.Skill
FROM rows r LEFT JOIN dims d ON r.campaign_id = d.campaign_id
"""


def last_activity(calls: DataFrame, transfers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each account's latest call end on ``as_of``'s day, over owned and transferred calls.

    Owned and transferred ends are stacked and reduced in one aggregation, which
    Spark splits into a map-side partial max and a final max, so the dialer
    account's many calls are pre-reduced before the shuffle.
    """
    ended = calls.where(F.col("end").isNotNull() & on_day(F.col("end"), as_of)).select("id", "user_id", "end")
    owned = ended.where(F.col("user_id").isNotNull()).select("user_id", "end")
    via = (transfers.where(F.col("user_id").isNotNull())
           .join(ended.select(F.col("id").alias("call_id"), "end"), "call_id")
           .select("user_id", "end"))
    return owned.unionByName(via).groupBy("user_id").agg(F.max("end").alias("start"))


LAST_ACTIVITY_SQL = """
WITH ended AS (
  SELECT id, user_id, "end" FROM calls
  WHERE "end" IS NOT NULL AND CAST("end" AS DATE) = DATE '2024-01-15'
), rows AS (
  SELECT user_id, "end" FROM ended WHERE user_id IS NOT NULL
  UNION ALL
  SELECT t.user_id, e."end" FROM transfers t JOIN ended e ON t.call_id = e.id
  WHERE t.user_id IS NOT NULL
)
SELECT user_id, max("end") AS start FROM rows GROUP BY user_id
"""


def paused_records(ciu: DataFrame, schedule_types: DataFrame, schedule: DataFrame, candidates: DataFrame,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """``agents_paused`` plus the clock record's ``created_at``, which orders pauses on the board."""
    types = (schedule_types.where(~label_is(F.col("name"), WORKING_SHIFT_LABEL))
             .select(F.col("id").alias("schedule_type_id"), F.col("name").alias("Estado")))
    shifts = schedule.select(F.col("id").alias("schedule_id"), F.col("user_id").alias("person_id"))
    people = candidates.select(F.col("id").alias("person_id"), F.col("id").alias("id_candidates"),
                               person_name().alias("Nombre"), F.col("id_number").alias("Cedula"))
    today = F.to_date(instant(as_of))
    open_today = ciu.where((F.col("date_start") == today)
                           & (F.col("date_end").isNull() | F.col("hour_end").isNull()))
    return (open_today.join(types, "schedule_type_id")
            .join(shifts, "schedule_id", "left")
            .join(people, "person_id", "left")
            .select("id_candidates",
                    date_hour_text(F.col("date_start"), F.col("hour_start")).alias("fecha_inicio_pausa"),
                    "date_end", "hour_end", "Nombre", "Cedula", "Estado", "created_at"))


def agents_paused(ciu: DataFrame, schedule_types: DataFrame, schedule: DataFrame, candidates: DataFrame,
                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open pause records begun today, of any known type but the working shift, with their person.

    Exact repeats of a record stay repeated; a missing shift or person gives NULLs.
    """
    return paused_records(ciu, schedule_types, schedule, candidates, as_of).drop("created_at")


AGENTS_PAUSED_SQL = """
SELECT p.id AS id_candidates,
       strftime(c.date_start, '%Y-%m-%d') || ' ' || c.hour_start AS fecha_inicio_pausa,
       c.date_end, c.hour_end,
       upper(p.first_name || ' ' || p.middle_name || ' ' || p.last_name || ' ' || p.second_last_name) AS Nombre,
       p.id_number AS Cedula, st.name AS Estado
FROM ciu c
JOIN schedule_types st ON c.schedule_type_id = st.id
LEFT JOIN schedule s ON c.schedule_id = s.id
LEFT JOIN candidates p ON s.user_id = p.id
WHERE lower(strip_accents(st.name)) <> 'jornada laboral'
  AND (c.date_end IS NULL OR c.hour_end IS NULL)
  AND c.date_start = DATE '2024-01-15'
"""


def agents_scheduled(schedule: DataFrame, candidates: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """People whose working shift covers ``as_of``, both ends included; placeholder shifts excluded.

    The day bounds on the raw date columns are implied by the covering test and
    let the scan skip row groups of other days.
    """
    now = instant(as_of)
    today = F.to_date(now)
    shifts = (schedule
              .where((F.col("schedule_type_id") == WORKING_SHIFT_TYPE_ID)
                     & (F.col("hour_start") != PLACEHOLDER_HOUR)
                     & (F.col("date_start") <= today) & (F.col("date_end") >= today))
              .withColumn("fecha_inicio", date_hour_text(F.col("date_start"), F.col("hour_start")))
              .withColumn("fecha_fin", date_hour_text(F.col("date_end"), F.col("hour_end")))
              .where((text_timestamp(F.col("fecha_inicio")) <= now) & (now <= text_timestamp(F.col("fecha_fin")))))
    people = candidates.select(F.col("id").alias("user_id"), F.col("id").alias("id_candidates"),
                               F.col("id_number").alias("Cedula"), person_name().alias("Nombre"))
    return (shifts.join(people, "user_id", "left")
            .select("id_candidates", "Cedula", "Nombre", "fecha_inicio", "fecha_fin")
            .distinct())


AGENTS_SCHEDULED_SQL = """
WITH s AS (
  SELECT *, strftime(date_start, '%Y-%m-%d') || ' ' || hour_start AS fecha_inicio,
            strftime(date_end, '%Y-%m-%d') || ' ' || hour_end AS fecha_fin
  FROM schedule
  WHERE schedule_type_id = 1 AND hour_start <> '00:00:00'
)
SELECT DISTINCT p.id AS id_candidates, p.id_number AS Cedula,
       upper(p.first_name || ' ' || p.middle_name || ' ' || p.last_name || ' ' || p.second_last_name) AS Nombre,
       s.fecha_inicio, s.fecha_fin
FROM s LEFT JOIN candidates p ON s.user_id = p.id
WHERE regexp_full_match(s.hour_start, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  AND regexp_full_match(s.hour_end, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  AND TIMESTAMP '2024-01-15 18:00:00' BETWEEN TRY_CAST(s.fecha_inicio AS TIMESTAMP) AND TRY_CAST(s.fecha_fin AS TIMESTAMP)
"""
