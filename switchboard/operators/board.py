"""The status board and the head-count cards.

The board shows each person once with their state and time in it.  Three kinds
of candidate rows feed it, best first: people on a call, people in an open
pause, and connected accounts that are not on a call.  The cards count source
rows, not people, so they need not agree with the board.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.config import AVAILABLE, CARD_PAUSE_LABELS, DEFAULT_AS_OF, ON_CALL
from switchboard.functions.durations import elapsed_seconds, time_in_state, time_on_call
from switchboard.functions.clock import text_timestamp
from switchboard.operators import relations as R
from switchboard.sources.extract import Extract, extract
from switchboard.operators.ranking import keep_first
from switchboard.sources.schemas import BOARD_COLUMNS


def _on_call_rows(ex: Extract, as_of) -> DataFrame:
    """On-call board rows, keeping ``start`` and ``user_id`` for ordering."""
    accounts = ex.user_directory.select(F.col("id").alias("user_id"), "rrhh_id", "Usuario", "extension")
    return (ex.agents_on_call.join(accounts, "user_id", "left")
            .join(ex.person_directory, F.col("rrhh_id") == F.col("id_candidates"), "left")
            .withColumns({"Estado": F.lit(ON_CALL),
                          "Tiempo": time_on_call(elapsed_seconds(F.col("start"), as_of))}))


def _pause_constants(as_of) -> dict:
    """The columns a pause row adds: no skill, no phone, and the time since the pause began."""
    started = text_timestamp(F.col("fecha_inicio_pausa"))
    return {"Skill": F.lit(""), "Telefono": F.lit("-"), "Tiempo": time_in_state(elapsed_seconds(started, as_of))}


def available_accounts(ex: Extract) -> DataFrame:
    """Connected accounts with no row in ``agents_on_call``, with the start of their idleness."""
    on_call_ids = ex.agents_on_call.select(F.col("user_id").alias("id"))
    idle_since = ex.last_activity.withColumnRenamed("user_id", "id")
    return (ex.agents_connected.join(on_call_ids, "id", "left_anti")
            .join(idle_since, "id", "left")
            .select("*", F.coalesce(F.col("start"), F.col("updated_at_users")).alias("idle_from")))


def _available_rows(accounts: DataFrame, memberships: DataFrame, people: DataFrame, as_of) -> DataFrame:
    return (accounts.join(memberships, F.col("id") == F.col("user_id_operation"), "left")
            .join(people, F.col("rrhh_id") == F.col("id_candidates"), "left")
            .withColumns({"Skill": F.lit(""), "Estado": F.lit(AVAILABLE), "Telefono": F.lit("-"),
                          "Tiempo": time_in_state(elapsed_seconds(F.col("idle_from"), as_of))}))


def detail_on_call(ex: Extract, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Board rows for people on a call: one per ``agents_on_call`` row.

    The account is joined by ``user_id`` and the person by the account's HR key;
    either may be missing.  Time runs from the call's start and is floored at zero.
    """
    return _on_call_rows(ex, as_of).select(*BOARD_COLUMNS)


def detail_paused(ex: Extract, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Board rows for open pauses, matched to accounts by document and to their operations.

    Both matches treat NULL as equal to NULL and keep unmatched rows, so a pause
    fans out over every account holding its document and every operation of
    that account.
    """
    paused, accounts = ex.agents_paused, ex.user_directory
    return (paused.join(accounts, paused["Cedula"].eqNullSafe(accounts["Cedula_usersv2"]), "left")
            .join(ex.user_operations, F.col("id").eqNullSafe(F.col("user_id_operation")), "left")
            .withColumns(_pause_constants(as_of))
            .select(*BOARD_COLUMNS))


def detail_available(ex: Extract, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Board rows for connected accounts not on a call, one per operation membership.

    Time runs from the account's last call end today, else from its last update.
    """
    return _available_rows(available_accounts(ex), ex.user_operations, ex.person_directory,
                           as_of).select(*BOARD_COLUMNS)


def board_from(ex: Extract, as_of=DEFAULT_AS_OF, excluded_documents: Iterable[str] = ()) -> DataFrame:
    """The live board: one row per document (NULL documents forming one group).

    On a call beats paused, which beats available.  Among paused rows the latest
    clock entry wins, then the later start, then the smaller label; among
    available rows the highest account id wins.  Remaining ties are broken by
    the call's start and account, and by the operation name.  The exclusion list
    removes paused rows only, so a listed person who is connected and idle still
    shows as available.

    Each candidate kind is first reduced to its best row per document, and the
    account and membership matches are reduced before joining, so no document
    (not even the NULL one) fans out: the final pick sees at most three rows per
    document.
    """
    excluded = list(excluded_documents)
    calls_best = keep_first(_on_call_rows(ex, as_of), ["Cedula"],
                            ["start", "-user_id", "Telefono", "Campana", "Skill"])

    paused = ex.paused_records
    if excluded:
        paused = paused.where(~F.coalesce(F.col("Cedula").isin(excluded), F.lit(False)))
    pause_best = keep_first(paused, ["Cedula"],
                            ["-created_at", "-fecha_inicio_pausa", "Estado", "id_candidates", "Nombre"])
    account_best = keep_first(ex.user_directory, ["Cedula_usersv2"], ["-id"])
    membership_best = keep_first(ex.user_operations, ["user_id_operation"], ["Campana"])
    pause_rows = (pause_best.join(account_best, pause_best["Cedula"].eqNullSafe(account_best["Cedula_usersv2"]),
                                  "left")
                  .join(membership_best, F.col("id").eqNullSafe(F.col("user_id_operation")), "left")
                  .withColumns(_pause_constants(as_of)))

    available = _available_rows(available_accounts(ex), membership_best, ex.person_directory, as_of)
    available_best = keep_first(available, ["Cedula"], ["-id", "Campana"])

    ranked = (calls_best.select(*BOARD_COLUMNS, F.lit(0).alias("_priority"))
              .unionByName(pause_rows.select(*BOARD_COLUMNS, F.lit(1).alias("_priority")))
              .unionByName(available_best.select(*BOARD_COLUMNS, F.lit(2).alias("_priority"))))
    return keep_first(ranked, ["Cedula"], ["_priority"]).select(*BOARD_COLUMNS)


def cards_from(ex: Extract) -> DataFrame:
    """One row of seven head counts: connected, on a call, available, paused and three pause kinds.

    Counts are of rows: an account on two calls counts twice and the exclusion
    list does not apply.  Available is connected minus on-call, floored at zero.
    The three inputs are tagged and stacked so one global aggregation counts
    them all (0 on empty inputs).
    """
    return _cards(ex.agents_connected, ex.agents_on_call, ex.agents_paused)


def _cards(connected: DataFrame, on_call: DataFrame, paused: DataFrame) -> DataFrame:
    none = F.lit(None).cast("string")
    connected = connected.select(F.lit("connected").alias("_kind"), none.alias("Estado"))
    on_call = on_call.select(F.lit("on_call").alias("_kind"), none.alias("Estado"))
    paused = paused.select(F.lit("paused").alias("_kind"), "Estado")
    kind = F.col("_kind")
    counts = connected.unionByName(on_call).unionByName(paused).agg(
        F.count_if(kind == "connected").alias("agentes_conectados"),
        F.count_if(kind == "on_call").alias("agentes_en_llamada"),
        F.count_if(kind == "paused").alias("agentes_en_pausa"),
        *[F.count_if((kind == "paused") & (F.col("Estado") == label)).alias(name)
          for name, label in CARD_PAUSE_LABELS.items()],
    )
    return counts.select(
        "agentes_conectados", "agentes_en_llamada",
        F.greatest(F.col("agentes_conectados") - F.col("agentes_en_llamada"), F.lit(0)).alias("agentes_disponibles"),
        "agentes_en_pausa", *CARD_PAUSE_LABELS.keys())


def status_board(t, as_of=DEFAULT_AS_OF, excluded_documents: Iterable[str] = ()) -> DataFrame:
    """``board_from`` over the relations derived from the source tables ``t``."""
    return board_from(extract(t, t, as_of), as_of, excluded_documents)


def status_cards(t, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``cards_from`` over the source tables ``t``, building only the three relations it counts."""
    return _cards(R.agents_connected(t.usersv2),
                  R.agents_on_call(t.calls, t.transfers, t.campaigns, t.operations, as_of),
                  R.agents_paused(t.ciu, t.schedule_types, t.schedule, t.candidates, as_of))


# --- the same results in DuckDB SQL, used as independent checks --------------------

# Placeholders for the refresh instant and its day, filled in by ``at_instant``.
_NOW, _TODAY = "<<NOW>>", "<<TODAY>>"


def at_instant(sql: str, as_of: str = DEFAULT_AS_OF) -> str:
    """The board SQL text evaluated at ``as_of`` (``yyyy-MM-dd HH:mm:ss``)."""
    return sql.replace(_NOW, f"TIMESTAMP '{as_of}'").replace(_TODAY, f"DATE '{as_of[:10]}'")

def sql_elapsed_seconds(since: str) -> str:
    return (f"CAST(round_even(datediff('microsecond', {since}, {_NOW}) "
            f"/ 1000000.0, 0) AS BIGINT)")


def _sql_clock(seconds: str) -> str:
    m = f"((({seconds}) % 86400 + 86400) % 86400)"
    return f"printf('%02d:%02d:%02d', {m} // 3600, ({m} % 3600) // 60, {m} % 60)"


def _sql_time_on_call(since: str) -> str:
    s = sql_elapsed_seconds(since)
    return f"CASE WHEN {s} < 0 THEN '00:00:00' ELSE {_sql_clock(s)} END"


def _sql_time_in_state(since: str) -> str:
    s = sql_elapsed_seconds(since)
    return (f"CASE WHEN {s} IS NULL THEN 'NaT' WHEN {s} < 0 THEN '+' || {_sql_clock(s)} "
            f"ELSE {_sql_clock(s)} END")


_HOUR_RE = "'([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'"

# Shared CTEs (without the leading WITH): the source relations as the board reads them.
BOARD_RELATIONS_SQL = f"""
accounts AS (
  SELECT id, rrhh_id, document AS Cedula_usersv2, username AS Usuario, extension,
         updated_at AS updated_at_users FROM usersv2
), people AS (
  SELECT id AS id_candidates, id_number AS Cedula,
         upper(first_name || ' ' || middle_name || ' ' || last_name || ' ' || second_last_name) AS Nombre
  FROM candidates
), memberships AS (
  SELECT ou.user_id AS user_id_operation, o.name AS Campana
  FROM operation_user ou LEFT JOIN operations o ON ou.operation_id = o.id
), active AS (
  SELECT * FROM calls WHERE "end" IS NULL AND CAST(start AS DATE) = {_TODAY}
), dims AS (
  SELECT c.id AS campaign_id, c.name AS Skill, o.name AS Campana
  FROM campaigns c LEFT JOIN operations o ON c.operation_id = o.id
), on_call_raw AS (
  SELECT user_id, start, phone_number, campaign_id FROM active
  WHERE user_id IS NOT NULL AND state_id <> 3
  UNION ALL
  SELECT t.user_id, a.start, a.phone_number, a.campaign_id
  FROM transfers t JOIN active a ON t.call_id = a.id WHERE t.user_id IS NOT NULL
), on_call AS (
  SELECT DISTINCT r.user_id, r.start, r.phone_number AS Telefono, d.Campana, d.Skill
  FROM on_call_raw r LEFT JOIN dims d ON r.campaign_id = d.campaign_id
), ended AS (
  SELECT id, user_id, "end" FROM calls
  WHERE "end" IS NOT NULL AND CAST("end" AS DATE) = {_TODAY}
), last_activity AS (
  SELECT user_id, max("end") AS start FROM (
    SELECT user_id, "end" FROM ended WHERE user_id IS NOT NULL
    UNION ALL
    SELECT t.user_id, e."end" FROM transfers t JOIN ended e ON t.call_id = e.id WHERE t.user_id IS NOT NULL
  ) x GROUP BY user_id
), paused AS (
  SELECT p.id AS id_candidates,
         strftime(c.date_start, '%Y-%m-%d') || ' ' || c.hour_start AS fecha_inicio_pausa,
         CASE WHEN regexp_full_match(c.hour_start, {_HOUR_RE})
              THEN TRY_CAST(strftime(c.date_start, '%Y-%m-%d') || ' ' || c.hour_start AS TIMESTAMP) END
           AS pause_start,
         c.date_end, c.hour_end,
         upper(p.first_name || ' ' || p.middle_name || ' ' || p.last_name || ' ' || p.second_last_name) AS Nombre,
         p.id_number AS Cedula, st.name AS Estado, c.created_at
  FROM ciu c
  JOIN schedule_types st ON c.schedule_type_id = st.id
  LEFT JOIN schedule s ON c.schedule_id = s.id
  LEFT JOIN candidates p ON s.user_id = p.id
  WHERE lower(strip_accents(st.name)) <> 'jornada laboral'
    AND (c.date_end IS NULL OR c.hour_end IS NULL) AND c.date_start = {_TODAY}
), connected AS (
  SELECT * FROM accounts a JOIN usersv2 u USING (id)
  WHERE u.available = 1 AND u.extension IS NOT NULL AND trim(u.extension, ' ') <> ''
), available AS (
  SELECT c.id, c.rrhh_id, c.Usuario, c.extension,
         coalesce(la.start, c.updated_at_users) AS idle_from
  FROM connected c LEFT JOIN last_activity la ON c.id = la.user_id
  WHERE c.id NOT IN (SELECT user_id FROM on_call)
)"""

DETAIL_ON_CALL_SQL_AT = f"""
WITH {BOARD_RELATIONS_SQL}
SELECT p.Cedula, p.Nombre, a.Usuario, oc.Campana, oc.Skill, a.extension, 'En llamada' AS Estado,
       oc.Telefono, {_sql_time_on_call('oc.start')} AS Tiempo
FROM on_call oc LEFT JOIN accounts a ON oc.user_id = a.id
LEFT JOIN people p ON a.rrhh_id = p.id_candidates
"""

DETAIL_PAUSED_SQL_AT = f"""
WITH {BOARD_RELATIONS_SQL}
SELECT pz.Cedula, pz.Nombre, a.Usuario, m.Campana, '' AS Skill, a.extension, pz.Estado, '-' AS Telefono,
       {_sql_time_in_state('pz.pause_start')} AS Tiempo
FROM paused pz
LEFT JOIN accounts a ON pz.Cedula IS NOT DISTINCT FROM a.Cedula_usersv2
LEFT JOIN memberships m ON a.id IS NOT DISTINCT FROM m.user_id_operation
"""

DETAIL_AVAILABLE_SQL_AT = f"""
WITH {BOARD_RELATIONS_SQL}
SELECT p.Cedula, p.Nombre, av.Usuario, m.Campana, '' AS Skill, av.extension, 'Disponible' AS Estado,
       '-' AS Telefono, {_sql_time_in_state('av.idle_from')} AS Tiempo
FROM available av
LEFT JOIN memberships m ON av.id = m.user_id_operation
LEFT JOIN people p ON av.rrhh_id = p.id_candidates
"""

_BOARD = "Cedula, Nombre, Usuario, Campana, Skill, extension, Estado, Telefono, Tiempo"

STATUS_BOARD_SQL_AT = f"""
WITH {BOARD_RELATIONS_SQL},
call_rows AS (
  SELECT p.Cedula, p.Nombre, a.Usuario, oc.Campana, oc.Skill, a.extension, 'En llamada' AS Estado,
         oc.Telefono, {_sql_time_on_call('oc.start')} AS Tiempo,
         row_number() OVER (PARTITION BY p.Cedula ORDER BY oc.start ASC NULLS LAST, oc.user_id DESC NULLS LAST,
           oc.Telefono ASC NULLS LAST, oc.Campana ASC NULLS LAST, oc.Skill ASC NULLS LAST) AS rn
  FROM on_call oc LEFT JOIN accounts a ON oc.user_id = a.id
  LEFT JOIN people p ON a.rrhh_id = p.id_candidates
), pause_best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY Cedula ORDER BY created_at DESC NULLS LAST,
      fecha_inicio_pausa DESC NULLS LAST, Estado ASC NULLS LAST, id_candidates ASC NULLS LAST,
      Nombre ASC NULLS LAST) AS rn
    FROM paused) x WHERE rn = 1
), account_best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY Cedula_usersv2 ORDER BY id DESC) AS rn FROM accounts) x
  WHERE rn = 1
), membership_best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id_operation ORDER BY Campana ASC NULLS LAST) AS rn
    FROM memberships) x WHERE rn = 1
), pause_rows AS (
  SELECT pz.Cedula, pz.Nombre, a.Usuario, m.Campana, '' AS Skill, a.extension, pz.Estado, '-' AS Telefono,
         {_sql_time_in_state('pz.pause_start')} AS Tiempo
  FROM pause_best pz
  LEFT JOIN account_best a ON pz.Cedula IS NOT DISTINCT FROM a.Cedula_usersv2
  LEFT JOIN membership_best m ON a.id IS NOT DISTINCT FROM m.user_id_operation
), available_rows AS (
  SELECT p.Cedula, p.Nombre, av.Usuario, m.Campana, '' AS Skill, av.extension, 'Disponible' AS Estado,
         '-' AS Telefono, {_sql_time_in_state('av.idle_from')} AS Tiempo,
         row_number() OVER (PARTITION BY p.Cedula ORDER BY av.id DESC, m.Campana ASC NULLS LAST) AS rn
  FROM available av
  LEFT JOIN membership_best m ON av.id = m.user_id_operation
  LEFT JOIN people p ON av.rrhh_id = p.id_candidates
), ranked AS (
  SELECT {_BOARD}, 0 AS priority FROM call_rows WHERE rn = 1
  UNION ALL SELECT {_BOARD}, 1 FROM pause_rows
  UNION ALL SELECT {_BOARD}, 2 FROM available_rows WHERE rn = 1
)
SELECT {_BOARD} FROM (
  SELECT *, row_number() OVER (PARTITION BY Cedula ORDER BY priority) AS rn FROM ranked) x
WHERE rn = 1
"""

STATUS_CARDS_SQL_AT = f"""
WITH {BOARD_RELATIONS_SQL},
n AS (
  SELECT (SELECT count(*) FROM connected) AS c, (SELECT count(*) FROM on_call) AS k,
         (SELECT count(*) FROM paused) AS p,
         (SELECT count(*) FROM paused WHERE Estado = 'Break') AS b,
         (SELECT count(*) FROM paused WHERE Estado = 'Baño') AS r,
         (SELECT count(*) FROM paused WHERE Estado = 'Almuerzo') AS l
)
SELECT c AS agentes_conectados, k AS agentes_en_llamada, greatest(c - k, 0) AS agentes_disponibles,
       p AS agentes_en_pausa, b AS agentes_en_break, r AS "agentes_en_baño", l AS agentes_en_almuerzo
FROM n
"""


DETAIL_ON_CALL_SQL = at_instant(DETAIL_ON_CALL_SQL_AT)
DETAIL_PAUSED_SQL = at_instant(DETAIL_PAUSED_SQL_AT)
DETAIL_AVAILABLE_SQL = at_instant(DETAIL_AVAILABLE_SQL_AT)
STATUS_BOARD_SQL = at_instant(STATUS_BOARD_SQL_AT)
STATUS_CARDS_SQL = at_instant(STATUS_CARDS_SQL_AT)
