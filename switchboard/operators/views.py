"""Views built on the board and its relations: the agent directory, head counts
per operation, state changes between refreshes, idle rankings, the gap between
cards and board, and operation membership.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.config import AVAILABLE, CARD_PAUSE_LABELS, DEFAULT_AS_OF, ON_CALL
from switchboard.functions.durations import elapsed_seconds
from switchboard.functions.text import person_name
from switchboard.operators import board as B
from switchboard.operators import relations as R
from switchboard.operators.ranking import rank_within
from switchboard.sources.extract import extract


def agent_directory(usersv2: DataFrame, candidates: DataFrame, operation_user: DataFrame,
                    operations: DataFrame) -> DataFrame:
    """Each phone account with its person and the sorted names of all its operations.

    The operation list per account is bounded by the operations lookup.
    """
    people = candidates.select(F.col("id").alias("rrhh_id"), F.col("id_number").alias("Cedula"),
                               person_name().alias("Nombre"))
    names = (R.user_operations(operation_user, operations)
             .where(F.col("user_id_operation").isNotNull() & F.col("Campana").isNotNull())
             .groupBy(F.col("user_id_operation").alias("id"))
             .agg(F.sort_array(F.collect_set("Campana")).alias("operations")))
    return (usersv2.join(people, "rrhh_id", "left").join(names, "id", "left")
            .select("id", F.col("username").alias("Usuario"), "Cedula",
                    F.col("document").alias("Cedula_usersv2"), "Nombre",
                    F.coalesce(F.col("operations"), F.array().cast("array<string>")).alias("operations"),
                    (F.col("Cedula") == F.col("document")).alias("documents_agree")))


AGENT_DIRECTORY_SQL = """
WITH ops AS (
  SELECT ou.user_id, list_sort(list(DISTINCT o.name)) AS operations
  FROM operation_user ou JOIN operations o ON ou.operation_id = o.id
  WHERE ou.user_id IS NOT NULL AND o.name IS NOT NULL GROUP BY ou.user_id
)
SELECT u.id, u.username AS Usuario, p.id_number AS Cedula, u.document AS Cedula_usersv2,
       upper(p.first_name || ' ' || p.middle_name || ' ' || p.last_name || ' ' || p.second_last_name) AS Nombre,
       coalesce(ops.operations, []) AS operations, p.id_number = u.document AS documents_agree
FROM usersv2 u LEFT JOIN candidates p ON u.rrhh_id = p.id LEFT JOIN ops ON u.id = ops.user_id
"""


def cards_by_operation(board: DataFrame) -> DataFrame:
    """Head counts per operation (``Campana`` as shown, NULL one group) over the board."""
    estado = F.col("Estado")
    labels = dict(zip(("on_break", "in_restroom", "at_lunch"), CARD_PAUSE_LABELS.values()))
    return board.groupBy("Campana").agg(
        F.count_if(estado == ON_CALL).alias("on_call"),
        F.count_if(estado == AVAILABLE).alias("available"),
        F.count_if(~estado.isin(ON_CALL, AVAILABLE)).alias("paused"),
        *[F.count_if(estado == label).alias(name) for name, label in labels.items()])


CARDS_BY_OPERATION_SQL = """
WITH board AS (""" + B.STATUS_BOARD_SQL + """)
SELECT Campana, count(*) FILTER (WHERE Estado = 'En llamada') AS on_call,
       count(*) FILTER (WHERE Estado = 'Disponible') AS available,
       count(*) FILTER (WHERE Estado NOT IN ('En llamada', 'Disponible')) AS paused,
       count(*) FILTER (WHERE Estado = 'Break') AS on_break,
       count(*) FILTER (WHERE Estado = 'Baño') AS in_restroom,
       count(*) FILTER (WHERE Estado = 'Almuerzo') AS at_lunch
FROM board GROUP BY Campana
"""


def state_transitions(board_before: DataFrame, board_after: DataFrame) -> DataFrame:
    """People whose board state differs between two boards (absence counting as no state)."""
    before = board_before.where(F.col("Cedula").isNotNull()).select("Cedula", F.col("Estado").alias("estado_before"))
    after = board_after.where(F.col("Cedula").isNotNull()).select("Cedula", F.col("Estado").alias("estado_after"))
    return (before.join(after, "Cedula", "full_outer")
            .where(~F.col("estado_before").eqNullSafe(F.col("estado_after"))
                   | F.col("estado_before").isNull() | F.col("estado_after").isNull()))


STATE_TRANSITIONS_SQL = """
WITH b AS (""" + B.at_instant(B.STATUS_BOARD_SQL_AT, "2024-01-15 17:45:00") + """),
a AS (""" + B.STATUS_BOARD_SQL + """)
SELECT coalesce(b.Cedula, a.Cedula) AS Cedula, b.Estado AS estado_before, a.Estado AS estado_after
FROM (SELECT * FROM b WHERE Cedula IS NOT NULL) b
FULL OUTER JOIN (SELECT * FROM a WHERE Cedula IS NOT NULL) a ON b.Cedula = a.Cedula
WHERE b.Estado IS NULL OR a.Estado IS NULL OR b.Estado <> a.Estado
"""


def idle_ranking(t, as_of=DEFAULT_AS_OF, top: int = 10) -> DataFrame:
    """Per operation, the available accounts idle the longest (ties share a rank).

    The per-operation rank is planned as a window group limit, so each task
    forwards at most its own top rows per operation before the final ranking.
    """
    memberships = R.user_operations(t.operation_user, t.operations)
    pairs = (B.available_accounts(extract(t, t, as_of))
             .join(memberships, F.col("id") == F.col("user_id_operation"), "left")
             .select("Campana", "id", "Usuario", elapsed_seconds(F.col("idle_from"), as_of).alias("idle_seconds"))
             .where(F.col("idle_seconds").isNotNull())
             .distinct())
    return (rank_within(pairs, ["Campana"], F.col("idle_seconds"), top)
            .select("Campana", "id", "Usuario", "idle_seconds", F.col("rank").cast("int").alias("rank")))


IDLE_RANKING_SQL = B.at_instant("WITH " + B.BOARD_RELATIONS_SQL + """
, pairs AS (
  SELECT DISTINCT m.Campana, av.id, av.Usuario, """ + B.sql_elapsed_seconds("av.idle_from") + """ AS idle_seconds
  FROM available av LEFT JOIN memberships m ON av.id = m.user_id_operation
), r AS (
  SELECT *, rank() OVER (PARTITION BY Campana ORDER BY idle_seconds DESC) AS rank
  FROM pairs WHERE idle_seconds IS NOT NULL
)
SELECT Campana, id, Usuario, idle_seconds, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
""")


def cards_board_reconciliation(t, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row setting the row counts behind the cards beside the people counts on the board.

    Cards and board are computed from one extract, as a refresh does.
    """
    ex = extract(t, t, as_of)
    none = F.lit(None).cast("string")
    stacked = (ex.agents_connected.select(F.lit("connected").alias("_kind"), none.alias("Estado"))
               .unionByName(ex.agents_on_call.select(F.lit("on_call").alias("_kind"), none.alias("Estado")))
               .unionByName(ex.agents_paused.select(F.lit("paused").alias("_kind"), none.alias("Estado")))
               .unionByName(B.board_from(ex, as_of).select(F.lit("board").alias("_kind"), "Estado")))
    kind, estado = F.col("_kind"), F.col("Estado")
    on_board = kind == "board"
    counts = stacked.agg(
        F.count_if(kind == "connected").alias("_connected"),
        F.count_if(kind == "on_call").alias("on_call_rows"),
        F.count_if(kind == "paused").alias("paused_rows"),
        F.count_if(on_board & (estado == ON_CALL)).alias("on_call_people"),
        F.count_if(on_board & ~estado.isin(ON_CALL, AVAILABLE)).alias("paused_people"),
        F.count_if(on_board & (estado == AVAILABLE)).alias("available_people"),
        F.count_if(on_board).alias("board_rows"))
    return counts.select(
        "on_call_rows", "on_call_people", "paused_rows", "paused_people",
        F.greatest(F.col("_connected") - F.col("on_call_rows"), F.lit(0)).alias("available_card"),
        "available_people", "board_rows")


CARDS_BOARD_RECONCILIATION_SQL = """
WITH cards AS (""" + B.STATUS_CARDS_SQL + """), board AS (""" + B.STATUS_BOARD_SQL + """)
SELECT c.agentes_en_llamada AS on_call_rows,
       (SELECT count(*) FROM board WHERE Estado = 'En llamada') AS on_call_people,
       c.agentes_en_pausa AS paused_rows,
       (SELECT count(*) FROM board WHERE Estado NOT IN ('En llamada', 'Disponible')) AS paused_people,
       c.agentes_disponibles AS available_card,
       (SELECT count(*) FROM board WHERE Estado = 'Disponible') AS available_people,
       (SELECT count(*) FROM board) AS board_rows
FROM cards c
"""


def operation_membership_summary(operation_user: DataFrame, operations: DataFrame, usersv2: DataFrame) -> DataFrame:
    """Per operation id: membership rows, distinct accounts, and how many of them are connected now."""
    connected = R.agents_connected(usersv2).select(F.col("id").alias("user_id"), F.lit(True).alias("_connected"))
    names = operations.select(F.col("id").alias("operation_id"), F.col("name").alias("Campana"))
    per_account = (operation_user.groupBy("operation_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
                   .join(connected, "user_id", "left"))
    counts = (per_account.groupBy("operation_id")
              .agg(F.sum("n").alias("memberships"),
                   F.count("user_id").alias("accounts"),
                   F.count(F.when(F.col("_connected"), F.col("user_id"))).alias("connected_accounts")))
    return counts.join(names, "operation_id", "left").select(
        "operation_id", "Campana", "memberships", "accounts", "connected_accounts")


OPERATION_MEMBERSHIP_SUMMARY_SQL = """
WITH c AS (
  SELECT id FROM usersv2 WHERE available = 1 AND extension IS NOT NULL AND trim(extension, ' ') <> ''
)
SELECT ou.operation_id, o.name AS Campana, count(*) AS memberships, count(DISTINCT ou.user_id) AS accounts,
       count(DISTINCT ou.user_id) FILTER (WHERE ou.user_id IN (SELECT id FROM c)) AS connected_accounts
FROM operation_user ou LEFT JOIN operations o ON ou.operation_id = o.id
GROUP BY ou.operation_id, o.name
"""
