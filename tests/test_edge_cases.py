"""Edge cases of the live relations and the board, on small rows made up for the test."""

import datetime as dt

from switchboard.operators import relations as R
from switchboard.operators.board import board_from, detail_paused, status_board
from switchboard.sources.extract import extract
from switchboard.sources.parquet import Tables
from switchboard.sources.schemas import SCHEMAS, TABLES

AS_OF = "2024-01-15 18:00:00"
D = dt.date(2024, 1, 15)


def at(hms, day=D):
    return dt.datetime.combine(day, dt.time.fromisoformat(hms))


def tables(spark, **rows):
    return Tables(spark, None, {n: spark.createDataFrame(rows.get(n, []), SCHEMAS[n]) for n in TABLES})


TYPES = [(1, "Jornada Laboral"), (2, "Break"), (3, "BAÑO"), (5, "jornada laboral"), (6, "break")]


def test_unknown_state_drops_the_owner_but_not_transfer_targets(spark):
    t = tables(spark,
               calls=[(1, 10, None, None, "1", at("17:00:00"), None),   # NULL state: owner dropped
                      (2, 11, None, 3, "2", at("17:10:00"), None),      # handed over: owner dropped
                      (3, 12, None, 1, "3", at("23:59:59", D - dt.timedelta(days=1)), None),  # began yesterday
                      (4, 13, None, 2, "4", at("18:00:30"), None)],     # starts after as_of: still today
               transfers=[(1, 20), (2, 21), (2, 21), (3, 22), (99, 23), (2, None)])
    rows = {(r.user_id, r.Telefono) for r in R.agents_on_call(t.calls, t.transfers, t.campaigns, t.operations, AS_OF)
            .collect()}
    assert rows == {(20, "1"), (21, "2"), (13, "4")}


def test_labels_match_ignoring_case_and_accents(spark):
    t = tables(spark, schedule_types=TYPES,
               ciu=[(1, k, D, "17:00:00", None, None, at("17:00:00")) for k in (1, 2, 3, 5, 6, 9)])
    estados = sorted(r.Estado for r in R.agents_paused(t.ciu, t.schedule_types, t.schedule, t.candidates, AS_OF)
                     .collect())
    assert estados == ["BAÑO", "Break", "break"]   # both working-shift spellings and the unknown type 9 drop


def test_null_keys_pair_with_each_other_in_detail_rows_only(spark):
    t = tables(spark, schedule_types=TYPES,
               schedule=[(1, 100, 2, D, "08:00:00", D, "17:00:00"), (2, 101, 2, D, "08:00:00", D, "17:00:00")],
               candidates=[(100, None, "a", "b", "c", "d"), (101, "D9", "e", "f", "g", "h")],
               usersv2=[(1, None, "201", None, "u1", 0, at("10:00:00")), (2, None, "202", None, "u2", 0, at("10:00:00"))],
               operation_user=[(None, 1), (None, 2)],
               operations=[(1, "Sales"), (2, "Support")],
               ciu=[(1, 2, D, "17:00:00", None, None, at("17:00:00")), (2, 2, D, "16:00:00", None, None, at("16:00:00"))])
    ex = extract(t, t, AS_OF)
    detail = {(r.Cedula, r.Usuario, r.Campana) for r in detail_paused(ex, AS_OF).collect()}
    # The pause without document meets both accounts without document; the pause whose
    # document no account holds has no account, and so meets every membership without account.
    assert detail == {(None, "u1", None), (None, "u2", None), ("D9", None, "Sales"), ("D9", None, "Support")}
    board = {(r.Cedula, r.Usuario, r.Campana) for r in board_from(ex, AS_OF).collect()}
    assert board == {(None, "u2", None), ("D9", None, "Sales")}


def test_board_keeps_one_row_for_all_people_without_document(spark):
    t = tables(spark,
               candidates=[(100, None, "a", "b", "c", "d"), (101, None, "e", "f", "g", "h")],
               usersv2=[(1, 100, "201", None, "u1", 1, at("17:00:00")), (2, 101, "202", None, "u2", 1, at("17:30:00"))])
    board = status_board(t, AS_OF).collect()
    assert len(board) == 1 and board[0].Usuario == "u2"   # highest account id wins


def test_malformed_pause_start_shows_unknown_time(spark):
    t = tables(spark, schedule_types=TYPES,
               schedule=[(1, 100, 2, D, "08:00:00", D, "17:00:00")],
               candidates=[(100, "D1", "a", "b", "c", "d")],
               ciu=[(1, 2, D, "7:30", None, None, at("07:30:00"))])
    board = status_board(t, AS_OF).collect()
    assert [(r.Cedula, r.Estado, r.Tiempo) for r in board] == [("D1", "Break", "NaT")]


def test_connected_accounts_are_not_deduplicated(spark):
    t = tables(spark, usersv2=[(1, 100, "201", "D1", "u1", 1, None), (2, 100, " 202 ", "D1", "u2", 1, None),
                               (3, 100, "\t", "D1", "u3", 1, None), (4, 100, "   ", "D1", "u4", 1, None),
                               (5, 100, "205", "D1", "u5", None, None)])
    assert sorted(r.id for r in R.agents_connected(t.usersv2).collect()) == [1, 2, 3]


def test_last_activity_counts_ends_today_whatever_the_start(spark):
    t = tables(spark,
               calls=[(1, 10, None, 1, "1", at("23:00:00", D - dt.timedelta(days=1)), at("00:10:00")),
                      (2, 10, None, 1, "2", at("09:00:00"), at("09:05:00")),
                      (3, 11, None, 1, "3", at("09:00:00"), at("19:00:00")),   # ends after as_of, same day
                      (4, 12, None, 1, "4", at("09:00:00", D - dt.timedelta(days=1)), at("09:05:00", D - dt.timedelta(days=1)))],
               transfers=[(2, 13), (2, 13), (4, 14), (5, 15)])
    got = {r.user_id: r.start for r in R.last_activity(t.calls, t.transfers, AS_OF).collect()}
    assert got == {10: at("09:05:00"), 11: at("19:00:00"), 13: at("09:05:00")}
