"""Laws of the board and cards that hold for any input."""

from collections import Counter

import hypothesis.strategies as st
from hypothesis import HealthCheck, given, settings

from switchboard.operators.board import status_board, status_cards
from switchboard.sources.extract import extract
from switchboard.sources.parquet import load_tables
from tests.example import AS_OF, worked_example


def test_board_laws(spark, data_root):
    t = load_tables(spark, f"{data_root}/odd")
    ex = extract(t, t, AS_OF)
    board = status_board(t, AS_OF).collect()
    cedulas = Counter(r.Cedula for r in board)
    assert max(cedulas.values()) == 1
    on_call_people = {r.Cedula for r in board if r.Estado == "En llamada"}
    assert on_call_people <= {r.Cedula for r in ex.agents_on_call.join(
        ex.user_directory.withColumnRenamed("id", "user_id"), "user_id", "left").join(
        ex.person_directory, ex.person_directory.id_candidates == ex.user_directory.rrhh_id, "left").collect()}
    cards = status_cards(t, AS_OF).first()
    assert all(v >= 0 for v in cards)
    assert cards.agentes_en_break + cards["agentes_en_baño"] + cards.agentes_en_almuerzo <= cards.agentes_en_pausa


def test_board_independent_of_partitioning(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.001")
    base = Counter(tuple(r) for r in status_board(t, AS_OF).collect())
    shuffled = t.with_frames(**{name: t[name].repartition(7) for name in ("calls", "ciu", "usersv2", "transfers")})
    assert Counter(tuple(r) for r in status_board(shuffled, AS_OF).collect()) == base


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(excluded=st.lists(st.sampled_from(["D1", "D2", "D3", "D4", "D5", "D6", "D7", "D9"]), max_size=4))
def test_listed_people_never_show_paused(spark, excluded):
    board = {r.Cedula: r.Estado for r in status_board(worked_example(spark), AS_OF, excluded).collect()}
    for doc in excluded:
        if doc in board:
            assert board[doc] in ("En llamada", "Disponible")
    assert len(board) == 7
