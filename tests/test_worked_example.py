from switchboard.operators import relations as R
from switchboard.operators.board import status_board, status_cards
from tests.example import AS_OF, EXPECTED_BOARD, EXPECTED_CARDS, worked_example


def test_relations(spark):
    t = worked_example(spark)
    assert sorted(r.id for r in R.agents_connected(t.usersv2).collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert sorted(r.user_id for r in R.agents_on_call(t.calls, t.transfers, t.campaigns, t.operations, AS_OF)
                  .collect()) == [1, 2, 7]
    assert sorted(r.Cedula for r in R.agents_paused(t.ciu, t.schedule_types, t.schedule, t.candidates, AS_OF)
                  .collect()) == ["D1", "D3", "D3", "D5"]
    assert sorted(r.id_candidates for r in R.agents_scheduled(t.schedule, t.candidates, AS_OF).collect()) == [
        101, 103, 105]
    last = {r.user_id: str(r.start) for r in R.last_activity(t.calls, t.transfers, AS_OF).collect()}
    assert last == {4: "2024-01-15 17:45:00", 5: "2024-01-15 17:45:00"}


def test_cards(spark):
    assert tuple(status_cards(worked_example(spark), AS_OF).first()) == EXPECTED_CARDS


def test_board(spark):
    board = status_board(worked_example(spark), AS_OF, excluded_documents=["D5"])
    assert {tuple(r) for r in board.collect()} == EXPECTED_BOARD
    assert board.count() == len(EXPECTED_BOARD)


def test_board_without_exclusion_shows_the_pause(spark):
    board = {r.Cedula: r.Estado for r in status_board(worked_example(spark), AS_OF).collect()}
    assert board["D5"] == "Almuerzo"
