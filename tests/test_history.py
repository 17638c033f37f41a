"""Spell history upserts, checked on snapshots made up for the test."""

import datetime as dt

from switchboard.operators.history import board_history, empty_history, merge_snapshot, quarter_hours, states_of_extract
from switchboard.operators.views import state_transitions
from switchboard.sources.parquet import load_tables


def snap(spark, rows):
    return spark.createDataFrame(rows, "Cedula string, Estado string")


def spells(df):
    return {(r.Cedula, r.Estado, str(r.valid_from), None if r.valid_to is None else str(r.valid_to))
            for r in df.collect()}


def test_merge_opens_keeps_and_closes(spark):
    h = empty_history(spark)
    h = merge_snapshot(h, snap(spark, [("A", "Disponible"), ("B", "Break"), (None, "Disponible")]), "2024-01-15 08:00:00")
    h = merge_snapshot(h, snap(spark, [("A", "Disponible"), ("B", "En llamada")]), "2024-01-15 08:15:00")
    h = merge_snapshot(h, snap(spark, [("B", "En llamada"), ("C", "Baño")]), "2024-01-15 08:30:00")
    h = merge_snapshot(h, snap(spark, [("A", "Disponible"), ("C", "Baño")]), "2024-01-15 08:45:00")
    assert spells(h) == {
        ("A", "Disponible", "2024-01-15 08:00:00", "2024-01-15 08:30:00"),
        ("B", "Break", "2024-01-15 08:00:00", "2024-01-15 08:15:00"),
        ("B", "En llamada", "2024-01-15 08:15:00", "2024-01-15 08:45:00"),
        ("C", "Baño", "2024-01-15 08:30:00", None),
        ("A", "Disponible", "2024-01-15 08:45:00", None),
    }


def test_reapplying_a_merged_snapshot_changes_nothing(spark):
    h = merge_snapshot(empty_history(spark), snap(spark, [("A", "Break")]), "2024-01-15 08:00:00")
    h2 = merge_snapshot(h, snap(spark, [("A", "Disponible")]), "2024-01-15 08:15:00")
    again = merge_snapshot(h2, snap(spark, [("A", "Disponible")]), "2024-01-15 08:15:00")
    assert spells(again) == spells(h2)
    older = merge_snapshot(h2, snap(spark, [("A", "Break")]), "2024-01-15 08:00:00")
    assert spells(older) == spells(h2)


def test_every_snapshot_of_a_day_is_merged(spark):
    boards = {"2024-01-15 08:00:00": [("A", "Disponible"), ("B", "Break")], "2024-01-15 12:00:00": [("A", "Break")]}
    h = board_history(spark, lambda at: snap(spark, boards[at]), boards)
    assert spells(h) == {("A", "Disponible", "2024-01-15 08:00:00", "2024-01-15 12:00:00"),
                         ("B", "Break", "2024-01-15 08:00:00", "2024-01-15 12:00:00"),
                         ("A", "Break", "2024-01-15 12:00:00", None)}


def test_transitions_list_changed_new_and_vanished_people(spark):
    before = snap(spark, [("A", "Disponible"), ("B", "Break"), ("C", "Break")])
    after = snap(spark, [("A", "Break"), ("C", "Break"), ("D", "Disponible")])
    assert {tuple(r) for r in state_transitions(before, after).collect()} == {
        ("A", "Disponible", "Break"), ("B", "Break", None), ("D", None, "Disponible")}


def test_history_over_two_days_spells_never_overlap(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.001")
    instants = ["2024-01-14 17:00:00", "2024-01-14 18:00:00", "2024-01-15 17:00:00", "2024-01-15 18:00:00"]
    rows = board_history(spark, states_of_extract(t), instants).collect()
    by_person = {}
    for r in rows:
        by_person.setdefault(r.Cedula, []).append(r)
    for spans in by_person.values():
        spans.sort(key=lambda r: r.valid_from)
        for a, b in zip(spans, spans[1:]):
            assert a.valid_to is not None and a.valid_to <= b.valid_from
    assert all(r.valid_from in (dt.datetime(2024, 1, 14, 17), dt.datetime(2024, 1, 15, 17)) for r in rows)


def test_quarter_hours():
    hours = quarter_hours("2024-01-15 08:00:00", "2024-01-15 18:00:00")
    assert len(hours) == 41 and hours[0] == "2024-01-15 08:00:00" and hours[-1] == "2024-01-15 18:00:00"
