"""State spells and occupancy against a direct sweep in Python over the same intervals."""

import datetime as dt
import re
from collections import defaultdict

import pytest

from switchboard.operators import tasks as sizes
from switchboard.operators import timeline
from switchboard.operators.timeline import (activity_intervals, pause_labels, spells_from_segments,
                                             state_segments)
from switchboard.sources.parquet import load_tables
from tests.example import AS_OF, worked_example
from tests.test_plans import plan

PRIORITY = ("call", "pause", "work", "shift")
STATE = {"call": "on_call", "pause": "paused", "work": "available", "shift": "offline"}


def brute_force_spells(intervals):
    by_day = defaultdict(list)
    for r in intervals:
        day = r.a.date()
        while dt.datetime.combine(day, dt.time()) < r.b:
            lo = max(r.a, dt.datetime.combine(day, dt.time()))
            hi = min(r.b, dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
            by_day[(r.person_id, day)].append((r.kind, r.label, lo, hi))
            day += dt.timedelta(days=1)
    spells = set()
    for (person, day), items in by_day.items():
        points = sorted({p for _, _, lo, hi in items for p in (lo, hi)})
        current = None
        for lo, hi in zip(points, points[1:]):
            open_items = [(k, label, a) for k, label, a, b in items if a <= lo and hi <= b]
            kinds = {k for k, _, _ in open_items}
            state = next((STATE[k] for k in PRIORITY if k in kinds), None)
            kind = None
            if state == "paused":
                # Among the pause kinds open now, the one whose most recent start is latest.
                open_kinds = {label for k, label, _ in open_items if k == "pause"}
                recency = {label: max(a for k, lab, a, _ in items if k == "pause" and lab == label and a <= lo)
                           for label in open_kinds}
                latest = max(recency.values())
                kind = max(label for label, a in recency.items() if a == latest)
            key = (state, kind)
            if current and current[0] == key and current[2] == lo:
                current = (key, current[1], hi)
            else:
                if current and current[0][0] is not None:
                    spells.add((person, day, *current[0], current[1], current[2]))
                current = (key, lo, hi)
        if current and current[0][0] is not None:
            spells.add((person, day, *current[0], current[1], current[2]))
    return spells


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
def test_spells_match_a_direct_sweep(spark, data_root, extract):
    t = load_tables(spark, f"{data_root}/{extract}")
    intervals = activity_intervals(t, AS_OF)
    got = {(r.person_id, r.day, r.state, r.pause_kind, r.spell_start, r.spell_end)
           for r in spells_from_segments(state_segments(intervals, pause_labels(t.schedule_types))).collect()}
    want = brute_force_spells(intervals.collect())
    assert got == want


@pytest.mark.parametrize("report", [timeline.agent_state_intervals, timeline.occupancy_daily, timeline.staffing_outlook])
def test_more_records_are_dealt_to_more_tasks(spark, data_root, monkeypatch, report):
    t = load_tables(spark, f"{data_root}/sf0.01")
    monkeypatch.setattr(timeline, "RECORDS_PER_TASK", 100)
    tasks = timeline.sweep_tasks(t)
    assert tasks > 100 and re.search(rf"hashpartitioning\(person_id#\d+L?, day#\d+, {tasks}\)", plan(report(t)))


@pytest.mark.parametrize("report", [timeline.agent_state_intervals, timeline.staffing_outlook, timeline.pause_call_overlaps])
def test_more_calls_meet_their_transfers_in_more_tasks(spark, data_root, monkeypatch, report):
    t = load_tables(spark, f"{data_root}/sf0.01")
    monkeypatch.setattr(sizes, "RECORDS_PER_TASK", 100)
    tasks = sizes.tasks_for(t.calls, t.transfers)
    dealt = re.findall(r"hashpartitioning\(call_id#\d+L?, (?:user_id#\d+L?, )?(\d+)\)", plan(report(t)))
    assert tasks > 100 and dealt and set(dealt) == {str(tasks)}


def test_planned_people_are_not_hashed_by_interval(spark, data_root):
    # A set of every person in every interval of the day is many times larger than the schedule.
    text = plan(timeline.staffing_outlook(load_tables(spark, f"{data_root}/sf0.01")))
    assert not re.search(r"\[person_id#\d+L?, slot#\d+L?\]", text)


def test_worked_example_timeline(spark):
    t = worked_example(spark)
    spells = {(r.person_id, r.state, r.pause_kind, str(r.spell_start)[11:], str(r.spell_end)[11:])
              for r in spells_from_segments(state_segments(activity_intervals(t, AS_OF),
                                                        pause_labels(t.schedule_types))).collect()}
    # Person 103: planned 10:00-18:00, a Break from 17:30 and a Baño from 17:50, both still open.
    assert (103, "offline", None, "10:00:00", "17:30:00") in spells
    assert (103, "paused", "Break", "17:30:00", "17:50:00") in spells
    assert (103, "paused", "Baño", "17:50:00", "18:00:00") in spells
    # Person 101 is on call 1 from 17:57:57.5 until now.
    assert (101, "on_call", None, "17:57:57.500000", "18:00:00") in spells
