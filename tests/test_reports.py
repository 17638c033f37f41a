"""Reports against plain Python over the same rows, and against small examples worked by hand."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from switchboard.operators.callers import contact_episodes
from switchboard.operators.identity import account_link_repair
from switchboard.operators.timeline import agent_state_intervals, staffing_outlook
from switchboard.plans import views as V
from switchboard.sources.parquet import Tables, load_tables
from switchboard.sources.schemas import SCHEMAS, TABLES

BEGIN, END = dt.datetime(2024, 1, 15, 18), dt.datetime(2024, 1, 16, 18)
QUARTER = dt.timedelta(minutes=15)


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def at(text):
    return dt.datetime.fromisoformat(text)


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
def test_login_sessions_match_a_plain_replay(spark, data_root, extract):
    root = f"{data_root}/{extract}"
    changes, rows = defaultdict(list), {}
    for r in table(root, "account_changes"):
        if r["id"] is not None and r["changed_at"] is not None:
            changes[r["id"]].append((r["changed_at"] - dt.timedelta(hours=5), r["change_id"], r))
    for r in table(root, "usersv2"):
        rows[r["id"]] = r
    calls = {r["id"]: r for r in table(root, "calls")}
    for r in sorted(table(root, "call_changes"), key=lambda r: r["change_id"]):
        if r["id"] is not None and r["changed_at"] is not None:
            calls[r["id"]] = r
    begun = defaultdict(list)
    for r in calls.values():
        if not r.get("deleted") and r["user_id"] is not None and r["start"] is not None:
            begun[r["user_id"]].append(r["start"])

    def logged_in(account, now):
        counting = [(k, r) for t, k, r in changes[account] if t <= now]
        row = max(counting, key=lambda c: c[0])[1] if counting else rows.get(account)
        return bool(row and not row.get("deleted") and row["available"] == 1 and (row["extension"] or "").strip(" "))

    want = Counter()
    for account in {*rows, *changes}:
        since = None
        for now in [BEGIN, *sorted({t for t, _, _ in changes[account] if BEGIN < t < END}), END]:
            on = now < END and logged_in(account, now)
            if on and since is None:
                since = now
            elif since is not None and not on:
                n = sum(since <= s < now for s in begun[account])
                want[account, since, None if now == END else now, n] += 1
                since = None
    assert want and Counter(tuple(r) for r in V.login_sessions(spark, root).collect()) == want


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
def test_staffing_outlook_matches_plain_sums(spark, data_root, extract):
    root = f"{data_root}/{extract}"
    t = load_tables(spark, root)
    slots = [dt.datetime(2024, 1, 16) + k * QUARTER for k in range(96)]
    usual = {"on_call": [0.0] * 96, "paused": [0.0] * 96}
    for r in agent_state_intervals(t).collect():
        if r.state in usual and dt.date(2024, 1, 8) <= r.day <= dt.date(2024, 1, 14):
            midnight = dt.datetime.combine(r.day, dt.time())
            for k in range(int((r.spell_start - midnight) / QUARTER), 96):
                a, b = midnight + k * QUARTER, midnight + (k + 1) * QUARTER
                usual[r.state][k] += max(dt.timedelta(0), min(b, r.spell_end) - max(a, r.spell_start)).total_seconds() / (7 * 900)
    hour = re.compile(r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d", re.A)
    people = [set() for _ in slots]
    for r in table(root, "schedule"):
        if r["user_id"] is None or r["schedule_type_id"] != 1 or r["hour_start"] == "00:00:00" or r["date_start"] is None or r["date_end"] is None:
            continue
        if hour.fullmatch(r["hour_start"] or "") and hour.fullmatch(r["hour_end"] or ""):
            a, b = (dt.datetime.combine(r[f"date_{x}"], dt.time.fromisoformat(r[f"hour_{x}"])) for x in ("start", "end"))
            for k, s in enumerate(slots):
                if a <= s <= b:
                    people[k].add(r["user_id"])
    got = sorted(staffing_outlook(t).collect())
    assert [r.interval_start for r in got] == slots and [r.planned for r in got] == [len(p) for p in people]
    for k, r in enumerate(got):
        assert (r.on_call, r.paused) == pytest.approx((usual["on_call"][k], usual["paused"][k]))
        assert r.spare == pytest.approx(r.planned - r.on_call - r.paused)


def tables_of(spark, **rows):
    return Tables(spark, None, {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in TABLES})


def test_staffing_outlook_shares_out_spells_across_intervals_and_midnight(spark):
    # One call from 23:50 to 00:20 (10 minutes before midnight, 20 after it) and a shift that begins between intervals.
    t = tables_of(spark, usersv2=[(1, 7, "100", "1", "a", 1, None)], schedule_types=[(1, "Jornada laboral"), (2, "Break")],
                  calls=[(1, 1, 1, 1, "555", at("2024-01-10 23:50:00"), at("2024-01-11 00:20:00"))],
                  schedule=[(1, 7, 1, dt.date(2024, 1, 16), "08:05:00", dt.date(2024, 1, 16), "08:30:00")])
    rows = {str(r.interval_start)[11:16]: r for r in staffing_outlook(t).collect()}
    assert len(rows) == 96
    minutes = {k: round(r.on_call * 7 * 15, 6) for k, r in rows.items() if r.on_call}
    assert minutes == {"23:45": 10, "00:00": 15, "00:15": 5}
    assert [k for k, r in sorted(rows.items()) if r.planned] == ["08:15", "08:30"]


def test_staffing_outlook_counts_people_once_where_their_shifts_overlap(spark):
    day, eve = dt.date(2024, 1, 16), dt.date(2024, 1, 15)
    shifts = [(7, day, "08:00:00", "12:00:00"), (7, day, "09:00:00", "10:00:00"), (7, day, "11:50:00", "12:20:00"), (7, day, "08:00:00", "12:00:00"),
              (7, day, "13:01:00", "13:14:00"), (8, day, "12:00:00", "12:00:00"), (9, eve, "22:00:00", "00:15:00"), (9, day, "23:45:00", "23:59:59")]
    t = tables_of(spark, schedule=[(k, who, 1, begin, a, day, b) for k, (who, begin, a, b) in enumerate(shifts)])
    got = {str(r.interval_start)[11:16]: r.planned for r in staffing_outlook(t).collect() if r.planned}
    morning = {f"{h:02d}:{m:02d}": 1 for h in range(8, 12) for m in (0, 15, 30, 45)}
    assert got == {"00:00": 1, "00:15": 1, **morning, "12:00": 2, "12:15": 1, "23:45": 1}


def test_one_caller_with_most_calls_chains_over_days(spark):
    start, rows = dt.datetime(2024, 1, 8), []
    for day in (0, 1, 2, 5):                                   # more than a day of silence before the last
        rows += [(1000 * day + k, 1, k % 3 if k else None, 1, ("+57 555 123 4567", "sip:5551234567@host", "555-123-4567")[k % 3],
                  start + dt.timedelta(days=day, minutes=k), None) for k in range(500)]
    rows += [(9001, 1, 5, 1, "123", start, None), (9002, 1, 6, 1, "123", start + dt.timedelta(hours=24), None),
             (9003, 1, 7, 1, "123", start + dt.timedelta(hours=48, microseconds=1), None), (9004, 1, 7, 1, "sip:@5", start, None), (9005, 1, 7, 1, None, start, None)]
    got = sorted(tuple(r) for r in contact_episodes(spark.createDataFrame(rows, SCHEMAS["calls"])).collect())
    day = dt.timedelta(days=1)
    assert got == [("123", start, start + day, 2, 2, 5), ("123", start + 2 * day + dt.timedelta(microseconds=1), start + 2 * day + dt.timedelta(microseconds=1), 1, 1, 7),
                   ("5551234567", start, start + 2 * day + dt.timedelta(minutes=499), 1500, 3, None),
                   ("5551234567", start + 5 * day, start + 5 * day + dt.timedelta(minutes=499), 500, 3, None)]


def test_people_are_proposed_only_where_one_record_matches(spark):
    people = spark.createDataFrame([(1, "10.5"), (2, "77"), (3, " 7-7"), (4, None), (5, "x")], "id long, id_number string")
    accounts = [(1, None, "105"), (2, 99, "1 0 5"), (3, None, "77"), (4, None, "0105"), (5, None, None), (6, None, "x"), (7, 1, "105"),
                *[(100 + k, None, "1-05") for k in range(200)]]   # a document that many accounts share
    got = {r.id: (r.matches, r.person_id) for r in account_link_repair(
        spark.createDataFrame(accounts, "id long, rrhh_id long, document string"), people).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (2, None), 4: (0, None), 5: (0, None), 6: (0, None)} | {100 + k: (1, 1) for k in range(200)}
