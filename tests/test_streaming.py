"""Streams over deliveries split in two, with a stop and restart in between."""

import datetime as dt
import pathlib
import uuid
from collections import Counter

import pyarrow.parquet as pq
import pytest

from switchboard.operators import relations as R
from switchboard.operators.board import status_board, status_cards
from switchboard.operators.calls import calls_per_interval
from switchboard.operators.workforce import long_open_pauses
from switchboard.session import state_dir
from switchboard.sources.parquet import load_tables
from switchboard.sources.schemas import BOARD_SCHEMA, CARDS_SCHEMA, TABLES
from switchboard.streaming import clock as CK
from switchboard.streaming import counters as CT
from switchboard.streaming import refresh as RF
from switchboard.streaming.last_activity import start_last_activity
from tests.compare import duck, rows_of_spark, rows_of_sql

AS_OF = "2024-01-15 18:00:00"
TO_END = {"availableNow": True}


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def finish(query):
    query.awaitTermination()
    assert query.exception() is None


def deliver(source, target, name, part, parts=2, suffix=None):
    """Write the ``part``-th of ``parts`` slices of a table as one delivery file in ``target``."""
    table = pq.read_table(f"{source}/{name}.parquet")
    size = -(-table.num_rows // parts)
    name_on_disk = f"{name}.parquet" if suffix is None else f"{name}.{suffix}.parquet"
    pq.write_table(table.slice(part * size, size), f"{target}/{name_on_disk}")


@pytest.fixture
def landing(tmp_path):
    return tmp_path


def test_refresh_resumes_and_matches_batch(spark, data_root, landing, monkeypatch):
    source = f"{data_root}/sf0.001"
    work = state_dir(spark, "test_refresh", uuid.uuid4().hex)
    for name in TABLES:
        deliver(source, landing, name, 0)
    finish(RF.start_refresh(spark, str(landing), work, as_of=AS_OF, board_table="tb_test_board",
                            cards_table="tb_test_cards", trigger=TO_END))
    first = rows(spark.table("tb_test_board"))
    assert sum(first.values()) > 0

    # A tick that fails to compute leaves both tables as they were.
    real_board_from = RF.board_from

    def failing(*args, **kwargs):
        raise RuntimeError("made-up failure for the test")

    monkeypatch.setattr(RF, "board_from", failing)
    deliver(source, landing, "usersv2", 1, suffix="2")
    finish(RF.start_refresh(spark, str(landing), work, as_of=AS_OF, board_table="tb_test_board",
                            cards_table="tb_test_cards", trigger=TO_END))
    assert rows(spark.table("tb_test_board")) == first
    monkeypatch.setattr(RF, "board_from", real_board_from)

    # After a restart the rest arrives; the final tick publishes the full snapshot.
    for name in TABLES:
        if name != "usersv2":
            deliver(source, landing, name, 1, suffix="2")
    finish(RF.start_refresh(spark, str(landing), work, as_of=AS_OF, board_table="tb_test_board",
                            cards_table="tb_test_cards", trigger=TO_END))
    full = load_tables(spark, source)
    assert rows(spark.table("tb_test_board")) == rows(status_board(full, AS_OF))
    assert rows(spark.table("tb_test_cards")) == rows(status_cards(full, AS_OF))


def test_last_activity_with_transfers_before_calls(spark, data_root, landing):
    source = f"{data_root}/sf0.001"
    work = state_dir(spark, "test_last_activity", uuid.uuid4().hex)
    deliver(source, landing, "transfers", 0, parts=1)
    deliver(source, landing, "calls", 1)
    finish(start_last_activity(spark, str(landing), work, "la_test", trigger=TO_END, reset=True))
    deliver(source, landing, "calls", 0, suffix="2")
    deliver(source, landing, "transfers", 0, parts=1, suffix="again")
    finish(start_last_activity(spark, str(landing), work, "la_test", trigger=TO_END))
    full = load_tables(spark, source)
    assert rows(spark.table("la_test")) == rows(R.last_activity(full.calls, full.transfers, AS_OF))


def test_calls_per_interval_accepts_late_rows(spark, data_root, landing):
    source = f"{data_root}/sf0.001"
    work = state_dir(spark, "test_intervals", uuid.uuid4().hex)
    deliver(source, landing, "calls", 1)
    finish(CT.start_calls_per_interval(spark, str(landing), work, "cpi_test", trigger=TO_END, reset=True))
    deliver(source, landing, "calls", 0, suffix="late")
    finish(CT.start_calls_per_interval(spark, str(landing), work, "cpi_test", trigger=TO_END))
    got = spark.table("cpi_test")
    assert rows(got) == rows(calls_per_interval(load_tables(spark, source).calls))
    assert got.groupBy("campaign_id", "interval_start").count().where("count > 1").count() == 0


def test_finished_intervals_leave_the_state(spark, data_root, landing):
    source = f"{data_root}/sf0.001"
    work = state_dir(spark, "test_finished", uuid.uuid4().hex)
    for part in range(4):
        deliver(source, landing, "calls", part, parts=4, suffix=str(part))
    query = CT.start_calls_per_interval(spark, str(landing), work, "cpi_finished", lateness="3 days", trigger=TO_END,
                                        reset=True, max_files_per_trigger=1)
    finish(query)
    got = spark.table("cpi_finished")
    assert rows(got) == rows(calls_per_interval(load_tables(spark, source).calls))
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] < got.count()


def test_clock_ingest_and_alerts_are_exactly_once(spark, data_root, landing):
    source = f"{data_root}/odd"
    ingest = state_dir(spark, "test_ingest", uuid.uuid4().hex)
    alerts = state_dir(spark, "test_alerts", uuid.uuid4().hex)
    t = load_tables(spark, source)
    deliver(source, landing, "ciu", 0, parts=1)
    finish(CK.start_clock_ingest(spark, str(landing), ingest, trigger=TO_END))
    finish(CK.start_pause_alerts(spark, str(landing), alerts, t.schedule_types, t.schedule, t.candidates,
                                 as_of=AS_OF, trigger=TO_END))
    deliver(source, landing, "ciu", 0, parts=1, suffix="resent")
    finish(CK.start_clock_ingest(spark, str(landing), ingest, trigger=TO_END))
    finish(CK.start_pause_alerts(spark, str(landing), alerts, t.schedule_types, t.schedule, t.candidates,
                                 as_of=AS_OF, trigger=TO_END))
    clean = CK.read_clean(spark, ingest)
    well_formed = t.ciu.where(~CK.malformed_hours()).distinct()
    assert rows(clean) == rows(well_formed)
    expected = long_open_pauses(t.ciu, t.schedule_types, t.schedule, t.candidates, AS_OF)
    assert rows(CK.read_alerts(spark, alerts)) == rows(expected)


def test_open_calls_by_campaign(spark, data_root, landing):
    source = f"{data_root}/sf0.001"
    work = state_dir(spark, "test_open_calls", uuid.uuid4().hex)
    t = load_tables(spark, source)
    deliver(source, landing, "calls", 0)
    finish(CT.start_open_calls_by_campaign(spark, str(landing), work, "open_test", t.campaigns, t.operations,
                                           as_of=AS_OF, trigger=TO_END, reset=True))
    deliver(source, landing, "calls", 1, suffix="2")
    finish(CT.start_open_calls_by_campaign(spark, str(landing), work, "open_test", t.campaigns, t.operations,
                                           as_of=AS_OF, trigger=TO_END))
    got = rows_of_spark(spark.table("open_test"))
    assert got == rows_of_sql(duck(source), CT.STREAM_OPEN_CALLS_BY_CAMPAIGN_SQL)


def test_refresh_publishes_both_database_tables_together(spark, data_root, landing):
    source = f"{data_root}/sf0.001"
    url = f"jdbc:derby:memory:refresh_{uuid.uuid4().hex};create=true"
    conn = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url)
    board_cols = ", ".join(f'"{c}" VARCHAR(4000)' for c in BOARD_SCHEMA.fieldNames())
    cards_cols = ", ".join(f'"{c}" BIGINT' for c in CARDS_SCHEMA.fieldNames())
    conn.createStatement().executeUpdate(f"CREATE TABLE tb_details ({board_cols})")
    conn.createStatement().executeUpdate(f"CREATE TABLE tb_cards ({cards_cols})")
    conn.close()
    for name in TABLES:
        deliver(source, landing, name, 0, parts=1)
    work = state_dir(spark, "test_refresh_jdbc", uuid.uuid4().hex)
    finish(RF.start_refresh(spark, str(landing), work, as_of=AS_OF, trigger=TO_END, jdbc={"url": url}))
    full = load_tables(spark, source)
    assert rows(spark.read.jdbc(url, "tb_details")) == rows(status_board(full, AS_OF))
    assert rows(spark.read.jdbc(url, "tb_cards")) == rows(status_cards(full, AS_OF))


def test_the_refresh_instant_follows_the_time_zone_of_the_sources():
    utc, bogota = (dt.datetime.fromisoformat(RF.clock_as_of(z)) for z in ("UTC", "America/Bogota"))
    assert abs(utc - bogota - dt.timedelta(hours=5)) <= dt.timedelta(seconds=2)


def test_refresh_keeps_only_recent_versions(spark, data_root, landing):
    source = f"{data_root}/sf0.001"
    for part in range(3):
        for name in TABLES:
            deliver(source, landing, name, part, parts=3, suffix=None if part == 0 else str(part))
    work = state_dir(spark, "test_refresh_versions", uuid.uuid4().hex)
    # One file per table per tick: three ticks in one run.
    finish(RF.start_refresh(spark, str(landing), work, as_of=AS_OF, board_table="tb_versions_board",
                            cards_table="tb_versions_cards", trigger=TO_END, max_files_per_trigger=1))
    published = [p.name for p in (pathlib.Path(work) / "published" / "tb_versions_board").iterdir()]
    assert len([p for p in published if p.startswith("v-") and p != "v-initial"]) == 2
    assert rows(spark.table("tb_versions_board")) == rows(status_board(load_tables(spark, source), AS_OF))
