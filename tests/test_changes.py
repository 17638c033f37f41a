"""Change feeds, database sources and the clock-driven refresh."""

import datetime as dt
import pathlib
import random
import time
import uuid

import pyarrow.parquet as pq
import pytest

from switchboard.operators.board import STATUS_BOARD_SQL, status_board
from switchboard.session import state_dir
from switchboard.sources.schemas import SCHEMAS, TABLES
from switchboard.streaming import refresh as RF
from switchboard.streaming.copies import CALL_SYNC_SQL, KeyedCopy, call_copy, start_call_sync
from switchboard.streaming.inputs import ChangeFeeds
from tests.compare import duck, rows_of_spark, rows_of_sql
from tests.test_streaming import AS_OF, TO_END, deliver, finish, rows

FEEDS = ("account_changes", "call_changes", "transfer_changes", "clock_changes")


def shuffled(source, target, name, parts):
    """Write a feed in random order as several files, with the first third of it sent twice."""
    table = pq.read_table(f"{source}/{name}.parquet")
    order = list(range(table.num_rows)) + list(range(table.num_rows // 3))
    random.Random(7).shuffle(order)
    size = -(-len(order) // parts)
    for k in range(parts):
        yield lambda k=k: pq.write_table(table.take(order[k * size:(k + 1) * size]), f"{target}/{name}.{k}.parquet")


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
def test_calls_follow_shuffled_and_repeated_changes_over_a_restart(spark, data_root, tmp_path, extract):
    source = f"{data_root}/{extract}"
    work = state_dir(spark, "test_call_sync", uuid.uuid4().hex)
    deliver(source, tmp_path, "calls", 0, parts=1)
    for send in shuffled(source, tmp_path, "call_changes", 3):
        send()
        finish(start_call_sync(spark, str(tmp_path), work, trigger=TO_END, part_keys=1000))
    want = rows_of_sql(duck(source, ("call_changes",)), CALL_SYNC_SQL)
    assert rows_of_spark(call_copy(spark, work, 1000).rows()) == want


def test_only_touched_parts_of_a_copy_are_written(spark):
    schema = SCHEMAS["operations"]
    copy = KeyedCopy(spark, state_dir(spark, "test_copy", uuid.uuid4().hex), schema, "id", part_keys=10)
    copy.start(spark.createDataFrame([(i, "old") for i in range(100)], schema))
    feed = "change_id long, changed_at timestamp_ntz, deleted boolean, id long, name string"

    def change(*made):
        return spark.createDataFrame(made, feed)

    now = dt.datetime(2024, 1, 16, 12)
    copy.apply(change((5, now, None, 42, "new"), (6, now, True, 43, None), (7, None, None, 1, "no time"), (8, now, None, None, "no key")), 0)
    first = next(pathlib.Path(copy.root).glob("batch-000000000001-*"))
    assert {p.name for p in first.glob("part=*")} == {"part=4"}
    copy.apply(change((4, now, None, 42, "late"), (3, now, None, 43, "late"), (9, now, None, 200, "added")), 1)
    copy.apply(change((10, now, None, 42, "again")), 1)      # a batch that was taken in before
    held = {r.id: r.name for r in copy.rows().collect()}
    assert held == {i: "old" for i in range(100) if i != 43} | {42: "new", 200: "added"}


def test_board_follows_the_change_feeds(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    work = state_dir(spark, "test_board_sync", uuid.uuid4().hex)
    for name in TABLES:
        deliver(source, tmp_path, name, 0, parts=1)
    sends = [list(shuffled(source, tmp_path, feed, 2)) for feed in FEEDS]
    for part in range(2):
        for send in sends:
            send[part]()
        inputs = ChangeFeeds(spark, str(tmp_path), work, part_keys=2000)
        RF.refresh_to_end(spark, inputs, work, as_of="2024-01-16 18:00:00", board_table="tb_sync_board", cards_table="tb_sync_cards")
    con = duck(source, FEEDS)
    for table, feed, key in (("usersv2", "account_changes", "id"), ("calls", "call_changes", "id"), ("ciu", "clock_changes", "record_id")):
        columns = ", ".join(f'"{c}"' for c in SCHEMAS[table].fieldNames())
        con.execute(f"""CREATE TABLE latest_{table} AS SELECT * FROM {feed} WHERE {key} IS NOT NULL AND changed_at IS NOT NULL
                        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY change_id DESC) = 1""")
        kept = "" if table == "ciu" else f"WHERE id NOT IN (SELECT id FROM latest_{table})"
        con.execute(f"CREATE TABLE new_{table} AS SELECT {columns} FROM {table} {kept} UNION ALL "
                    f"SELECT {columns} FROM latest_{table} WHERE NOT coalesce(deleted, false)")
    con.execute("CREATE TABLE new_transfers AS SELECT * FROM transfers UNION ALL SELECT call_id, user_id FROM transfer_changes WHERE changed_at IS NOT NULL")
    for table in ("usersv2", "calls", "ciu", "transfers"):
        con.execute(f"DROP VIEW {table}")
        con.execute(f"ALTER TABLE new_{table} RENAME TO {table}")
    want = rows_of_sql(con, STATUS_BOARD_SQL.replace("2024-01-15", "2024-01-16"))
    assert want and rows_of_spark(spark.table("tb_sync_board")) == want


def test_a_run_to_the_end_raises_what_its_last_tick_failed_with(spark, data_root, tmp_path, monkeypatch):
    for name in TABLES:
        deliver(f"{data_root}/sf0.001", tmp_path, name, 0, parts=1)

    def failing(*args, **kwargs):
        raise RuntimeError("made-up failure for the test")

    monkeypatch.setattr(RF, "board_from", failing)
    with pytest.raises(RuntimeError, match="made-up"):
        RF.refresh_to_end(spark, str(tmp_path), state_dir(spark, "test_raise", uuid.uuid4().hex), attempts=2, as_of=AS_OF,
                          board_table="tb_raise_board", cards_table="tb_raise_cards")
