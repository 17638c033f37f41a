"""Reading over JDBC (embedded Derby, no server), declared-schema checks, and atomic publishing."""

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from switchboard.operators.board import status_board
from switchboard.plans import io
from switchboard.sinks import publish
from switchboard.sinks.publish import PublishError, create_table, publish_jdbc, publish_table, publish_tables, quoted
from switchboard.sources.extract import extract
from switchboard.sources.parquet import Tables, load_tables, read_table
from switchboard.sources.schemas import BOARD_SCHEMA, SCHEMAS, TABLES, SchemaMismatch
from switchboard.session import state_dir


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def derby(spark, data_root):
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"
    t = load_tables(spark, f"{data_root}/sf0.001")
    for name in TABLES:
        t[name].write.jdbc(url, name, mode="overwrite")
    return url, t


def test_declared_schema_is_enforced(spark, tmp_path, data_root):
    bad = read_table(spark, f"{data_root}/sf0.001", "usersv2").withColumn("available", F.col("available").cast("string"))
    bad.write.parquet(str(tmp_path / "usersv2.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "usersv2")


def test_extract_reads_each_relation_once(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.001")
    ex = extract(t, t).materialize()
    counts = {r.relation: r.row_count for r in ex.row_counts().collect()}
    assert list(counts) == ["agents_connected", "agents_on_call", "user_directory", "last_activity",
                            "user_operations", "agents_paused", "person_directory"]
    assert counts["user_directory"] == t.usersv2.count()


def test_publish_replaces_keeps_definition_and_survives_failure(spark, data_root):
    root = state_dir(spark, "test_publish", uuid.uuid4().hex)
    table = f"board_{uuid.uuid4().hex[:8]}"
    create_table(spark, table, BOARD_SCHEMA, root)
    board = status_board(load_tables(spark, f"{data_root}/sf0.001"))
    publish_table(board, table, root)
    publish_table(board, table, root)
    assert rows(spark.table(table)) == rows(board)
    assert spark.table(table).schema == BOARD_SCHEMA
    # A result whose computation fails leaves the previous rows in place.
    failing = board.withColumn("Tiempo", F.when(F.lit(True), F.raise_error(F.lit("boom"))).cast("string"))
    with pytest.raises(PublishError):
        publish_table(failing, table, root)
    assert rows(spark.table(table)) == rows(board)
    # Text round-trips unchanged: accents, NULLs, empty strings and leading spaces.
    odd = spark.createDataFrame([(" 1", "ÑOÑO JOSÉ", "", None, "", "\t", "Baño", "-", "+23:59:55")], BOARD_SCHEMA)
    publish_table(odd, table, root)
    assert rows(spark.table(table)) == rows(odd)


def test_a_failed_switch_leaves_all_tables_as_they_were(spark, monkeypatch):
    root = state_dir(spark, "test_switch", uuid.uuid4().hex)
    names = [f"pair_{uuid.uuid4().hex[:8]}" for _ in range(2)]
    for name in names:
        create_table(spark, name, spark.range(0).schema, f"{root}/{name}")
    publish_tables(spark, {name: (spark.range(1), f"{root}/{name}") for name in names})
    real, calls = publish._switch, []

    def failing_second(session, table, location):
        calls.append(table)
        if len(calls) == 2:
            raise RuntimeError("made-up failure for the test")
        real(session, table, location)

    monkeypatch.setattr(publish, "_switch", failing_second)
    with pytest.raises(PublishError):
        publish_tables(spark, {name: (spark.range(5), f"{root}/{name}") for name in names})
    assert [spark.table(name).count() for name in names] == [1, 1]


def test_column_names_are_quoted_for_the_database(spark):
    assert quoted(spark, "jdbc:mysql://host/db", "Tiempo") == "`Tiempo`"
    assert quoted(spark, "jdbc:derby:memory:x", "Tiempo") == '"Tiempo"'


def test_publish_over_jdbc(spark, derby):
    url, parquet = derby
    conn = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url)
    cols = ", ".join(f'"{c}" VARCHAR(4000)' for c in BOARD_SCHEMA.fieldNames())
    conn.createStatement().executeUpdate(f"CREATE TABLE tb_details ({cols})")
    conn.close()
    board = status_board(parquet)
    publish_jdbc(board, url, "tb_details")
    publish_jdbc(board, url, "tb_details")
    assert rows(spark.read.jdbc(url, "tb_details")) == rows(board)


def test_publish_snapshot_job(spark, data_root):
    back = io.publish_snapshot(spark, f"{data_root}/sf0.001", table="tb_details_job")
    again = io.publish_snapshot(spark, f"{data_root}/sf0.001", table="tb_details_job")
    assert rows(back) == rows(again) and back.count() > 0


def test_tables_reject_unknown_names(spark):
    t = Tables(spark, None, {})
    with pytest.raises(AttributeError):
        t.not_a_table
    assert set(SCHEMAS) == set(TABLES)
