"""Quarantine and pass-through of source rows under the key and hour rules (made-up rows)."""

import datetime as dt

from switchboard.operators.quality import clean_tables, passing_rows, quarantine, validate_sources
from switchboard.sources.parquet import Tables
from switchboard.sources.schemas import SCHEMAS, TABLES


def tables(spark, **rows):
    return Tables(spark, None, {n: spark.createDataFrame(rows.get(n, []), SCHEMAS[n]) for n in TABLES})


def test_rules(spark):
    d = dt.date(2024, 1, 15)
    t = tables(spark,
               usersv2=[(1, None, "100", "D1", "u1", 1, None), (1, None, "101", "D2", "u2", 1, None),
                        (None, None, "102", "D3", "u3", 1, None), (2, None, "103", "D4", "u4", 1, None)],
               schedule=[(1, 5, 1, d, "7:30", d, "16:00:00"), (2, 5, 1, d, "08:00:00", d, None),
                         (3, 5, 1, d, " 08:00:00", d, "24:10:00")],
               ciu=[(1, 1, d, "08:00:00", None, "8.30", None), (1, 1, d, "08:00:00", None, "8.30", None)])
    got = {(r.table_name, r.column_name, r.problem): r.bad_rows for r in validate_sources(t).collect()}
    assert got == {("usersv2", "id", "key"): 3, ("schedule", "hour_start", "hour_format"): 2,
                   ("schedule", "hour_end", "hour_format"): 1, ("ciu", "hour_end", "hour_format"): 2}
    assert quarantine(t).count() == 8
    assert [r.id for r in passing_rows(t, "usersv2").collect()] == [2]
    assert [r.id for r in passing_rows(t, "schedule").collect()] == [2]
    assert passing_rows(t, "ciu").count() == 0

    clean = clean_tables(t)
    assert [r.id for r in clean.usersv2.collect()] == [2] and clean.ciu.count() == 0


def test_validate_job_writes_the_quarantine(spark, data_root, tmp_path):
    from switchboard.plans.quality import validate_sources as job
    target = str(tmp_path / "quarantine")
    summary = {(r.table_name, r.column_name, r.problem): r.bad_rows
               for r in job(spark, f"{data_root}/odd", quarantine_path=target).collect()}
    written = spark.read.parquet(target)
    assert written.count() == sum(summary.values())
    assert set(written.columns) == {"table_name", "column_name", "problem", "raw_row"}


def test_cleaned_extract_feeds_the_jobs(spark, data_root, tmp_path):
    from switchboard.plans.io import clean_extract
    from switchboard.plans.live import status_board
    from switchboard.plans.quality import validate_sources as job
    out = str(tmp_path / "clean")
    counts = {r.table_name: r.row_count for r in clean_extract(spark, f"{data_root}/odd", out).collect()}
    assert set(counts) == set(TABLES)
    assert job(spark, out, quarantine_path=str(tmp_path / "q")).count() == 0
    assert status_board(spark, out).count() > 0
