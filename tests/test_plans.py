"""Plan shape: filters and column pruning reach the scan, no Python runs per row,
keep-first is pre-limited before the shuffle, and small lookups are broadcast."""

import contextlib
import io

from switchboard.operators import relations as R
from switchboard.operators.board import status_board
from switchboard.operators.calls import longest_calls_now
from switchboard.sources.parquet import load_tables


def plan(df):
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_day_filter_and_pruning_reach_the_calls_scan(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.01")
    text = plan(R.agents_on_call(t.calls, t.transfers, t.campaigns, t.operations))
    assert "IsNull(end)" in text and "GreaterThanOrEqual(start,2024-01-15T00:00)" in text
    every_column = ("struct<id:bigint,user_id:bigint,campaign_id:bigint,state_id:int,phone_number:string,"
                    "start:timestamp_ntz,end:timestamp_ntz>")
    assert "calls.parquet" in text and every_column not in text


def test_board_runs_without_python(spark, data_root):
    text = plan(status_board(load_tables(spark, f"{data_root}/sf0.01")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text
    assert "BroadcastHashJoin" in text


def test_keep_first_and_top_k_limit_before_the_shuffle(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.01")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        board_text = plan(status_board(t))
        top_text = plan(longest_calls_now(t.calls, t.campaigns))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in board_text and "Partial" in board_text
    assert "WindowGroupLimit" in top_text
