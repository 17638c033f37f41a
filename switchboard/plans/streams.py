"""Streaming jobs run to completion over an extract folder.

Each call runs the stream with an ``availableNow`` trigger in a fresh folder
below the shared folder, waits until every file present has been processed,
and returns the published result.  Production use starts the same streams
with a processing-time trigger and a fixed work folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from switchboard.config import DEFAULT_AS_OF
from switchboard.session import state_dir
from switchboard.sources.parquet import load_tables
from switchboard.streaming import clock as CK
from switchboard.streaming import counters as CT
from switchboard.streaming.copies import call_copy, start_call_sync
from switchboard.streaming.inputs import ChangeFeeds
from switchboard.streaming.last_activity import start_last_activity
from switchboard.streaming.refresh import refresh_to_end

RUN_TO_END = {"availableNow": True}


def _run_folder(spark: SparkSession, job: str) -> str:
    return state_dir(spark, "streams", job, uuid.uuid4().hex)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_refresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, board_table: str = "tb_details",
                   cards_table: str = "tb_cards") -> DataFrame:
    """The board as published by the refresh stream's last tick over every source row."""
    refresh_to_end(spark, root, _run_folder(spark, "refresh"), as_of=as_of, board_table=board_table, cards_table=cards_table)
    return spark.table(board_table)


def stream_board_sync(spark: SparkSession, root: str, as_of="2024-01-16 18:00:00", board_table: str = "tb_details_synced",
                      cards_table: str = "tb_cards_synced") -> DataFrame:
    """The board after every change of the sources, as published by the last tick over the change feeds."""
    work = _run_folder(spark, "board_sync")
    refresh_to_end(spark, ChangeFeeds(spark, root, work), work, as_of=as_of, board_table=board_table, cards_table=cards_table)
    return spark.table(board_table)


def stream_call_sync(spark: SparkSession, root: str) -> DataFrame:
    """The calls as they stand after every change, each with the time of its latest change."""
    work = _run_folder(spark, "call_sync")
    _finish(start_call_sync(spark, root, work, trigger=RUN_TO_END))
    return call_copy(spark, work).rows()


def stream_last_activity(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                         table: str = "last_activity_live") -> DataFrame:
    _finish(start_last_activity(spark, root, _run_folder(spark, "last_activity"), table, as_of=as_of,
                                trigger=RUN_TO_END, reset=True))
    return spark.table(table)


def stream_calls_per_interval(spark: SparkSession, root: str, table: str = "calls_per_interval_live") -> DataFrame:
    """Arrivals per campaign and interval; calls may come up to two days late."""
    _finish(CT.start_calls_per_interval(spark, root, _run_folder(spark, "calls_per_interval"), table,
                                        lateness="3 days", trigger=RUN_TO_END, reset=True))
    return spark.table(table)


def stream_open_calls_by_campaign(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                                  table: str = "open_calls_by_campaign_live") -> DataFrame:
    t = load_tables(spark, root)
    _finish(CT.start_open_calls_by_campaign(spark, root, _run_folder(spark, "open_calls"), table,
                                            t.campaigns, t.operations, as_of=as_of, trigger=RUN_TO_END,
                                            reset=True))
    return spark.table(table)


def stream_pause_alerts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, root)
    work = _run_folder(spark, "pause_alerts")
    _finish(CK.start_pause_alerts(spark, root, work, t.schedule_types, t.schedule, t.candidates, as_of=as_of,
                                  trigger=RUN_TO_END))
    return CK.read_alerts(spark, work)


def stream_clock_ingest(spark: SparkSession, root: str) -> DataFrame:
    work = _run_folder(spark, "clock_ingest")
    _finish(CK.start_clock_ingest(spark, root, work, trigger=RUN_TO_END))
    return CK.read_clean(spark, work)
