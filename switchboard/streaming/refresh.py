"""Keeping the published cards and board current.

The clock drives the refresh: every tick recomputes cards and board at its own ``as_of`` and replaces both
tables whole, whether or not anything has arrived. Where the rows come from is up to the source (see
``streaming.inputs``): files that bring more rows, change feeds over starting tables, or databases that are
read anew. Ticks carry no state besides the stream's progress and what the source keeps. A tick that fails
leaves both tables as they were, and the next one tries again.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from switchboard.operators.board import board_from, cards_from
from switchboard.sinks.publish import create_table, publish_jdbc_tables, publish_tables
from switchboard.session import discard
from switchboard.sources.extract import extract
from switchboard.sources.schemas import BOARD_SCHEMA, CARDS_SCHEMA
from switchboard.streaming.inputs import Deliveries
from switchboard.streaming.landing import Versions

log = logging.getLogger(__name__)


def clock_as_of(time_zone: str | None = None) -> str:
    """The wall-clock time in ``time_zone`` (by default the driver's own), as the refresh instant."""
    now = dt.datetime.now(ZoneInfo(time_zone) if time_zone else None)
    return now.replace(microsecond=0, tzinfo=None).isoformat(sep=" ")


def refresh_once(spark: SparkSession, telephony, workforce, as_of: str, board_table: str, cards_table: str,
                 published_root: str, excluded_documents: Iterable[str] = (), jdbc: dict | None = None) -> dict:
    """Recompute cards and board from the sources as they stand and publish both.

    The seven relations are extracted once into the shared folder and both
    outputs read that extract; both are written before either table switches.
    With ``jdbc`` (``{"url": ..., "properties": {...}}``) the two tables are
    database tables replaced in one transaction; otherwise catalog tables.
    Returns the new published folders by table (none for database tables).
    The tick's staged extract is deleted once both outputs are written.
    """
    ex = extract(telephony, workforce, as_of).materialize()
    try:
        board, cards = board_from(ex, as_of, excluded_documents), cards_from(ex)
        if jdbc:
            publish_jdbc_tables(jdbc["url"], {board_table: board, cards_table: cards}, jdbc.get("properties"))
            return {}
        return publish_tables(spark, {board_table: (board, f"{published_root}/{board_table}"),
                                      cards_table: (cards, f"{published_root}/{cards_table}")})
    finally:
        discard(spark, ex.staged)


def ticks(spark: SparkSession) -> DataFrame:
    """A stream with one new row for each trigger, so that a batch runs each time."""
    return (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()
            .select(F.col("value").alias("_tick")))


def start_refresh(spark: SparkSession, source, work_root: str, *, as_of: str | None = None,
                  board_table: str = "tb_details", cards_table: str = "tb_cards",
                  excluded_documents: Iterable[str] = (), trigger: dict | None = None,
                  max_files_per_trigger: int | None = None, jdbc: dict | None = None,
                  time_zone: str | None = None, after_tick: Callable[[str, Exception | None], None] | None = None) -> StreamingQuery:
    """Start the refresh of cards and board from ``source``.

    ``source`` is the folder that deliveries of the ten tables arrive in, or one of the sources of ``streaming.inputs``.
    ``work_root`` (a folder in the shared storage) keeps the stream's progress,
    the landed rows and the published versions; restarting with the same
    ``work_root`` resumes where the stream stopped.  ``as_of`` fixes every
    tick's instant; by default each tick reads the clock in ``time_zone``, which
    should be the zone of the sources' local times.  ``trigger`` is passed
    to ``DataStreamWriter.trigger`` (for example ``{"processingTime": "30 seconds"}``
    or ``{"availableNow": True}``, which ticks at least once).  With ``jdbc`` (``{"url": ..., "properties": {...}}``)
    the cards and board are existing database tables, replaced together in one
    transaction per tick.  ``after_tick`` is called with each tick's instant and what it failed with, if it did.
    """
    work_root = work_root.rstrip("/")
    published = f"{work_root}/published"
    if isinstance(source, str):
        source = Deliveries(spark, source, work_root, max_files_per_trigger)
    if not jdbc:
        create_table(spark, board_table, BOARD_SCHEMA, f"{published}/{board_table}")
        create_table(spark, cards_table, CARDS_SCHEMA, f"{published}/{cards_table}")
    excluded = list(excluded_documents)
    versions = Versions(spark)

    def tick(batch, epoch_id):
        # Errors here stop the query: the batch comes again after a restart, and taking it in twice changes nothing.
        source.take(batch, epoch_id)
        at, failure = as_of or clock_as_of(time_zone), None
        try:
            written = refresh_once(spark, *source.tables(), at, board_table, cards_table, published, excluded, jdbc)
            for table, location in written.items():
                versions.add(table, location)
        except Exception as exc:
            log.exception("refresh at %s (batch %s) failed; published tables left unchanged until the next tick", at, epoch_id)
            failure = exc
        if after_tick:
            after_tick(at, failure)

    stream, rows = ticks(spark), source.stream()
    if rows is not None:
        stream = rows.unionByName(stream, allowMissingColumns=True)
    writer = (stream.writeStream.foreachBatch(tick).option("checkpointLocation", f"{work_root}/progress")
              .queryName(f"refresh_{board_table}"))
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()


def refresh_to_end(spark: SparkSession, source, work_root: str, attempts: int = 3, **options) -> None:
    """Take in what has arrived, publish, and stop. If the last tick fails it is tried again, and then its error raised."""
    failures: list[Exception | None] = [None]
    for _ in range(attempts):
        query = start_refresh(spark, source, work_root, trigger={"availableNow": True},
                              after_tick=lambda at, failure: failures.append(failure), **options)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        if failures[-1] is None:
            return
    raise failures[-1]
