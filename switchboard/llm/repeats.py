"""Passages that occur before: removing every word covered by a window of words seen earlier.

Windows grow level by level. A short run of words that occurs once rules out every longer window
around it, so only windows whose short runs repeat are looked at with twice the length, and so on up
to the full length. At each level a window is judged by the one of its runs with the smallest
hash: equal windows pick the same run, and neighbouring windows mostly share it, so about one
run in eight is counted. Repeated runs are kept in a Bloom filter of fixed size, which tasks use
while reading the texts again; texts themselves are only moved once, to drop the repeated words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.bloom import WORDS, bloom_filter
from switchboard.llm.tables import read_corpus
from switchboard.llm.words import Words, join_hashes, signed, slices, window_hashes, words_of

WINDOW = 20


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    out, reach = values, 1
    while 2 * reach <= width:
        out, reach = pick(out[:-reach], out[reach:]), 2 * reach
    rest = width - reach
    return pick(out[:len(out) - rest], out[rest:]) if rest else out


def _held(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Whether the Bloom filter may hold each hash."""
    mask = np.zeros(len(hashes), np.uint64)
    for shift in (58, 46, 34):
        mask |= np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
    return words[(hashes & np.uint64(WORDS - 1)).astype(np.int64)] & mask == mask


class Levels:
    """Windows of ``window`` words in a slice of texts that no shorter run has ruled out."""

    def __init__(self, found: Words, window: int, filters: list[np.ndarray]):
        self.length = window // 4
        runs = window_hashes(found.hash, self.length)
        count = max(0, len(found.hash) - window + 1)
        last = found.first[1:][found.row()[:count]]
        self.open = np.arange(count) + window <= last
        for held in filters:
            self.open &= _held(self._least(runs, window), held) if count else self.open
            runs = join_hashes(runs[:-self.length], runs[self.length:]) if len(runs) > self.length else runs[:0]
            self.length *= 2
        self.runs = runs
        self.window = window

    def _least(self, runs: np.ndarray, window: int) -> np.ndarray:
        return _slide(runs, window - self.length + 1, np.minimum)

    def counted(self) -> np.ndarray:
        """The runs by which the remaining windows are judged, each place once."""
        if not self.open.any():
            return np.zeros(0, np.uint64)
        width = self.window - self.length + 1
        judged = np.where(self.open, self._least(self.runs, self.window), np.uint64(0))
        around = np.concatenate([np.zeros(width - 1, np.uint64), judged, np.zeros(width - 1, np.uint64)])
        return self.runs[(_slide(around, width, np.maximum) == self.runs) & (self.runs > 0)]


def _as_array(held: DataFrame) -> np.ndarray:
    """A Bloom filter as an array of its words; its size is fixed."""
    words, rows = np.zeros(WORDS, np.uint64), held.toArrow()
    words[rows["_word"].to_numpy()] = rows["_set"].to_numpy().view(np.uint64)
    return words


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``id, start`` of each window of words that also starts earlier: in a smaller id, or before in the same text.

    ``docs`` has the columns ``id`` and ``text``; ``window`` is a multiple of 4.
    """
    context, filters = docs.sparkSession.sparkContext, []

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [f.value for f in filters]
        for batch in batches:
            for row, stop in slices(batch.column(0)):
                found = Levels(words_of(batch.column(0).slice(row, stop - row)), window, held).counted()
                yield pa.RecordBatch.from_arrays([pa.array(signed(found))], ["run"])

    for _ in range(2):
        counted = docs.select("text").mapInArrow(runs, "run long").groupBy("run").agg(F.count(F.lit(1)).alias("n"))
        filters = [*filters, context.broadcast(_as_array(bloom_filter(counted.where("n > 1").select("run"))))]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [f.value for f in filters]
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, stop in slices(batch.column(1)):
                words = words_of(batch.column(1).slice(row, stop - row))
                levels = Levels(words, window, held)
                at = np.flatnonzero(levels.open)
                owner = words.row()[at]
                again = np.ones(len(at), dtype=bool)
                again[np.unique(join_hashes(owner.astype(np.uint64), levels.runs[at]), return_index=True)[1]] = False
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(levels.runs[at])), pa.array(ids[row + owner]), pa.array((at - words.first[owner]).astype(np.int32)),
                     pa.array(again)], ["window", "id", "start", "again"])

    # "again": the same window starts earlier in the same text, which the task sees by itself.
    every = docs.select("id", "text").mapInArrow(windows, "window long, id long, start int, again boolean")
    shared = (every.where("NOT again").groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .where("first < last").select("window", "first"))
    return every.join(shared, "window", "left").where("again OR id > first").select("id", "start")


def drop_repeats(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for each document; ``kept`` joins the remaining words by one space.

    Repeats are judged on the texts as given, not on what is left of them. A null text has no words.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    starts = repeated_windows(rows, window).groupBy("id").agg(F.collect_list("start").alias("starts"))

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                total, removed, kept = [], [], []
                for t, s in zip(part.column(1), part.column(2), strict=True):
                    words = (t.as_py() or "").encode().split()
                    total.append(len(words))
                    if s.is_valid:
                        begin = s.values.to_numpy()
                        change = np.bincount(begin, minlength=len(words) + 1) - np.bincount(begin + window, minlength=len(words) + 1)
                        words = list(compress(words, (np.cumsum(change)[:-1] == 0).tolist()))
                    removed.append(total[-1] - len(words))
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                                  pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return rows.join(starts, "id", "left").select("id", "text", "starts").mapInArrow(
        rest, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of 20 words, and the SHA-256 of the rest."""
    return drop_repeats(read_corpus(spark, folder, "documents", "doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
