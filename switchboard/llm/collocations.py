"""Phrases whose words occur together more often than their parts would suggest.

Texts are cut into pieces at punctuation and pieces into words. Phrases of one word are counted first,
then those of two and so on. A phrase can only occur often if the two phrases do that it consists of
without its last or its first word, so each pass leaves out what a filter over the last counts rules
out. Each task adds up equal phrases before they are shuffled, and only frequent ones are kept.

Those counts are read as streams in two orders. Sorted by their first words, phrases meet the counts of
what they begin with; sorted by their last words, the counts of what they end with. The same two passes
the other way round tell each phrase how often it is part of a longer one. All are merge joins of sorted rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.llm.tables import read_corpus
from switchboard.llm.words import mix, run_hashes, signed, slices, text_bytes, window_hashes
from switchboard.session import stage

UNKNOWN = "und"
SLICE_BYTES = 1 << 18
FILTER_WORDS = 1 << 21    # 64-bit words of the largest filter, 16 MB; a fuller one only rules out less

_KIND = np.zeros(256, np.uint8)                       # 1 ends a word, 2 a piece
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\v\f\r")] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _bits(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The word of the filter for each hash, and the three bits that it sets there."""
    hashes = mix(hashes)
    bits = [np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63)) for shift in (58, 52, 46)]
    return (hashes & np.uint64(words - 1)).astype(np.int64), bits[0] | bits[1] | bits[2]


def _filter_over(phrases: DataFrame, size: int) -> np.ndarray:
    """A Bloom filter over phrases of ``size`` words, with about 32 bits for each up to ``FILTER_WORDS``."""
    words = min(FILTER_WORDS, 1 << math.ceil(math.log2(phrases.count() / 2 + 1)))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop in slices(batch.column(0), SLICE_BYTES):
                place, bits = _bits(Phrases(batch.column(0).slice(row, stop - row), size).hashes, words)
                yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(signed(bits))], ["place", "bits"])

    rows = (phrases.select("phrase").mapInArrow(mark, "place long, bits long")
            .groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow())
    held = np.zeros(words, np.uint64)
    held[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return held


class Phrases:
    """All phrases of ``size`` words in a slice of texts."""

    def __init__(self, texts: pa.Array, size: int):
        data, offsets = text_bytes(texts)
        self.data, self.size = np.append(_LOWER[data], np.uint8(0x20)), size
        kind = _KIND[self.data]
        word = np.append(kind[:-1] == 0, False)
        opens, closes = word.copy(), word.copy()
        fresh = np.zeros(len(word), bool)                            # the first byte of a text
        fresh[offsets] = True
        opens[1:] &= ~word[:-1] | fresh[1:]
        closes[:-1] &= ~word[1:] | fresh[1:]
        self.start, self.end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.row = np.searchsorted(offsets, self.start, side="right") - 1
        words = run_hashes(self.data, self.start, self.end)
        piece = np.cumsum((kind == 2) | fresh)[self.start]
        count = max(0, len(words) - size + 1)
        #: Number of the first word of each phrase, and the phrase's hash.
        self.first = np.flatnonzero(piece[:count] == piece[size - 1:])
        self.hashes = window_hashes(words, size)[self.first]
        self._parts = window_hashes(words, size - 1) if size > 1 else None

    def keep(self, held: np.ndarray) -> None:
        """Leave out phrases of which a part, one word shorter, is not in the filter ``held``."""
        place, bits = _bits(self._parts, len(held))
        there = (held[place] & bits) == bits
        kept = there[self.first] & there[self.first + 1]
        self.first, self.hashes = self.first[kept], self.hashes[kept]

    def texts(self, which: np.ndarray) -> pa.Array:
        """Phrases as text, their words joined by one space."""
        words = (self.first[which][:, None] + np.arange(self.size)).reshape(-1)
        length = self.end[words] - self.start[words] + 1              # with the byte after the word
        ends = np.cumsum(length)
        data = self.data[np.repeat(self.start[words] - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]
        data[ends - 1] = 0x20
        last = ends[self.size - 1::self.size] - 1                     # the space after each phrase goes
        offsets = np.append(0, last - np.arange(len(last))).astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(which), [None, pa.py_buffer(offsets), pa.py_buffer(np.delete(data, last))])


def _counts(docs: DataFrame, size: int, held: np.ndarray | None) -> DataFrame:
    """``lang, phrase, n`` for phrases of ``size`` words; with words, also their total under an empty phrase."""
    shared = docs.sparkSession.sparkContext.broadcast(held)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop in slices(batch.column(1), SLICE_BYTES):
                langs = batch.column(0).slice(row, stop - row).dictionary_encode()
                phrases = Phrases(batch.column(1).slice(row, stop - row), size)
                if shared.value is not None:
                    phrases.keep(shared.value)
                lang = langs.indices.to_numpy()[phrases.row[phrases.first]]
                _, which, n = np.unique(phrases.hashes ^ mix(lang.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(lang[which])), phrases.texts(which), pa.array(n)], ["lang", "phrase", "n"])
                if size == 1:
                    total = np.bincount(lang, minlength=len(langs.dictionary))
                    yield pa.RecordBatch.from_arrays([langs.dictionary, pa.array([""] * len(total), pa.string()), pa.array(total)], ["lang", "phrase", "n"])

    return (docs.mapInArrow(count, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, text: str = "text", group: str = "lang") -> DataFrame:
    """``lang, size, phrase, n``: phrases of 1 to ``longest`` words that occur ``least`` times or more, by language.

    The phrase of size 0 counts all words. A null text has no words; a null language is ``und``.
    """
    rows = docs.select(F.coalesce(F.col(group).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text))
    found, held = [], None
    for size in range(1, longest + 1):
        counts = _counts(rows, size, held).where(f"n >= {least} OR phrase = ''")
        found.append(stage(counts.select("lang", F.when(F.col("phrase") == "", 0).otherwise(size).alias("size"), "phrase", "n"), "phrases"))
        if size < longest:
            held = _filter_over(found[-1].where("size > 0"), size)
    return reduce(DataFrame.unionByName, found)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, contained: int = 50, top: int = 2000,
                 text: str = "text", group: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often the two parts do into which it is cut, ``n`` how many
    words its language has. The score is a million times ``a * a / (l * r)``, rounded down, at the cut where it is lowest
    and among those the first. A phrase is left out if one longer phrase that contains it has at least ``contained``
    percent of its occurrences. Equal scores are ranked by ``a``, then by the phrase.
    """
    counts = phrase_counts(docs, longest, least, text, group)
    phrases = counts.where("size > 1").withColumnRenamed("n", "a")
    cuts = phrases.select("lang", "size", "phrase", "a", F.explode(F.expr("sequence(1, size - 1)")).alias("cut")).select(
        "*", F.expr("substring_index(phrase, ' ', cut)").alias("head"), F.expr("substring_index(phrase, ' ', cut - size)").alias("tail"))
    parts = counts.where("size > 0")
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")).hint("merge"), ["lang", "head"])
              .join(parts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")).hint("merge"), ["lang", "tail"])
              .withColumn("score", F.expr("(cast(1000000 AS decimal(7, 0)) * cast(a AS decimal(15, 0)) * cast(a AS decimal(15, 0)))"
                                          " div (cast(l AS decimal(19, 0)) * cast(r AS decimal(19, 0)))"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))
    # A phrase within one that is two words longer also lies in one between them, which occurs at least as often.
    longer = (phrases.where("size > 2").select("lang", "a", F.explode(F.expr(
        "array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))")).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("a").alias("within")))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (scored.join(longer.hint("merge"), ["lang", "phrase"], "left").where(f"coalesce(within, 0) * 100 < a * {contained}")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(counts.where("size = 0").select("lang", "n"), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words of each language."""
    return collocations(read_corpus(spark, folder, "documents", "text", "lang"))
