"""Document fingerprints that can be kept up to date paragraph by paragraph.

A fingerprint is a sum of wide vectors, one hashed from each paragraph (line). Because it is a sum
modulo powers of two, the order of paragraphs does not matter, and a paragraph is inserted or
deleted by adding or subtracting its vector, without reading the rest of the document.

A vector has two parts. ``IDENTITY`` lanes modulo 2**64 are hashed from the paragraph as a whole:
equal texts have equal sums, and different paragraphs practically never do. ``LIKENESS`` lanes
modulo 2**32 count the paragraph's runs of three words, each as plus or minus one in one lane, so
the cosine of two sums estimates how much of their wording two documents share.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.llm.tables import read_corpus
from switchboard.llm.words import join_hashes, mix, run_hashes, slices, text_bytes, words_of

IDENTITY, LIKENESS = 8, 256
BUCKET_DOCUMENTS = 5_000
_LANES = mix(np.arange(1, IDENTITY + 1, dtype=np.uint64))


def fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The identity and likeness lanes of each text; a null text counts as empty."""
    identity = np.zeros((len(texts), IDENTITY), np.uint64)
    likeness = np.zeros((len(texts), LIKENESS), np.uint32)
    for row, stop in slices(texts):
        part = texts.slice(row, stop - row)
        data, offsets = text_bytes(part)
        if not len(data):
            continue
        # A text with n line feeds has n + 1 paragraphs, some of them perhaps empty.
        breaks, filled = np.flatnonzero(data == 0x0A), np.flatnonzero(np.diff(offsets))
        start = np.sort(np.concatenate([offsets[filled], breaks + 1]))
        end = np.sort(np.concatenate([offsets[filled + 1], breaks]))
        held = np.diff(np.searchsorted(breaks, offsets))[filled] + 1
        owner = np.repeat(filled, held)
        hashes = run_hashes(data, start, end) + np.uint64(1)
        first = np.searchsorted(owner, np.arange(len(part)))
        sums = np.zeros((len(start) + 1, IDENTITY), np.uint64)
        np.cumsum(mix(hashes[:, None] * _LANES), axis=0, dtype=np.uint64, out=sums[1:])
        identity[row:stop] = sums[np.append(first[1:], len(start))] - sums[first]

        words = words_of(part)
        if not len(words.hash):
            continue
        # Runs of three words that do not reach back over the start of a paragraph.
        line = np.searchsorted(breaks, words.start) + words.row()
        run = words.hash.copy()
        for back in (1, 2):
            earlier = np.zeros(len(run), np.uint64)
            same = line[back:] == line[:-back]
            earlier[back:][same] = words.hash[:-back][same]
            run = join_hashes(run, earlier)
        lane = words.row() * LIKENESS + (run % np.uint64(LIKENESS)).astype(np.int64)
        sign = 1.0 - 2.0 * ((run >> np.uint64(40)) & np.uint64(1))
        counted = np.bincount(lane, weights=sign, minlength=len(part) * LIKENESS)
        likeness[row:stop] = counted.astype(np.int64).astype(np.uint32).reshape(-1, LIKENESS)
    return identity, likeness


def likeness_of(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of wording, 0 to 1, of the likeness lanes in each row of ``a`` and ``b``. Two empty texts are alike."""
    x, y = a.astype(np.int32).astype(np.float64), b.astype(np.int32).astype(np.float64)
    size = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    found = np.divide((x * y).sum(axis=1), size, out=np.zeros(len(x)), where=size > 0)
    return np.where((a == b).all(axis=1), 1.0, np.clip(found, 0.0, 1.0))


def as_text(identity: np.ndarray, likeness: np.ndarray) -> list[str]:
    """Fingerprints as base64 of their lanes, little-endian."""
    raw = np.concatenate([identity.astype("<u8").view(np.uint8), likeness.astype("<u4").view(np.uint8)], axis=1)
    return [base64.b64encode(r.tobytes()).decode() for r in raw]


def followed(docs: DataFrame) -> DataFrame:
    """``id, text, closing`` sorted so that each document is followed by the next higher id.

    Ids are cut into ranges of about ``BUCKET_DOCUMENTS``. Each range is closed by a copy of the
    first document of the next one (``closing`` = 1), the last range by that of the first, so every
    document meets its successor within one task.
    """
    count = docs.count()
    pieces = max(1, math.ceil(count / BUCKET_DOCUMENTS))
    cuts = docs.approxQuantile("id", [k / pieces for k in range(1, pieces)], 0.1 / pieces) if count and pieces > 1 else []
    splits = [-math.inf, *sorted(set(cuts)), math.inf]
    if len(splits) > 2:
        ranged = (Bucketizer(splits=splits, inputCol="_id", outputCol="range")
                  .transform(docs.withColumn("_id", F.col("id").cast("double"))).drop("_id"))
    else:
        ranged = docs.withColumn("range", F.lit(0.0))
    # One row for each range, so small enough to broadcast.
    heads = ranged.groupBy("range").agg(F.min("id").alias("id"))
    before = Window.orderBy("range")
    closing = heads.select("id", F.coalesce(F.lag("range").over(before), F.max("range").over(Window.partitionBy(F.lit(0)))).alias("range"))
    ends = docs.join(F.broadcast(closing), "id").select("id", "text", "range", F.lit(1).alias("closing"))
    return (ranged.select("id", "text", "range", F.lit(0).alias("closing")).unionByName(ends)
            .repartitionById(pieces, F.col("range").cast("int")).sortWithinPartitions("range", "closing", "id").select("id", "text", "closing"))


def edited_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited one, and how alike they and the next document are.

    The edit replaces the last quarter of a text's characters by as many from the start of the
    next document, by key; the last document is followed by the first. A null text counts as empty.
    An empty table gives no rows.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = pa.Table.from_batches([batch.slice(at, 1000)])
                part = pa.concat_tables([held, part]) if held is not None else part
                held = part.slice(len(part) - 1)
                own = np.flatnonzero(part["closing"].to_numpy()[:-1] == 0)
                if not len(own):
                    continue
                texts = part["text"].to_pylist()
                edited = [t[:len(t) - len(t) // 4] + n[:len(t) // 4] for t, n in ((texts[i], texts[i + 1]) for i in own)]
                whole, after = fingerprints(part["text"].combine_chunks()), fingerprints(pa.array(edited, pa.string()))
                yield pa.RecordBatch.from_arrays([
                    part["id"].combine_chunks().take(pa.array(own)),
                    pa.array([len(texts[i]) for i in own], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                    pa.array(as_text(whole[0][own], whole[1][own])), pa.array(as_text(*after)),
                    pa.array(likeness_of(whole[1][own], after[1])), pa.array(likeness_of(whole[1][own], whole[1][own + 1])),
                ], names)

    return followed(rows).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, before and after an edit of their last quarter."""
    return edited_fingerprints(read_corpus(spark, folder, "documents", "doc_id", "text"))
