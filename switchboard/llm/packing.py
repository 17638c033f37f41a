"""Packing documents into training sequences of a fixed length with few unused places.

Each document's token ids, closed by an end token, become one piece, or several if they are longer
than a sequence. Sum-of-squares packing places a piece where it makes the sum, over all residual
gaps, of the squared number of open sequences with that gap smallest. This keeps many different
gaps on offer, so later pieces find one that they fill exactly. Pieces come longest first.

Only lengths are packed, so no text or token ids are shuffled. The pieces are dealt out to groups of
about ``GROUP_PIECES``, each packed by one task; a group leaves only its last few sequences partly
filled. Documents that have an order are cut into consecutive stretches of it, one for each group,
and sequences are numbered along it, so training in the order of the numbers keeps the mixture of
sources. Without an order a hash deals the pieces out.
"""

from __future__ import annotations

import math
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.tables import read_corpus
from switchboard.llm.tokens import encoder
from switchboard.session import stage

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
GROUP_PIECES = 20_000
VOCABULARY = "byte_bpe_50k.json"


def piece_bounds(total: int, size: int) -> list[tuple[int, int]]:
    """``(start, length)`` of the pieces of ``total`` tokens; only the first may be shorter than ``size``."""
    if total <= size:
        return [(0, total)]
    first = total % size or size
    return [(0, first), *((start, size) for start in range(first, total, size))]


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end: int = END_TOKEN,
                 key: str = "doc_id", text: str = "text", order: str | None = None) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for each piece; a null or empty text is an end token alone.

    ``order`` names a column of whole numbers that each piece takes over from its document, as ``_order``.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "_order"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last = encoder(tokenizer), np.array([end], "<u4").tobytes()
        for batch in batches:
            keys, places = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for row, ids, offsets in encode.batches(batch.column(1)):
                raw, at = memoryview(ids.astype("<u4").tobytes()), (offsets * 4).tolist()
                rows = []
                for i in range(len(at) - 1):
                    own = bytes(raw[at[i]:at[i + 1]]) + last
                    rows += [(keys[row + i], k, start, length, zlib.crc32(own[4 * start:4 * (start + length)]), places[row + i])
                             for k, (start, length) in enumerate(piece_bounds(len(own) // 4, size))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    pieces = (docs.select(F.col(key).cast("long"), F.col(text), (F.col(order) if order else F.lit(None)).cast("long").alias("_order"))
              .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, _order long"))
    return pieces if order else pieces.drop("_order")


def sum_of_squares(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the place in it of each piece, taken in the given order.

    A piece of length ``s`` that goes into a sequence with gap ``g`` turns it into one with gap
    ``g - s``: that changes the sum of squares by ``2 * (open[g - s] - open[g] + 1)``. Full
    sequences no longer count. Among equal changes the smallest gap wins.
    """
    opened = np.zeros(size + 1, np.int64)
    waiting = defaultdict(list)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    made = 0
    for i, s in enumerate(lengths.tolist()):
        left = 2 * opened[:size - s + 1] + 1      # cost of one more sequence with each possible gap
        left[0] = 0
        now = opened[s:]                          # now[r]: open sequences that would keep a gap r
        change = np.where(now > 0, left - 2 * now + 1, np.iinfo(np.int64).max)
        change[-1] = left[-1]                     # a new sequence
        rest = int(change.argmin())
        gap = rest + s
        if gap == size:
            number, made = made, made + 1
        else:
            number = waiting[gap].pop()
            opened[gap] -= 1
        sequence[i], offset[i] = number, size - gap
        if rest:
            waiting[rest].append(number)
            opened[rest] += 1
    return sequence, offset


def _stretches(pieces: DataFrame, groups: int, order: str) -> DataFrame:
    """``pieces`` with ``_group``: their stretch, from 0, of ``groups`` consecutive ones with about equally many pieces."""
    cuts = pieces.approxQuantile(order, [k / groups for k in range(1, groups)], 0.1 / groups) if groups > 1 else []
    if not cuts:
        return pieces.withColumn("_group", F.lit(0).cast("long"))
    split = Bucketizer(splits=[-math.inf, *sorted(set(cuts)), math.inf], inputCol="_place", outputCol="_stretch")
    return (split.transform(pieces.withColumn("_place", F.col(order).cast("double")))
            .withColumn("_group", F.col("_stretch").cast("long")).drop("_place", "_stretch"))


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES, order: str | None = None) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``. Needs the columns ``doc_id, piece, length`` and a length of 1 to ``size``.

    The number of groups follows from the number of pieces. No pieces give no rows. With ``order``,
    a column of whole numbers, each group is a stretch of that order and comes after the one before,
    and within a group sequences are numbered by the place of their longest piece.
    """
    groups = max(1, math.ceil(pieces.count() / group_pieces))

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), *([(order, "ascending")] if order else []), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = sum_of_squares(table["length"].to_numpy(), size)
        if order:
            longest = np.unique(sequence, return_index=True)[1]  # the first piece placed in each sequence
            number = np.empty(len(longest), np.int64)
            number[np.argsort(table[order].to_numpy()[longest], kind="stable")] = np.arange(len(longest))
            sequence = number[sequence]
        sequence += table["_group"][0].as_py() << 32
        return (table.drop_columns(["_group"]).append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(offset)))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = (_stretches(pieces, groups, order) if order
             else pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))))
    return dealt.groupBy("_group").applyInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, order: str | None = None,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, which follow the column ``order`` if one is named."""
    pieces = stage(token_pieces(docs, tokenizer, size, order=order), "pieces")
    return pack(pieces, size, group_pieces, "_order" if order else None).drop("_order")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, by the vocabulary in ``TOKENIZER_DIR``."""
    return pack_documents(read_corpus(spark, folder, "documents", "doc_id", "text"),
                          os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
