"""Interleaving sources so that every stretch of the corpus follows target weights.

Each source is cut into blocks of equally many documents. Block ``k`` of a source with weight ``w``
(all weights sum to 1) may not come before slot ``floor(k / w)`` and must come before slot
``ceil((k + 1) / w)``; in each slot, the released block with the earliest deadline goes next. As
long as every source has blocks left, each is then always less than one block away from its share.
A source that has run out leaves its slots empty, and the others go on in their own proportions.

The schedule is made for all blocks from the exact weights, as whole numbers, so nothing is rounded
however small a weight is. It needs one step for each block on the driver and 8 bytes for its slot,
half a byte for each document. Documents are numbered within their source by a hash order, in two
steps: counts of small buckets give each bucket its first number, and rows are numbered within their
bucket. No task sees a whole source, and each row is shuffled once to be numbered.
"""

from __future__ import annotations

import math
from fractions import Fraction
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.llm.tables import read_corpus

BLOCK_DOCUMENTS = 16
BUCKET_DOCUMENTS = 10_000
FLATTEN = 0.7          # sources count as their number of documents to this power


def flattened_weights(docs: DataFrame, source: str = "source", power: float = FLATTEN) -> DataFrame:
    """``source, weight``: sizes raised to a power below 1, so that small sources come up more often early on."""
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(F.count(F.lit(1)), F.lit(power)).alias("weight"))


def schedule(weights: list[float], blocks: list[int]) -> list[np.ndarray]:
    """The slots of all blocks of each source. Weights are positive and need not sum to 1."""
    exact = [Fraction(w) for w in weights]
    scale = math.lcm(*(w.denominator for w in exact))
    parts = [int(w * scale) for w in exact]
    total = sum(parts)
    slots = [np.zeros(n, np.int64) for n in blocks]
    # Blocks that wait for their release, and released ones by their deadline.
    later, ready = [(0, i, 0) for i, n in enumerate(blocks) if n], []
    slot = 0
    while later or ready:
        if not ready:
            slot = max(slot, later[0][0])
        while later and later[0][0] <= slot:
            _, i, k = heappop(later)
            heappush(ready, (-(-(k + 1) * total // parts[i]), i, k))
        _, i, k = heappop(ready)
        slots[i][k] = slot
        slot += 1
        if k + 1 < blocks[i]:
            heappush(later, ((k + 1) * total // parts[i], i, k + 1))
    return slots


def _placed(docs: DataFrame, weights: DataFrame, key: str, source: str, block: int) -> DataFrame:
    """``doc, id, source, block, slot, position`` for each row of ``docs``, which ``doc`` holds whole."""
    spark = docs.sparkSession
    weight = {r.source: r.weight for r in weights.select("source", F.col("weight").cast("double")).collect()}
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.count(F.lit(1)).alias("n")).collect()
    sizes.sort(key=lambda r: (r.source is not None, r.source))
    buckets = [-(-r.n // BUCKET_DOCUMENTS) for r in sizes]
    starts = np.cumsum([0, *buckets])
    kind = docs.schema[source].dataType.simpleString()
    # One row for each source.
    ranges = spark.createDataFrame([(r.source, int(s), n) for r, s, n in zip(sizes, starts, buckets, strict=False)],
                                   f"s {kind}, start long, buckets long")
    rows = (docs.select(F.struct(*docs.columns).alias("doc"), F.col(key).alias("id"), F.col(source).alias("source"), F.xxhash64(key).alias("h"))
            .join(F.broadcast(ranges), F.col("source").eqNullSafe(F.col("s")))
            .select("doc", "id", "source", "h", (F.col("start") + F.pmod("h", "buckets")).alias("bucket")))

    # Sources that have a weight but no documents keep their share, as those that have run out.
    place = {r.source: i for i, r in enumerate(sizes)}
    weighted = [s for s, w in weight.items() if (w or 0) > 0]
    dealt = schedule([weight[s] for s in weighted], [-(-sizes[place[s]].n // block) if s in place else 0 for s in weighted])
    slots = {place[s]: own for s, own in zip(weighted, dealt, strict=True) if s in place}
    end = block * (1 + max((int(s[-1]) for s in slots.values()), default=-1))
    held = np.zeros(starts[-1], np.int64)
    for r in rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).collect():
        held[r.bucket] = r.n
    plan = []
    for i, r in enumerate(sizes):
        first = 0
        for b in range(starts[i], starts[i + 1]):
            own = slots[i][first // block:-(-(first + held[b]) // block)] if i in slots else None
            plan.append((b, first, None if i in slots else end, own))
            first += int(held[b])
        end += 0 if i in slots else r.n
    columns = [pa.array(c, t) for c, t in zip(zip(*plan, strict=True) if plan else [[]] * 4,
                                              [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())], strict=True)]
    plan = spark.createDataFrame(pa.Table.from_arrays(columns, ["bucket", "first", "after", "slots"]))

    numbered = rows.withColumn("rank", F.row_number().over(Window.partitionBy("bucket").orderBy("h", "id")) - 1).join(plan, "bucket")
    return (numbered.withColumn("number", F.col("first") + F.col("rank"))
            .withColumn("block", F.expr(f"number div {block}"))
            .withColumn("slot", F.expr(f"slots[int(block - first div {block})]"))
            .select("doc", "id", "source", "block", "slot",
                    F.coalesce(F.col("slot") * block + F.col("number") % block, F.col("after") + F.col("number")).alias("position")))


def mix(docs: DataFrame, weights: DataFrame, key: str = "doc_id", source: str = "source", block: int = BLOCK_DOCUMENTS) -> DataFrame:
    """``id, source, block, slot, position`` for each document; ``position`` is its place in the mixed order.

    Positions rise with gaps where a source has run out. Documents without a source form one of
    their own. A source without a weight, or with none above zero, has no slots and comes after all
    others. An empty table gives no rows.
    """
    columns = list(dict.fromkeys([key, source]))
    return _placed(docs.select(*columns), weights, key, source, block).drop("doc")


def in_mixed_order(docs: DataFrame, weights: DataFrame, key: str = "doc_id", source: str = "source") -> DataFrame:
    """``docs`` with all columns and rows in the mixed order, which ``mixed_position`` keeps for later steps."""
    return (_placed(docs, weights, key, source, BLOCK_DOCUMENTS).select("doc.*", F.col("position").alias("mixed_position"))
            .orderBy("mixed_position"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document when its sources are mixed by flattened weights."""
    docs = read_corpus(spark, folder, "documents", "doc_id", "source")
    return mix(docs, flattened_weights(docs)).withColumnRenamed("id", "doc_id")
