"""Similar sets inside crowds: large groups of sets that share signatures.

Near copies of one text, or texts around one common passage, share signatures by the thousand.
Comparing them by pairs of rows would cost the square of their number, so most are first joined
through a few members of each group, and this module settles what is left: it compares whole blocks
of sets, and only where that can still join two groups. Sets of one crowd are cut by size, since
similar sets have similar sizes, and by whether they already belong to the crowd's largest group;
blocks within that group are never compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.llm.words import text_bytes
from switchboard.session import stage

BLOCK_SETS = 256
SPREAD = 16           # tasks that share a crowd's members; a crowd has more members than that
BLOCK_ELEMENTS = 1 << 15


def _incidence(elements: np.ndarray, sizes: np.ndarray, among: np.ndarray) -> np.ndarray:
    """A row for each set and a column for each element of ``among``, 1 where the set holds it."""
    at = np.minimum(np.searchsorted(among, elements), len(among) - 1)
    held = among[at] == elements
    out = np.zeros((len(sizes), len(among)), np.float32)
    out[np.repeat(np.arange(len(sizes)), sizes)[held], at[held]] = 1
    return out


def joined_groups(a: tuple[np.ndarray, pa.Array], b: tuple[np.ndarray, pa.Array], percent: int) -> np.ndarray:
    """Distinct pairs of groups with a similar pair of sets, one from each of two blocks.

    A block is the group of each set and the sets' elements as bytes.
    """
    flat = []
    for _, sets in (a, b):
        data, offsets = text_bytes(sets)
        flat.append((np.frombuffer(data.tobytes(), np.uint64), np.diff(offsets) // 8))
    among = np.intersect1d(flat[0][0], flat[1][0])
    if not len(among):
        return np.zeros((0, 2), np.int64)
    common = (_incidence(*flat[0], among) @ _incidence(*flat[1], among).T).astype(np.int64)
    either = flat[0][1][:, None] + flat[1][1][None] - common
    i, j = np.nonzero((100 * common >= percent * either) & (a[0][:, None] != b[0][None]))
    return np.unique(np.column_stack([a[0][i], b[0][j]]), axis=0)


def links_in_crowds(members: DataFrame, percent: int) -> DataFrame:
    """``u, v``: groups that a similar pair of sets joins.

    ``members`` has ``crowd, group, node, elements``: each set with the crowd it stands in and the
    group it is already known to belong to.
    """
    groups = members.groupBy("crowd", "group").agg(F.count(F.lit(1)).alias("n"))
    largest = (groups.groupBy("crowd").agg(F.max(F.struct("n", "group")).alias("top"), F.sum("n").alias("all"))
               .where("all > top.n").select("crowd", F.col("top.group").alias("largest")))
    # Sizes of similar sets differ by at most the ratio, so by one class; the margin absorbs rounding.
    size = F.octet_length("elements") / 8
    # What is known of a crowd is repeated for each share of its members, so that no task reads a whole crowd.
    shares = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("share")
    rows = (members.withColumn("share", F.pmod(F.xxhash64("node"), F.lit(SPREAD)).cast("int")).join(largest.select("*", shares), ["crowd", "share"])
            .select("crowd", "share", "group", "node", "elements", size.alias("size"), (F.col("group") == F.col("largest")).alias("settled"),
                    F.floor(F.log(size) / math.log(100.1 / percent)).alias("class")))
    counts = rows.groupBy("crowd", "class", "settled").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("size") / BLOCK_ELEMENTS)).alias("parts"))
    place = ["crowd", "class", "settled"]
    blocks = stage(rows.join(counts.select("*", shares), [*place, "share"]).withColumn("part", F.pmod(F.xxhash64("node", F.lit(1)), "parts"))
                   .groupBy(*place, "part").agg(F.collect_list(F.struct("group", "elements")).alias("sets"))
                   .withColumn("block", F.concat_ws("/", *place, "part")), "blocks")

    left = blocks.select("crowd", "class", F.col("settled").alias("settled_a"), F.col("block").alias("a"))
    right = blocks.select("crowd", F.explode(F.array("class", F.col("class") - 1)).alias("class"), F.col("class").alias("own"),
                          F.col("settled").alias("settled_b"), F.col("block").alias("b"))
    pairs = (left.join(right, ["crowd", "class"]).where("NOT (settled_a AND settled_b) AND (own > class OR a <= b)").select("a", "b")
             .repartition(int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a", "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                group_a, a, group_b, b = (c[row].values for c in batch.columns)
                found = joined_groups((group_a.to_numpy(), a), (group_b.to_numpy(), b), percent)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["u", "v"])

    return (pairs.join(blocks.select(F.col("block").alias("a"), F.col("sets").alias("sets_a")), "a")
            .join(blocks.select(F.col("block").alias("b"), F.col("sets").alias("sets_b")), "b")
            .select(*(F.col(f"sets_{s}.{f}").alias(f"{f}_{s}") for s in "ab" for f in ("group", "elements")))
            .mapInArrow(compare, "u long, v long"))
