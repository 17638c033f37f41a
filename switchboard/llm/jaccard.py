"""Near duplicates: documents whose sets of word n-grams have at least a given Jaccard similarity.

Candidates come from PartEnum signatures. Two sets that are similar enough differ in at most ``k``
elements, ``k`` following from their sizes. If the domain of elements is cut into more than ``k``
parts, at least one part holds the same elements in both sets; the hash of what a set has in a part
is a signature, so similar sets share one. The number of parts must agree for both sets, so sizes
are dealt to overlapping bands, each with its own number of parts, such that any two sets of
similar size share a band.

A set gives signatures for its first ``k + 1`` parts that hold at least two of its elements. This
still finds every similar pair: before the first such part on which both agree, the parts that
either set used differ, and there are at most ``k`` of those. Skipping single elements keeps a
common phrase from bringing unlike documents together. A small set may fill no more than ``k`` parts,
and all of them may differ from those of a similar set. It also gives its first ``k + 1`` elements in
hash order as signatures: of two similar sets that do, the first common element is among them in both.

Sets that are equal are one node from the start, so copies cost nothing. Sets sharing a signature
are compared pairwise if they are at most ``PAIRWISE``. In larger groups, which near copies of one
text make, all are compared with the first and the last; this joins most of them, and
``crowds`` compares those that it leaves apart. Every candidate is checked on the sets themselves.

Little is moved for this. Signatures meet in packed form, eight bytes for each with its node. Most
candidates are then ruled out by sketches, which hold for each of ``SKETCH`` parts of the domain whether
the set has an odd number of elements there: sets differ at least in one element for each part in which
their sketches do. Only what remains needs the sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.bloom import bloom_filter, with_membership
from switchboard.llm.crowds import links_in_crowds
from switchboard.llm.tables import read_corpus
from switchboard.llm.words import mix, signed, slices, window_hashes, words_of
from switchboard.operators.identity import connected_components
from switchboard.session import stage

PAIRWISE = 16
LEAST_IN_PART = 2
ELEMENT = 0x3C6EF372FE94F82B  # sets signatures of single elements apart from those of parts
CROWD = 0x5DEECE66D1234567  # sets the names of nodes in crowds apart
SKETCH = 512
BUCKET_BITS = 12   # signatures are compared in 4,096 buckets
MARK_BITS = 40     # of a node, kept beside what is left of a signature
MARK = (1 << MARK_BITS) - 1
MARKS_IN_ROW = 1000


def shingle_sets(texts: pa.Array, words: int, lower: bool) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the runs of ``words`` words of each text; fewer words count as one run."""
    for row, stop in slices(texts):
        found = words_of(texts.slice(row, stop - row), lower)
        runs = window_hashes(found.hash, words)
        for begin, end in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
            if end - begin >= words:
                yield np.unique(runs[begin:end - words + 1])
            else:
                yield window_hashes(found.hash[begin:end], end - begin) if end > begin else np.zeros(0, np.uint64)


class Signatures:
    """PartEnum signatures for a similarity of at least ``percent`` / 100."""

    def __init__(self, percent: int):
        self.percent = percent
        self.ratio = 100 / percent

    def differences(self, size: int) -> int:
        """The most elements in which a set of this size can differ from a similar one."""
        return (100 - self.percent) * (size + size * 100 // self.percent) // (100 + self.percent)

    def bands(self, size: int) -> Iterator[tuple[int, int]]:
        """Bands of this size and their numbers of parts. Band b spans the ratio to the powers 3b to 3b + 4."""
        power = np.log(size) / np.log(self.ratio)
        for band in range(max(0, int(np.ceil((power - 4 - 1e-9) / 3))), int((power + 1e-9) // 3) + 1):
            largest = int(np.ceil(self.ratio ** (3 * band + 4)))
            yield band, self.differences(largest) * 13 // 10 + 3

    def of(self, elements: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Signatures of a sorted set; ``sums`` are running sums of its scrambled elements."""
        need = self.differences(len(elements)) + 1
        if need == 1:  # only an equal set is similar
            return np.zeros(0, np.uint64)
        out, small = [], False
        for band, parts in self.bands(len(elements)):
            edges = (np.arange(1, parts, dtype=np.float64) * (2.0 ** 64 / parts)).astype(np.uint64)
            at = np.concatenate([[0], np.searchsorted(elements, edges), [len(elements)]])
            held = np.diff(at)
            small |= np.count_nonzero(held) < need
            least = LEAST_IN_PART if np.count_nonzero(held >= LEAST_IN_PART) >= need else 1
            part = np.flatnonzero(held >= LEAST_IN_PART)[:need]
            if least == 1:  # too few elements to be choosy
                part = np.flatnonzero(held)
            out.append(mix(sums[at[part + 1]] - sums[at[part]] + np.uint64(band << 32) + part.astype(np.uint64)))
        if small:
            out.append(mix(elements[:need] ^ np.uint64(ELEMENT)))
        return np.concatenate(out)


def odd_parts(elements: np.ndarray) -> np.ndarray:
    """A bit for each of ``SKETCH`` parts of the domain, set where the set has an odd number of elements."""
    held = np.bincount((elements // np.uint64((1 << 64) // SKETCH)).astype(np.int64), minlength=SKETCH)
    return np.packbits((held & 1).astype(np.uint8)).view(np.int64)


def _sets(docs: DataFrame, words: int, percent: int, lower: bool) -> DataFrame:
    """``id, size, node, signatures, sketch``; ``node`` is a hash of the whole set, null for an empty one."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures = Signatures(percent)
        for batch in batches:
            size, node, own, sketch = [], [], [], []
            for elements in shingle_sets(batch.column(1), words, lower):
                sums = np.append(np.uint64(0), np.cumsum(mix(elements), dtype=np.uint64))
                size.append(len(elements))
                node.append(int(signed(mix(sums[-1:] + np.uint64(len(elements))))[0]) if len(elements) else None)
                own.append(signed(signatures.of(elements, sums)) if len(elements) else [])
                sketch.append(odd_parts(elements))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(node, pa.int64()), pa.array(own, pa.list_(pa.int64())),
                 pa.array(sketch, pa.list_(pa.int64()))], ["id", "size", "node", "signatures", "sketch"])

    return docs.mapInArrow(describe, "id long, size long, node long, signatures array<long>, sketch array<long>")


def meeting_marks(entries: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``marks, low, high``: the marks that share a signature, among all entries of a bucket.

    ``low`` and ``high`` are the ends of a group of more than ``PAIRWISE``, which may take several rows, else null.
    """
    entries = np.unique(entries)
    first = np.flatnonzero(np.append(True, np.diff(entries >> np.uint64(MARK_BITS)) != 0))
    n = np.diff(np.append(first, len(entries)))
    marks = (entries & np.uint64(MARK)).view(np.int64)

    def rows(values: np.ndarray, ends: np.ndarray, low: int | None, high: int | None) -> pa.RecordBatch:
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values))
        return pa.RecordBatch.from_arrays([lists, *(pa.array([end] * len(ends), pa.int64()) for end in (low, high))], ["marks", "low", "high"])

    few = (n > 1) & (n <= PAIRWISE)
    yield rows(marks[np.repeat(few, n)], np.cumsum(n[few]), None, None)
    for begin, size in zip(first[n > PAIRWISE], n[n > PAIRWISE], strict=True):
        group = marks[begin:begin + size]
        yield rows(group, np.append(np.arange(MARKS_IN_ROW, size, MARKS_IN_ROW), size), int(group[0]), int(group[-1]))


def _meetings(sets: DataFrame) -> DataFrame:
    """``marks, low, high`` of all signatures; a mark is the last ``MARK_BITS`` bits of a node.

    An entry holds the bits of a signature that follow those of its bucket, and the mark. Signatures that agree
    in these bits alone make a candidate more, no link.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signature = batch.column(1).flatten().to_numpy().view(np.uint64)
            node = np.repeat(batch.column(0).to_numpy().view(np.uint64), batch.column(1).value_lengths().to_numpy())
            bucket = (signature >> np.uint64(64 - BUCKET_BITS)).astype(np.uint16)
            order = np.argsort(bucket, kind="stable")
            entries = ((signature << np.uint64(BUCKET_BITS)) & ~np.uint64(MARK) | node & np.uint64(MARK))[order]
            held, first = np.unique(bucket[order], return_index=True)
            ends = np.append(first, len(entries)).astype(np.int32) * np.int32(8)
            packed = pa.Array.from_buffers(pa.binary(), len(held), [None, pa.py_buffer(ends), pa.py_buffer(entries)])
            yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), packed], ["bucket", "entries"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []
        for batch in batches:
            for bucket, entries in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if bucket != current and parts:
                    yield from meeting_marks(np.concatenate(parts))
                    parts = []
                current = bucket
                parts.append(np.frombuffer(entries.as_buffer(), np.uint64))
        if parts:
            yield from meeting_marks(np.concatenate(parts))

    return (sets.where("node IS NOT NULL").select("node", "signatures").mapInArrow(pack, "bucket int, entries binary")
            .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(meet, "marks array<long>, low long, high long"))


def _candidates(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs ``u < v`` of nodes to compare, and for each node in a large group the group's first node, as ``u, v``."""
    met = stage(_meetings(sets), "signatures")
    large = met.where("low IS NOT NULL").select(F.explode("marks").alias("mark"), "low", "high").distinct()
    ends = large.select("mark", F.explode(F.array("low", "high")).alias("end"))
    few = (met.where("low IS NULL").select("marks").distinct()
           .select(F.explode(F.expr("flatten(transform(marks, (u, i) -> transform(slice(marks, i + 2, size(marks)), v -> struct(u, v))))")).alias("p"))
           .select("p.u", "p.v"))
    pairs = few.unionByName(ends.select(F.least("mark", "end").alias("u"), F.greatest("mark", "end").alias("v"))
                            .where("u < v")).distinct()

    nodes = sets.where("node IS NOT NULL").select(F.col("node").bitwiseAND(F.lit(MARK)).alias("mark"), "node", "size", "sketch").dropDuplicates(["node"])

    def named(end: str, *columns: str) -> DataFrame:
        return nodes.select(F.col("mark").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in ("node", *columns)))

    apart = F.expr("aggregate(zip_with(sketch_u, sketch_v, (a, b) -> bit_count(a ^ b)), 0, (n, d) -> n + d)")
    pairs = (pairs.join(named("u", "size", "sketch"), "u").join(named("v", "size", "sketch"), "v")
             .where((100 + percent) * apart <= (100 - percent) * (F.col("size_u") + F.col("size_v")))
             .select(F.least("node_u", "node_v").alias("u"), F.greatest("node_u", "node_v").alias("v")))
    crowded = (large.select(F.col("mark").alias("u"), F.col("low").alias("v")).distinct().join(named("u"), "u").join(named("v"), "v")
               .select(F.col("node_u").alias("u"), F.col("node_v").alias("v")))
    return stage(pairs, "pairs"), stage(crowded, "large-groups")


def _elements(nodes: DataFrame, sets: DataFrame, docs: DataFrame, words: int, lower: bool) -> DataFrame:
    """``node, elements``: the sets of ``nodes``, and of some others, as bytes. One text of each node is read for them."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, own = [], []
            for elements in shingle_sets(batch.column(0), words, lower):
                if len(elements):
                    total = np.cumsum(mix(elements), dtype=np.uint64)[-1:]
                    node.append(int(signed(mix(total + np.uint64(len(elements))))[0]))
                    own.append(elements.tobytes())
                if len(own) >= 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(own, pa.binary())], ["node", "elements"])
                    node, own = [], []
            yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(own, pa.binary())], ["node", "elements"])

    read = sets.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("id").alias("id")).select(F.xxhash64("id"))
    texts = with_membership(docs.withColumn("hash", F.xxhash64("id")), "hash", bloom_filter(read), "maybe").where("maybe").select("text")
    return texts.mapInArrow(whole, "node long, elements binary").groupBy("node").agg(F.first("elements").alias("elements"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets really are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.concatenate([a, b])
                both.sort()
                common = np.count_nonzero(both[1:] == both[:-1])
                keep.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["u", "v"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("node").alias("u"), F.col("elements").alias("a")), "u")
            .join(sets.select(F.col("node").alias("v"), F.col("elements").alias("b")), "v")
            .select("u", "v", "a", "b").mapInArrow(compare, "u long, v long"))


def _groups(pairs: DataFrame, crowded: DataFrame, elements: DataFrame, percent: int) -> DataFrame:
    """``node, group`` for each node that was compared; ``group`` is one of the nodes that links lead to."""
    # Groups by links and crowds by shared signatures are found in one run, crowds under other names of their nodes.
    alias = "{0} ^ " + str(CROWD)
    joined = connected_components(_similar(pairs, elements, percent).unionByName(
        crowded.selectExpr(alias.format("u") + " AS u", alias.format("v") + " AS v")))
    nodes = elements.select("node")
    known = stage(nodes.join(joined, "node", "left").select("node", F.coalesce("component", "node").alias("group")), "groups")
    crowds = joined.select(F.expr(alias.format("node")).alias("node"), F.col("component").alias("crowd"))
    crowds = stage(crowds.join(known, "node"), "crowds")
    sets = with_membership(elements, "node", bloom_filter(crowds.select("node")), "maybe").where("maybe").drop("maybe")
    links = links_in_crowds(crowds.join(sets, "node"), percent)
    merged = connected_components(links).select(F.col("node").alias("group"), "component")
    return known.join(merged, "group", "left").select("node", F.coalesce("component", "group").alias("group"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, lower: bool = True,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each document.

    ``component_id`` is the smallest key that can be reached over links, the document's own
    included. Two documents link if their sets of runs of ``words`` words have a Jaccard similarity
    of at least ``percent`` / 100. A text with fewer words is one run; a null text or one without
    words has an empty set and links with nothing. ``lower`` folds A-Z first.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sets = stage(_sets(rows, words, percent, lower), "sets")
    pairs, crowded = _candidates(sets, percent)
    compared = pairs.unionByName(crowded).select(F.explode(F.array("u", "v")).alias("node")).distinct()
    groups = _groups(pairs, crowded, stage(_elements(compared, sets, rows, words, lower), "shingles"), percent)
    first = (sets.where("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("first")).join(groups, "node", "left")
             .select("node", "first", F.coalesce("group", "node").alias("group")))
    merged = stage(first, "nodes")
    merged = (merged.join(merged.groupBy("group").agg(F.min("first").alias("component")), "group").select("node", "component"))
    return sets.select("id", "size", "node").join(merged, "node", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest key, and all its columns."""
    dropped = near_duplicates(docs, words, percent, key=key, text=text).where("component_id < doc_id").select(F.col("doc_id").alias("id"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(key).cast("long").alias("id"))
    return rows.join(dropped, "id", "left_anti").select("doc.*")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of four words."""
    return near_duplicates(read_corpus(spark, folder, "documents", "doc_id", "text"), words=4, percent=85)
