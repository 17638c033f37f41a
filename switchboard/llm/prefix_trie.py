"""What conversations have in common from their first turn on, as a trie of turns.

Training on conversations that begin alike repeats the same tokens; the trie says where they part and
how much a shared beginning would save.

Each task keeps a z-fast trie of the conversations it has read. Only places where conversations end or
part are nodes, and a node stands in a hash table under the digest of one prefix on its edge: the one
whose depth, of all depths on that edge, is divisible by the highest power of two. A conversation finds
the edge on which it leaves the trie by a binary search over such depths, in as many look-ups as the
number of its turns has bits. Equal conversations of a batch are inserted once.

When a task has read its part, or its trie has grown to ``HELD`` prefixes, the edges are expanded to one
row for each prefix. So however many conversations share a beginning, few rows of it are shuffled.

Totals over subtrees follow paths. The smallest conversation through a prefix also goes through one of
the prefixes below it, so the prefixes that share their smallest conversation form a path. Totals of
paths are added to the paths above them, two, four, eight levels at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchboard.session import stage

HELD = 300_000        # prefixes that a task holds before it hands them on, about 100 MB
END_BLOCK = 1 << 16   # conversation keys are joined to text in blocks of so many


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that is divisible by the highest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


@dataclass(slots=True)
class Node:
    """An edge and the place where it ends."""

    above: Node | None
    begin: int                                        # depth at which the edge begins
    path: list[bytes]                                 # digest of each prefix on the edge
    chars: list[int]                                  # characters of the last text of each
    ends: list[int] = field(default_factory=list)     # conversations that end here

    @property
    def end(self) -> int:
        return self.begin + len(self.path)


class PrefixTrie:
    """A z-fast trie. A conversation is the list of the digests of its prefixes of 1, 2, ... turns."""

    def __init__(self):
        self.root = Node(None, 0, [], [])
        self.nodes = [self.root]
        self.handles: dict[bytes, Node] = {}
        self.first: dict[bytes, Node] = {}            # edges by their first prefix
        self.held = 0

    def _register(self, node: Node) -> None:
        self.handles[node.path[fattest(node.begin, node.end) - node.begin - 1]] = node
        self.first[node.path[0]] = node

    def locate(self, path: list[bytes]) -> tuple[Node, Node | None]:
        """The last node that ``path`` goes through, and the one on whose edge it leaves the trie, if it enters one."""
        passed, low, high = self.root, 0, len(path)
        while low < high:
            depth = fattest(low, high)
            node = self.handles.get(path[depth - 1])
            if node is None:
                high = depth - 1
            elif node.end <= len(path) and path[node.end - 1] == node.path[-1]:
                passed, low = node, node.end
            else:
                return node.above, node
        return passed, self.first.get(path[passed.end]) if passed.end < len(path) else None

    def insert(self, path: list[bytes], chars: list[int], keys: list[int]) -> None:
        """Add a conversation that stands under ``keys``."""
        above, left = self.locate(path)
        if left is not None:                          # cut the edge where the conversation leaves it
            low, high = 1, min(len(left.path), len(path) - left.begin)
            while low < high:
                middle = (low + high + 1) // 2
                if left.path[middle - 1] == path[left.begin + middle - 1]:
                    low = middle
                else:
                    high = middle - 1
            above = Node(left.above, left.begin, left.path[:low], left.chars[:low])
            left.above, left.begin, left.path, left.chars = above, left.begin + low, left.path[low:], left.chars[low:]
            self.nodes.append(above)
            self._register(above)
            self._register(left)
        if above.end < len(path):
            self.held += len(path) - above.end
            above = Node(above, above.end, path[above.end:], chars[above.end:])
            self.nodes.append(above)
            self._register(above)
        above.ends += keys

    def expand(self) -> Iterator[tuple]:
        """One row for each prefix, as in ``_COLUMNS``."""
        whole: dict[int, tuple[int, bytes]] = {}      # smallest conversation through a node, with its own digest
        count: dict[int, int] = defaultdict(int)
        for node in sorted(self.nodes, key=lambda n: n.end, reverse=True):
            at, last = id(node), node.path[-1] if node.path else ROOT
            count[at] += len(node.ends)
            through = [(min(node.ends), last)] if node.ends else []
            if at in whole:
                through.append(whole[at])
            if not through:                           # the root of a trie without conversations
                continue
            smallest = min(through)
            if node.above is not None:
                up = id(node.above)
                count[up] += count[at]
                whole[up] = min(whole.get(up, smallest), smallest)
                before = node.above.path[-1] if node.above.path else ROOT
                for k, (digest, chars) in enumerate(zip(node.path, node.chars, strict=True), 1):
                    yield digest, node.begin + k, before, *smallest, count[at], chars, node.ends if k == len(node.path) else []
                    before = digest
            else:
                yield ROOT, 0, None, *smallest, count[at], 0, node.ends


ROOT = blake2b(digest_size=16).digest()
_COLUMNS = {"prefix": (pa.binary(), "binary"), "depth": (pa.int64(), "long"), "above": (pa.binary(), "binary"),
            "conv_id": (pa.int64(), "long"), "path": (pa.binary(), "binary"), "n_convs": (pa.int64(), "long"),
            "chars": (pa.int64(), "long"), "ends": (pa.list_(pa.int64()), "array<long>")}


def _rows(trie: PrefixTrie, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    rows = []
    for row in trie.expand():
        rows.append(row)
        if len(rows) == size:
            yield _batch(rows)
            rows = []
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (t, _) in zip(zip(*rows, strict=True), _COLUMNS.values(), strict=True)],
                                      list(_COLUMNS))


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert batches of ``key, turns`` and hand on the prefixes met."""
    trie = PrefixTrie()
    for batch in batches:
        turns = batch.column(1)
        begin = turns.offsets.to_pylist()
        roles, texts = (turns.values.field(k) for k in (0, 1))
        equal: dict[bytes, tuple[list[bytes], list[int], list[int]]] = {}
        for i, key in enumerate(batch.column(0).to_pylist()):
            digest, path, chars = blake2b(digest_size=16), [], []
            for k in range(begin[i], begin[i + 1]):
                role, text = roles[k].as_py() or "", texts[k].as_py() or ""
                digest.update(b"%d " % len(role.encode()) + role.encode() + b"%d " % len(text.encode()) + text.encode())
                path.append(digest.digest())
                chars.append(len(text))
            equal.setdefault(path[-1] if path else ROOT, (path, chars, []))[2].append(key)
        for path, chars, keys in equal.values():
            trie.insert(path, chars, keys)
        if trie.held > HELD:
            yield from _rows(trie)
            trie = PrefixTrie()
    yield from _rows(trie)


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each prefix over its blocks of keys, which come in order; a prefix may span many batches."""
    now, digest = None, None
    for batch in batches:
        done = []
        for prefix, keys in zip(batch.column(0), batch.column(1), strict=True):
            if (prefix := prefix.as_py()) != now:
                done += [(now, digest.hexdigest())] if now else []
                now, digest = prefix, sha256()
            else:
                digest.update(b",")
            digest.update(keys.as_py().encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["prefix", "ends_sha256"])
    if now:
        yield pa.RecordBatch.from_arrays([pa.array([now]), pa.array([digest.hexdigest()])], ["prefix", "ends_sha256"])


def _subtree_totals(paths: DataFrame) -> DataFrame:
    """``path, leaves, saved`` with the sums of all paths below added. ``paths`` also has ``up``, the path above."""
    totals = stage(paths, "paths")
    while not totals.where("up IS NOT NULL").isEmpty():
        below = totals.where("up IS NOT NULL").groupBy(F.col("up").alias("path")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        jump = (totals.select("up").where("up IS NOT NULL").distinct()
                .join(totals.select(F.col("path").alias("up"), F.col("up").alias("next")), "up"))
        totals = stage(totals.join(below, "path", "left").join(jump, "up", "left").select(
            "path", F.col("next").alias("up"), F.expr("leaves + coalesce(more_leaves, 0)").alias("leaves"),
            F.expr("saved + coalesce(more_saved, 0)").alias("saved")), "paths")
    return totals.drop("up")


def shared_prefixes(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``conversations`` has one row for each conversation: a whole number as its key and its turns in order, an array of
    structs whose first two fields are the role and the text. Null roles and texts count as empty ones, a null array as
    no turns. Rows with equal keys count as conversations of their own; rows without a key are left out. No rows give none.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of turns, ``parent_conv_id`` the
    ``conv_id`` of the beginning that is one turn shorter, ``n_convs`` how many conversations begin so, ``n_children``
    the number of next turns, and ``n_leaves`` how many beginnings at or below this one have none. ``saved_tokens`` are
    the characters that needn't be repeated at and below this one if each beginning is stored once. ``ends_sha256`` is
    a digest of the keys, in order and joined by commas, of the conversations that end here.
    """
    rows = conversations.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long"), F.coalesce(F.col(turns), F.array().cast(conversations.schema[turns].dataType)))
    found = stage(rows.mapInArrow(_tries, ", ".join(f"{c} {t}" for c, (_, t) in _COLUMNS.items())), "prefixes")
    merged = found.groupBy("prefix").agg(
        *(F.any_value(c).alias(c) for c in ("depth", "above", "chars")), F.min(F.struct("conv_id", "path")).alias("least"),
        F.sum("n_convs").alias("n_convs")).select("*", "least.*").drop("least")
    nodes = stage(merged, "nodes")
    children = nodes.groupBy(F.col("above").alias("prefix")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("prefix").alias("above"), F.col("conv_id").alias("parent_conv_id"), F.col("path").alias("up"))
    linked = stage(
        nodes.join(children, "prefix", "left").join(parents, "above", "left").select(
            "prefix", "depth", "conv_id", "path", "parent_conv_id", F.when(F.col("up") != F.col("path"), F.col("up")).alias("up"), "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"), F.expr("(n_convs - 1) * chars").alias("saved")), "linked-nodes")
    leaf = F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long")
    paths = linked.groupBy("path").agg(F.max("up").alias("up"), F.sum(leaf).alias("leaves"), F.sum("saved").alias("saved"))
    tops = linked.where("up IS NOT NULL").select("path", "up", (F.col("depth") - 1).alias("depth"))
    joined = (_subtree_totals(paths).join(tops, "path").groupBy(F.col("up").alias("path"), "depth")
              .agg(F.sum("leaves").alias("side_leaves"), F.sum("saved").alias("side_saved")))
    below = Window.partitionBy("path").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keys = (found.where("size(ends) > 0").select("prefix", F.explode("ends").alias("id"))
            .groupBy("prefix", F.floor(F.col("id") / END_BLOCK).alias("block"))
            .agg(F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("keys")))
    ends = (keys.repartition("prefix").sortWithinPartitions("prefix", "block").select("prefix", "keys")
            .mapInArrow(_end_digests, "prefix binary, ends_sha256 string"))
    return (linked.join(joined, ["path", "depth"], "left")
            .withColumn("n_leaves", F.sum(leaf + F.coalesce("side_leaves", F.lit(0))).over(below))
            .withColumn("saved_tokens", F.sum(F.col("saved") + F.coalesce("side_saved", F.lit(0))).over(below))
            .join(ends, "prefix", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
