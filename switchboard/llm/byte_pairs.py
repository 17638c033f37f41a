"""Byte-level BPE: texts to token ids and back.

Before pairs are merged, a text is cut into pieces: English contractions, runs of letters, of numbers
and of signs, each with the space before it, and other white space. No regular expression finds these
pieces. Each character becomes one of a few symbols by tables over all code points, and an automaton
says for each symbol where a piece begins. What a stretch of text does to the automaton is a function
from states to states, and functions are combined in any grouping. So the text is laid out in rows,
all rows are run at once from every state, and a pass over the rows' functions then tells the state
in which each row really began.

Pieces are merged pair by pair, lowest rank first, and each distinct piece once while it is
remembered. Every id keeps the place of its first byte in the text.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.tables import read_corpus
from switchboard.llm.words import run_hashes, slices, text_bytes

RANKS = "byte_bpe_50k.tiktoken"
SLICE_BYTES = 1 << 18
KNOWN_PIECES = 400_000    # distinct pieces that a worker remembers, about 60 MB
SHORT_PIECE = 16          # bytes up to which pieces are merged side by side, as rows of one table

# Symbols. A letter is ENDS if it makes a contraction with the apostrophe before it (n's, I'm) and JOINS if it does
# so with the letter after it (we're). GAP is a space before a visible character, BREAK other white space there.
LETTER, ENDS, JOINS, NUMBER, SIGN, APOSTROPHE, GAP, BREAK, BLANK = range(9)
FIRST = 9                 # added to the symbol of a text's first character
# States: what the piece so far consists of. QUOTE is an apostrophe alone, HALF one with a JOINS letter.
NEW, LETTERS, NUMBERS, SIGNS, QUOTE, HALF, SPACE, BLANKS = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """``(next state, whether a piece begins)`` by symbol and state."""
    state = np.zeros((2 * FIRST, 8), np.uint8)
    begins = np.ones((2 * FIRST, 8), bool)
    alone = {LETTER: LETTERS, ENDS: LETTERS, JOINS: LETTERS, NUMBER: NUMBERS, SIGN: SIGNS, APOSTROPHE: QUOTE,
             GAP: SPACE, BREAK: NEW, BLANK: BLANKS}
    for symbol, own in alone.items():
        state[[symbol, symbol + FIRST]] = own
    goes_on = [(LETTERS, (LETTER, ENDS, JOINS), LETTERS), (NUMBERS, (NUMBER,), NUMBERS),
               (SIGNS, (SIGN, APOSTROPHE), SIGNS), (QUOTE, (SIGN, APOSTROPHE), SIGNS),
               (QUOTE, (ENDS,), NEW), (QUOTE, (JOINS,), HALF), (HALF, (LETTER, ENDS, JOINS), NEW),
               (SPACE, (LETTER, ENDS, JOINS), LETTERS), (SPACE, (NUMBER,), NUMBERS), (SPACE, (SIGN, APOSTROPHE), SIGNS),
               (BLANKS, (BLANK,), BLANKS)]
    for before, symbols, after in goes_on:
        for symbol in symbols:
            state[symbol, before], begins[symbol, before] = after, False
    return state, begins


_NEXT, _BEGINS = _automaton()


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The symbol of every code point regardless of its neighbours, by the Unicode tables of the tokenizer library."""
    classes = np.full(0x110000, SIGN, np.uint8)
    points = np.delete(np.arange(0x110000, dtype="<u4"), np.s_[0xD800:0xE000])
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\s+")):
        finder = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        for some in np.array_split(points, 64):
            found = finder.decode_bytes(finder.encode_ordinary(some.tobytes().decode("utf-32-le"))).decode("utf-8")
            classes[np.frombuffer(found.encode("utf-32-le"), "<u4")] = kind
    classes[[ord(c) for c in "stmd"]] = ENDS
    classes[ord("'")] = APOSTROPHE
    return classes


def _symbols(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The symbol of each character; ``first`` are the places where texts begin."""
    symbol = _classes()[points]
    last = np.append(first[1:], len(points)) - 1
    blank = symbol == BLANK
    seen = np.append(~blank[1:], False)       # before a visible character of the same text
    seen[last] = False
    symbol[blank & seen] = BREAK
    symbol[(points == 0x20) & seen] = GAP
    for a, b in ("re", "ve", "ll"):
        both = np.append((points[:-1] == ord(a)) & (points[1:] == ord(b)), False)
        both[last] = False
        symbol[both] = JOINS
    symbol[first] += FIRST
    return symbol


def piece_starts(symbols: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each symbol, by a scan of the automaton's transition functions."""
    width = max(1, int(len(symbols) ** 0.5))
    rows = -(-len(symbols) // width)
    laid = np.full(rows * width, BLANK, np.uint8)
    laid[:len(symbols)] = symbols
    columns = np.ascontiguousarray(laid.reshape(rows, width).T).astype(np.intp) * 8
    following = _NEXT.astype(np.intp).reshape(-1)
    function = np.tile(np.arange(8), (rows, 1))                      # of each row so far
    for column in columns:
        function = following.take(column[:, None] + function)
    state = np.empty(rows, np.intp)
    now = NEW
    for row, step in enumerate(function.tolist()):
        state[row], now = now, step[now]
    begins = np.empty((width, rows), bool)
    for k, column in enumerate(columns):
        _BEGINS.take(column + state, out=begins[k])
        state = following.take(column + state)
    return begins.T.reshape(-1)[:len(symbols)]


class Merges:
    """Which pairs of tokens merge. A merged token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.none = len(ranks)
        pairs = sorted((ranks[token[:k]] * self.none + ranks[token[k:]], rank) for token, rank in ranks.items()
                       for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks)
        self.keys, self.rank = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens; ``none`` for pairs that don't merge and for places without a token."""
        keys = left * self.none + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (right < self.none), self.rank[at], self.none)

    def merge(self, tokens: np.ndarray) -> np.ndarray:
        """Rows of tokens, filled up with ``none``, after all merges: lowest rank first, the first of equal ones."""
        tokens, columns = tokens.copy(), np.arange(tokens.shape[1] - 1)
        ranks = self.ranks_of(tokens[:, :-1], tokens[:, 1:])
        out, rows = tokens, np.arange(len(tokens))
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            out[rows[best == self.none]] = tokens[best == self.none]
            going = best < self.none
            rows, at, best, tokens, ranks = rows[going], at[going], best[going], tokens[going], ranks[going]
            every = np.arange(len(rows))
            later = columns > at[:, None]
            ranks[:, :-1] = np.where(later[:, 1:] | (columns[:-1] == at[:, None]), ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = self.none
            tokens[every, at] = best
            tokens[:, 1:-1] = np.where(later[:, :-1] | (columns[:-1] == at[:, None]), tokens[:, 2:], tokens[:, 1:-1])
            tokens[:, -1] = self.none
            ranks[every, at] = self.ranks_of(best, tokens[every, at + 1])
            inner = np.flatnonzero(at)
            ranks[inner, at[inner] - 1] = self.ranks_of(tokens[inner, at[inner] - 1], best[inner])
        return out

    def merge_long(self, piece: bytes) -> list[int]:
        """The same for one long piece, with a heap of pairs, in time that grows little faster than its length."""
        rank, n = self.ranks.get, len(piece)
        after, before = list(range(1, n + 2)), list(range(-1, n))     # where the next and the last token begin
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        gone = bytearray(n + 1)
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = after[i]
            if gone[i] or middle >= n or after[middle] != end:        # one of the two has changed since
                continue
            gone[middle] = 1
            after[i] = end
            if end < n:
                before[end] = i
                if (r := rank(piece[i:after[end]])) is not None:
                    heapq.heappush(heap, (r, i, after[end]))
            if i and (r := rank(piece[before[i]:end])) is not None:
                heapq.heappush(heap, (r, before[i], end))
        return [self.ranks[piece[i:after[i]]] for i in range(n) if not gone[i]]


def _runs(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All places of the runs that start at ``begin``, run after run."""
    ends = np.cumsum(length)
    return np.repeat(begin - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)


class BytePairs:
    """Encoding and decoding by the ranks of a ``.tiktoken`` file."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = dict(zip(self.ranks.values(), self.ranks, strict=True))
        self.width = np.array([len(self.tokens[k]) for k in range(len(self.tokens))], np.int64)
        self.merges = Merges(self.ranks)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[int, int] = {}                              # hash of a piece to its number
        self._begin, self._count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._pool = np.zeros(0, np.int32)                            # ids of all known pieces

    def _learn(self, hashes: list[int], pieces: list[bytes]) -> None:
        """Merge new pieces and remember their ids."""
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        tokens = np.full((len(pieces), SHORT_PIECE), self.merges.none, np.int64)
        short = np.flatnonzero(length <= SHORT_PIECE)
        filled = np.arange(SHORT_PIECE) < np.where(length <= SHORT_PIECE, length, 0)[:, None]
        tokens[filled] = self.merges.byte[np.frombuffer(b"".join(pieces[i] for i in short), np.uint8)]
        whole = [(i, rank) for i, piece in enumerate(pieces) if (rank := self.ranks.get(piece)) is not None]
        at, ranks = np.array(whole, np.int64).reshape(-1, 2).T        # a piece that is a token needs no merges
        tokens[at] = self.merges.none
        tokens[at, 0] = ranks
        tokens = self.merges.merge(tokens)
        filled = tokens < self.merges.none
        count, pool = filled.sum(axis=1), tokens[filled]
        if longer := {i: self.merges.merge_long(pieces[i]) for i in np.flatnonzero(count == 0).tolist()}:
            own = [len(ids) for ids in longer.values()]
            pool = np.insert(pool, np.repeat(np.cumsum(count)[list(longer)], own), list(chain.from_iterable(longer.values())))
            count[list(longer)] = own
        self._known.update(zip(hashes, range(len(self._known), len(self._known) + len(hashes)), strict=True))
        self._begin = np.concatenate([self._begin, np.cumsum(count) - count + len(self._pool)])
        self._count = np.concatenate([self._count, count])
        self._pool = np.concatenate([self._pool, pool.astype(np.int32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's ids begin. A null text has none."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        if len(self._known) > KNOWN_PIECES:
            self._forget()
        raw = data.tobytes()
        at = np.flatnonzero((data & 0xC0) != 0x80)                    # first byte of each character
        first = np.searchsorted(at, np.unique(offsets[:-1][np.diff(offsets) > 0]))
        start = at[piece_starts(_symbols(np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), "<u4"), first))]
        end = np.append(start[1:], len(raw))
        code, kinds = pd.factorize(run_hashes(data, start, end))
        hashes = kinds.tolist()
        new = [i for i, h in enumerate(hashes) if h not in self._known]
        if new:
            one = np.zeros(len(hashes), np.int64)
            one[code] = np.arange(len(code))
            at = one[new]
            self._learn([hashes[i] for i in new], [raw[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())])
        number = np.fromiter(map(self._known.__getitem__, hashes), np.int64, len(hashes))[code]
        count = self._count[number]
        return self._pool[_runs(self._begin[number], count)], np.append(0, np.cumsum(count))[np.searchsorted(start, offsets)]

    def places(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The first byte of each id's token in its text."""
        ends = np.cumsum(self.width[ids])
        begun = np.append(0, ends)[offsets[:-1]]
        return ends - self.width[ids] - np.repeat(begun, np.diff(offsets))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """One vocabulary for each file and Python worker."""
    return BytePairs(path)


def encode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, ids, places``: the token ids of every text and the byte of the text at which each begins.

    ``vocabulary`` is the path of a ``.tiktoken`` file of ranks, readable on every worker. Null and empty texts
    have no ids. Rows keep their number: repeated and null keys stay as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_pairs(vocabulary)
        for batch in batches:
            for row, stop in slices(batch.column(1), SLICE_BYTES):
                ids, offsets = bpe.encode(batch.column(1).slice(row, stop - row))
                bounds = pa.array(offsets, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, stop - row), pa.ListArray.from_arrays(bounds, pa.array(ids)),
                     pa.ListArray.from_arrays(bounds, pa.array(bpe.places(ids, offsets)))], ["doc_id", "ids", "places"])

    return (docs.select(F.col(key).cast("long"), F.col(text))
            .mapInArrow(run, "doc_id long, ids array<int>, places array<long>"))


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded``, which has a column ``ids``, with ``decoded``: the bytes of these tokens. Null ids give no bytes."""
    kept = [c for c in encoded.columns if c != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_pairs(vocabulary)
        for batch in batches:
            for row in range(0, batch.num_rows, 64):                  # long lists of numbers live in Python for few rows at a time
                part = batch.slice(row, 64)
                texts = [bpe.decode(ids.as_py() or ()) for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*kept, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.select(*kept).schema)
    return encoded.select(*kept).mapInArrow(run, f"{schema}, decoded binary")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to, by the ranks in ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    encoded = encode(read_corpus(spark, folder, "documents", "doc_id", "text"), vocabulary)
    return decode(encoded.drop("places"), vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
