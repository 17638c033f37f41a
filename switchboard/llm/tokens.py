"""Byte-level BPE token ids of a batch of texts.

A tokenizer file of the ``tokenizers`` library names the vocabulary. Its words are encoded by
``tiktoken``, which gives the same ids several times faster. Text is cut before each space that
stands alone between two visible characters, where byte-level BPE always begins a new piece, so a
piece has the same ids wherever it occurs and each distinct piece of a slice is encoded once.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken

from switchboard.llm.words import run_hashes, slices, text_bytes

SLICE_BYTES = 1 << 18
KNOWN_PIECES = 1_500_000  # distinct pieces that a worker remembers, about 60 MB
PIECES = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 bytes as themselves and the others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


def _marks(data: np.ndarray) -> np.ndarray:
    """Bytes that surely belong to a visible character.

    Characters that begin with the bytes C2, E1, E2 or E3 count as unsure, as all white space
    outside ASCII does; text is then only cut less often.
    """
    lead = (data == 0xC2) | (data == 0xE1) | (data == 0xE2) | (data == 0xE3)
    solid = (data > 0x20) & (data != 0x7F) & ~lead
    solid[1:] &= ~lead[:-1]
    solid[2:] &= ~(lead[:-2] & (data[:-2] != 0xC2))
    return solid


def _gather(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The places of all elements of the runs that begin at ``begin``, run after run."""
    ends = np.cumsum(length)
    return np.repeat(begin - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)


class Encoder:
    """Token ids by the vocabulary of a ``tokenizers`` file with byte-level BPE."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        as_byte = _byte_of_character()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(as_byte[c] for c in token): k for token, k in spec["model"]["vocab"].items() if token not in special}
        self._bpe = tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        self._width = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, k in [*ranks.items(), *((t.encode(), k) for t, k in special.items())]:
            self._width[k] = len(token)
        self._forget()

    def _forget(self) -> None:
        # Pieces met so far: their sorted hashes, and where in the pool their ids lie.
        self._known = np.zeros(0, np.uint64)
        self._place = np.zeros(0, np.int64)
        self._count = np.zeros(0, np.int64)
        self._pool = np.zeros(0, np.uint32)

    def _ids(self, text: bytes) -> np.ndarray:
        return self._bpe.encode_to_numpy(text.decode("utf-8"), allowed_special="all")

    def _learn(self, hashes: np.ndarray, text: bytes, length: np.ndarray) -> None:
        """Encode new pieces, given one after the other in ``text``, and remember them."""
        ids = self._ids(text)
        at = np.cumsum(self._width[ids]) - self._width[ids]
        begin = np.searchsorted(at, np.cumsum(length) - length)
        known = np.concatenate([self._known, hashes])
        order = np.argsort(known, kind="stable")
        self._known = known[order]
        self._place = np.concatenate([self._place, begin + len(self._pool)])[order]
        self._count = np.concatenate([self._count, np.diff(np.append(begin, len(ids)))])[order]
        self._pool = np.concatenate([self._pool, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's ids begin. A null text has none."""
        data, offsets = text_bytes(texts)
        n = len(data)
        if not n:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if len(self._known) > KNOWN_PIECES:
            self._forget()
        solid = _marks(data)
        cut = np.zeros(n, dtype=bool)
        cut[1:-1] = (data[1:-1] == 0x20) & solid[:-2] & solid[2:]
        filled = offsets[:-1][np.diff(offsets) > 0]
        cut[filled] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], n)
        hashes = run_hashes(data, start, end)
        # The first piece of a text has no space before it and the last may end in white space:
        # those are encoded alone, the others once for each distinct piece.
        alone = ~solid[end - 1]
        alone[np.searchsorted(start, filled)] = True
        place, count = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        shared = np.flatnonzero(~alone)
        code, kinds = pd.factorize(hashes[shared])
        sample = np.zeros(len(kinds), np.int64)
        sample[code] = shared
        found = np.searchsorted(self._known, kinds)
        new = np.flatnonzero(self._known[np.minimum(found, len(self._known) - 1)] != kinds if len(self._known)
                             else np.ones(len(kinds), dtype=bool))
        if len(new):
            begin, length = start[sample[new]], (end - start)[sample[new]]
            self._learn(kinds[new], data[_gather(begin, length)].tobytes(), length)
            found = np.searchsorted(self._known, kinds)
        place[shared], count[shared] = self._place[found][code], self._count[found][code]
        own = [self._ids(data[start[i]:end[i]].tobytes()) for i in np.flatnonzero(alone)]
        count[alone] = [len(x) for x in own]
        place[alone] = len(self._pool) + np.cumsum(count[alone]) - count[alone]
        ids = np.concatenate([self._pool, *own])[_gather(place, count)]
        return ids, np.append(0, np.cumsum(count))[np.searchsorted(start, offsets)]

    def batches(self, texts: pa.Array):
        """``(first row, ids, offsets)`` for slices of ``texts`` of bounded size."""
        for row, stop in slices(texts, SLICE_BYTES):
            yield row, *self.encode(texts.slice(row, stop - row))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each file and Python worker."""
    return Encoder(path)
