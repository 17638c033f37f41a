"""Quality scores from how well a text compresses beside known good and known bad text.

Two zstandard dictionaries are built, one from pieces of texts labelled good and one from pieces of
texts labelled bad. A text is compressed piece by piece with each: the difference of the two
compressed sizes over their sum says which kind it resembles. A logistic curve, fitted on labelled
texts that no dictionary has seen, turns this difference, together with how far the text compresses
at all (endless repetition shrinks to nothing under any dictionary), into a probability.

Every piece of a text counts, so long texts are judged as a whole. Fitting reads at most
``FIT_DOCUMENTS`` labelled documents and ``FIT_PIECES`` pieces of each kind; scoring reads everything.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.tables import read_corpus

PIECE_BYTES = 1024
DICTIONARY_BYTES = 64 << 10
FIT_DOCUMENTS = 8_000
FIT_PIECES = 12_000
ACCEPT = 0.3


def pieces_of(text: bytes) -> list[bytes]:
    return [text[i:i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def _dictionary(pieces: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, k=64, d=8)
    except (zstandard.ZstdError, ValueError):  # too few pieces to select from: take them as they are
        return zstandard.ZstdCompressionDict(b"".join(pieces)[:DICTIONARY_BYTES] or b"\0" * 8,
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


@dataclass
class QualityModel:
    """Dictionaries of good and bad text, and the weights of the logistic curve."""

    good: bytes
    bad: bytes
    raw: tuple[bool, bool]
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        kinds = (zstandard.DICT_TYPE_AUTO, zstandard.DICT_TYPE_RAWCONTENT)
        return [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d, dict_type=kinds[r]),
                                         write_content_size=False, write_checksum=False, write_dict_id=False)
                for d, r in ((self.good, self.raw[0]), (self.bad, self.raw[1]))]


def _features(compressors: list[zstandard.ZstdCompressor], text: str | None) -> tuple[float, float]:
    """The normalised size difference (positive: nearer to good text) and the compressed share of the text."""
    raw = (text or "").encode()
    good, bad = (sum(len(c.compress(p)) for p in pieces_of(raw)) for c in compressors)
    return (bad - good) / (bad + good + 1), min(good, bad) / (len(raw) + 30)


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, slightly drawn to zero so that it always ends."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-2 * np.eye(len(w)), x.T @ (y - p) - 1e-2 * w)
    return w


def _with_features(docs: DataFrame, model: QualityModel, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, whose last column is the text, with the text replaced by its two features."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            found = [_features(compressors, t.as_py()) for t in batch.column(len(columns))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array([f[k] for f in found], pa.float64()) for k in (0, 1))],
                [*columns, "difference", "share"])

    kept = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in columns)
    return docs.mapInArrow(measure, f"{kept}, difference double, share double")


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """A model of the labelled texts. Rows without a label are left out.

    At most ``FIT_DOCUMENTS`` labelled documents of each kind are read, picked by a hash of their
    key: half give pieces for the dictionaries, half fit the curve. Without any labels every text
    scores one half.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("id"), F.col(label).cast("int").alias("y"))
    # The bound on the number of rows is what makes this side safe to broadcast.
    picked = known.where("y = 1").orderBy(F.xxhash64("id")).limit(FIT_DOCUMENTS).unionByName(
        known.where("y = 0").orderBy(F.xxhash64("id")).limit(FIT_DOCUMENTS))
    texts = (docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(picked), "id")
             .select("id", "y", F.pmod(F.xxhash64(F.col("id"), F.lit("half")), F.lit(2)).cast("int").alias("half"), "text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for y, t in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if pieces := pieces_of((t.as_py() or "").encode()):
                    yield pa.RecordBatch.from_arrays([pa.array([y] * len(pieces), pa.int32()), pa.array(pieces, pa.binary())],
                                                     ["y", "piece"])

    pieces = texts.where("half = 0").select("y", "text").mapInArrow(cut, "y int, piece binary")
    some = [[bytes(r.piece) for r in pieces.where(F.col("y") == y).orderBy(F.xxhash64("piece"), "piece").limit(FIT_PIECES).collect()]
            for y in (1, 0)]
    good, bad = map(_dictionary, some)
    model = QualityModel(good.as_bytes(), bad.as_bytes(), (good.dict_id() == 0, bad.dict_id() == 0))
    seen = _with_features(texts.where("half = 1").select("y", "text"), model, ["y"]).toPandas()
    if len(seen):
        x = np.column_stack([seen["difference"], seen["share"], np.ones(len(seen))])
        model.weights = tuple(float(w) for w in _logistic(x, seen["y"].to_numpy(float)))
    return model


def score(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher is better) for every row; a null text counts as empty."""
    a, b, c = model.weights
    measured = _with_features(docs.select(key, text), model, [key])
    return measured.select(key, (1 / (1 + F.exp(-(F.col("difference") * a + F.col("share") * b + c)))).alias("score"))


def accepted(docs: DataFrame, model: QualityModel, text: str = "text", least: float = ACCEPT) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores ``least`` or more."""
    place, weights = docs.columns.index(text), np.array(model.weights)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            x = np.array([[*_features(compressors, t.as_py()), 1.0] for t in batch.column(place)]).reshape(-1, 3)
            yield batch.filter(pa.array(1 / (1 + np.exp(-(x @ weights))) >= least))

    return docs.mapInArrow(keep, docs.schema)


def held_out(key: str = "doc_id"):
    """One document in five, picked by its key, is never learned from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by labels of the documents that are not held out."""
    docs = read_corpus(spark, folder, "documents", "doc_id", "text")
    model = fit(docs, read_corpus(spark, folder, "labels", "doc_id", "quality").where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                     (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
