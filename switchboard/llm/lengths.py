"""Token counts of a corpus for every context limit, from one exact histogram of lengths.

Documents are counted by encoded length: each task reduces its documents to one count for each
length before anything is shuffled. Running sums over the histogram then answer, without reading
the corpus again, how many tokens there are, which length a given share of documents stays below,
and how many tokens remain if every document is cut at a limit.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.llm.tables import read_corpus
from switchboard.llm.tokens import encoder
from switchboard.session import stage

VOCABULARY = "byte_bpe_50k.json"
BAND = 1024


def length_histogram(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``length, documents`` for every length that occurs. A null or empty text has length 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for _, _, offsets in encode.batches(batch.column(0)):
                length, documents = np.unique(np.diff(offsets), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(length), pa.array(documents)], ["length", "documents"])

    return (docs.select(text).mapInArrow(count, "length long, documents long")
            .groupBy("length").agg(F.sum("documents").alias("documents")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For each length as a context limit: what fits, what is longer and what a cut there keeps.

    ``documents`` have exactly this length, ``documents_within`` at most this length and
    ``documents_longer`` more; ``tokens_within`` are the tokens of those that fit, ``tokens_kept``
    what remains when longer ones are cut and ``tokens_lost`` the rest; ``share_within`` is the
    quantile of this length. A limit L between two lengths keeps
    ``tokens_within + L * documents_longer`` of the next lower one.

    Sums run within bands of lengths, each of which starts from the totals of the bands below.
    """
    rows = histogram.withColumn("_band", F.floor(F.col("length") / BAND))
    bands = rows.groupBy("_band").agg(F.sum("documents").alias("_n"), F.sum(F.expr("documents * length")).alias("_t"))
    below = Window.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_band").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = bands.select("_band", *(F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_below") for c in ("_n", "_t")),
                          *(F.sum(c).over(everything).alias(f"{c}_all") for c in ("_n", "_t")))
    up = Window.partitionBy("_band").orderBy("length")
    return (rows.join(starts, "_band")
            .withColumn("documents_within", F.col("_n_below") + F.sum("documents").over(up))
            .withColumn("tokens_within", F.col("_t_below") + F.sum(F.expr("documents * length")).over(up))
            .withColumn("documents_longer", F.col("_n_all") - F.col("documents_within"))
            .withColumn("tokens_kept", F.expr("tokens_within + length * documents_longer"))
            .select("length", "documents", "documents_within", "documents_longer", "tokens_within", "tokens_kept",
                    (F.col("_t_all") - F.col("tokens_kept")).alias("tokens_lost"),
                    (F.col("documents_within") / F.col("_n_all")).alias("share_within")))


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents for every context limit, by the vocabulary in ``TOKENIZER_DIR``."""
    histogram = length_histogram(read_corpus(spark, folder, "documents", "text"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return context_limits(stage(histogram, "lengths"))  # read several times, encoded once
