"""Exact duplicates, found with a Bloom filter so that only rows that may be copies are shuffled.

The first pass puts every text into a filter of ``PLACES`` places and counts them: each task adds up its
own part, and only these counts are merged, no text or hash. Places that were hit more than once make up
the filter, one bit each. The second pass tests every row against it where it lies: rows that it rules out
have no copy and pass straight through; the others are grouped by their SHA-256. False positives only cost
a shuffled row, so a corpus that overfills the filter gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.llm.tables import read_corpus

PLACES = 1 << 26      # bits of the filter: at most a million rows of 16 bytes, which can be broadcast at any scale

EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW w AS (PARTITION BY sha256(coalesce(text, '')))
"""


def mark_possible_copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``_maybe``: false only where no other row has the same text. No text may be null."""
    place = F.pmod(F.xxhash64(text), F.lit(PLACES)).cast("int").alias("_place")
    repeated = docs.select(place).groupBy("_place").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    held = repeated.groupBy(F.expr("_place div 64").alias("_word")).agg(F.bit_or(F.expr("shiftleft(1L, _place % 64)")).alias("_set"))
    return (docs.withColumn("_place", place).withColumn("_word", F.expr("_place div 64")).join(F.broadcast(held), "_word", "left")
            .withColumn("_maybe", F.expr("coalesce(getbit(_set, _place % 64) = 1, false)")).drop("_place", "_word", "_set"))


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest ``key`` stays. A null text equals an empty one. Rows
    that repeat a key and its text count towards ``group_size`` and are all marked as kept or all
    as dropped. An empty table gives no rows; other columns of ``docs`` are not read.
    """
    marked = mark_possible_copies(docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("_text")),
                                  "_text")
    rows = marked.select("doc_id", "_maybe", F.sha2(F.col("_text"), 256).alias("text_sha256"))
    single = rows.where("NOT _maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    suspects = rows.where("_maybe").select("doc_id", "text_sha256")
    groups = suspects.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"),
                                                 F.count(F.lit(1)).alias("group_size"))
    grouped = suspects.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
    return single.unionByName(grouped)


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each text, the one with the largest ``key``, and all its columns.

    A row without a key stays only if no other row with its text has one.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(key).alias("id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    marked = mark_possible_copies(rows)
    suspects = marked.where("_maybe").withColumn("sha", F.sha2("text", 256)).drop("text")
    largest = Window.partitionBy("sha").orderBy(F.desc_nulls_last("id"))
    kept = suspects.withColumn("place", F.row_number().over(largest)).where("place = 1").select("doc")
    return marked.where("NOT _maybe").select("doc").unionByName(kept).select("doc.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_copies(read_corpus(spark, folder, "documents", "doc_id", "text"))
