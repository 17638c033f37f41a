"""A Bloom filter as a small table, so that most rows can be ruled out where they lie.

Each 64-bit hash picks one 64-bit word and sets three of its bits, so a test is one lookup in a
hash table. The filter has at most ``WORDS`` rows of two longs, whatever the size of the input,
which is the bound that allows it to be broadcast. A fuller filter only lets more rows through;
whoever uses it checks those exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20


def _word(h: Column) -> Column:
    return F.pmod(h, F.lit(WORDS))


def _bits(h: Column) -> Column:
    """Three bits of a word, taken from parts of the hash that do not choose the word."""
    one = F.lit(1).cast("long")
    picked = [F.expr(f"{shift}") for shift in (58, 46, 34)]
    masks = [F.call_function("shiftleft", one, F.call_function("shiftrightunsigned", h, s).bitwiseAND(F.lit(63)).cast("int"))
             for s in picked]
    return masks[0].bitwiseOR(masks[1]).bitwiseOR(masks[2])


def bloom_filter(hashes: DataFrame) -> DataFrame:
    """The filter over the only column of ``hashes``, which holds 64-bit hashes."""
    h = F.col(hashes.columns[0])
    return (hashes.select(_word(h).alias("_word"), _bits(h).alias("_mask"))
            .groupBy("_word").agg(F.bit_or("_mask").alias("_set")))


def with_membership(rows: DataFrame, h: str, held: DataFrame, flag: str) -> DataFrame:
    """``rows`` with a boolean column ``flag``: false only where the hash in column ``h`` is not in the filter."""
    return (rows.withColumn("_word", _word(F.col(h))).join(F.broadcast(held), "_word", "left")
            .withColumn(flag, F.coalesce(F.col("_set").bitwiseAND(_bits(F.col(h))) == _bits(F.col(h)), F.lit(False)))
            .drop("_word", "_set"))
