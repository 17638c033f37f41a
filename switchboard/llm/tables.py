"""Reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """Columns of one table in a folder of Parquet tables; all columns if none are named."""
    frame = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
    return frame.select(*columns) if columns else frame
