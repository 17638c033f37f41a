"""Streams over an extract whose tables are folders of part files."""

import pytest

from switchboard.sources.parquet import read_stream


def rows_seen(spark, extract, work):
    out = f"{work}/out"
    (read_stream(spark, extract, "campaigns").writeStream.format("parquet").option("path", out)
     .option("checkpointLocation", f"{work}/progress").trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(out).count()


def test_part_files_and_later_deliveries_are_read(spark, sf001, tmp_path):
    campaigns = spark.read.parquet(f"{sf001}/campaigns.parquet")
    extract, work = str(tmp_path / "extract"), str(tmp_path / "work")
    campaigns.repartition(3).write.parquet(f"{extract}/campaigns.parquet")
    assert rows_seen(spark, extract, work) == campaigns.count()
    campaigns.limit(5).write.parquet(f"{extract}/campaigns.later.parquet")
    assert rows_seen(spark, extract, work) == campaigns.count() + 5


def test_a_table_without_files_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_stream(spark, str(tmp_path), "campaigns")
