"""Runnable jobs: each takes a SparkSession and the folder of a source extract,
reads the tables it needs and returns the result DataFrame, ready to write."""
