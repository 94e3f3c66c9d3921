"""Parquet tables kept one folder (or file) per table under a common directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``; the scan prunes columns and pushes filters."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
