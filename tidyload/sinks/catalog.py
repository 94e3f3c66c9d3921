"""Catalog (metastore) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, name: str, mode: str = "overwrite", file_format: str = "parquet") -> None:
    """Replace (default) or append to the catalog table ``name``; the table is created if missing.

    Spark refuses to overwrite a table from a frame that reads the same table,
    so a refresh cannot empty its own source.
    """
    df.write.mode(mode).format(file_format).saveAsTable(name)
