"""Stored tables that grow batch by batch.

A load of one batch may write to several tables. Each load writes new folders, named for
the batch and the load, and ends with a commit record. Readers take only folders that
have a commit record, so a batch counts for all tables at once or not at all. A load that was stopped
leaves folders that nobody reads, and can simply be repeated. No folder is ever
changed or removed.

    <path>/<table>/<batch>-<load>/     rows of one batch
    <path>/commits/<batch>-<load>/     the load's summary; its ``_SUCCESS`` marker commits the batch

One load at a time may write to a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidyload import fs

COMMITS = "commits"


class BatchStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _loads(self) -> list[str]:
        folder = f"{self.path}/{COMMITS}"
        return [name for name in fs.subfolders(self.spark, folder) if fs.is_complete(self.spark, f"{folder}/{name}")]

    def batches(self) -> list[int]:
        """Numbers of the committed batches, ascending."""
        return sorted(int(name.partition("-")[0]) for name in self._loads())

    def read(self, table: str, schema: str, load: Load | None = None) -> DataFrame:
        """The rows of ``table`` in all committed batches, and in ``load`` if that is given."""
        names = set(self._loads()) & set(fs.subfolders(self.spark, f"{self.path}/{table}"))
        names |= {load.name} if load and table in load.tables else set()
        if not names:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{table}/{name}" for name in sorted(names)])

    def begin(self, batch_no: int) -> Load:
        """Start loading a batch. Batches are loaded in ascending order, each once."""
        last = max(self.batches(), default=None)
        if last is not None and batch_no <= last:
            raise ValueError(f"batch {batch_no} cannot be loaded after batch {last}")
        return Load(self, batch_no)


class Load:
    """One batch on its way into a ``BatchStore``."""

    def __init__(self, store: BatchStore, batch_no: int):
        self.store, self.name, self.tables = store, f"{batch_no}-{uuid.uuid4().hex[:12]}", set()

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write the batch's rows of ``table`` and return them as written."""
        path = f"{self.store.path}/{table}/{self.name}"
        rows.write.parquet(path)
        self.tables.add(table)
        return self.store.spark.read.schema(rows.schema).parquet(path)

    def commit(self, summary: DataFrame) -> None:
        """Make the batch count, with a small ``summary`` of it."""
        self.write(COMMITS, summary.coalesce(1))
