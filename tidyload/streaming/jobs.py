"""Structured Streaming versions of the delta loads.

Delta files arrive in a folder; each job reads them with the file source, one
file per micro-batch (``maxFilesPerTrigger``), and records its progress in a
checkpoint folder, so a stopped job restarted on the same checkpoint neither
loses nor repeats a file.

* ``clean_transaction_stream``: clean each arriving row and append it to a
  Parquet folder. The file sink's own commit log makes the output exactly-once.
* ``word_count_stream``: a running aggregate in update mode. Each
  micro-batch writes the groups it changed to its own ``epoch=<id>`` folder
  (overwritten if the epoch is replayed), and ``latest_rows`` reads the newest
  version of each group.
* ``daily_amount_stream``: per-day totals with a watermark per delta batch, kept as
  versioned state (see its docstring for why Spark's watermark is not used).
* ``account_upsert_stream``: merge each arriving batch into a versioned state
  table by key (``state/v=<epoch>``). A replayed epoch recomputes the same
  version from the version before it, so a batch is never merged partially
  or twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyload import fs
from tidyload.functions import parse_date, parse_money
from tidyload.operators.merging import RANK, merge_into, upsert_latest
from tidyload.operators.text import words
from tidyload.plans.cleaning import clean_accounts, clean_transactions


def _file_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_step: int = 1) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_step).parquet(source)


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def clean_transaction_stream(
    spark: SparkSession, source: str, schema: T.StructType, sink: str, checkpoint: str
) -> DataFrame:
    """Clean every arriving transaction row and append it with its batch_no; returns the sink."""
    rows = _file_stream(spark, source, schema)
    cols = ["transaction_id", "account_id", "transaction_type", "amount", "transaction_date"]
    cleaned = clean_transactions(rows.select(*cols, "batch_no"))
    query = (
        cleaned.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
    _run_to_end(query)
    return spark.read.parquet(sink)


def _changelog_writer(changes: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/epoch={epoch_id}")
    return write


def _run_changelog(agg: DataFrame, changes: str, checkpoint: str) -> None:
    query = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_changelog_writer(changes))
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)


def latest_rows(spark: SparkSession, changes: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest version of each group in a changelog folder written by the running aggregates."""
    log = spark.read.parquet(changes)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def _without_late_days(totals: DataFrame, max_days_behind: int) -> DataFrame:
    """Drop days more than ``max_days_behind`` days before the latest day of earlier batches.

    A dropped day is older than a kept one, so it never decides what is late in
    other batches, and dropping can be repeated on every step.
    """
    # One row per batch, so the window over all of them stays small.
    earlier = Window.orderBy(F.col("batch_no").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    marks = totals.groupBy("batch_no").agg(F.max("day").alias("latest")).select(
        F.col("batch_no").alias("__batch"), F.date_sub(F.max("latest").over(earlier), max_days_behind).alias("__mark")
    )
    joined = totals.join(marks, F.col("batch_no").eqNullSafe(F.col("__batch")))
    return joined.filter(F.col("__mark").isNull() | (F.col("day") >= F.col("__mark"))).select(totals.columns)


def daily_amount_stream(
    spark: SparkSession, source: str, schema: T.StructType, state: str, checkpoint: str,
    max_days_behind: int = 7,
) -> DataFrame:
    """Running per-day counts and amount totals; invalid and too-late rows are dropped.

    A row is invalid when its date does not parse or lies after the calendar
    day its file arrived. It is too late when it is dated more than
    ``max_days_behind`` days before the latest valid date of the batches before
    its own; nothing is late in the first batch. Rows without ``batch_no`` count as
    a batch before all others. A batch may arrive in any number of files and in any order.

    Spark's built-in watermark cannot be used here: it knows micro-batches, not
    delta batches, and drops late rows one step later than this rule. The state
    is therefore kept explicitly: each micro-batch writes a new version
    ``v=<epoch>`` with the totals per batch and day, computed from the version
    before it, so a replayed epoch rewrites the same version.
    """
    own = _OwnVersions(spark, state)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        valid = batch.select(
            "batch_no",
            parse_date("transaction_date").alias("day"),
            parse_money("amount").cast("double").alias("amount_total"),
            F.to_date("received_at").alias("arrived"),
        ).filter(F.col("day") <= F.col("arrived"))
        totals = valid.groupBy("batch_no", "day").agg(
            F.count(F.lit(1)).alias("transactions"), F.sum("amount_total").alias("amount_total")
        )
        prior = [v for v in _versions(spark, state) if v < epoch_id]
        if prior:
            totals = spark.read.parquet(f"{state}/v={prior[-1]}").unionByName(totals).groupBy("batch_no", "day").agg(
                F.sum("transactions").alias("transactions"), F.sum("amount_total").alias("amount_total")
            )
        _without_late_days(totals, max_days_behind).write.mode("overwrite").parquet(f"{state}/v={epoch_id}")
        own.wrote(epoch_id)

    query = (
        _file_stream(spark, source, schema).writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)
    done = _versions(spark, state)
    if not done:
        return spark.createDataFrame([], "day date, transactions bigint, amount_total double")
    return spark.read.parquet(f"{state}/v={done[-1]}").groupBy("day").agg(
        F.sum("transactions").alias("transactions"), F.sum("amount_total").alias("amount_total")
    )


def word_count_stream(
    spark: SparkSession, source: str, schema: T.StructType, text_col: str, changes: str, checkpoint: str,
    files_per_step: int = 1,
) -> DataFrame:
    """Running word counts over arriving lines; equals the batch word count once all lines arrived."""
    rows = _file_stream(spark, source, schema, files_per_step)
    agg = words(rows, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    _run_changelog(agg, changes, checkpoint)
    return latest_rows(spark, changes, ["word"], ["count"])


def _versions(spark: SparkSession, state: str) -> list[int]:
    """State versions that were written completely."""
    names = [n for n in fs.subfolders(spark, state) if n.startswith("v=")]
    return sorted(int(n[2:]) for n in names if fs.is_complete(spark, f"{state}/{n}"))


class _OwnVersions:
    """Versions written by this run. Once epoch N+1 runs, epoch N is committed in the
    checkpoint and can never be replayed, so versions below N are no longer needed;
    only versions this run wrote itself are removed."""

    def __init__(self, spark: SparkSession, state: str):
        self.spark, self.state, self.written = spark, state, set()

    def wrote(self, epoch_id: int) -> None:
        self.written.add(epoch_id)
        for old in sorted(v for v in self.written if v < epoch_id - 1):
            fs.remove(self.spark, f"{self.state}/v={old}")
            self.written.discard(old)


def _state_before(spark: SparkSession, state: str, epoch_id: int) -> DataFrame:
    prior = [v for v in _versions(spark, state) if v < epoch_id]
    path = f"{state}/v={prior[-1]}" if prior else f"{state}/base"
    return spark.read.parquet(path)


def latest_state(spark: SparkSession, state: str) -> DataFrame:
    """The newest committed version of an upsert state, without its rank column."""
    done = _versions(spark, state)
    path = f"{state}/v={done[-1]}" if done else f"{state}/base"
    return spark.read.parquet(path).drop(RANK)


def account_upsert_stream(
    spark: SparkSession, base: DataFrame, source: str, schema: T.StructType, state: str, checkpoint: str,
    key: str = "account_id", order: Sequence[str] = ("last_activity_date", "balance"),
) -> DataFrame:
    """Merge each arriving account batch into the stored state by key, the latest batch winning.

    ``base`` holds the raw base accounts; the state starts as their upsert at
    rank 0. Each micro-batch is cleaned, ranked by batch_no and merged into the
    version left by the previous micro-batch.
    """
    cols = [c for c in base.columns if c not in ("batch_no", "received_at")]
    if not fs.is_complete(spark, f"{state}/base"):
        start = clean_accounts(base.select(*cols)).withColumn(RANK, F.lit(0))
        upsert_latest(start, key, order, keep_rank=True).write.mode("overwrite").parquet(f"{state}/base")

    own = _OwnVersions(spark, state)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        incoming = clean_accounts(batch.select(*cols, "batch_no")).select(
            *cols, F.col("batch_no").cast("int").alias(RANK)
        )
        current = _state_before(spark, state, epoch_id)
        merged = merge_into(current, incoming, key, order)
        merged.write.mode("overwrite").parquet(f"{state}/v={epoch_id}")
        own.wrote(epoch_id)

    query = (
        _file_stream(spark, source, schema).writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)
    return latest_state(spark, state)
