"""Contiguous shards of nearly equal size, cut from global prefix sums.

Rows are range-partitioned by their order columns. One row per partition then holds
its total size and count; running sums over those few totals tell each partition
where it starts, so every row's global offset is that start plus a running sum inside
its own partition. Equal cuts of the grand total give the shards. A shard differs
from an equal share by less than one row at either end, however skewed the sizes
are, and no task ever sees more than one range.

Only keys and sizes are shuffled, never the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyload.llm.common import read, written

SHARDS = 40
# Bytes counted for each document besides its text, for the record's framing.
ROW_OVERHEAD = 16


def balanced_shards(rows: DataFrame, order: Sequence[str], size: str, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    Shards follow the order of ``order``, which should identify a row; rows alike in it
    may take each other's place. NULLs sort first. ``size`` is a whole number, 0 or more; NULL
    counts as 0. If all sizes are 0, every row goes to shard 0. An empty table stays
    empty. Columns already named ``shard`` or ``slot`` are replaced. Select only the key
    and size columns first and join the shards to wide rows afterwards.
    """
    spark = rows.sparkSession
    packed = rows.select(
        F.struct(*[F.col(c) for c in rows.columns]).alias("row"),
        F.struct(*[F.col(c) for c in order]).alias("at"),
        F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0)).alias("size"),
    )
    ranged = written(packed.repartitionByRange("at").withColumn("part", F.spark_partition_id()), "shard-ranges")
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    # One row per partition: small enough for one task and for a broadcast.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
        F.greatest(F.sum("bytes").over(whole), F.lit(1)).alias("total"),
    )
    inside = Window.partitionBy("part").orderBy("at")
    placed = (
        ranged.withColumn("upto", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("number", F.row_number().over(inside))
        .join(F.broadcast(starts), "part")
        .withColumn("middle", F.col("bytes_before") + F.col("upto") - F.expr("size div 2"))
        .select(
            "row",
            (F.col("n_before") + F.col("number") - 1).alias("place"),
            F.least(F.expr(f"int(middle * {int(shards)} div total)"), F.lit(shards - 1)).alias("shard"),
        )
    )
    placed = written(placed, "shard-places")
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c.lower() not in ("shard", "slot")]
    # One row per shard.
    return placed.join(F.broadcast(firsts), "shard").select(*kept, "shard", (F.col("place") - F.col("first")).alias("slot"))


def run_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 40 shards of nearly equal bytes, ordered by a hash of the text.

    The hash mixes sources and languages evenly over the shards and keeps equal texts
    side by side.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keys = read(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return balanced_shards(keys, ["text_hash", "doc_id"], "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
