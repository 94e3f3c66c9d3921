"""Combining stored rows with delta batches.

* ``combine_batches``  - stack every source, keeping all rows (what repeated appends leave).
* ``upsert_latest``    - one row per key from the latest source holding it.
* ``merge_into``       - the same, rewriting only the keys that arrive.
* ``insert_new_keys``  - add only rows whose key is not stored yet.
* ``new_versions``     - the arriving rows that change what is stored, for a table of versions.
* ``classify_changes`` - label each delta row new / changed / unchanged / no_key.

Every source carries a rank: the stored base is rank 0 and a delta batch ranks
by its batch number. The winner of a key is the greatest
``struct(rank, ordering columns...)``; Spark compares structs field by field with
NULL lowest, and ``max`` over a struct is combined map-side, so a key with a
huge number of rows never gathers them in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyload.operators.joins import likely_matches

RANK = "__rank"


def combine_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """All rows of all frames, repeats kept, matched by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def _winner(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Column:
    rest = [c for c in df.columns if c not in keys and c not in order and c != RANK]
    return F.max(F.struct(*[F.col(c) for c in [RANK, *order, *rest]]))


def upsert_latest(
    ranked: DataFrame, key: str, order: Sequence[str] = (), keep_rank: bool = False
) -> DataFrame:
    """One row per non-NULL ``key``: from the highest ``__rank`` holding it, then the greatest row.

    Within the winning source, rows compare by ``order`` first and then by the
    remaining columns in table order; NULLs are lowest and text compares by code
    point. Re-merging a source already merged changes nothing, because its rows
    compete at their own rank with identical values.
    """
    cols = [c for c in ranked.columns if c != RANK]
    best = (
        ranked.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(_winner(ranked, [key], order).alias("__best"))
    )
    out = [F.col(key)] + [F.col(f"__best.{c}").alias(c) for c in cols if c != key]
    if keep_rank:
        out.append(F.col(f"__best.{RANK}").alias(RANK))
    return best.select(*out).select(*cols, *([RANK] if keep_rank else []))


def latest_in_batch(rows: DataFrame, key: str, order: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL ``key`` of a single batch, chosen as ``upsert_latest`` chooses within a source."""
    return upsert_latest(rows.withColumn(RANK, F.lit(0)), key, order)


def new_versions(stored: DataFrame, incoming: DataFrame, key: str, batch_col: str) -> DataFrame:
    """The rows of ``incoming`` that start a new version of their key, and whether the key was ``known`` before.

    ``stored`` holds every version with the ``batch_col`` that started it; ``incoming`` holds one row per key.
    A row starts a version if its key has none yet or if it differs from the key's latest one (NULLs equal).
    Stored versions of other keys are only scanned.
    """
    cols = incoming.columns
    versions = likely_matches(stored, incoming.select(key), key)
    latest = versions.groupBy(key).agg(F.max_by(F.struct(*cols), batch_col).alias("__latest"))
    return incoming.join(latest, key, "left").filter(~F.struct(*cols).eqNullSafe(F.col("__latest"))).select(
        *cols, F.col("__latest").isNotNull().alias("known")
    )


def merge_into(stored: DataFrame, incoming: DataFrame, key: str, order: Sequence[str] = ()) -> DataFrame:
    """``upsert_latest`` of stored and incoming rows, touching only the keys that arrive.

    ``stored`` holds one row per key with its ``__rank``; ``incoming`` holds ranked
    rows. Stored rows whose key is not among the incoming keys pass through as they
    are (an anti join); only the rows of arriving keys are aggregated. When the
    arriving key set is small, adaptive execution broadcasts it, and the stored
    table is rewritten without being shuffled.
    """
    keys = incoming.filter(F.col(key).isNotNull()).select(key).distinct()
    untouched = stored.join(keys, key, "left_anti")
    touched = stored.join(keys, key, "left_semi")
    merged = upsert_latest(touched.unionByName(incoming), key, order, keep_rank=True)
    return untouched.unionByName(merged)


def insert_new_keys(stored: DataFrame, incoming: DataFrame, key: str, batch_col: str) -> DataFrame:
    """Stored rows as they are, plus incoming rows of keys that are new.

    A key is new when it is non-NULL and in no stored row; its rows come from the
    lowest ``batch_col`` where it occurs, each distinct row once. Keys seen in an
    earlier batch, corrections of stored keys and NULL keys are not inserted, so
    running the merge again inserts nothing.
    """
    cols = stored.columns
    # Distinct rows per batch first: repeated rows fold map-side before any join.
    keyed = incoming.filter(F.col(key).isNotNull()).select(*cols, batch_col).distinct()
    first_batch = keyed.groupBy(key).agg(F.min(batch_col).alias("__first"))
    # Only stored keys that may be arriving are shuffled.
    stored_keys = likely_matches(stored.select(key), incoming.select(key), key).distinct()
    candidates = (
        keyed.join(first_batch, key)
        .filter(F.col(batch_col) == F.col("__first"))
        .select(*cols)
        .distinct()
    )
    new_rows = candidates.join(stored_keys, key, "left_anti").select(*cols)
    return stored.unionByName(new_rows)


def classify_changes(
    base: DataFrame,
    deltas: DataFrame,
    key: str,
    batch_col: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Rows per batch and change kind: batch_col, change, rows.

    For batch b the stored state is the upsert of the base and batches below b.
    A delta row is 'no_key' when its key is NULL, 'new' when that state has no
    row for the key, 'unchanged' when the stored row equals it in every column
    (NULLs equal) and 'changed' otherwise. Repeated delta rows are counted first,
    so each distinct row is classified once.
    """
    cols = base.columns
    ranked = base.withColumn(RANK, F.lit(0)).unionByName(
        deltas.select(*cols, F.col(batch_col).cast("int").alias(RANK))
    )
    # Winner of each key inside each source: one row per (key, source), combined map-side.
    per_source = (
        ranked.filter(F.col(key).isNotNull())
        .groupBy(key, RANK)
        .agg(_winner(ranked, [key, RANK], order).alias("__w"))
    )
    # The state a batch meets is the winner of the source just below it in rank order.
    # The window holds one row per source of a key, so its size follows the number of
    # batches, never the number of rows.
    previous = F.lag("__w").over(Window.partitionBy(key).orderBy(RANK))
    state = per_source.select(key, F.col(RANK).alias(batch_col), previous.alias("__w"))
    delta_rows = deltas.groupBy(*cols, batch_col).agg(F.count(F.lit(1)).alias("__n"))
    joined = delta_rows.join(state, [key, batch_col], "left")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__w.{c}")) for c in cols if c != key])
    change = (
        F.when(F.col(key).isNull(), "no_key")
        .when(F.col("__w").isNull(), "new")
        .when(same, "unchanged")
        .otherwise("changed")
    )
    return (
        joined.groupBy(F.col(batch_col), change.alias("change"))
        .agg(F.sum("__n").cast("bigint").alias("rows"))
    )
