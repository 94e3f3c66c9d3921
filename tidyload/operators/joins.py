"""Join helpers for skewed and few-key joins.

* ``join_small`` broadcasts a side only after counting it under a row bound.
* ``skew_safe_join`` joins a one-row-per-key lookup to every row of a large
  frame: by counted broadcast when the lookup is small, otherwise by a shuffle
  in which the rows of hot keys are salted over many tasks.
* ``likely_matches`` narrows a large stored frame to the keys of a smaller one
  before any shuffle, by a filter of fixed size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast by ``join_small``.
BROADCAST_ROW_LIMIT = 100_000


def join_small(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``right`` to ``left``, broadcasting ``right`` only if it has at most ``row_limit`` rows.

    ``right`` is meant to be a small aggregate such as one row per batch. Its rows
    are counted first (one cheap action); when the bound holds, ``right`` is
    broadcast, which avoids a shuffle that would put each key of a few-key join
    into a single task. Above the bound the join falls back to a shuffle join,
    where many keys spread the work.
    """
    n = right.count()
    side = F.broadcast(right) if n <= row_limit else right
    return left.join(side, list(on), how)


# A key holding at least this share of a frame's rows is hot; there can be at most 1 / share of them.
HOT_SHARE = 0.001
# Number of tasks a hot key's rows are spread over.
SALT_SPLITS = 64
SALT = "__salt"


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """The non-NULL keys holding at least ``share`` of the rows of ``df``.

    Rows are counted per key with map-side partial aggregation; at most
    ``1 / share`` keys can pass the bar, so the list brought to the driver is
    bounded whatever the size of ``df``.
    """
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = df.agg(F.count(F.lit(1))).scalar()
    hot = counts.filter(F.col("__n") >= F.lit(share) * total).select(key).limit(int(1 / share) + 1)
    return [r[0] for r in hot.collect()]


def salt_rows(df: DataFrame, key: str, hot: list, splits: int = SALT_SPLITS) -> DataFrame:
    """Add ``__salt``: a deterministic split number in [0, splits) for rows of hot and NULL keys, 0 otherwise.

    A NULL key matches nothing, so its rows can go anywhere.

    The split comes from a hash of the whole row, so a retried task sends every
    row to the same split again.
    """
    split = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(splits))
    return df.withColumn(SALT, F.when(F.col(key).isNull() | F.col(key).isin(hot), split).otherwise(F.lit(0)).cast("int"))


def salt_lookup(lookup: DataFrame, key: str, hot: list, splits: int = SALT_SPLITS) -> DataFrame:
    """Add ``__salt`` to a one-row-per-key frame: hot keys once per split, other keys once with 0."""
    every = F.sequence(F.lit(0), F.lit(splits - 1))
    return lookup.withColumn(SALT, F.explode(F.when(F.col(key).isin(hot), every).otherwise(F.array(F.lit(0)))))


def skew_safe_join(
    big: DataFrame, lookup: DataFrame, key: str, how: str = "left",
    share: float = HOT_SHARE, splits: int = SALT_SPLITS, broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join a frame holding one row per key to every row of ``big``, spreading hot keys.

    A lookup of at most ``broadcast_rows`` rows (counted first) is broadcast, so
    no key is ever gathered in one task. A larger lookup is joined through a
    shuffle in which rows of hot keys (see ``hot_keys``) are salted over
    ``splits`` tasks and the lookup rows of those keys, at most
    ``splits / share`` of them, are repeated once per split. Either way each row
    of ``big`` meets exactly its key's lookup row.
    """
    if lookup.count() <= broadcast_rows:
        return big.join(F.broadcast(lookup), key, how)
    hot = hot_keys(big, key, share)
    joined = salt_rows(big, key, hot, splits).join(salt_lookup(lookup, key, hot, splits), [key, SALT], how)
    return joined.drop(SALT)


# 64-bit words of the filter that ``likely_matches`` broadcasts: at most this many rows, some 10 MB.
FILTER_WORDS = 1 << 18


def likely_matches(big: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``big`` whose ``key`` is in ``keys``, and a few others whose hash falls on one of them.

    The keys set bits in a filter of ``FILTER_WORDS`` words, which is broadcast whatever the number of keys,
    so ``big`` is only scanned. Callers follow with an exact join, which then shuffles few rows. With
    more keys than the filter has bits, most rows of ``big`` pass, and the exact join does the work.
    Rows without a key are left out.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS * 64))
    word, bit = F.floor(slot / 64).cast("int"), (slot % 64).cast("int")
    set_bits = keys.filter(F.col(key).isNotNull()).select(word.alias("__word"), bit.alias("__bit"))
    words = set_bits.groupBy("__word").agg(F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__set"))
    placed = big.filter(F.col(key).isNotNull()).withColumns({"__word": word, "__bit": bit})
    hit = placed.join(F.broadcast(words), "__word").filter("shiftrightunsigned(__set, __bit) & 1 = 1")
    return hit.select(*big.columns)
