"""Checks and joins across the account, customer and transaction extracts.

Transactions are heavily skewed on account_id: a clearing account may carry a
tenth or more of all rows. Every operator here therefore aggregates the large
side per key *before* it meets the other table, so a hot key arrives at the
join as one pre-counted row instead of millions. Joins that must keep every
transaction row (``attach_single_value``) join against a frame holding one row
per key, with the rows of hot keys salted over many tasks and only the lookup
rows of those keys repeated (``tidyload.operators.joins.skew_safe_join``).
Adaptive execution cannot split such a join by itself, because the lookup side
arrives already partitioned by its own aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.functions.dates import parse_date
from tidyload.operators.joins import skew_safe_join


def orphan_references(
    child: DataFrame, child_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """orphan_rows, orphan_keys: child rows whose non-NULL key matches no parent row.

    Child rows are first counted per key (map-side combined), so the anti join
    sees one row per distinct key.
    """
    per_key = (
        child.filter(F.col(child_key).isNotNull())
        .groupBy(F.col(child_key).alias("__k"))
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    parents = parent.filter(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("__k")).distinct()
    missing = per_key.join(parents, "__k", "left_anti")
    return missing.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_keys"),
    )


def distinct_children(
    parent: DataFrame, parent_key: str, child: DataFrame, child_parent_key: str, child_key: str, alias: str
) -> DataFrame:
    """One row per distinct non-NULL parent key: the number of distinct non-NULL child keys, 0 if none."""
    pairs = (
        child.filter(F.col(child_parent_key).isNotNull() & F.col(child_key).isNotNull())
        .select(F.col(child_parent_key).alias("__p"), F.col(child_key).alias("__c"))
        .distinct()
    )
    counts = pairs.groupBy("__p").agg(F.count(F.lit(1)).alias(alias))
    keys = parent.filter(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("__p")).distinct()
    return keys.join(counts, "__p", "left").select(
        F.col("__p").alias(parent_key), F.coalesce(F.col(alias), F.lit(0)).cast("bigint").alias(alias)
    )


def single_value_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """One row per non-NULL key: the key's single distinct non-NULL value, NULL if none or several."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(value).alias("__lo"), F.max(value).alias("__hi"))
        .select(key, F.when(F.col("__lo") == F.col("__hi"), F.col("__lo")).alias(value))
    )


def attach_single_value(df: DataFrame, key: str, lookup: DataFrame, value: str) -> DataFrame:
    """Every row of ``df`` with ``value`` from ``lookup`` resolved per key (see ``single_value_per_key``).

    The right side has one row per key, so the row count of ``df`` is kept. Hot
    keys of ``df`` are spread over many tasks (``skew_safe_join``).
    """
    return skew_safe_join(df, single_value_per_key(lookup, key, value), key, "left")


def activity_by_key(df: DataFrame, key: str, date_text: str) -> DataFrame:
    """Per key (NULL is a group): rows, first and last day-first parsed date."""
    day = parse_date(date_text)
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
    )


def late_rows(df: DataFrame, date_text: str, arrived: str, max_days: int = 30) -> DataFrame:
    """Rows whose parsed day-first date lies more than ``max_days`` before the calendar day of ``arrived``.

    ``date_text`` is replaced by the parsed date and ``days_late`` is added. A
    NULL date is never late. No shuffle: a filter over the scan.
    """
    day = parse_date(date_text)
    late = F.datediff(F.to_date(F.col(arrived)), day)
    return (
        df.withColumns({"days_late": late.cast("int"), date_text: day})
        .filter(F.col("days_late") > max_days)
    )
