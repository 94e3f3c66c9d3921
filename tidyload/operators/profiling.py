"""Data profiles: row counts, NULLs, duplicates, value frequencies and sketches.

Every profile is an aggregation that Spark runs with map-side partial
aggregation, so a value held by a large share of the rows is combined inside
each task before anything is shuffled. Multi-column profiles scan each table
once: the columns are aggregated side by side, or unpivoted into
(column, value) pairs and grouped together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_count(df: DataFrame, alias: str = "rows") -> DataFrame:
    """One row with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table: table_name, rows."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def value_counts(df: DataFrame, col: str, value_alias: str = "value", count_alias: str = "count") -> DataFrame:
    """Rows per distinct value of ``col``; NULL is a group of its own. Values compare exactly."""
    return df.groupBy(F.col(col).alias(value_alias)).agg(F.count(F.lit(1)).alias(count_alias))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; in a stated order (ascending, NULLs last) when ``order_by`` is given.

    Without an order the rows are whichever come first. With one, Spark keeps a
    top-``n`` per task and merges them, never sorting the whole frame.
    """
    if order_by:
        df = df.orderBy(*[F.asc_nulls_last(c) for c in order_by])
    return df.limit(n)


def any_null(cols: Sequence[str]) -> Column:
    """True where at least one of ``cols`` is NULL."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def rows_with_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """The rows in which any of ``cols`` (default: all columns) is NULL, as often as they occur."""
    return df.filter(any_null(list(cols or df.columns)))


def duplicate_report(df: DataFrame, count_col: str = "count") -> DataFrame:
    """Each whole row occurring more than once, with its number of occurrences.

    NULLs compare equal. ``count_col`` names the count so it cannot clash with a
    column of the input.
    """
    if count_col in df.columns:
        raise ValueError(f"input already has a column named {count_col!r}")
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))
    return grouped.filter(F.col(count_col) > 1)


def duplicate_key_report(df: DataFrame, key: str) -> DataFrame:
    """Keys held by two or more rows: key, rows (repeats counted), distinct_rows (distinct whole rows).

    Whole rows are first counted per distinct row, which folds exact repeats
    together before the key is grouped; then each key sums its rows.
    """
    per_row = df.filter(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = per_row.groupBy(key).agg(
        F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.filter(F.col("rows") >= 2)


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: table_name, column_name, rows, nulls.

    Each table is scanned once: all its NULL counts are computed in the same
    aggregation and then turned into rows.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        aggs += [F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)]
        wide = df.agg(*aggs)
        pairs = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls"))
            for i, c in enumerate(df.columns)
        ])
        parts.append(
            wide.select(F.col("__rows").alias("rows"), F.inline(pairs))
            .select(F.lit(name).alias("table_name"), "column_name", "rows", "nulls")
        )
    return reduce(DataFrame.unionByName, parts)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _unpivot_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) for every row and column, as text."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    return df.select(F.inline(pairs))


def value_frequency_profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per text column: distinct_values, top_value (ties to the first in code point order), top_count.

    Each table's text columns are unpivoted and counted per (column, value) in a
    single aggregation. A column with no non-NULL value gets 0, NULL, 0.
    """
    parts = []
    for name, df in tables.items():
        cols = string_columns(df)
        if not cols:
            continue
        counts = _unpivot_values(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        # One empty entry per column guarantees a row even when a column has no values at all.
        empty = spark.createDataFrame([(c, None, 0) for c in cols], "column_name string, value string, n bigint")
        best = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))))
        per_col = counts.unionByName(empty).groupBy("column_name").agg(
            F.count("value").alias("distinct_values"), best.alias("best")
        )
        parts.append(per_col.select(
            F.lit(name).alias("table_name"),
            "column_name",
            "distinct_values",
            F.col("best.v").alias("top_value"),
            F.coalesce(-F.col("best.neg"), F.lit(0)).cast("bigint").alias("top_count"),
        ))
    return reduce(DataFrame.unionByName, parts)


def approx_distinct_profile(spark: SparkSession, tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Per table and column: an estimate of the number of distinct non-NULL values.

    Every column is unpivoted into (table, column, value-as-text) and one
    HyperLogLog++ sketch (``approx_count_distinct``) is kept per column. Tasks
    build partial sketches and only those are shuffled, so each table is
    scanned once and the data never moves. Grouping by column keeps a single
    sketch buffer in the generated code, however many columns there are.
    ``rsd`` is the relative standard deviation of the estimate.
    """
    parts = []
    names = []
    for name, df in tables.items():
        pairs = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns
        ])
        parts.append(df.select(F.inline(pairs)).select(F.lit(name).alias("table_name"), "column_name", "value"))
        names += [(name, c, None) for c in df.columns]
    # One empty entry per column guarantees a row even for an empty table.
    empty = spark.createDataFrame(names, "table_name string, column_name string, value string")
    values = reduce(DataFrame.unionByName, parts).unionByName(empty)
    return values.groupBy("table_name", "column_name").agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("distinct_estimate")
    )


def approx_quantiles(
    df: DataFrame,
    col: str,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimated percentiles of ``col`` (NULLs left out): percentile, value.

    Uses Spark's Greenwald-Khanna summaries (``percentile_approx``); the rank error
    is at most ``1 / accuracy`` of the non-NULL count. No rows when there is no value.
    """
    fractions = [p / 100.0 for p in percents]
    est = df.agg(F.percentile_approx(F.col(col), fractions, accuracy).alias("__q"))
    pairs = F.array(*[
        F.struct(F.lit(p).cast("int").alias("percentile"), F.col("__q")[i].alias("value"))
        for i, p in enumerate(percents)
    ])
    return est.filter(F.col("__q").isNotNull()).select(F.inline(pairs))
