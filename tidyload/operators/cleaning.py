"""Cleaning steps over whole frames: constant fill and mean imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyload.operators.joins import join_small


def rounded_mean_expr(col: str) -> Column:
    """Aggregate: mean of the non-NULL values rounded half up (``floor(x + 0.5)``), as int.

    Halves round up also for negative means (-2.5 gives -2); NULL when no value is known.
    """
    return F.floor(F.avg(F.col(col)) + F.lit(0.5)).cast("int")


def rounded_mean(df: DataFrame, col: str, alias: str = "mean") -> DataFrame:
    """One-row frame holding the rounded mean of ``col``."""
    return df.select(rounded_mean_expr(col).alias(alias))


def impute_mean(df: DataFrame, col: str) -> DataFrame:
    """Replace NULLs in ``col`` with its rounded mean over all rows (repeats included).

    The mean is a scalar subquery, so the plan stays lazy and Spark computes the
    mean once. Known values never change; an all-NULL column stays NULL.
    """
    mean = rounded_mean(df, col).scalar()
    return df.withColumn(col, F.coalesce(F.col(col), mean.cast(df.schema[col].dataType)))


def impute_mean_by(df: DataFrame, col: str, group_cols: Sequence[str]) -> DataFrame:
    """Like ``impute_mean`` but with one mean per group (for example per delta batch).

    The means are one row per group; they are joined back by broadcast when the
    number of groups is small, otherwise by a shuffle join.
    """
    means = df.groupBy(*group_cols).agg(rounded_mean_expr(col).alias("__mean"))
    joined = join_small(df, means, list(group_cols), how="left")
    filled = F.coalesce(F.col(col), F.col("__mean").cast(df.schema[col].dataType))
    return joined.withColumn(col, filled).select(*df.columns)


def fill_constant(df: DataFrame, value, cols: Sequence[str]) -> DataFrame:
    """Replace NULLs in ``cols`` with ``value``; empty text and other values are kept."""
    return df.na.fill(value, list(cols))
