"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os
from collections.abc import Sequence
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def duckdb_frame(source_dir: str, sql: str, exact: Sequence[str] = ()) -> pd.DataFrame:
    """The result of a query; decimals become floats, except in the columns ``exact``."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    if exact:
        sql = f"SELECT * REPLACE ({', '.join(f'CAST({c} AS VARCHAR) AS {c}' for c in exact)}) FROM ({sql})"
    result = con.execute(sql).df()
    for c in exact:
        result[c] = result[c].map(lambda v: None if pd.isna(v) else Decimal(v)).astype(object)
    return result


def _norm(v):
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if v is None or v is pd.NaT:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, f"{v:.6g}")
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
            return (1, v.strftime("%Y-%m-%d"))
        return (1, v.strftime("%Y-%m-%d %H:%M:%S.%f"))
    if isinstance(v, Decimal):
        text = f"{v:f}"
        return (1, text.rstrip("0").rstrip(".") if "." in text else text)
    if isinstance(v, datetime.date):
        return (1, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (1, repr([_norm(x) for x in v]))
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float):
            return (1, f"{v:.6g}")
    return (1, str(v))


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out)


def spark_rows(df: DataFrame) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def assert_same_rows(df: DataFrame, source_dir: str, sql: str) -> None:
    """Multiset equality of rows; floats compared to six significant digits, decimals to the last one."""
    decimals = [f.name for f in df.schema if isinstance(f.dataType, T.DecimalType)]
    expected = duckdb_frame(source_dir, sql, decimals)
    assert list(expected.columns) == df.columns, (list(expected.columns), df.columns)
    got = spark_rows(df)
    want = rows_of(expected)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        diff = [(g, w) for g, w in zip(got, want) if g != w][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
