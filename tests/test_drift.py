"""Drift between batches and base, compared with SQL and on values made up for the test."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows
from pyspark.sql import functions as F
from tidyload.plans import drift


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = drift.run_column_drift(spark, path)
    # Sums of shares differ in their last digits between engines.
    rounded = {c: F.round(c, 9) + 0.0 for c in ("base_nulls", "batch_nulls", "distance")}
    sql = f"SELECT entity, column_name, batch_no, {', '.join(f'round({c}, 9) + 0.0 AS {c}' for c in rounded)} FROM ({drift.COLUMN_DRIFT_SQL})"
    assert_same_rows(got.withColumns(rounded), path, sql)


def test_equal_apart_and_missing_values(spark):
    base = spark.createDataFrame([(float(i), "a" if i % 2 else "b") for i in range(1_000)], "x double, kind string")
    same = [(float(i), "a" if i % 2 else "b", 1) for i in range(1_000)]
    rows = same + [(2_000.0, "c", 2), (None, None, 3), (249.0, "a", 4), (None, "a", 4)]
    deltas = spark.createDataFrame(rows, "x double, kind string, batch_no int")
    got = {(r.column_name, r.batch_no): (r.distance, r.batch_nulls) for r in drift.column_drift(drift.count_values(base, deltas, "things", ["x"], ["kind"])).collect()}
    assert got == {
        ("x", 1): (0.0, 0.0), ("x", 2): (1.0, 0.0), ("x", 3): (None, 1.0), ("x", 4): (0.75, 0.5),
        ("kind", 1): (0.0, 0.0), ("kind", 2): (1.0, 0.0), ("kind", 3): (None, 1.0), ("kind", 4): (0.5, 0.0),
    }
    assert {r.distance for r in drift.column_drift(drift.count_values(base.limit(0), deltas, "things", ["x"], ["kind"])).collect()} == {None}
