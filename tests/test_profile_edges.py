"""Profile edge cases on small made-up frames: ties, all-NULL columns, empty inputs, bounds."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidyload.operators.joins import hot_keys
from tidyload.operators.profiling import (
    approx_distinct_profile,
    approx_quantiles,
    duplicate_key_report,
    duplicate_report,
    null_profile,
    value_frequency_profile,
)


def test_frequency_ties_and_all_null_column(spark):
    df = spark.createDataFrame(
        [("b", None, "x"), ("a", None, "x"), ("b", None, "Y"), ("a", None, None), ("é", None, "y")],
        "t1 string, t2 string, t3 string",
    )
    got = {r.column_name: tuple(r)[2:] for r in value_frequency_profile(spark, {"t": df}).collect()}
    assert got["t1"] == (3, "a", 2)
    assert got["t2"] == (0, None, 0)
    assert got["t3"] == (3, "x", 2)


def test_null_profile_counts_every_row(spark):
    df = spark.createDataFrame([(1, None), (1, None), (None, "")], "a int, b string")
    got = {r.column_name: (r.rows, r.nulls) for r in null_profile({"t": df}).collect()}
    assert got == {"a": (3, 1), "b": (3, 2)}


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "v double, s string")
    assert approx_quantiles(empty, "v").count() == 0
    got = {r.column_name: r.distinct_estimate for r in approx_distinct_profile(spark, {"t": empty}).collect()}
    assert got == {"v": 0.0, "s": 0.0}


def test_duplicates_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a"), (2, "b"), (None, "z"), (None, "z")], "k int, v string")
    got = sorted((tuple(r) for r in duplicate_report(df).collect()), key=str)
    assert got == sorted([(1, None, 2), (None, "z", 2)], key=str)
    keys = {r.k: (r.rows, r.distinct_rows) for r in duplicate_key_report(df, "k").collect()}
    assert keys == {1: (2, 1), 2: (2, 2)}


def test_hot_keys_are_bounded(spark):
    df = spark.createDataFrame([(i % 7,) for i in range(700)] + [(None,)] * 50, "k int")
    assert sorted(hot_keys(df, "k", share=0.1)) == list(range(7))
    assert len(hot_keys(df, "k", share=0.5)) <= 2


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.sampled_from(["a", "B", "b", "é", "", " a"])), min_size=1, max_size=40))
def test_frequency_profile_matches_counter(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    row = value_frequency_profile(spark, {"x": df}).first()
    counts = Counter(v for v in values if v is not None)
    if not counts:
        assert (row.distinct_values, row.top_value, row.top_count) == (0, None, 0)
    else:
        top = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        assert (row.distinct_values, row.top_value, row.top_count) == (len(counts), top[0], top[1])
