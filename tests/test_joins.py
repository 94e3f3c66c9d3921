"""Hot-key salting returns exactly what a plain join returns."""

from __future__ import annotations

from tidyload.operators.joins import SALT, hot_keys, join_small, salt_lookup, salt_rows, skew_safe_join


def test_skew_safe_join_equals_plain_join(spark):
    # Made-up rows: key 1 holds most rows, key 4 has no lookup row, NULL keys stay unmatched.
    big = spark.createDataFrame(
        [(i, 1 if i % 10 < 7 else i % 5, f"r{i}") for i in range(2000)] + [(9000, None, "n"), (9001, None, "n")],
        "id int, k bigint, payload string",
    )
    lookup = spark.createDataFrame([(0, "zero"), (1, "one"), (2, "two"), (3, "three")], "k bigint, v string")
    assert hot_keys(big, "k", share=0.1) == [1]
    for how in ("left", "inner"):
        got = skew_safe_join(big, lookup, "k", how, share=0.1, splits=8, broadcast_rows=0)
        want = big.join(lookup, "k", how)
        assert sorted(got.select(*want.columns).collect(), key=str) == sorted(want.collect(), key=str)


def test_salt_spreads_only_hot_keys(spark):
    big = spark.createDataFrame([(i, 1 if i < 900 else 2) for i in range(1000)], "id int, k bigint")
    salted = salt_rows(big, "k", [1], splits=8)
    assert salted.filter("k = 1").select(SALT).distinct().count() == 8
    assert salted.filter("k = 2").select(SALT).distinct().count() == 1
    lookup = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    assert salt_lookup(lookup, "k", [1], splits=8).count() == 9


def test_join_small_broadcasts_only_under_the_bound(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b")], "k int, x string")
    right = spark.createDataFrame([(1, 10)], "k int, y int")
    small = join_small(left, right, ["k"], row_limit=5)
    assert "Broadcast" in small._jdf.queryExecution().executedPlan().toString()
    assert sorted(small.collect(), key=str) == sorted(left.join(right, "k", "left").collect(), key=str)


def test_small_lookup_is_broadcast(spark):
    big = spark.createDataFrame([(i, i % 3) for i in range(100)], "id int, k bigint")
    lookup = spark.createDataFrame([(0, "a"), (1, "b")], "k bigint, v string")
    joined = skew_safe_join(big, lookup, "k", "left")
    assert "Broadcast" in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted(joined.collect(), key=str) == sorted(big.join(lookup, "k", "left").collect(), key=str)
