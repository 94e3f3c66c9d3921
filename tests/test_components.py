"""Connected components: long chains, stars, self edges and odd rows."""

from __future__ import annotations

import random

from tidyload.operators.components import connected_components
from tidyload.operators.joins import skew_safe_join


def _labels(spark, edges):
    return {r.node: r.label for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}


def test_long_chain_is_one_component(spark):
    ids = list(range(400))
    random.Random(3).shuffle(ids)
    assert _labels(spark, list(zip(ids, ids[1:], strict=False))) == dict.fromkeys(range(400), 0)


def test_stars_self_edges_repeats_and_nulls(spark):
    edges = [(9, i) for i in range(5, 9)] + [(2, 2), (3, 4), (4, 3), (3, 4), (None, 7), (8, None)]
    assert _labels(spark, edges) == {5: 5, 6: 5, 7: 5, 8: 5, 9: 5, 2: 2, 3: 3, 4: 3}


def test_no_edges(spark):
    assert _labels(spark, []) == {}


def test_null_keys_are_spread_and_kept(spark):
    big = spark.range(2_000).selectExpr("id", "if(id % 2 = 0, null, id % 7) as k")
    lookup = spark.range(5).selectExpr("id as k", "id * 10 as v")
    got = skew_safe_join(big, lookup, "k", broadcast_rows=0)
    want = big.join(lookup, "k", "left")
    assert sorted(map(str, got.select("id", "k", "v").collect())) == sorted(map(str, want.select("id", "k", "v").collect()))
