"""Packed scores and mined negatives against plain integer arithmetic, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidyload.llm import hard_negatives as H


@pytest.mark.parametrize("scale", [1, 90, 5_000, 1 << 19, 1 << 30])
def test_packed_scores_are_exact(scale):
    rng = np.random.default_rng(scale)
    a, c = (np.floor(rng.normal(size=(n, 16)) * scale) for n in (9, 31))
    plain = [[max(-(2**52), min(2**52, sum(int(x) * int(y) for x, y in zip(p, q, strict=True)))) for q in c] for p in a]
    assert H.exact_scores(a, c).tolist() == plain


def expected(rows, every=50):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, point, label in {r[0]: r for r in usable if r[0] % every == 0}.values():
        scored = sorted((-sum(map(int.__mul__, point, v)), i, other) for i, v, other in usable if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(i, -n) for n, i, other in scored if other != label and 50 * -score <= 100 * -n <= 95 * -score]
            out |= {(anchor, positive, rank, i, -score, n) for rank, (i, n) in enumerate(fit[:3], 1)}
    return out


def vectors(n):
    rng = np.random.default_rng(n)
    base = rng.normal(size=(6, 8))
    rows = [(i, [float(np.float32(x)) for x in (base[i % 6] + rng.normal(size=8) * 0.4) / 4], int(i % 4) if i % 11 else int(i % 6)) for i in range(n)]
    rows[10:20] = [(i, rows[9][1], rows[i][2]) for i in range(10, 20)]  # ties
    nan, inf = float("nan"), float("inf")
    return rows + [(n + 50 - n % 50, None, 1), (n + 1, [0.0] * 8, 1), (n + 2, [nan] + [0.1] * 7, 1), (n + 3, [inf] * 8, 2), (n + 4, [None] * 8, 2), (n + 5, rows[0][1], None), (n + 6, [1e30] * 8, 3)]


@pytest.mark.parametrize("chunk, tile", [(32_768, 1_024), (4, 16)])
def test_negatives_equal_brute_force(spark, monkeypatch, chunk, tile):
    monkeypatch.setattr(H, "CHUNK", chunk)
    monkeypatch.setattr(H, "TILE", tile)
    rows = vectors(700)[:-1]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, label int, rank string").repartition(5)
    assert {tuple(r) for r in H.mine_hard_negatives(frame).collect()} == expected(rows)


def test_odd_vectors_do_not_crash(spark):
    schema = "vec_id long, embedding array<double>, label int"
    assert H.mine_hard_negatives(spark.createDataFrame([], schema)).count() == 0
    rows = [(0, [1.0, 2.0], 1), (0, [1.0, 2.0], 1), (1, [1.0], 1), (2, [1e30, 1.0], 2), (3, [], 2), (4, [0.6, 0.1, 9.0], 2), (None, [1.0], 2)]
    got = {tuple(r) for r in H.mine_hard_negatives(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(0, 1, 1, 4, 65_536, 256 * 153 + 512 * 25)}
