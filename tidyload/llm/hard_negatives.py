"""Mine hard negatives: for an anchor and each of its positives, the closest rows of another label in a band of scores.

Scores are exact integer inner products. Several candidates' components are shifted to start at zero and placed side
by side in one wide integer, far enough apart that the sums of their products cannot run into each other. One
multiplication per component of the anchor then serves them all, and the scores are read from the fields of
the sum. The wide integers have up to 52 bits, which double-precision matrix products keep exactly.

Anchors are shipped in chunks of fixed size and compared with all rows, twice: to find positives, then negatives. Tasks return
their best few per anchor, so nothing is shuffled but those.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyload.llm.common import written

# Anchors compared in one pass over the rows, and tasks of a pass. Each task returns its best rows for
# every anchor, so more tasks mean more to merge; a larger cluster may want more.
CHUNK = 32_768
SLICES = 32
# Anchors and candidates compared at once inside a task.
TILE = 1_024
WIDE = 52
NONE = np.iinfo(np.int64).min


def exact_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products, as int64, of rows of whole numbers held as doubles; results beyond 2**52 are cut there."""
    if not anchors.size or not candidates.size:
        return np.zeros((len(anchors), len(candidates)), np.int64)
    limit = math.isqrt((1 << WIDE - 2) // anchors.shape[1])  # one sum of products of smaller numbers fits a field
    large = [np.abs(rows).max(axis=1) > limit for rows in (anchors, candidates)]
    if large[0].any() or large[1].any():
        return _large_scores(anchors, candidates, *large)
    low = candidates.min()
    reach = int(np.abs(anchors).sum(axis=1).max() * (candidates.max() - low))
    width = reach.bit_length() + 1  # one more for the sign
    fields = max(1, WIDE // width)
    count = -(-len(candidates) // fields)
    shifted = np.zeros((count * fields, candidates.shape[1]))
    shifted[: len(candidates)] = candidates - low
    packed = np.ldexp(shifted.reshape(fields, count, -1), np.arange(fields)[:, None, None] * width).sum(axis=0)
    half = 1 << (width - 1)
    sums = (anchors @ packed.T).astype(np.int64) + sum(half << (f * width) for f in range(fields))
    scores = [(sums >> (f * width) & ((1 << width) - 1)) - half for f in range(fields)]
    return np.concatenate(scores, axis=1)[:, : len(candidates)] + (low * anchors.sum(axis=1)).astype(np.int64)[:, None]


def _large_scores(anchors: np.ndarray, candidates: np.ndarray, far: np.ndarray, wide: np.ndarray) -> np.ndarray:
    """Scores where some rows hold numbers too large to pack: those rows are multiplied as Python integers."""
    out = np.empty((len(anchors), len(candidates)), np.int64)
    out[np.ix_(~far, ~wide)] = exact_scores(anchors[~far], candidates[~wide])
    for rows, columns in ((far, np.ones_like(wide)), (~far, wide)):
        a, c = ([[int(v) for v in row] for row in part] for part in (anchors[rows], candidates[columns]))
        exact = [[max(-(1 << WIDE), min(1 << WIDE, sum(map(int.__mul__, x, y)))) for y in c] for x in a]
        out[np.ix_(rows, columns)] = np.array(exact, np.int64).reshape(len(a), len(c))
    return out


def _matrix(vectors, size: int) -> np.ndarray:
    """Rows of whole numbers, floor(256 * component); shorter vectors end in zeros, longer ones are cut to ``size``."""
    out = np.zeros((len(vectors), size))
    for i, v in enumerate(vectors):
        out[i, : min(size, len(v))] = v[:size]
    return np.floor(256 * out)


def _ranked(scores: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Per anchor, keys of the allowed candidates, best first: the score, then the earlier column."""
    columns = scores.shape[1]
    keys = np.where(allowed, scores * TILE + (TILE - 1 - np.arange(columns)), NONE)
    keys.sort(axis=1)
    return keys[:, ::-1]


def _merge(best: list[np.ndarray], ids: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
    """Best ``(score, id)`` columns so far, with those behind ``keys`` merged in."""
    score = np.where(keys == NONE, NONE, keys // TILE)
    name = ids[np.where(keys == NONE, 0, TILE - 1 - keys % TILE)]
    score, name = np.concatenate([best[0], score], axis=1), np.concatenate([best[1], name], axis=1)
    first = np.lexsort((name, -score.astype(np.float64)), axis=1)[:, : best[0].shape[1]]
    return [np.take_along_axis(score, first, axis=1), np.take_along_axis(name, first, axis=1)]


def _search(rows: DataFrame, anchors: pd.DataFrame, count: int, pick: Callable) -> DataFrame:
    """``anchor, place, id, score``: the best ``count`` rows of each task for every anchor and place.

    ``pick`` gets the anchors' positions, scores and labels of a tile and returns, per place, the keys of its best rows.
    """
    size = max(map(len, anchors["embedding"]), default=0)
    shipped = rows.sparkSession.sparkContext.broadcast(
        (anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["embedding"].tolist(), size))
    )
    places = pick.places

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, labels, points = shipped.value
        best = [[np.full((len(names), count), NONE), np.zeros((len(names), count), np.int64)] for _ in range(places)]
        for batch in batches:
            ids, label = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            vectors = _matrix(batch.column(2).to_numpy(zero_copy_only=False), size)
            order = np.argsort(ids, kind="stable")
            for start in range(0, len(ids), TILE):
                part = order[start : start + TILE]
                for first in range(0, len(names), TILE):
                    tile = slice(first, first + TILE)
                    scores = exact_scores(points[tile], vectors[part])
                    keys = pick(tile, scores, labels[tile, None] == label[part], names[tile, None] == ids[part])
                    for place, found in enumerate(keys):
                        if (found != NONE).any():
                            merged = _merge([b[tile] for b in best[place]], ids[part], found)
                            best[place][0][tile], best[place][1][tile] = merged
        for place, (score, name) in enumerate(best):
            row, column = np.nonzero(score != NONE)
            yield pa.RecordBatch.from_arrays([pa.array(names[row]), pa.array(np.full(len(row), place, np.int32)), pa.array(name[row, column]), pa.array(score[row, column])],
                                             ["anchor", "place", "id", "score"])

    found = rows.coalesce(SLICES).mapInArrow(run, "anchor long, place int, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count)


class _Positives:
    """Other rows of the anchor's label, best first."""

    places = 1

    def __init__(self, count: int):
        self.count = count

    def __call__(self, tile, scores, same_label, itself):
        return [_ranked(scores, same_label & ~itself)[:, : self.count]]


class _Negatives:
    """For each positive, the best rows of other labels whose score lies in that positive's band."""

    def __init__(self, low: np.ndarray, high: np.ndarray, count: int):
        self.low, self.high, self.count, self.places = low, high, count, low.shape[1]

    def __call__(self, tile, scores, same_label, itself):
        keys = _ranked(scores, ~same_label)
        keys = np.concatenate([keys, np.full((len(keys), self.count), NONE)], axis=1)
        for low, high in zip(self.low[tile].T, self.high[tile].T, strict=True):
            above = (keys >= (high[:, None] + 1) * TILE).sum(axis=1)
            found = np.take_along_axis(keys, above[:, None] + np.arange(self.count), axis=1)
            yield np.where(found >= low[:, None] * TILE, found, NONE)


def mine_hard_negatives(
    vectors: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95)
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``vec_id, embedding, label``.

    Anchors are the rows whose ``vec_id`` is divisible by ``every``. A row's score is its inner product with the anchor, each component x
    taken as floor(256 * x); higher scores come first, then smaller ids. An anchor's positives are its first ``positives``
    other rows of the same label. For each, the first ``negatives`` rows of other labels are returned whose score is between
    the two percentages ``band`` of the positive's; where it is negative, none can be. ``rank`` counts from 1.

    Rows without id or label, and vectors that are NULL or hold a NULL or non-finite component, take no part. Vectors of other
    lengths than the anchor's are compared over the components that both have. Scores beyond 2**52 are cut there. Rows that repeat an
    id are candidates of their own, but never of an anchor with that id. Other columns are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.dropna().filter(finite)
    asked = rows.filter(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"])
    chunks = asked.count() // CHUNK + 1
    parts = []
    for chunk in range(chunks):
        # A chunk holds about CHUNK anchors, whatever the number of rows.
        anchors = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)) == chunk).toArrow().to_pandas()
        best = _search(rows, anchors, positives, _Positives(positives)).select("anchor", "rank", "id", "score").toArrow().to_pandas()
        place = anchors["vec_id"].reset_index().set_index("vec_id")["index"]
        row, column = place.loc[best["anchor"]].to_numpy(), best["rank"].to_numpy() - 1
        low, high = np.full((2, len(anchors), positives), 0)
        low[:], high[:] = 1, 0  # an empty band where there is no positive
        score = best["score"].to_numpy()
        low[row, column], high[row, column] = -(-band[0] * score // 100), band[1] * score // 100
        found = _search(rows, anchors, negatives, _Negatives(low, high, negatives))
        known = rows.sparkSession.createDataFrame(
            pa.table({"anchor": best["anchor"], "place": column.astype(np.int32), "positive_id": best["id"], "positive_score": score})
        )
        parts.append(written(found.join(known, ["anchor", "place"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ), "hard-negatives"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
