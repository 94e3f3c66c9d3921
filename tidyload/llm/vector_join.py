"""Exact links between near-equal vectors by a metric range join around pivots.

On unit vectors a least cosine is a greatest distance r. Every vector belongs to the
cell of its nearest pivot. By the triangle inequality a vector whose partner lies in
another cell is at most 2r farther from that cell's pivot than from its own; only such boundary
vectors are copied into the other cell, and only into cells with a higher number, so each pair meets
once. Cells are then joined independently. A cell of any size is cut into blocks, and
each task compares two blocks with one matrix product in double precision.

Equal vectors are one before the join, and a task returns link counts and one edge per
linked vector, never all pairs of a dense group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.llm.common import read, written
from tidyload.operators.components import connected_components

# Vectors that a cell should hold, the most pivots used, and the vectors of a block.
CELL = 4_000
PIVOTS = 1_000
BLOCK = 2_000


def _unit(vectors) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps the squares of very large and small numbers finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cells(vectors: DataFrame, pivots: dict[int, np.ndarray], reach: float) -> DataFrame:
    """Each vector in its home cell, and as a visitor in the later cells that may hold a partner."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes = b.column(3).value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = b.take(pa.array(np.flatnonzero(sizes == size)))
                points = _unit(part.column(3).to_numpy(zero_copy_only=False))
                centres = pivots.get(int(size), np.eye(1, size))
                away = np.sqrt(np.maximum(0, 2 - 2 * points @ centres.T))
                home = away.argmin(axis=1)
                near = away <= away.min(axis=1, keepdims=True) + 2 * reach
                row, cell = np.nonzero(near & (np.arange(len(centres)) >= home[:, None]))
                copied = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*copied.columns, pa.array(cell, pa.int32()), pa.array(cell != home[row])], [*b.schema.names, "cell", "visitor"])

    schema = vectors.schema
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return vectors.mapInArrow(run, f"{fields}, cell int, visitor boolean")


def block_links(block: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between the two blocks of a task, or within one: per linked vector, how many vectors it links to and the smallest it reaches here."""
    block = block.sort_values("vec_id", kind="stable").reset_index(drop=True)
    points, left = _unit(block["embedding"]), (block["own"] == block["one"]).to_numpy()
    if block["one"].iloc[0] == block["other"].iloc[0]:
        close = points @ points.T >= least
        np.fill_diagonal(close, False)
        one = other = np.arange(len(block))
    else:
        one, other = np.flatnonzero(left), np.flatnonzero(~left)
        close = points[one] @ points[other].T >= least
    copies, links, root = block["copies"].to_numpy(), np.zeros(len(block), np.int64), np.arange(len(block))
    links[one] += close @ copies[other]
    if one is not other:
        links[other] += close.T @ copies[one]
    rows, columns = np.nonzero(close)
    while len(rows):
        before = root.copy()
        np.minimum.at(root, one[rows], before[other[columns]])
        np.minimum.at(root, other[columns], before[one[rows]])
        root = root[root]
        if (root == before).all():
            break
    found = links > 0
    return pd.DataFrame({"vec_id": block["vec_id"][found], "n_links": links[found], "root": block["vec_id"].to_numpy()[root[found]]})


def link_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Vectors of one label link when their cosine is ``least`` or more (over 0). ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest ``vec_id`` reachable by links, and ``kept`` marks that vector. A NULL label, and
    a vector that is NULL, empty, all zero, or holds a NULL or non-finite number, links with nothing, and neither do vectors
    of different lengths. Rows that repeat a ``vec_id`` count as different vectors with one name; a
    row without ``vec_id`` is counted by others but names no component. Other columns are left out.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    usable = rows.filter(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    equal = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    equal = written(equal.select("vec_id", "label", "copies", "embedding"), "vector-classes")

    distinct = equal.filter("vec_id is not null")
    total, largest = distinct.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    total, wanted = total or 0, min(PIVOTS, (largest or 0) // CELL + 1)
    drawn = distinct.filter(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, total // (2 * wanted)))) == 0)
    sample = [r["embedding"] for r in drawn.select("embedding", F.xxhash64("vec_id").alias("h")).orderBy("h").limit(wanted).collect()]
    pivots = {size: _unit([v for v in sample if len(v) == size]) for size in {len(v) for v in sample}}
    reach = math.sqrt(2 - 2 * least) + 1e-6

    placed = written(_cells(distinct, pivots, reach).withColumn("size", F.size("embedding")), "vector-cells")
    cell = ["label", "size", "cell"]
    blocks = lambda mine: F.ceil(F.count_if(mine) / BLOCK).cast("int")
    counts = written(placed.groupBy(*cell).agg(blocks(~F.col("visitor")).alias("homes"), blocks(F.col("visitor")).alias("guests")), "vector-counts")
    spread = F.xxhash64("vec_id")
    own = F.when(F.col("visitor"), F.col("homes") + F.pmod(spread, "guests")).otherwise(F.pmod(spread, "homes")).cast("int")
    meets = F.when(F.col("visitor"), F.sequence(F.lit(0), F.col("homes") - 1)).otherwise(F.sequence(F.lit(0), F.col("homes") + F.col("guests") - 1))
    tasks = (
        placed.join(counts.filter("homes > 0"), cell).withColumn("own", own).withColumn("with", F.explode(meets))
        .withColumn("one", F.least("own", "with")).withColumn("other", F.greatest("own", "with"))
        .select(*cell, "one", "other", "own", "vec_id", "copies", "embedding")
    )
    kind = equal.schema["vec_id"].dataType.simpleString()
    found = tasks.groupBy(*cell, "one", "other").applyInPandas(lambda x: block_links(x, least), f"vec_id {kind}, n_links long, root {kind}")
    found = written(found, "vector-links")

    joined = connected_components(found.select(F.col("vec_id").alias("src"), F.col("root").alias("dst")))
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    named = _named(equal, links, joined)
    return rows.join(written(named, "vector-named"), ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def _named(equal: DataFrame, links: DataFrame, joined: DataFrame) -> DataFrame:
    """Links and component of each class of equal vectors."""
    joined = joined.select(F.col("node").alias("vec_id"), F.col("label").alias("component_id"))
    return equal.join(links, "vec_id", "left").join(joined, "vec_id", "left").select(
        "label", "embedding",
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def run_near_equal_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors of one label with a cosine of 0.93 or more."""
    return link_vectors(read(spark, folder, "embeddings"))
