"""Connected components of a large undirected graph by randomised contraction.

Each round gives every node a random rank and lets it join the lowest-ranked node
among itself and its neighbours. The edges are then redrawn between the nodes that
were joined, so chains, stars and dense groups all shrink by a constant factor a
round in expectation, and so does the work. The number of rounds grows with the
logarithm of the graph's size, whatever the length of its chains; there is no
limit on it. When no edge is left, the rounds' choices are followed from the last
to the first.

A round reads its edges from a table written to the shared folder: a lost executor
recomputes one round at most, and adaptive execution can split the partition of a
node that holds many edges, because both sides of each join are shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.session import work_dir


def _written(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``edges``; ``label`` is the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type. Self edges only
    name a node, repeated edges count once, and edges with a NULL end are ignored.
    """
    edges = _written(edges.select("src", "dst").dropna().distinct(), "components-edges")
    links, maps = edges.filter("src <> dst"), []
    while not links.isEmpty():
        rank = F.xxhash64(F.lit(len(maps)), F.col("near"))
        near = links.select(F.col("src").alias("node"), F.explode(F.array("src", "dst")).alias("near")).unionByName(
            links.select(F.col("dst").alias("node"), F.explode(F.array("src", "dst")).alias("near"))
        )
        joined = near.groupBy("node").agg(F.min_by("near", F.struct(rank, "near")).alias("into"))
        joined = _written(joined, "components-round")
        maps.append(joined)
        for end in ("src", "dst"):
            links = links.join(joined.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("into", end)
        links = links.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        links = _written(links.filter("src <> dst").distinct(), "components-edges")
    if not maps:
        return edges.select(F.col("src").alias("node"), F.col("src").alias("label")).distinct()
    # Follow the choices backwards: what a node joined in one round may have joined another later.
    root = maps.pop()
    while maps:
        later = root.select(F.col("node").alias("into"), F.col("into").alias("root"))
        root = maps.pop().join(later, "into", "left").select("node", F.coalesce("root", "into").alias("into"))
    root = _written(root, "components-roots")
    smallest = _written(root.groupBy("into").agg(F.min("node").alias("label")), "components-labels")
    linked = root.join(smallest, "into").select("node", "label")
    alone = edges.filter("src = dst").select(F.col("src").alias("node")).distinct().join(linked, "node", "left_anti")
    return linked.unionByName(alone.select("node", F.col("node").alias("label")))
