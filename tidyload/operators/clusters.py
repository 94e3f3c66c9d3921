"""Clusters of rows linked by shared keys.

Rows are linked when they share a value of any link column (an id, a normalized
email, a digits-only phone number). Each distinct (column, value) pair is a node
and each row connects the nodes it holds, so rows without an id can still carry
a chain between ids. The clusters are the connected components of that graph, found
in a number of rounds that grows with the logarithm of its size, however long its chains.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyload.operators.components import connected_components
from tidyload.operators.joins import skew_safe_join


def _node(kind: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(kind + ":"), value.cast("string")))


def key_clusters(df: DataFrame, id_col: str, links: Mapping[str, Column]) -> DataFrame:
    """One row per distinct non-NULL ``id_col``: the id and ``cluster_id``, the smallest id in its cluster.

    ``links`` maps a short node kind to a normalized key expression (NULL never
    links). Every row also links through its id.
    """
    kinds = {"id": F.col(id_col), **links}
    row_nodes = df.select(F.array_compact(F.array(*[_node(k, v) for k, v in kinds.items()])).alias("ns"))
    row_nodes = row_nodes.filter(F.size("ns") > 0).distinct()
    # A star from each row's first node to its other nodes (or a self edge) connects them.
    edges = row_nodes.select(F.col("ns")[0].alias("src"), F.explode("ns").alias("dst"))
    labels = connected_components(edges)
    ids = labels.filter(F.col("node").startswith("id:")).select(
        "label", F.substring(F.col("node"), 4, 1 << 30).cast(df.schema[id_col].dataType).alias(id_col)
    )
    smallest = ids.groupBy("label").agg(F.min(id_col).alias("cluster_id"))
    return skew_safe_join(ids, smallest, "label", "inner").select(id_col, "cluster_id")
