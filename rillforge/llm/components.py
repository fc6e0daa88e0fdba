"""Distributed union-find over an edge table, using only DataFrame operations.

Each iteration hooks every node to its smallest neighbour, redirects its other edges to the parents,
and halves the paths to the roots (Liu and Tarjan, 2019). The number of iterations is logarithmic in
the component size, the edge table never grows, and no component is ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillforge.llm.frames import store_with_metrics

_EDGES_PER_FILE = 500_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two non-null node columns of any orderable type. It is read several times, so it
    should be materialised. Root nodes have no row of their own in the result.
    """
    endpoints = [F.col(name) for name in edges.columns]
    edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    edges = edges.filter(F.col("node") != F.col("root"))
    num_files = 1 + edges.count() // _EDGES_PER_FILE
    while True:
        edges, metrics = store_with_metrics(
            _merge_components(edges).coalesce(num_files), moved=F.count_if("moved")
        )
        edges = edges.drop("moved")
        if not metrics["moved"]:
            return edges


def _merge_components(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
    # Wrapping the join key in a struct forces a separate shuffle on each side, which lets Spark
    # split the skewed partition of a high-degree root.
    lookup = parents.select(
        F.struct("node").alias("lower"), F.col("parent").alias("above")
    )
    join_key = F.struct(F.col("root").alias("node"))
    joined = (
        edges.join(parents, "node")
        .withColumn("lower", join_key)
        .join(lookup, "lower", "left")
    )

    src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
        F.col("parent")
    )
    dst = F.coalesce("above", "root")
    changed = (src != F.col("node")) | (dst != F.col("root"))
    updated_edges = joined.filter(src != dst).select(
        F.greatest(src, dst).alias("node"),
        F.least(src, dst).alias("root"),
        changed.alias("moved"),
    )
    return updated_edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))
