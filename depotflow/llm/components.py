"""Distributed connected components, computed without collecting edges to the driver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.operators.lookups import join_lookup
from depotflow.sources.scratch import stage


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its ``component_id``, the smallest reachable id. Roots are omitted.

    ``pairs`` has two id columns. Each iteration makes every node's smallest neighbour its parent,
    shortcuts the parent pointers, and rewires all other edges to the parents (Liu and Tarjan,
    2019). The number of iterations is logarithmic in the longest path. Each one is materialised,
    so none is recomputed when an executor is lost.
    """
    edges = _canonicalize_edges(pairs, *map(F.col, pairs.columns))
    while True:
        nodes = stage(_find_min_neighbours(edges), "graph-nodes")
        if nodes.filter("unsettled").isEmpty():
            return nodes.selectExpr("node AS doc_id", "lowest AS component_id")
        for endpoint in ("node", "lower"):
            parents = nodes.selectExpr(
                f"node AS {endpoint}", f"lowest AS {endpoint}_parent"
            )
            edges = join_lookup(edges, parents, endpoint, "left")
        is_parent_edge = F.col("lower") == F.col("node_parent")
        src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("node_parent"))
        edges = _canonicalize_edges(edges, src, F.coalesce("lower_parent", "lower"))


def _canonicalize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower")
    return stage(df.filter(src != dst).select(*endpoints).distinct(), "graph-edges")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Find each node's ``lowest`` neighbour, flagging all but star leaves as ``unsettled``."""
    endpoints = edges.unionByName(
        edges.selectExpr("lower AS node"), allowMissingColumns=True
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("lower").alias("lowest"), (F.count("*") > 1).alias("unsettled")
    )
    return nodes.filter(F.col("lowest").isNotNull())
