"""Connected components of a graph represented as an edge list of integer node IDs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from flightlake.llm.frames import checkpoint_frame


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. The root is the component's minimum node.

    ``input_edges`` has columns ``a`` and ``b``. Duplicate edges, self-loops and edges with a null
    endpoint do not affect the result. The algorithm alternates large-star and small-star operations
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), which never increase the
    edge count. A component's members are never collected, and each iteration is checkpointed.
    """
    edges = input_edges.filter(col("a") != col("b"))
    edges = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = checkpoint_frame(edges.withColumn("moved", lit(True)))
    while not edges.filter("moved").isEmpty():
        edges = checkpoint_frame(_small_star(_large_star(edges)))
    return edges.select("node", "root")


def reduce_to_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one edge from each non-root node to its component's minimum node."""
    nodes, inverse = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(inverse, 2)
    root = np.arange(len(nodes))
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = edges.join(checkpoint_frame(min_neighbours), "root", "left")
    return joined.groupBy("node", coalesce("lowest", "root").alias("root")).agg(
        bool_or(isnotnull("lowest")).alias("moved")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    edges = edges.withColumn("lowest", F.min("root").over(Window.partitionBy("node")))
    is_non_minimum = col("root") != col("lowest")
    return edges.select(
        when(is_non_minimum, col("root")).otherwise(col("node")).alias("node"),
        col("lowest").alias("root"),
        (col("moved") | is_non_minimum).alias("moved"),
    )
