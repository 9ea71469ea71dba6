"""Connected components of a graph represented as an edge list.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), which never increase the edge count and converge quickly
even on long chains. Each batch of edges is contracted locally before every iteration, which
eliminates most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.operators.joins import prepare_for_skew_join
from isotherm.workspace import materialize

_EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(
    edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Map each `node` to its `root`, the minimum node ID in its component. Roots have no row."""
    edges = edges.select(
        F.col(source_col).alias("node"), F.col(target_col).alias("root")
    )
    while True:
        # Sort so that a retried task sees the same batches and produces the same output.
        sorted_edges = edges.distinct().sortWithinPartitions("node", "root")
        edges = materialize(
            sorted_edges.mapInPandas(_contract_batches, _EDGE_SCHEMA).distinct()
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges.join(_min_neighbours(edges), "node").select(
        relinked_node.alias("node"), F.col("lowest").alias("root")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("edges") > 1)).isEmpty()


def _contract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (build_star_forest(batch.to_numpy()) for batch in batches)


def build_star_forest(edges: np.ndarray) -> pd.DataFrame:
    """Return one edge from each non-root `node` to its `root`, the minimum ID in its component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(nodes))
    while (root[endpoints[:, 0]] != root[endpoints[:, 1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=1), root[endpoints].min(axis=1))
        while (root != root[root]).any():
            root = root[root]
    star_edges = pd.DataFrame({"node": nodes, "root": nodes[root]})
    return star_edges[star_edges["node"] != star_edges["root"]]
