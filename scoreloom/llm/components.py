"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.runtime.workspace import Stage

EDGES_PER_TASK = 1_000_000


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct node ids in the edge list and the smallest id in each node's component."""
    ids, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parent = np.arange(len(ids))
    edges = edges.reshape(2, -1)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return ids, ids[parent]


def connected_components(
    edges_df: DataFrame, stage: Stage, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given materialised ``(id, root)`` edges, return each non-root node with its component's smallest id as ``root``.

    Each iteration splits the edges into partitions of bounded size, contracts each partition locally, and then applies
    the large-star and small-star steps of Kiveris et al. (2014). These use partial aggregations and joins that Spark
    can split, so neither a large component nor a high-degree node has to fit in a single task.
    """
    while True:
        num_partitions = max(1, math.ceil(edges_df.count() / edges_per_task))
        edges_df = stage(
            edges_df.select("id", "root")
            .repartition(num_partitions)
            .mapInArrow(_contract_edges, "id BIGINT, root BIGINT")
        )
        if num_partitions == 1:
            return edges_df
        edges_df = stage(_small_star(stage(_large_star(edges_df, stage)), stage))
        if _is_star_forest(edges_df):
            return edges_df


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        ids, roots = find_component_roots(
            edges["id"].to_numpy(), edges["root"].to_numpy()
        )
        yield pa.record_batch({"id": ids, "root": roots}).filter(ids != roots)


def _find_min_neighbors(edges_df: DataFrame, stage: Stage) -> DataFrame:
    """Return the smallest neighbour of each node.

    The result is materialised because Spark can't split a skewed join fed by an aggregation.
    """
    return stage(
        edges_df.groupBy(F.col("id").alias("child")).agg(F.min("root").alias("parent"))
    )


def _large_star(edges_df: DataFrame, stage: Stage) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's smallest neighbour, if it has a smaller one."""
    joined_df = edges_df.join(
        _find_min_neighbors(edges_df, stage), F.col("root") == F.col("child"), "left"
    )
    return joined_df.select("id", F.coalesce("parent", "root").alias("root"))


def _small_star(edges_df: DataFrame, stage: Stage) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    joined_df = edges_df.join(
        _find_min_neighbors(edges_df, stage), F.col("id") == F.col("child")
    )
    return joined_df.selectExpr(
        "if(root = parent, id, root) AS id", "parent AS root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr("posexplode(array(id, root)) AS (side, node)")
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("min(side) = 0 AND count(*) > 1 AS inner"))
        .where("inner")
        .isEmpty()
    )
