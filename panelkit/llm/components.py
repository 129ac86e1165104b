"""Compute connected components from an edge list."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import Columns, map_partitions
from panelkit.llm.rows import ScratchSpace


def compute_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to a star forest that links each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(parents != np.arange(len(nodes)))
    return nodes[leaves], nodes[parents[leaves]]


def _contract_edges(parts: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if parts := list(parts):
        yield compute_star_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(parts).columns)
        )


def connected_components(
    edges: DataFrame, scratch: ScratchSpace, links_per_task: int = 500_000
) -> DataFrame:
    """Map each ``key`` to its ``component``, the smallest reachable key. Component roots are omitted.

    ``edges`` must be a materialized DataFrame with two key columns. Each iteration contracts every
    partition's edges into stars, then redirects each edge to its target's smallest target (pointer
    jumping), which halves long chains. Edges are repartitioned by their larger endpoint, so the root
    of a large star does not become a hot key.
    """
    n_tasks = max(1, math.ceil(edges.count() / links_per_task))
    partitioned_edges = edges.toDF("key", "component").repartition(
        n_tasks, "key", "component"
    )
    while True:
        star_edges = scratch.store(
            map_partitions(
                partitioned_edges, _contract_edges, "key long, component long"
            )
        )
        endpoints = star_edges.selectExpr(
            "stack(2, key, 1, component, 0) AS (node, is_leaf)"
        )
        degrees = endpoints.groupBy("node").agg(
            F.sum("is_leaf").alias("as_leaf"), F.count(F.lit(1)).alias("in_all")
        )
        if not degrees.filter("as_leaf > 0 AND in_all > 1").count():
            return star_edges
        next_hops = star_edges.groupBy(F.col("key").alias("component")).agg(
            F.min("component").alias("further")
        )
        redirected_edges = star_edges.join(next_hops, "component", "left").select(
            "key", F.coalesce("further", "component")
        )
        partitioned_edges = redirected_edges.repartition(n_tasks, "key")


def with_components(
    df: DataFrame, components: DataFrame, key: str = "key"
) -> DataFrame:
    """Add a ``component`` column by joining on ``key``. Unmatched keys are their own component."""
    joined = df.join(components.withColumnRenamed("key", key), key, "left")
    return joined.withColumn("component", F.coalesce("component", key))
