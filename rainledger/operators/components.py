"""Connected components of a large graph, by iterative contraction.

Each task computes the local components of its edge partition. Nodes that appear in multiple
partitions link those components into a much smaller graph, which is contracted in the same way.
Convergence is fastest when connected nodes have nearby IDs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from rainledger.workspace import materialize

EDGES_PER_TASK = 250_000


def with_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``component``, the smallest node ID in the connected component of each ``node``.

    ``edges`` has two bigint columns, the endpoints of an undirected edge.
    """
    edge_cols = edges.columns
    edges = edges.select(
        greatest(*edge_cols).alias("node"), least(*edge_cols).alias("root")
    )
    labels = _component_labels(edges, edges_per_task)
    labelled = nodes.join(labels, "node", "left")
    return labelled.select(*nodes.columns, coalesce("label", "node").alias("component"))


def _component_labels(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Return the component ``label`` of each ``node`` that has an edge."""
    levels = []
    while True:
        edges = materialize(edges.distinct())
        num_tasks = max(1, math.ceil(edges.count() / edges_per_task))
        partitioned = (
            edges.repartitionByRange(num_tasks, "node", "root")
            if num_tasks > 1
            else edges.coalesce(1)
        )
        roots = materialize(
            partitioned.mapInArrow(_contract_edges, "node long, root long")
        )
        if num_tasks == 1:
            labels = roots.toDF("node", "label")
            break
        levels.append(roots.groupBy("node").agg(F.min("root").alias("label")))
        conflicts = roots.join(levels[-1], "node").filter(col("root") != col("label"))
        edges = conflicts.select("root", "label").toDF("node", "root")

    for level in reversed(levels):
        merged = level.join(labels.toDF("label", "final_label"), "label", "left")
        labels = merged.select("node", coalesce("final_label", "label").alias("label"))
    return labels


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the smallest node in its local component."""
    edges = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.concatenate(edges), return_inverse=True)
    roots = smallest_reachable(endpoints.reshape(-1, 2), len(nodes))
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def smallest_reachable(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node reachable via ``edges`` from each node in ``range(num_nodes)``."""
    parent = np.arange(num_nodes)
    while len(edges):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return parent
