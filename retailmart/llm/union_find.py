"""Distributed union-find.

Each task builds a spanning forest from a bounded partition of the edges. Trees from different tasks
that share a node are then merged by running connected components on a graph of their roots.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.llm.arrays import Batches
from retailmart.llm.workspace import Workspace
from retailmart.operators.components import connected_components
from retailmart.operators.joins import lookup

LINKS_PER_TASK = 500_000


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node in each node's connected component. Nodes are numbered from 0."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parent


def compute_connected_components(
    workspace: Workspace, edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``id`` in columns ``one`` and ``other`` with the smallest id in its ``component``.

    ``edges`` is read twice, so it should be materialised. The result is stored in ``workspace``.
    """
    num_partitions = max(-(-edges.count() // edges_per_task), 1)
    partitioned_edges = edges.select("one", "other").repartition(num_partitions)
    forests = workspace.store(
        partitioned_edges.mapInArrow(_build_spanning_forest, "id long, component long")
    )
    if num_partitions == 1:
        return forests
    roots = workspace.store(forests.groupBy("id").agg(F.min("component").alias("node")))
    root_components = connected_components(
        lookup(forests, roots, ["id"]), [], "component", "node"
    )
    component = F.coalesce("component", "node").alias("component")
    return workspace.store(
        lookup(roots, root_components, ["node"]).select("id", component)
    )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``id``, defaulting to the id itself if it has no edges."""
    return lookup(df, components, ["id"]).withColumn(
        "component", F.coalesce("component", "id")
    )


def _build_spanning_forest(batches: Batches) -> Batches:
    edges = [np.column_stack([batch["one"], batch["other"]]) for batch in batches]
    if edges:
        ids, endpoints = np.unique(np.concatenate(edges).ravel(), return_inverse=True)
        roots = find_component_roots(endpoints[::2], endpoints[1::2], len(ids))
        yield pa.record_batch({"id": ids, "component": ids[roots]})
