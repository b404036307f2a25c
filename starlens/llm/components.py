"""Connected components, each labelled with its minimum id."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.network.components import connected_components
from starlens.operators.joins import lookup
from starlens.sources.scratch import materialize

# Number of edges that one task holds in memory, at 16 bytes each.
EDGES_PER_TASK = 1_000_000


def assign_component_ids(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `id` in a two-column edge list to the minimum reachable id, as `component_id`.

    The partition count scales with the edge count, and edges are spread evenly so that high-degree
    nodes cause no skew. Each task contracts its partition to star graphs, which a distributed
    contraction then merges.
    """
    edges, num_edges = materialize(edges.toDF("a", "b").distinct())
    num_tasks = max(1, ceil(num_edges / edges_per_task))
    partitioned = (
        edges.repartition(num_tasks, "a", "b") if num_tasks > 1 else edges.coalesce(1)
    )
    star_edges = materialize(
        partitioned.mapInArrow(_contract_to_star_edges, "id long, component_id long")
    ).rows
    if num_tasks == 1:
        return star_edges
    labels = materialize(connected_components(star_edges)).rows
    component_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    return lookup(labels, component_ids, "component").selectExpr(
        "node AS id", "component_id"
    )


def _contract_to_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edges := [np.stack([batch["a"], batch["b"]]) for batch in batches]:
        ids, (src, dst) = np.unique(
            np.hstack(edges).astype(np.int64), return_inverse=True
        )
        component_ids = ids[local_components(len(ids), src, dst)]
        yield pa.record_batch({"id": ids, "component_id": component_ids})


def local_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node of each node's component, for task-local nodes numbered from 0."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
