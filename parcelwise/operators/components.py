"""Connected components by iterative graph contraction.

Each iteration assigns every node a leader: the node with the lowest hash among itself and its neighbours. Merging
nodes by leader contracts long chains as quickly as dense clusters (Łącki, Mirrokni and Włodarczyk, "Connected
Components at Scale via Local Contractions", 2018). Once the contracted graph is small enough, a single task finds
its components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from parcelwise.workspace import IterationCheckpoint, materialise

MAX_EDGES_IN_TASK = 2_000_000


def connected_components(
    edges: DataFrame, max_edges_in_task: int = MAX_EDGES_IN_TASK
) -> DataFrame:
    """Return `node` and `component` for every node in `edges` (`node`, `other`).

    Each component is labelled with the id of one of its nodes. Edges are undirected and may be duplicated. A node
    with only a self-loop forms a singleton component.
    """
    leader_mappings = []
    checkpoint = IterationCheckpoint()
    edges = checkpoint.store(edges.select("node", "other").distinct())
    while not leader_mappings or edges.count() > max_edges_in_task:
        leader_mappings.append(
            materialise(_choose_leaders(edges, seed=len(leader_mappings)))
        )
        edges = checkpoint.store(_contract_edges(edges, leader_mappings[-1]))
    labels = edges.coalesce(1).mapInArrow(
        _find_local_components, "node long, component long"
    )
    for leaders in reversed(leader_mappings):
        labelled_df = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = labelled_df.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = array("node", "other")
    candidates = edges.select(
        explode(endpoints).alias("node"), endpoints.alias("ends")
    ).withColumn("leader", explode("ends"))
    return candidates.groupBy("node").agg(
        min_by("leader", xxhash64(lit(seed), "leader")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined_df = edges.join(leaders, "node").join(
        leaders.toDF("other", "other_leader"), "other"
    )
    return (
        joined_df.filter(col("leader") != col("other_leader"))
        .select(
            least("leader", "other_leader").alias("node"),
            greatest("leader", "other_leader").alias("other"),
        )
        .distinct()
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    root = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
