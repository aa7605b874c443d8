"""Check that ancestor counts match brute force and need only a few rows per node, regardless of graph depth."""

from __future__ import annotations

import random

import pytest

from parcelwise.operators.inheritance import ancestry
from parcelwise.operators.inheritance.settle import pass_down
from parcelwise.workspace import materialise
from tests.support import collect_sorted_rows


def compute_ancestry_brute_force(nodes, edges) -> list[tuple]:
    ancestor_masks = {node: 1 << index for index, node in enumerate(nodes)}
    depth = dict.fromkeys(nodes, 0)
    for child, parent in sorted(edges):
        ancestor_masks[child] |= ancestor_masks[parent]
        depth[child] = max(depth[child], depth[parent] + 1)
    return [
        (node, ancestor_masks[node].bit_count() - 1, depth[node])
        for node in sorted(nodes)
    ]


def counted(spark, nodes, edges, **limits) -> list[tuple]:
    nodes_df = spark.createDataFrame(list(enumerate(nodes)), "seat long, node long")
    edges_df = spark.createDataFrame(sorted(edges), "heir long, source long")
    return collect_sorted_rows(
        ancestry.count_ancestors(materialise(nodes_df), materialise(edges_df), **limits)
    )


@pytest.mark.parametrize("window_edges", [10_000, 500])
def test_counts_ancestors_once_with_crossing_paths_and_off_path_nodes(
    spark, monkeypatch, window_edges
):
    monkeypatch.setattr(ancestry, "LONG_PATH", 4)
    rng = random.Random(2)
    nodes = [-(2**63), *range(-200, 200), 2**63 - 1]
    child_indices = rng.choices(range(1, len(nodes)), k=900)
    edges = {
        (nodes[index], nodes[max(index - rng.randint(1, 15), 0)])
        for index in child_indices
    }
    assert counted(
        spark, nodes, edges, window_edges=window_edges
    ) == compute_ancestry_brute_force(nodes, edges)


def test_intermediate_rows_per_node_are_bounded_for_deep_graph_with_leaves(
    spark, monkeypatch
):
    nodes, row_counts = range(12_000), []
    edges = {
        (child, (child - 1) // 2 * 2 - offset)
        for child in nodes[5:]
        for offset in (0, 2, 4)
    }

    def spy_on_pass_down(*args):
        propagated_df = materialise(pass_down(*args))
        row_counts.append(propagated_df.count())
        return propagated_df

    monkeypatch.setattr(ancestry, "pass_down", spy_on_pass_down)
    assert counted(spark, nodes, edges) == compute_ancestry_brute_force(nodes, edges)
    assert max(row_counts) < 3 * len(nodes)


@pytest.mark.parametrize("nodes", [[], [3, 5]])
def test_no_edges(spark, nodes):
    assert counted(spark, nodes, []) == [(node, 0, 0) for node in nodes]
