"""Test propagation and connected components against brute force, with limits small enough to force multiple passes."""

from __future__ import annotations

import random
from collections import defaultdict
from pathlib import Path
from unittest.mock import patch

import pytest

from parcelwise.operators.components import connected_components
from parcelwise.operators.inheritance import doubling, windows
from parcelwise.operators.inheritance.rules import PropagationRule
from parcelwise.operators.inheritance.settle import EdgeOrderError, pass_down
from parcelwise.plans.recommend.scores import MEAN_SCORE_RULE
from parcelwise.workspace import get_shared_folder
from tests.support import collect_sorted_rows

OFFER_SCHEMA = "node long, item long, total long, holders long"
EDGE_SCHEMA = "heir long, source long"


def propagate_brute_force(offers, edges) -> list[tuple]:
    weights = defaultdict(lambda: defaultdict(list))
    for node, item, weight, _ in offers:
        weights[node][item].append(weight)
    for target, source in sorted(edges):
        for item, source_weights in weights[source].items():
            weights[target][item].append(
                round(sum(source_weights) / len(source_weights))
            )
    return sorted(
        (node, item, sum(w), len(w))
        for node, items in weights.items()
        for item, w in items.items()
    )


def lowest_items_brute_force(offers, edges, limit: int) -> list[tuple]:
    items_by_node = defaultdict(list)
    for node, item, _, _ in propagate_brute_force(offers, edges):
        items_by_node[node].append(item)
    return [
        (node, item) for node in items_by_node for item in items_by_node[node][:limit]
    ]


def generate_random_graph(num_nodes: int) -> tuple[list, list]:
    rng = random.Random(4)
    edges = {
        (target, rng.randrange(-3, target))
        for target in range(num_nodes)
        for _ in range(2)
    }
    offers = [
        (
            rng.randrange(-3, num_nodes + 5),
            rng.randrange(9),
            rng.choice([11, 16, 21]),
            1,
        )
        for _ in range(80)
    ]
    return offers, sorted(
        edges | {(target, target - 1) for target in range(num_nodes // 2)}
    )


def settle(spark, offers, edges, rule=MEAN_SCORE_RULE, **limits) -> list[tuple]:
    input_dfs = spark.createDataFrame(offers, OFFER_SCHEMA), spark.createDataFrame(
        edges, EDGE_SCHEMA
    )
    return collect_sorted_rows(pass_down(*input_dfs, rule, **limits))


@pytest.fixture
def passes():
    with patch(
        "parcelwise.operators.inheritance.settle.through_windows",
        wraps=windows.through_windows,
    ) as spy:
        yield spy


def list_stored_tables(spark) -> set[Path]:
    return set(Path(get_shared_folder(spark).removeprefix("file:")).glob("*/stage-*"))


def test_score_is_rounded_half_to_even_before_propagation(spark):
    offers = [(1, 7, 11, 1), (1, 7, 21, 1), (2, 7, 21, 1)]
    assert settle(spark, offers, [(2, 1), (3, 2)]) == [
        (1, 7, 32, 2),
        (2, 7, 37, 2),
        (3, 7, 18, 1),
    ]


@pytest.mark.parametrize("window_edges", [10_000, 40])
def test_propagated_scores_match_brute_force(spark, window_edges):
    offers, edges = generate_random_graph(50)
    assert settle(
        spark, offers, edges, window_edges=window_edges
    ) == propagate_brute_force(offers, edges)


@pytest.mark.parametrize("window_edges", [10_000, 60])
def test_pruning_to_lowest_items_matches_brute_force(spark, window_edges):
    offers, edges = generate_random_graph(50)
    offers = [*offers, (70, 1, 11, 1)]
    edges = [*edges, (71, 70)]
    expected = lowest_items_brute_force(offers, edges, 2)
    assert (
        settle(
            spark,
            offers,
            edges,
            PropagationRule({}, lowest=2),
            window_edges=window_edges,
        )
        == expected
    )


def test_task_keeps_only_lowest_items_per_node_across_arrow_batches(spark):
    session = spark.newSession()
    rng = random.Random(3)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    _, edges = generate_random_graph(200)
    offers = [(rng.randrange(200), rng.randrange(500), 11, 1) for _ in range(600)]
    input_dfs = session.createDataFrame(offers, OFFER_SCHEMA), session.createDataFrame(
        edges, EDGE_SCHEMA
    )
    single_partition_dfs = (
        df.selectExpr("*", "0 AS window", "1 AS shares") for df in input_dfs
    )
    assert collect_sorted_rows(
        windows.through_windows(*single_partition_dfs, PropagationRule({}, lowest=3), 1)
    ) == lowest_items_brute_force(offers, edges, 3)


def test_long_chain_propagates_in_one_pass(spark):
    edges = [(target, target - 1) for target in range(1, 3000)]
    assert settle(spark, [(0, 5, 11, 1)], edges) == [
        (node, 5, 11, 1) for node in range(3000)
    ]


def test_chain_propagates_across_multiple_windows(spark):
    edges = [(target, target - 1) for target in range(1, 8)]
    assert settle(spark, [(0, 5, 11, 1)], edges, window_edges=1) == [
        (node, 5, 11, 1) for node in range(8)
    ]


def test_components_propagate_in_one_parallel_pass_and_store_one_table(spark, passes):
    edges = [(node, node - 300) for node in range(300, 3_000)] + [
        (node, node - 1) for node in range(5_000, 5_150)
    ]
    offers = [(node, node % 4, 11 + 5 * (node % 3), 1) for node in range(0, 6_000, 7)]
    tables_before = list_stored_tables(spark)
    with patch("parcelwise.operators.inheritance.settle.MAX_ROWS_PER_TASK", 12):
        assert settle(spark, offers, edges, window_edges=600) == propagate_brute_force(
            offers, edges
        )
    assert passes.call_count == len(list_stored_tables(spark) - tables_before) == 1


def test_giant_component_with_random_ids_needs_far_fewer_passes_than_windows(
    spark, passes
):
    ids = random.Random(1).sample(range(20_000), 20_000)
    edges = [(max(pair), min(pair)) for step in (1, 2) for pair in zip(ids, ids[step:])]
    offers = [(node, node % 3, 11 + 5 * (node % 4), 1) for node in range(0, 20_000, 2)]
    tables_before = list_stored_tables(spark)
    assert settle(
        spark, offers, edges, window_edges=len(edges) // 10
    ) == propagate_brute_force(offers, edges)
    assert passes.call_count == len(list_stored_tables(spark) - tables_before) == 2


@pytest.mark.parametrize("with_side_branches", [False, True])
def test_lowest_items_in_deep_component_need_logarithmic_pass_count(
    spark, with_side_branches
):
    depth = 500
    edges = [
        (2 * hop, 2 * hop - offset)
        for hop in range(1, depth)
        for offset in (2, 1)[: 1 + with_side_branches]
    ]
    offers = [(node, node * 7 % 11, 11, 1) for node in (0, 1, 2, 301, 640)]
    tables_before = list_stored_tables(spark)
    with patch.object(doubling, "_one_pass", wraps=doubling._one_pass) as doubling_spy:
        assert settle(
            spark, offers, edges, PropagationRule({}, lowest=3), window_edges=10
        ) == lowest_items_brute_force(offers, edges, 3)
    assert doubling_spy.call_count <= depth.bit_length() + 4
    assert len(list_stored_tables(spark) - tables_before) == 2


def test_items_and_edges_may_span_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    assert settle(session, *generate_random_graph(50)) == propagate_brute_force(
        *generate_random_graph(50)
    )


def test_cyclic_edges_raise_edge_order_error(spark):
    with pytest.raises(EdgeOrderError):
        settle(spark, [(1, 5, 11, 1)], [(1, 2), (2, 1)], window_edges=1)


@pytest.mark.parametrize("max_edges_in_task", [10_000, 20])
def test_connected_components_of_chain_star_and_isolated_node(spark, max_edges_in_task):
    chain = [(node, node + 1) for node in range(-200, 200)]
    star = [(leaf, 5000) for leaf in range(1000, 1300)]
    edges = spark.createDataFrame(
        chain + star + star + [(7000, 7000)], "node long, other long"
    )
    members = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(edges, max_edges_in_task)
    ):
        members[component].append(node)
    assert sorted(members.values()) == [
        list(range(-200, 201)),
        [*range(1000, 1300), 5000],
        [7000],
    ]
