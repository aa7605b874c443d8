"""The similarity joins must equal brute force, and their bounds must both hold and save work."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import broadcast

from parcelwise.operators.similarity.blocks import Block
from parcelwise.operators.similarity.metrics import (
    NegativeDistance,
    NegativeCorrelation,
    Correlation,
)
from parcelwise.operators.similarity.routing import SearchLimits
from parcelwise.operators.similarity_joins import (
    crowds,
    dual_tree,
    group_matches,
    pivots,
    prefixes,
)
from parcelwise.operators.similarity_joins.balls import (
    Balls,
    ball_upper_bound,
    choose_pivots,
    nearest_pivots,
)
from parcelwise.operators.similarity_joins.dual_tree import BallTree, count_below
from parcelwise.operators.similarity_joins.tally import tally_correlations
from tests import brute_force
from tests.support import collect_sorted_rows

SMALL_SIZES = SearchLimits(
    broadcast_rows=0, held_rows=0, run_rows=200, party_rows=150, zone_rows=16
)
EDGE_CASE_FEATURES = brute_force.generate_edge_case_features(300)
FEATURE_VALUES = st.sampled_from([0, 1, 1, 0.25, 0.3, 0.31, 1e-4, -2, 7, np.nan])


@st.composite
def blocks(draw) -> Block:
    """A few very different vectors, each with some close relatives."""
    dense = draw(arrays(float, (4, 1, 5), elements=FEATURE_VALUES, fill=st.nothing()))
    dense = dense + draw(
        arrays(
            float,
            (4, 4, 5),
            elements=st.sampled_from([0, 0, 0.01, -0.1, 0.4]),
            fill=st.nothing(),
        )
    )
    codes = draw(arrays(np.int64, (16, 2), elements=st.integers(0, 2))) * np.array(
        [1, 10]
    )
    return Block(
        np.arange(16),
        np.zeros(16, np.int64),
        dense.reshape(16, 5),
        codes,
        np.arange(1, 17),
    )


def generate_high_cardinality_features(rows: int):
    features = brute_force.generate_edge_case_features(rows)
    chance = np.random.default_rng(1)
    features.iloc[rows // 3 :, -2:] += (
        chance.zipf(1.4, (rows - rows // 3, 2)) % [5, 40]
    ).astype(str)
    return features


def get_metric_and_scores(features, name: str):
    indicators = brute_force.indicator_count(features)
    correlations = brute_force.correlations(features)
    if name == "distance":
        return NegativeDistance(), -brute_force.distances(features)
    return (
        (Correlation(indicators), correlations)
        if name == "correlation"
        else (NegativeCorrelation(indicators), -correlations)
    )


@pytest.mark.parametrize(("name", "crowd"), [("correlation", 50), ("distance", 5_000)])
def test_prefix_lists_hold_every_nearest_match_and_few_queries_join_them_all(
    spark, monkeypatch, name, crowd
):
    monkeypatch.setattr(prefixes, "LEAST_INDEXED_VALUES", 10)
    monkeypatch.setattr(crowds, "CROWD", crowd)
    features = generate_high_cardinality_features(900)
    vectors, (metric, scores) = brute_force.as_vectors(
        spark, features
    ), get_metric_and_scores(features, name)
    with patch.object(prefixes, "route", wraps=prefixes.route) as route:
        found = prefixes.nearest_by_prefixes(vectors, vectors, metric, 3, SMALL_SIZES)
    assert collect_sorted_rows(found) == brute_force.top_k_matches(scores, 3)
    probes = dict(route.call_args.args[1].groupBy("list").count().collect())
    assert 0 < probes[2] < 0.7 * probes[0]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(blocks(), st.integers(4, 40), st.integers(1, 8))
def test_no_score_exceeds_the_ceiling_of_a_ball_that_reaches_it(
    block, indicators, cell_rows
):
    chosen = choose_pivots(block, cell_rows)
    cells, distances = nearest_pivots(block, chosen)
    for metric in (
        Correlation(indicators),
        NegativeCorrelation(indicators),
        NegativeDistance(),
    ):
        scores = metric.scores(block, block)
        assert (
            np.isnan(scores)
            | (
                scores
                <= ball_upper_bound(metric, block, Balls(chosen.take(cells), distances))
            )
        ).all()


def test_the_sieve_finds_the_least_similar_without_routing_a_query(spark, monkeypatch):
    monkeypatch.setattr(pivots, "SAMPLE_ROWS_PER_PIVOT", 3)
    monkeypatch.delattr(pivots, "route")
    features = generate_high_cardinality_features(900)
    vectors, (metric, scores) = brute_force.as_vectors(
        spark, features
    ), get_metric_and_scores(features, "contrast")
    found = pivots.matches_by_pivots(
        vectors, vectors, metric, 3, SearchLimits(held_rows=300)
    )
    assert collect_sorted_rows(found) == brute_force.top_k_matches(scores, 3)


def test_matches_that_lie_all_over_the_table_are_still_found(spark):
    vectors, (metric, scores) = brute_force.as_vectors(
        spark, EDGE_CASE_FEATURES
    ), get_metric_and_scores(EDGE_CASE_FEATURES, "distance")
    assert collect_sorted_rows(
        pivots.matches_by_pivots(vectors, vectors, metric, 3, SMALL_SIZES)
    ) == brute_force.top_k_matches(scores, 3)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(blocks(), st.integers(4, 40), st.floats(-1, 1), st.integers(1, 4))
def test_a_dual_tree_counts_what_scoring_every_pair_does(
    block, indicators, threshold, leaf_rows
):
    with patch.multiple(dual_tree, LEAF_ROWS=leaf_rows, NODE_PAIRS_AT_ONCE=50):
        tree = BallTree.of(block)
        metric = Correlation(indicators)
        wanted = (metric.scores(tree.block, block) < threshold) @ block.copies
        assert count_below(metric, tree, tree, threshold).tolist() == wanted.tolist()


def test_the_share_of_pairs_that_a_dual_tree_scores_falls_as_the_tables_grow():
    def share_scored(rows: int) -> float:
        chance = np.random.default_rng(0)
        ones = np.ones(rows, np.int64)
        dense = np.hstack(
            [chance.integers(0, 2, (rows, 4)), chance.random((rows, 3)) / 2]
        )
        tree = BallTree.of(Block(np.arange(rows), ones, dense, ones[:, None], ones))
        with patch.object(
            Correlation, "scores", autospec=True, side_effect=Correlation.scores
        ) as scores:
            below = count_below(Correlation(9), tree, tree, 0.53)
        assert (
            below[::50]
            == (
                Correlation(9).scores(tree.block.take(np.s_[::50]), tree.block) < 0.53
            ).sum(1)
        ).all()
        return (
            sum(call.args[1].size * call.args[2].size for call in scores.call_args_list)
            / rows**2
        )

    assert share_scored(8_000) < 0.6 * share_scored(800)


@pytest.mark.parametrize("block_rows", [100_000, 110])
def test_tally(spark, block_rows):
    vectors, (metric, scores) = brute_force.as_vectors(
        spark, EDGE_CASE_FEATURES
    ), get_metric_and_scores(EDGE_CASE_FEATURES, "correlation")
    found = (
        tally_correlations(vectors, vectors, metric, 0.53, block_rows)
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    defined = scores.dropna(how="all").sort_index()
    assert found["defined"].to_dict() == defined.count(axis=1).to_dict()
    assert found["below"].to_dict() == (defined < 0.53).sum(axis=1).to_dict()
    np.testing.assert_allclose(found["total"], defined.sum(axis=1), atol=1e-6)


@given(st.lists(st.integers(0, 50), min_size=1, max_size=8), st.integers(0, 200))
@settings(database=None, derandomize=True)
def test_a_fair_share_is_the_largest_that_fits(sizes, room):
    share = group_matches.max_min_fair_quota(np.array(sizes), room)
    assert np.minimum(sizes, share).sum() <= room
    assert share >= max(sizes) or np.minimum(sizes, share + 1).sum() > room


def test_envoys_settle_most_pairs_of_a_query_and_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(group_matches, "MAX_BROADCAST_VECTORS", 600)
    vectors, (metric, scores) = brute_force.as_vectors(
        spark, EDGE_CASE_FEATURES
    ), get_metric_and_scores(EDGE_CASE_FEATURES, "contrast")
    chance = np.random.default_rng(4)
    groups = [
        chance.choice(EDGE_CASE_FEATURES.index, size, replace=False).tolist()
        for size in range(70)
    ]
    members = [(key, group) for group, keys in enumerate(groups) for key in keys]
    candidates = vectors.drop("scope").join(
        broadcast(spark.createDataFrame(members, "id long, scope long")), "id"
    )
    with patch.object(
        group_matches, "any_match", wraps=group_matches.any_match
    ) as search:
        found = group_matches.find_matching_groups(
            vectors, candidates, len(groups), metric, -0.2
        ).collect()
    pairs = {
        (key, group)
        for key, words in found
        for group in range(70)
        if words[group // 64] >> group % 64 & 1
    }
    matched = (
        (group, (scores[keys] > -0.2).any(axis=1)) for group, keys in enumerate(groups)
    )
    assert pairs == {
        (key, group) for group, flags in matched for key in flags.index[flags]
    }
    undecided = set(collect_sorted_rows(search.call_args.args[0].select("id", "scope")))
    assert (
        undecided & pairs and len(undecided) < len(EDGE_CASE_FEATURES) * len(groups) / 3
    )
