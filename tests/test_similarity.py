"""Similarity searches must match brute force on every execution path."""

from __future__ import annotations

from dataclasses import replace
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col, when

from parcelwise.operators.similarity import layouts
from parcelwise.operators.similarity.blocks import Block
from parcelwise.operators.similarity.goals import BestMatches
from parcelwise.operators.similarity.metrics import (
    NegativeDistance,
    NegativeCorrelation,
    Correlation,
)
from parcelwise.operators.similarity.pages import Page
from parcelwise.operators.similarity.routing import SearchLimits, route
from parcelwise.operators.similarity.search import (
    any_match,
    best_matches,
    approximate_matches,
)
from parcelwise.operators.similarity_joins import grouping
from parcelwise.operators.similarity_joins.grouping import assign_conflict_free_groups
from tests import brute_force
from tests.support import collect_sorted_rows

ROUTED_SIZES = SearchLimits(broadcast_rows=0, run_rows=40, party_rows=60, zone_rows=6)
PATHS = {
    "broadcast": SearchLimits(zone_rows=6),
    "routed": ROUTED_SIZES,
    "through_branches": replace(
        ROUTED_SIZES, run_rows=12, root_nodes=3, branch_nodes=4
    ),
}
FEATURES = brute_force.generate_edge_case_features(300)
INDICATORS = brute_force.indicator_count(FEATURES)
CORRELATIONS = brute_force.correlations(FEATURES)


@pytest.fixture(scope="module")
def vectors(spark):
    return brute_force.as_vectors(spark, FEATURES)


def make_block(dense, codes=None) -> Block:
    num_rows = len(dense)
    codes = np.zeros((num_rows, 0), dtype=np.int64) if codes is None else codes
    return Block(
        np.arange(num_rows),
        np.zeros(num_rows, np.int64),
        np.array(dense, float),
        codes,
        np.ones(num_rows, np.int64),
    )


def test_correlation_uses_shared_features_and_is_undefined_for_constants():
    candidates = [
        [1, 3, 2, 4],
        [1, 2, 4, 3],
        [4, 3, 2, 1],
        [0.3] * 4,
        [2, 1, 4, 3],
        [1, None, 3, 4],
        [None, None, None, 1],
    ]
    scores = Correlation().scores(make_block([[1, 2, 3, 4]]), make_block(candidates))
    np.testing.assert_array_equal(scores[0], [0.8, 0.8, -1, np.nan, 0.6, 1, np.nan])


def test_distance_preserves_precision_near_zero():
    scores = NegativeDistance().scores(
        make_block([[0.9, 0.7]]),
        make_block([[0.9, 0.7], [0.9, 0.7 + 3e-9], [None, 0.2]]),
    )
    assert scores[0].tolist() == [0, -3e-9, -0.5]


def test_distance_preserves_precision_with_large_magnitude_feature():
    left = make_block([[1e9, 0.5]], np.array([[1]]))
    right = make_block([[1e9, 0.25], [1e9 + 1, 1.5]], np.array([[1], [2]]))
    assert NegativeDistance().scores(left, right)[0].tolist() == [-0.25, -2]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    dense=arrays(
        float,
        (9, 5),
        elements=st.sampled_from([0, 1, 1, 0.25, 0.3, 1e-4, -2, 7, np.nan]),
        fill=st.nothing(),
    ),
    choices=arrays(np.int64, (9, 2), elements=st.integers(0, 2)),
    unused_indicators=st.integers(0, 40),
    zone_rows=st.integers(1, 5),
)
def test_scores_do_not_exceed_zone_upper_bound(
    dense, choices, unused_indicators, zone_rows
):
    block = make_block(dense, choices * np.array([1, 10]))
    num_indicators = 4 + unused_indicators
    members = block.take(slice(zone_rows))
    for metric in (
        Correlation(num_indicators),
        NegativeCorrelation(num_indicators),
        NegativeDistance(),
    ):
        max_scores = np.fmax.reduce(metric.scores(block, members), axis=1)
        assert (
            np.isnan(max_scores)
            | (max_scores <= metric.ceiling(block, metric.zone(members))[:, 0])
        ).all()


def test_zone_pruning_skips_most_of_a_page():
    rng = np.random.default_rng(0)
    block = make_block(
        np.hstack([rng.integers(0, 2, (4000, 6)), rng.random((4000, 3)) / 4])
    ).grouped()
    goal = BestMatches(Correlation(), 5)
    page = Page.of(block, Correlation(), 32)
    lower_bounds = goal.floors(block)
    goal.search(block, lower_bounds, page)
    assert goal.route(block, lower_bounds, page.zones, block)[0].mean() < 0.1


@pytest.mark.parametrize("path", PATHS)
@pytest.mark.parametrize(
    "metric, layout, scores",
    [
        pytest.param(
            Correlation(INDICATORS),
            layouts.by_categories,
            CORRELATIONS,
            id="correlation",
        ),
        pytest.param(
            NegativeCorrelation(INDICATORS),
            layouts.by_numbers,
            -CORRELATIONS,
            id="contrast",
        ),
        pytest.param(
            NegativeDistance(),
            layouts.by_leading_features,
            -brute_force.distances(FEATURES),
            id="closeness",
        ),
    ],
)
def test_best_matches(vectors, path, metric, layout, scores):
    actual_df = best_matches(vectors, vectors, metric, 4, layout, sizes=PATHS[path])
    assert collect_sorted_rows(actual_df) == brute_force.top_k_matches(scores, 4)


@pytest.mark.parametrize("sizes", [SearchLimits(broadcast_rows=60), ROUTED_SIZES])
def test_best_matches_with_many_queries_and_few_candidates(spark, sizes):
    left = brute_force.generate_edge_case_features(200, 1, gaps=0)
    right = brute_force.generate_edge_case_features(50, 2, gaps=0)
    queries_df, candidates_df = (
        brute_force.as_vectors(spark, side, categories=[]) for side in (left, right)
    )
    differences = (
        left[brute_force.NUMERIC_COLUMNS].to_numpy()[:, None]
        - right[brute_force.NUMERIC_COLUMNS].to_numpy()
    )
    scores = pd.DataFrame(
        -np.linalg.norm(differences, axis=2), left.index, right.index
    ).round(9)
    actual_df = best_matches(
        queries_df,
        candidates_df,
        NegativeDistance(),
        3,
        exclude_self=False,
        sizes=sizes,
    )
    assert collect_sorted_rows(actual_df) == brute_force.top_k_matches(
        scores, 3, exclude_self=False
    )


def test_page_is_scanned_once_per_query_batch_and_hot_pages_get_multiple_batches(
    spark, vectors
):
    def count_page_scans(query_batch_rows: int) -> int:
        page_scans = spark.sparkContext.accumulator(0)

        class CountingBestMatches(BestMatches):
            starts_at_home = False

            def search(self, queries, lower_bounds, page):
                page_scans.add(1)
                return BestMatches.search(self, queries, lower_bounds, page)

        sizes = replace(ROUTED_SIZES, party_rows=query_batch_rows)
        route(
            CountingBestMatches(NegativeDistance(), 4),
            vectors,
            vectors,
            600,
            layouts.by_categories,
            sizes,
        ).collect()
        return page_scans.value

    num_pages = 600 // ROUTED_SIZES.run_rows
    assert count_page_scans(1_000) == num_pages
    assert 2 * num_pages < count_page_scans(100) <= 3 * num_pages


def test_approximate_search_computes_exact_scores_for_bounded_number_of_pairs(
    spark, vectors
):
    pairs_scored = spark.sparkContext.accumulator(0)

    class CountingCorrelation(Correlation):
        def scores(self, left, right):
            pairs_scored.add(left.size * right.size)
            return Correlation.scores(self, left, right)

    actual = collect_sorted_rows(
        approximate_matches(
            vectors, CountingCorrelation(INDICATORS), 4, orders=3, run_rows=16
        )
    )
    assert 0 < pairs_scored.value <= len(FEATURES) * 3 * 16
    assert all(
        score == CORRELATIONS.loc[key, match] and key != match
        for key, match, _, score in actual
    )
    assert actual == collect_sorted_rows(
        approximate_matches(
            vectors.repartition(7), Correlation(INDICATORS), 4, orders=3, run_rows=16
        )
    )


def test_approximate_search_is_exact_when_all_rows_fit_in_one_sorted_run(vectors):
    actual_df = approximate_matches(
        vectors, Correlation(INDICATORS), 4, orders=1, run_rows=len(FEATURES)
    )
    assert collect_sorted_rows(actual_df) == brute_force.top_k_matches(CORRELATIONS, 4)


@pytest.mark.parametrize("sizes", [*PATHS.values(), SearchLimits(broadcast_rows=200)])
def test_any_match_stays_within_scopes(vectors, sizes):
    scoped_df = vectors.withColumn(
        "scope", when(col("id") > 900, col("id") % 40).otherwise(-1)
    )
    scope = pd.Series(
        np.where(FEATURES.index > 900, FEATURES.index % 40, -1), FEATURES.index
    )
    has_match = (
        (CORRELATIONS < 0.2) & np.equal.outer(scope.to_numpy(), scope.to_numpy())
    ).any(axis=1)
    expected = sorted(
        (scope[key], key) for key in has_match.index[has_match] if key % 2
    )
    assert 0 < len(expected) < 140
    assert (
        collect_sorted_rows(
            any_match(
                scoped_df.where("id % 2 <> 0"),
                scoped_df,
                NegativeCorrelation(INDICATORS),
                -0.2,
                sizes,
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "threshold, matched", [(0.6, []), (0.600000001, [(0, 1), (0, 2)])]
)
def test_match_threshold_is_exclusive(spark, threshold, matched):
    pair_df = spark.sql(
        "VALUES (1L, 0L, array(1D, 2, 3, 4)), (2L, 0L, array(2D, 1, 4, 3)) AS t(id, scope, dense)"
    )
    pair_df = pair_df.selectExpr(
        "*", "CAST(array() AS array<long>) AS codes", "1L AS copies"
    )
    assert (
        collect_sorted_rows(
            any_match(pair_df, pair_df, NegativeCorrelation(), -threshold)
        )
        == matched
    )


@pytest.mark.parametrize(
    "bounds",
    [{}, {"SCOUTS_PER_GROUP": 12, "MEMBERS_PER_LOT": 25, "MAX_PAIRS_IN_TASK": 3}],
)
def test_groups_are_conflict_free_and_cannot_be_merged(vectors, bounds):
    with patch.dict(vars(grouping), bounds), patch.object(
        grouping, "any_match", wraps=any_match
    ) as any_match_spy:
        assignments = assign_conflict_free_groups(
            vectors, NegativeCorrelation(INDICATORS), -0.6
        ).toPandas()
    assert any_match_spy.call_count <= (5 if bounds else 2)
    groups = [members.tolist() for _, members in assignments.groupby("group")["id"]]
    conflicts = CORRELATIONS < 0.6
    assert sorted(assignments["id"]) == sorted(FEATURES.index)
    assert not any(conflicts.loc[group, group].any(axis=None) for group in groups)
    assert all(
        conflicts.loc[left, right].any(axis=None)
        for left, right in combinations(groups, 2)
    )


def test_groups_are_independent_of_partitioning_and_search_strategy(vectors):
    complete_df = vectors.where("NOT exists(dense, value -> isnan(value))")
    baseline_df = assign_conflict_free_groups(
        complete_df.coalesce(1), NegativeCorrelation(INDICATORS), -0.1
    )
    sizes = replace(ROUTED_SIZES, broadcast_rows=60)
    routed_df = assign_conflict_free_groups(
        complete_df.repartition(5, "dense"),
        NegativeCorrelation(INDICATORS),
        -0.1,
        sizes,
    )
    assert (
        collect_sorted_rows(baseline_df) == collect_sorted_rows(routed_df)
        and baseline_df.select("group").distinct().count() > 1
    )
