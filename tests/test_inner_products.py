from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from parcelwise.operators import inner_products
from parcelwise.operators.inner_products import top_k_inner_products
from parcelwise.workspace import materialise
from tests import brute_force
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("page_rows", [4, 50, 1_000])
def test_matches_brute_force_for_any_fraction_of_excluded_candidates(
    spark, monkeypatch, page_rows
):
    monkeypatch.setattr(inner_products, "QUERIES_PER_GROUP", 25)
    rng = np.random.default_rng(0)
    left = rng.integers(-3, 4, (60, 5)) / 2
    right = rng.integers(-3, 4, (200, 5)) * rng.choice([0.25, 4], (200, 1))
    left[0], right[100:130] = 0, right[99]
    exclusion_mask = (
        rng.random((60, 200)) < np.array([0, 0.9, 0.99, 1, *[0.05] * 56])[:, None]
    )
    queries, candidates = (
        materialise(
            spark.createDataFrame(
                list(enumerate(matrix.tolist())), "id long, vector array<float>"
            )
        )
        for matrix in (left, right)
    )
    excluded = spark.createDataFrame(
        np.argwhere(exclusion_mask).tolist(), "id long, match_id long"
    )
    actual = top_k_inner_products(queries, candidates, excluded, 6, page_rows).select(
        "id", "match_id", "rank", "score"
    )
    assert collect_sorted_rows(actual) == brute_force.top_k_matches(
        pd.DataFrame(left @ right.T).mask(exclusion_mask), 6, exclude_self=False
    )


def test_prunes_pairs_despite_high_norm_orthogonal_candidates_and_near_zero_queries(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    pair_count = spark.sparkContext.accumulator(0)
    original_search = inner_products._search_page

    def search_and_count_pairs(*args):
        *_, query_group, page = args
        pair_count.add(query_group.num_rows * page.num_rows)
        return original_search(*args)

    monkeypatch.setattr(inner_products, "_search_page", search_and_count_pairs)
    left = rng.random((80, 4)) * [0, 1, 1, 1]
    right = rng.random((1_000, 4)) * [50, 0.01, 0.01, 0.01]
    left[:20] *= 1e-15
    right[500:540] = rng.random((40, 4))
    queries, candidates = (
        materialise(
            spark.createDataFrame(
                list(enumerate(matrix.tolist())), "id long, vector array<double>"
            )
        )
        for matrix in (left, right)
    )
    excluded = spark.createDataFrame([], "id long, match_id long")
    actual = top_k_inner_products(queries, candidates, excluded, 6, 100).select(
        "id", "match_id", "rank", "score"
    )
    assert collect_sorted_rows(actual) == brute_force.top_k_matches(
        pd.DataFrame(left @ right.T).round(9), 6, exclude_self=False
    )
    assert pair_count.value < 0.1 * len(left) * len(right)
