from __future__ import annotations

from unittest.mock import patch

import pytest

from parcelwise.operators.similarity import search
from parcelwise.operators.similarity.metrics import NegativeCorrelation
from parcelwise.operators.similarity.routing import SearchLimits
from tests import brute_force
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("rows, crowded", [(150, False), (450, True)])
def test_deduplicates_vectors_only_when_heavily_duplicated(spark, rows, crowded):
    features = brute_force.generate_edge_case_features(rows)
    vectors = brute_force.as_vectors(spark, features)
    metric = NegativeCorrelation(brute_force.indicator_count(features))
    has_match = (brute_force.correlations(features) < -0.3).any(axis=1)
    with patch.object(
        search, "distinct_vectors", wraps=search.distinct_vectors
    ) as deduplicate_spy:
        actual = search.any_match(
            vectors, vectors, metric, 0.3, SearchLimits(broadcast_rows=0, run_rows=100)
        )
    assert deduplicate_spy.called == crowded
    assert 0 < has_match.sum() < rows
    assert collect_sorted_rows(actual) == sorted(
        (0, key) for key in has_match.index[has_match]
    )
