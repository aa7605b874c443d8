from __future__ import annotations

from unittest.mock import patch

from parcelwise.operators.similarity import search
from parcelwise.operators.similarity.metrics import Correlation
from tests import brute_force
from tests.support import collect_sorted_rows


def test_sorts_only_keys_and_group_size_does_not_affect_matches(spark, monkeypatch):
    features = brute_force.generate_edge_case_features(300)
    vectors = brute_force.as_vectors(spark, features)
    metric = Correlation(brute_force.indicator_count(features))
    single_group_matches = collect_sorted_rows(
        search.approximate_matches(vectors, metric, 2, orders=3, run_rows=2)
    )
    monkeypatch.setattr(search, "SECTIONS_PER_GROUP", 1)
    with patch.object(search, "number_rows", wraps=search.number_rows) as sort_spy:
        assert (
            collect_sorted_rows(
                search.approximate_matches(vectors, metric, 2, orders=3, run_rows=2)
            )
            == single_group_matches
        )
    assert single_group_matches and not {"dense", "codes"} & set(
        sort_spy.call_args.args[0].columns
    )
