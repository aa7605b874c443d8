from __future__ import annotations

from parcelwise.operators.similarity.metrics import NegativeCorrelation
from parcelwise.operators.similarity_joins.group_matches import find_matching_groups
from tests import brute_force
from tests.support import collect_sorted_rows


def test_member_pages_are_built_once_and_shared_across_tasks(spark):
    features = brute_force.generate_edge_case_features(150)
    indexed_rows = spark.sparkContext.accumulator(0)

    class CountingMetric(NegativeCorrelation):
        def zone(self, block):
            indexed_rows.add(block.size)
            return NegativeCorrelation.zone(self, block)

    vectors = brute_force.as_vectors(spark, features)
    metric = CountingMetric(brute_force.indicator_count(features))
    has_dissimilar_match = (brute_force.correlations(features) < -0.3).any(axis=1)
    actual = find_matching_groups(vectors.repartition(3), vectors, 1, metric, 0.3)
    assert collect_sorted_rows(actual) == sorted(
        (key, [1]) for key in has_dissimilar_match.index[has_dissimilar_match]
    )
    assert indexed_rows.value == len(features)
