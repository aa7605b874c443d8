from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from parcelwise.operators.similarity.routing import SearchLimits
from parcelwise.operators.similarity.vectors import vector_table
from parcelwise.operators.similarity_joins import cells
from parcelwise.workspace import materialise
from tests import brute_force
from tests.support import collect_sorted_rows


def generate_sparse_counts(num_rows: int) -> np.ndarray:
    """Generate sparse rows of small scaled counts, about half of which also have one much larger value."""
    rng = np.random.default_rng(0)
    counts = rng.poisson(1 / np.arange(1, 21), (num_rows, 20)) / rng.uniform(
        100, 1_000, 20
    )
    return np.column_stack(
        [rng.lognormal(0, 3, num_rows) * (rng.random(num_rows) < 0.5), counts]
    )


@pytest.mark.parametrize("sample_rows", [cells.SAMPLE_ROWS, 3])
def test_matches_brute_force_across_cells_and_pages(spark, monkeypatch, sample_rows):
    monkeypatch.setattr(cells, "SAMPLE_ROWS", sample_rows)
    monkeypatch.setattr(cells, "LEAF_ROWS", 6)
    values = generate_sparse_counts(300)
    ids = np.random.default_rng(1).permutation(300) * 7 - 500
    values[:40], values[40], values[41] = values[-1], 0, 0.3
    df = spark.createDataFrame(pa.table({"key": ids, "numbers": list(values)}))
    vectors = materialise(vector_table(df, "key", col("numbers")))
    actual = cells.top_k_correlated(
        vectors, 3, SearchLimits(broadcast_rows=0), cell_rows=30
    )
    assert collect_sorted_rows(actual) == brute_force.top_k_matches(
        pd.DataFrame(values, ids).T.corr().round(9), 3
    )


def test_scored_pair_count_grows_subquadratically():
    def count_pairs_per_row(num_rows: int) -> float:
        points = cells._centre_and_normalise(
            np.unique(generate_sparse_counts(num_rows), axis=0)[1:]
        )
        with patch.object(cells, "_products", wraps=cells._products) as products_spy:
            cells._search_top_k(
                4, points, np.full(len(points), -np.inf), np.arange(len(points)), points
            )
        return sum(
            len(call.args[0]) * len(call.args[1])
            for call in products_spy.call_args_list
        ) / len(points)

    assert count_pairs_per_row(40_000) < 3 * count_pairs_per_row(4_000)
