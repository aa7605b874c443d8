"""Deduplicate heavily repeated vectors before a search, with minimal overhead for tables that have none."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.operators.similarity.search import expand_to_duplicates, rank_matches
from parcelwise.operators.similarity.vectors import (
    COLUMNS,
    CROWD,
    distinct_vectors,
    limit_duplicates,
    has_heavy_duplicates,
)
from parcelwise.workspace import materialise


def search_with_deduplication(
    search_fn: Callable[[DataFrame, DataFrame], DataFrame],
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
) -> DataFrame:
    """Return each query's top `k` matches, excluding self-matches.

    `search_fn` must search for `k + 1` matches. Inputs are deduplicated first if any vector is heavily duplicated.
    """
    if not has_heavy_duplicates(queries, candidates, CROWD):
        return rank_matches(search_fn(queries, candidates), k)
    inputs = distinct_vectors(queries), limit_duplicates(candidates, k + 1)
    return expand_to_duplicates(
        search_fn(*(materialise(df.select(*COLUMNS)) for df in inputs)),
        queries,
        k,
        True,
    )
