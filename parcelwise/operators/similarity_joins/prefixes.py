"""Find nearest neighbours using an inverted index on the category codes, with prefix filtering.

High-cardinality columns are indexed in descending order of cardinality. A pair of vectors belongs to the posting list
of the first indexed code they share, or otherwise to a final catch-all list. All earlier codes therefore differ within
a list and can be masked. The list is sorted by its remaining categories and numeric features, so a query's matches lie
close together.

An initial search of its neighbours in sort order gives each query a lower bound on the score (`floor`). Each mismatched
code lowers the best possible score, so a query probes only the prefix of its lists that can still reach that bound
(Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning", 2006). In long lists,
bounds on the numeric features are used to prune pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_contains,
    array_remove,
    col,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    transform,
    when,
    xxhash64,
)

from parcelwise.operators.joins import broadcast_if_small
from parcelwise.operators.similarity.blocks import NO_CODE
from parcelwise.operators.similarity.goals import BestMatches
from parcelwise.operators.similarity.layouts import by_categories
from parcelwise.operators.similarity.metrics import NegativeDistance, Correlation
from parcelwise.operators.similarity.routing import (
    SearchLimits,
    broadcast_candidates,
    route,
    with_local_floors,
)
from parcelwise.operators.similarity.search import best_matches, rank_matches
from parcelwise.operators.similarity.vectors import collect_block
from parcelwise.operators.similarity_joins.crowds import search_with_deduplication
from parcelwise.workspace import materialise

# Indexing a column with lower cardinality would produce posting lists nearly as long as the table.
LEAST_INDEXED_VALUES = 64
ROUNDING_MARGIN = 1e-8

# Sentinels for the codes that a posting list assumes to differ. Each column and join side gets a distinct value.
_BLANKED_QUERY, _BLANKED_CANDIDATE = 1, -1


def nearest_by_prefixes(
    queries: DataFrame,
    candidates: DataFrame,
    metric: Correlation | NegativeDistance,
    k: int,
    sizes: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return the same rows as `best_matches`, with a fixed replication factor. Both inputs must be materialised."""
    if (num_candidates := candidates.count()) <= sizes.held_rows:
        goal = BestMatches(metric, k + 1)
        return rank_matches(
            broadcast_candidates(goal, queries, collect_block(candidates), sizes), k
        )
    if (num_queries := queries.count()) <= sizes.broadcast_rows or not (
        indexed := _high_cardinality_columns(candidates)
    ):
        return best_matches(queries, candidates, metric, k, sizes=sizes)
    search = partial(
        _join_posting_lists,
        BestMatches(metric, k + 1),
        indexed,
        num_queries + num_candidates,
        sizes,
    )
    return search_with_deduplication(search, queries, candidates, k)


def _high_cardinality_columns(vectors: DataFrame) -> list[int]:
    cardinalities = (
        vectors.select(posexplode("codes"))
        .groupBy("pos")
        .agg(approx_count_distinct("col"))
        .collect()
    )
    return [
        column
        for column, count in sorted(cardinalities, key=lambda row: -row[1])
        if count >= LEAST_INDEXED_VALUES
    ]


def _join_posting_lists(
    goal: BestMatches,
    indexed: Sequence[int],
    rows: int,
    sizes: SearchLimits,
    queries: DataFrame,
    candidates: DataFrame,
) -> DataFrame:
    queries_with_bounds = materialise(
        with_local_floors(goal, queries, candidates, rows, by_categories, sizes)
    )
    can_reach_bound = goal.metric.best_without(col("lost")) + ROUNDING_MARGIN >= col(
        "floor"
    )
    probes = _explode_to_posting_lists(
        queries_with_bounds, indexed, _BLANKED_QUERY
    ).filter(can_reach_bound)
    probed_scopes = broadcast_if_small(probes.select("scope").distinct())
    postings = _explode_to_posting_lists(candidates, indexed, _BLANKED_CANDIDATE).join(
        probed_scopes, "scope", "left_semi"
    )
    matches = route(goal, probes, postings, rows * len(indexed), by_categories, sizes)
    # Deduplicate by max score: a later list may return the same pair, scored too low because its shared code is masked.
    return (
        matches.repartition("id")
        .groupBy("id", "match_id")
        .agg(F.max("score").alias("score"))
    )


def _explode_to_posting_lists(
    vectors: DataFrame, indexed: Sequence[int], sentinel: int
) -> DataFrame:
    """Return one row per vector and posting list, with the list as its new `scope`. `lost` counts the masked codes."""
    exploded = vectors.withColumn("list", explode(sequence(lit(0), lit(len(indexed)))))
    codes = array(*(col("codes")[column] for column in indexed))
    shared_code = get(codes, "list")
    prefix_columns = F.slice(lit(list(indexed)), 1, col("list"))

    def mask_code(code, column):
        return when(
            array_contains(prefix_columns, column) & (code != NO_CODE),
            sentinel * (column + 1),
        ).otherwise(code)

    return exploded.filter(~shared_code.eqNullSafe(NO_CODE)).withColumns(
        {
            "scope": shiftright(xxhash64("scope", "list", shared_code), 2),
            "lost": size(array_remove(F.slice(codes, 1, col("list")), NO_CODE)),
            "codes": transform("codes", mask_code),
        }
    )
