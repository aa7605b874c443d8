"""Find the top-k matches using pivot-based pruning, which shuffles neither table.

For nearly all queries, the farthest vectors are among the same few outliers. A query sample is used to fit a core ball
around each pivot, within which very few sampled queries could have a match. The candidates outside these balls are a
small fraction of the table, and suffice for any query for which the triangle inequality rules out every ball. The few
remaining queries search all candidates. Both subproblems are pruned recursively until one side fits in a task.

If pruning does not halve both subproblems, e.g. when nearest matches are spread across the table, the search falls
back to routing the queries.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from parcelwise.operators.similarity.blocks import Block
from parcelwise.operators.similarity.goals import BestMatches
from parcelwise.operators.similarity.layouts import by_numbers, laid_out
from parcelwise.operators.similarity.metrics import NegativeDistance, Correlation
from parcelwise.operators.similarity.routing import (
    SearchLimits,
    broadcast_candidates,
    broadcast_queries,
    route,
)
from parcelwise.operators.similarity.search import select_seed_candidates
from parcelwise.operators.similarity.vectors import COLUMNS, collect_block, sample_block
from parcelwise.operators.similarity_joins.balls import (
    Balls,
    ball_upper_bound,
    choose_pivots,
    nearest_pivots,
)
from parcelwise.operators.similarity_joins.crowds import search_with_deduplication
from parcelwise.stages import run_concurrently
from parcelwise.workspace import materialise

# Samples are only used to choose the pivots and core radii. Every query is then checked against the resulting balls.
SAMPLE_ROWS = 4_096
SAMPLE_ROWS_PER_PIVOT = 16
FLOOR_SCOUTS, CORE_SCOUTS = 256, 512
MAX_UNPRUNED_SAMPLE_FRACTION = 0.04
RADII = 2 ** np.linspace(-6, 2, 49)


def matches_by_pivots(
    queries: DataFrame,
    candidates: DataFrame,
    metric: Correlation | NegativeDistance,
    k: int,
    sizes: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return the same rows as `best_matches`. Both inputs must be materialised."""
    return search_with_deduplication(
        partial(_prune_and_search, BestMatches(metric, k + 1), sizes),
        queries,
        candidates,
        k,
    )


def _prune_and_search(
    goal: BestMatches, sizes: SearchLimits, queries: DataFrame, candidates: DataFrame
) -> DataFrame:
    spark = queries.sparkSession
    sort_block = partial(laid_out, by_numbers)
    if (num_candidates := candidates.count()) <= sizes.held_rows:
        return broadcast_candidates(
            goal, queries, sort_block(collect_block(candidates)), sizes
        )
    goal = replace(
        goal,
        favourites=select_seed_candidates(
            goal, sample_block(queries, FLOOR_SCOUTS), candidates, sizes, sort_block
        ),
    )
    if (num_queries := queries.count()) <= sizes.broadcast_rows:
        return broadcast_queries(
            goal, collect_block(queries), candidates, sizes, sort_block
        )
    pivots = choose_pivots(sample_block(candidates, SAMPLE_ROWS), SAMPLE_ROWS_PER_PIVOT)
    core_balls = _fit_core_balls(goal, sample_block(queries, CORE_SCOUTS), pivots)

    @arrow_udf("boolean")
    def is_outlier(rows: pa.Array) -> pa.Array:
        pivot_indices, distances = nearest_pivots(_to_block(rows), core_balls.pivots)
        return pa.array(distances > core_balls.radii[pivot_indices])

    @arrow_udf("boolean")
    def can_skip_core_balls(rows: pa.Array) -> pa.Array:
        block = _to_block(rows)
        may_match = (
            ball_upper_bound(goal.metric, block, core_balls)
            >= goal.floors(block)[:, None]
        )
        return pa.array(~may_match[:, core_balls.radii >= 0].any(axis=1))

    outliers, flagged_queries = run_concurrently(
        spark,
        lambda: materialise(candidates.filter(is_outlier(struct(*COLUMNS)))),
        lambda: materialise(
            queries.withColumn("cleared", can_skip_core_balls(struct(*COLUMNS)))
        ),
    )
    outlier_only_queries, remaining_queries = (
        flagged_queries.filter(col("cleared") == value).drop("cleared")
        for value in (True, False)
    )
    if (
        2 * outliers.count() > num_candidates
        or 2 * remaining_queries.count() > num_queries
    ):
        return route(
            goal, queries, candidates, num_queries + num_candidates, by_numbers, sizes
        )
    recurse = partial(_prune_and_search, goal, sizes)
    return DataFrame.union(
        *run_concurrently(
            spark,
            partial(recurse, outlier_only_queries, outliers),
            partial(recurse, remaining_queries, candidates),
        )
    )


def _fit_core_balls(goal: BestMatches, query_sample: Block, pivots: Block) -> Balls:
    """Fit the largest ball per pivot that few sampled queries must search. The radius is negative if none qualifies."""
    lower_bounds = goal.floors(query_sample)[:, None]
    radii = np.full(pivots.size, -1.0)
    for radius in RADII:
        may_match = (
            ball_upper_bound(
                goal.metric, query_sample, Balls(pivots, np.full(pivots.size, radius))
            )
            >= lower_bounds
        )
        radii[may_match.mean(axis=0) <= MAX_UNPRUNED_SAMPLE_FRACTION] = radius
    return Balls(pivots, radii)


def _to_block(rows: pa.StructArray) -> Block:
    return Block.from_arrow(pa.RecordBatch.from_struct_array(rows))
