"""Count and sum each query's correlations with an entire table, without computing most of the pairwise scores.

Both tables are range-partitioned into blocks of similar vectors, and each (query block, candidate block) pair is
processed in one task, where `dual_tree` counts the correlations below the threshold. The sums need no pairwise scores:
correlation is linear in a standardised vector, so vectors with the same null pattern and categories sum to a multiple
of their weighted centroid.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from parcelwise.operators.joins import skewed_join
from parcelwise.operators.partitioning import task_count
from parcelwise.operators.similarity.blocks import Block, tile_rows
from parcelwise.operators.similarity.layouts import by_categories, sort_key
from parcelwise.operators.similarity.metrics import Correlation
from parcelwise.operators.similarity.vectors import (
    assign_representatives,
    distinct_vectors,
)
from parcelwise.operators.similarity_joins.dual_tree import BallTree, count_below
from parcelwise.stages import run_concurrently
from parcelwise.workspace import materialise

BLOCK_ROWS = 100_000
TOTALS = ("defined", "below", "total")

_TALLY_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "defined": pa.int64(),
        "below": pa.int64(),
        "total": pa.float64(),
    }
)


def tally_correlations(
    queries: DataFrame,
    candidates: DataFrame,
    metric: Correlation,
    threshold: float,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Aggregate correlations per query `id`.

    `defined` counts the non-NaN correlations, `below` counts those strictly below the threshold, and `total` sums all
    defined ones. A query that is also a candidate counts itself. Queries with no defined correlation are omitted.
    """
    spark = queries.sparkSession
    num_candidates = candidates.count()
    grid_rows = queries.count() // block_rows + 1
    grid_columns = max(
        num_candidates // block_rows + 1, task_count(spark, num_candidates) // grid_rows
    )

    def partition_into_tiles(
        vectors: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        keyed = distinct_vectors(vectors).withColumn("layout", sort_key(by_categories))
        blocks = keyed.repartitionByRange(num_blocks, "scope", "layout", "id").drop(
            "layout"
        )
        blocks = materialise(
            blocks.withColumn(block_col, spark_partition_id() % num_blocks)
        )
        replicated = blocks.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        tiled = replicated.withColumn("tile", col("row") * grid_columns + col("column"))
        return tiled.repartitionById(grid_rows * grid_columns, "tile").groupBy("tile")

    query_tiles, candidate_tiles = run_concurrently(
        spark,
        lambda: partition_into_tiles(queries, "row", grid_rows, "column", grid_columns),
        lambda: partition_into_tiles(
            candidates, "column", grid_columns, "row", grid_rows
        ),
    )
    partial_totals = query_tiles.cogroup(candidate_tiles).applyInArrow(
        lambda left, right: _tally(metric, threshold, left, right),
        from_arrow_schema(_TALLY_SCHEMA),
    )
    totals = partial_totals.groupBy(col("id").alias("delegate")).agg(
        *(F.sum(name).alias(name) for name in TOTALS)
    )
    return skewed_join(assign_representatives(queries), totals, "delegate").select(
        "id", *TOTALS
    )


def _tally(
    metric: Correlation, threshold: float, left: pa.Table, right: pa.Table
) -> pa.Table:
    if not left.num_rows or not right.num_rows:
        return _TALLY_SCHEMA.empty_table()
    queries, candidates = (
        BallTree.of(Block.from_arrow(*table.combine_chunks().to_batches()))
        for table in (left, right)
    )
    defined_counts = np.zeros(left.num_rows, np.int64)
    score_sums = np.zeros(left.num_rows)
    null_patterns, pattern_ids = np.unique(
        np.isnan(queries.block.dense), axis=0, return_inverse=True
    )
    for pattern_id, null_mask in enumerate(null_patterns):
        representatives, centroids, scale_factors = _summed(
            metric, candidates, null_mask
        )
        pattern_rows = np.flatnonzero(pattern_ids.ravel() == pattern_id)
        for rows in (
            pattern_rows[tile]
            for tile in tile_rows(len(pattern_rows), candidates.roots)
        ):
            defined_counts[rows] = (
                ~np.isnan(metric.scores(queries.block.take(rows), representatives))
                @ representatives.copies
            )
            score_sums[rows] = np.nansum(
                metric.scores(queries.block.take(rows), centroids) * scale_factors,
                axis=1,
            )
    below_counts = count_below(metric, queries, candidates, threshold)
    return pa.table(
        [queries.block.id, defined_counts, below_counts, score_sums],
        schema=_TALLY_SCHEMA,
    ).filter(defined_counts > 0)


def _summed(
    metric: Correlation, tree: BallTree, null_mask: np.ndarray
) -> tuple[Block, Block, np.ndarray]:
    """Summarise each root node for queries with the given `null_mask`.

    Returns a representative of the root's non-constant members, their weighted centroid, and the scale factor that
    converts a correlation with the centroid into the sum of the correlations with those members.
    """
    block = tree.block._replace(dense=np.where(null_mask, np.nan, tree.block.dense))
    root_starts = tree.start[: tree.roots]
    weights = np.nan_to_num(metric.inverse_lengths(block)) * block.copies
    representatives = block.take(
        np.maximum(
            np.maximum.reduceat(np.arange(block.size) * (weights > 0), root_starts),
            root_starts,
        )
    )
    representatives = representatives._replace(
        copies=np.add.reduceat(block.copies * (weights > 0), root_starts)
    )
    with np.errstate(all="ignore"):
        weight_sums = np.add.reduceat(weights, root_starts)
        centroids = representatives._replace(
            dense=np.add.reduceat(block.dense * weights[:, None], root_starts)
            / weight_sums[:, None]
        )
    return representatives, centroids, weight_sums / metric.inverse_lengths(centroids)
