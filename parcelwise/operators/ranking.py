"""Rank rows within groups without sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from parcelwise.operators.joins import broadcast_if_small
from parcelwise.workspace import materialise


def top_per_group(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first `k` rows of each group, ranked from 1.

    Spark applies the limit in every task before the shuffle, so even a huge group shuffles only `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return frame.withColumn(rank_column, row_number).filter(col(rank_column) <= k)


def latest_per_key(
    frame: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key. Rows with the same key and version must be identical."""
    return top_per_group(
        frame, keys, [desc(name) for name in version_columns], 1, "_position"
    ).drop("_position")


def number_rows(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str], number: str
) -> DataFrame:
    """Number the rows of each group from 1, for groups of any size. If `keys` is empty, number the whole table.

    The rows are range-partitioned and sorted. One small row per group and partition is then enough to record where the
    group starts in that partition and how many of its rows are in earlier partitions.
    """
    partitioned = _range_partition(frame, keys, order)
    cumulative_count = F.sum(count("*")).over(
        Window.partitionBy(*keys).orderBy("_range")
    )
    offsets = partitioned.groupBy(*keys, "_range").agg(
        (cumulative_count - F.max("_place")).alias("_offset")
    )
    with_offsets = partitioned.join(broadcast_if_small(offsets), [*keys, "_range"])
    return with_offsets.select(
        *frame.columns, (col("_place") + col("_offset")).alias(number)
    )


def running_totals(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **terms: Column,
) -> DataFrame:
    """Add a per-group cumulative sum column for each named expression in `terms`, for groups of any size."""
    partitioned = _range_partition(frame, keys, order)
    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = struct(
        *(
            F.sum(F.sum(term)).over(preceding_ranges).alias(name)
            for name, term in terms.items()
        )
    )
    offsets = partitioned.groupBy(*keys, "_range").agg(prefix_sums.alias("_before"))
    within_range = Window.partitionBy(*keys, "_range").orderBy("_place")
    totals = {
        name: zeroifnull(f"_before.{name}") + F.sum(term).over(within_range)
        for name, term in terms.items()
    }
    return (
        partitioned.join(offsets, [*keys, "_range"])
        .withColumns(totals)
        .select(*frame.columns, *totals)
    )


def _range_partition(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    position_columns = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return materialise(frame.orderBy(*keys, *order).withColumns(position_columns))
