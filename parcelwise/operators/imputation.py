"""Mean imputation with fallback to progressively coarser groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, struct

from parcelwise.functions.names import quoted
from parcelwise.functions.numbers import clamped_mean
from parcelwise.operators.cleaning import fill_constants
from parcelwise.operators.joins import broadcast_if_small

ROW_COUNT_COLUMN = "row_count"


def group_means(
    frame: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute `row_count` and the mean of each column's non-null values per group, excluding rows with a null key."""
    valid_df = frame.dropna(subset=list(keys))
    return valid_df.groupBy(*keys).agg(
        count("*").alias(ROW_COUNT_COLUMN), *map(_mean, columns)
    )


def fill_from_means(
    frame: DataFrame, means: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill nulls from a `group_means` lookup table. Rows with a null key or no matching mean keep their nulls."""
    lookup_df = means.select(*keys, struct(*map(quoted, columns)).alias("_mean"))
    imputed_columns = {
        name: expr(f"coalesce({quoted(name)}, _mean.{quoted(name)})")
        for name in columns
    }
    joined_df = frame.join(broadcast_if_small(lookup_df), list(keys), "left")
    return joined_df.withColumns(imputed_columns).select(*map(quoted, frame.columns))


def impute_hierarchical(
    frame: DataFrame, columns: Sequence[str], levels: Sequence[Sequence[str]]
) -> DataFrame:
    """Fill nulls level by level, finest grouping first. Each level's means include previously imputed values."""
    for keys in levels:
        frame = fill_from_means(frame, group_means(frame, keys, columns), keys, columns)
    return frame


def impute_from_group(
    frame: DataFrame, columns: Sequence[str], donor_filter: Column
) -> DataFrame:
    """Fill nulls in all rows with the column means of the rows matching `donor_filter`."""
    means = frame.filter(donor_filter).agg(*map(_mean, columns)).first()
    return fill_constants(
        frame, {name: mean for name, mean in zip(columns, means) if mean is not None}
    )


def _mean(name: str) -> Column:
    return clamped_mean(name).alias(name)
