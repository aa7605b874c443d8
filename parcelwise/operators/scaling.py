"""Min-max scaling with separate fit and transform steps, so persisted bounds can be applied to new rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, map_from_arrays, when

from parcelwise.functions.names import quoted
from parcelwise.operators.joins import broadcast_if_small

UNIT_RANGE = (0.0, 1.0)


class Bounds(NamedTuple):
    """The minimum and maximum of a feature. Both are None if the feature has no non-null values."""

    min_value: float | None
    max_value: float | None


def bounds_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute a row of `feature`, `min_value`, `max_value` and `value_count` per column in a single aggregation."""
    stats_sql = ", ".join(
        f"struct(double(min({name})) AS min_value, double(max({name})) AS max_value, count({name}) AS value_count)"
        for name in map(quoted, columns)
    )
    stats_df = df.agg(
        map_from_arrays(lit(list(columns)), expr(f"array({stats_sql})")).alias("bounds")
    )
    return stats_df.select(explode("bounds").alias("feature", "range")).select(
        "feature", "range.*"
    )


def collect_bounds(bounds_df: DataFrame) -> dict[str, Bounds]:
    """Collect the output of `bounds_table`, which has one row per scaled column, into a dict keyed by feature."""
    return {
        row.feature: Bounds(row.min_value, row.max_value) for row in bounds_df.collect()
    }


def apply_bounds(
    df: DataFrame,
    bounds: Mapping[str, Bounds],
    feature_range: tuple[float, float] = UNIT_RANGE,
) -> DataFrame:
    """Rescale each column from its bounds to `feature_range`. Out-of-bounds values are not clipped; nulls stay null."""
    low, high = feature_range
    if not low < high:
        raise ValueError(f"The feature range must rise, not run from {low} to {high}")
    columns = {
        name: _scaled(name, column_bounds) for name, column_bounds in bounds.items()
    }
    if feature_range != UNIT_RANGE:
        columns = {
            name: scaled_col * (high - low) + low
            for name, scaled_col in columns.items()
        }
    return df.withColumns(columns)


def minmax_scale(
    df: DataFrame,
    columns: Sequence[str],
    feature_range: tuple[float, float] = UNIT_RANGE,
) -> DataFrame:
    """Scale `columns` to `feature_range` using bounds computed from `df`."""
    return apply_bounds(df, collect_bounds(bounds_table(df, columns)), feature_range)


def scale_feature_rows(df: DataFrame, bounds_df: DataFrame) -> DataFrame:
    """Scale each row's `value` by its `feature`'s `min_value` and `max_value`. Supports any number of features."""
    span = when(
        col("max_value") > col("min_value"), col("max_value") - col("min_value")
    ).otherwise(1.0)
    joined_df = df.join(broadcast_if_small(bounds_df), "feature")
    return joined_df.withColumn(
        "value", (col("value") - col("min_value")) / span
    ).select(*df.columns)


def _scaled(name: str, bounds: Bounds) -> Column:
    """Return (x - min) / (max - min). A constant feature is only shifted, so its fitted value maps to 0."""
    if bounds.min_value is None:
        return lit(None).cast("double")
    return (col(quoted(name)) - float(bounds.min_value)) / (
        bounds.max_value - bounds.min_value or 1.0
    )
