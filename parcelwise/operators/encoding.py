"""Numeric encoding of boolean and categorical columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import BooleanType, IntegralType

from parcelwise.functions.names import indicator_name, quoted

# Dense encoding is impractical beyond this many indicator columns; `sparse_one_hot` has no such limit.
MAX_DENSE_INDICATORS = 10_000


def encode_booleans(
    frame: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Cast the given columns (by default, all boolean columns) to 0/1 integers, preserving nulls."""
    if columns is None:
        columns = [
            field.name
            for field in frame.schema
            if isinstance(field.dataType, BooleanType)
        ]
    return frame.withColumns({name: col(quoted(name)).cast("int") for name in columns})


def fit_vocabulary(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a vocabulary of each column's distinct non-null values in a single pass.

    Returns `source_column`, `value` (as a string), `number` (the numeric value, for integer columns), `row_count`
    and `feature` (the indicator column name).
    """
    integer_columns = [
        name
        for name in columns
        if isinstance(frame.schema[name].dataType, IntegralType)
    ]
    string_df = frame.select(*(col(quoted(name)).cast("string") for name in columns))
    return (
        string_df.unpivot([], None, "source_column", "value")
        .filter(col("value").isNotNull())
        .groupBy("source_column", "value")
        .agg(count("*").alias("row_count"))
        .withColumn(
            "number",
            when(
                col("source_column").isin(integer_columns),
                col("value").try_cast("long"),
            ),
        )
        .withColumn("feature", concat_ws("_", "source_column", "value"))
    )


def collect_vocabulary(
    vocabulary: DataFrame, limit: int = MAX_DENSE_INDICATORS
) -> list[Row]:
    """Collect a vocabulary to the driver for dense encoding. Raises `ValueError` if it exceeds `limit` rows."""
    rows = vocabulary.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"More than {limit} category values cannot each be a column; encode them sparsely."
        )
    return rows


def one_hot(
    frame: DataFrame, columns: Sequence[str], vocabulary: DataFrame | None = None
) -> DataFrame:
    """Replace each column with 0/1 indicators named `<column>_<value>`, in ascending order. No category is dropped.

    Nulls and out-of-vocabulary values are encoded as all zeros. Spark column names are case-insensitive, so
    underscores are appended to any name that would collide with an earlier one.
    """
    entries = collect_vocabulary(
        fit_vocabulary(frame, columns) if vocabulary is None else vocabulary
    )
    passthrough_columns = [name for name in frame.columns if name not in columns]
    used_names = {name.lower() for name in passthrough_columns}
    indicators = []
    for column in columns:
        column_entries = (entry for entry in entries if entry.source_column == column)
        for entry in sorted(
            column_entries, key=lambda entry: (entry.number or 0, entry.value)
        ):
            name = entry.feature
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            indicators.append(
                col(quoted(column))
                .cast("string")
                .eqNullSafe(entry.value)
                .cast("int")
                .alias(name)
            )
    return frame.select(*map(quoted, passthrough_columns), *indicators)


def sparse_one_hot(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the columns with `indicators`, an array of active indicator names. No vocabulary is required."""
    return frame.withColumn(
        "indicators", array_compact(array(*map(indicator_name, columns)))
    ).drop(*columns)


def feature_rows(
    frame: DataFrame, key: str, numeric_columns: Sequence[str], extra_entries: Column
) -> DataFrame:
    """Unpivot to one row per key and feature: `numeric_columns`, then the (feature, value) `extra_entries`."""
    numeric_entries = (
        feature_entry(lit(name), col(quoted(name))) for name in numeric_columns
    )
    return frame.select(key, inline(concat(array(*numeric_entries), extra_entries)))


def feature_entry(feature: Column, value: Column) -> Column:
    return struct(feature.alias("feature"), value.cast("double").alias("value"))


def indicator_entries() -> Column:
    """Convert the `indicators` column from `sparse_one_hot` to (feature, 1) structs."""
    return transform("indicators", lambda name: feature_entry(name, lit(1)))
