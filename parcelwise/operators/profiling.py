"""Column profiling and summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    length,
    lit,
    skewness,
    stddev_pop,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField, TimestampType

from parcelwise.functions.names import quoted
from parcelwise.functions.numbers import total
from parcelwise.operators.joins import literal_rows


def column_profile(frame: DataFrame) -> DataFrame:
    """Return `row_count`, `null_count`, exact `distinct_count` and, for strings, `total_chars` per `column_name`."""
    unpivoted = frame.select(*map(_as_text, frame.schema)).unpivot(
        [], None, "column_name", "value"
    )
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        count("*").alias("rows")
    )
    all_columns = literal_rows(frame.sparkSession, "column_name", frame.columns)
    is_string = col("column_name").isin(
        [field.name for field in frame.schema if field.dataType == StringType()]
    )
    return (
        value_counts.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total("rows").alias("row_count"),
            total(when(col("value").isNull(), col("rows"))).alias("null_count"),
            count("value").alias("distinct_count"),
            when(is_string, total(length("value") * col("rows"))).alias("total_chars"),
        )
    )


def _as_text(field: StructField) -> Column:
    """Cast to strings that are equal exactly when the values are: timestamps as epoch microseconds, and -0.0 as 0.0."""
    value = col(quoted(field.name))
    if isinstance(field.dataType, TimestampType):
        value = unix_micros(value)
    elif isinstance(field.dataType, DoubleType):
        value = when(value == 0, 0.0).otherwise(value)
    return value.cast("string").alias(field.name)


def moments(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `value_count`, `mean`, and population `stddev` and `skewness` per `feature`, ignoring nulls."""

    def describe(name: str) -> Column:
        value = col(quoted(name)).cast("double")
        is_constant = F.min(value) == F.max(value)
        return struct(
            lit(name).alias("feature"),
            count(value).alias("value_count"),
            avg(value).alias("mean"),
            when(is_constant, 0.0).otherwise(stddev_pop(value)).alias("stddev"),
            when(~is_constant, skewness(value)).alias("skewness"),
        )

    return frame.agg(array(*map(describe, columns)).alias("moments")).select(
        inline("moments")
    )
