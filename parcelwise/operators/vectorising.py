"""Convert long-format feature rows into indexed Spark ML sparse vectors, imputing missing values."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count_if,
    isnull,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructField, StructType

from parcelwise.functions.numbers import clamped_mean
from parcelwise.operators.joins import salted_join
from parcelwise.operators.ranking import number_rows
from parcelwise.workspace import materialise_as


def index_features(feature_rows: DataFrame) -> DataFrame:
    """Return each `feature` with its zero-based `number` in code point order and its `fill` for nulls (mean, or 0)."""
    means = feature_rows.groupBy("feature").agg(
        coalesce(clamped_mean("value"), lit(0.0)).alias("fill")
    )
    return number_rows(means, [], ["feature"], "number").selectExpr(
        "int(number - 1) AS number", "feature", "fill"
    )


def sparse_vectors(feature_rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Assemble `feature` and `value` rows into a sparse `features` vector per `id`. `filled` counts the imputed nulls.

    `vocabulary` must be the materialised output of `index_features`. Out-of-vocabulary features are dropped.
    """
    entries = sort_array(
        collect_list(struct("number", coalesce("value", "fill").alias("value")))
    )
    size = lit(vocabulary.count())
    fields = zip(
        [lit(0).cast("tinyint"), size, entries["number"], entries["value"]],
        VectorUDT.sqlType().names,
    )
    vector = struct(*(value.alias(name) for value, name in fields)).alias("features")
    imputed_count = count_if(isnull("value")).cast("int").alias("filled")
    vector_structs = (
        salted_join(feature_rows, vocabulary, "feature", "id")
        .groupBy("id")
        .agg(vector, imputed_count)
    )
    # Parquet stores an ML vector as this same struct, so the conversion needs no round trip through Python.
    id_field, _, filled_field = vector_structs.schema
    return materialise_as(
        vector_structs,
        StructType([id_field, StructField("features", VectorUDT()), filled_field]),
    )
