from __future__ import annotations

from pyspark.ml.linalg import SparseVector
from pyspark.ml.stat import Summarizer
from pyspark.sql.functions import col

from parcelwise.operators.vectorising import index_features, sparse_vectors
from parcelwise.sources.outputs import Outputs
from tests.support import collect_sorted_rows


def test_stored_vectors_are_imputed_and_compatible_with_spark_ml(spark, tmp_path):
    entries = [
        (1, "county_9", 1.0),
        (1, "size", 2.0),
        (2, "size", None),
        (2, "Zero", None),
        (3, "size", 6.0),
    ]
    features_df = spark.createDataFrame(
        [*entries, (3, "county_10", 1.0)], "id long, feature string, value double"
    )
    index_df = index_features(features_df)
    outputs = Outputs(spark, str(tmp_path))
    vectors, vocabulary = outputs.write_together(
        "all", vectors=sparse_vectors(features_df, index_df), vocabulary=index_df
    )
    assert collect_sorted_rows(vocabulary) == [
        (0, "Zero", 0),
        (1, "county_10", 1),
        (2, "county_9", 1),
        (3, "size", 4),
    ]
    assert collect_sorted_rows(vectors) == [
        (1, SparseVector(4, {2: 1, 3: 2}), 0),
        (2, SparseVector(4, {0: 0, 3: 4}), 2),
        (3, SparseVector(4, {1: 1, 3: 6}), 0),
    ]
    assert list(vectors.select(Summarizer.max(col("features"))).first()[0]) == [
        0,
        1,
        1,
        6,
    ]
