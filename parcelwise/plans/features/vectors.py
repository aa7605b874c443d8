"""The four feature tables as vectors that a learner can take as they are."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unwrap_udt

from parcelwise.operators.vectorising import index_features, sparse_vectors
from parcelwise.plans.features.accounts import account_features
from parcelwise.plans.features.deals import deal_features
from parcelwise.plans.features.opportunities import opportunity_features
from parcelwise.plans.features.properties import property_features
from parcelwise.sources.outputs import Outputs
from parcelwise.stages import run_concurrently
from parcelwise.workspace import materialise

FEATURE_JOBS = (
    account_features,
    property_features,
    opportunity_features,
    deal_features,
)


def publish_feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the features of accounts, properties, deals and deal histories as sparse ML vectors without gaps.

    Each job's `feature_vectors/<job>` holds the tables `vectors` and `vocabulary`, which are replaced together. A gap
    is filled with the feature's mean. Returns every vector as its `size`, `indices` and `feature_values`.
    """
    outputs = Outputs(spark, output_dir)

    def publish(job: Callable[..., DataFrame]) -> DataFrame:
        rows = job(spark, data_dir, str(outputs.folder)).toDF("id", "feature", "value")
        vocabulary = materialise(index_features(rows))
        tables = {"vectors": sparse_vectors(rows, vocabulary), "vocabulary": vocabulary}
        vectors, _ = outputs.write_together(f"feature_vectors/{job.__name__}", **tables)
        parts = (unwrap_udt("features")[part] for part in ("size", "indices", "values"))
        return vectors.select(lit(job.__name__), "id", *parts, "filled")

    published = run_concurrently(
        spark, *(partial(publish, job) for job in FEATURE_JOBS)
    )
    return reduce(DataFrame.union, published).toDF(
        "job", "id", "size", "indices", "feature_values", "filled"
    )
