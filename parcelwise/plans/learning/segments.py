"""Account segmentation with k-means clustering."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    posexplode,
    sqrt,
    zeroifnull,
)

from parcelwise.operators.imputation import impute_from_group
from parcelwise.operators.joins import broadcast_if_small
from parcelwise.operators.ranking import number_rows
from parcelwise.plans.features.accounts import NUMBERS, AccountFit
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.schemas import ACCOUNT_FLAGS
from parcelwise.sources.tables import Tables
from parcelwise.stages import run_concurrently
from parcelwise.workspace import materialise

FEATURES = (*NUMBERS, *ACCOUNT_FLAGS)
NUM_SEGMENTS = 8
MAX_ITERATIONS = 50

# A single k-means run can converge to a poor local optimum, so keep the best of several seeds.
SEEDS = (1, 2, 3)


def account_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster accounts into eight segments and return each account's segment and distance from its centroid.

    Missing features are imputed with the mean. Investor type uses a sparse encoding, so it can have any
    cardinality. Also writes `segment_means`, with one row per segment and feature.
    """
    accounts = Tables(spark, data_dir).read("accounts")
    fit = AccountFit.of(accounts)
    numbered = number_rows(fit.vocabulary, [], ["value"], "place").select(
        "value", "feature", col("place") - 1
    )
    type_index = broadcast_if_small(
        numbered.toDF("investor_type", "indicator", "place")
    )
    imputed = impute_from_group(fit.scale(accounts), FEATURES, lit(True)).fillna(0)
    # Accounts without a type get an out-of-range index, so none of their type indicators is set.
    num_types = max(type_index.count(), 2)
    indexed = materialise(
        imputed.join(type_index, "investor_type", "left").fillna({"place": num_types})
    )
    encoder = OneHotEncoder(inputCol="place", outputCol="type", handleInvalid="keep")
    encoded = encoder.fit(spark.range(num_types).toDF("place")).transform(indexed)
    assembler = VectorAssembler(inputCols=[*FEATURES, "type"], outputCol="features")
    clustered = _assign_segments(assembler.transform(encoded))
    mean = vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    means = clustered.groupBy("segment").agg(count("*").alias("accounts"), mean)
    type_shares = F.slice("mean", len(FEATURES) + 1, num_types)
    means = materialise(
        means.withColumn(
            "squares", aggregate(type_shares, lit(0.0), lambda acc, x: acc + x * x)
        )
    )
    Outputs(spark, output_dir).write_table(
        "segment_means", _unpivot_feature_means(means, type_index)
    )
    own_type_share = get("mean", col("place").cast("int") + len(FEATURES))
    type_sq_dist = greatest(col("squares") + zeroifnull(1 - 2 * own_type_share), lit(0))
    distance = sqrt(
        sum(
            ((col(name) - col("mean")[i]) ** 2 for i, name in enumerate(FEATURES)),
            type_sq_dist,
        )
    )
    # Safe to broadcast: `means` has at most NUM_SEGMENTS rows.
    return clustered.join(broadcast(means), "segment").select(
        "id_accs", "segment", distance.alias("distance")
    )


def _unpivot_feature_means(means: DataFrame, type_index: DataFrame) -> DataFrame:
    exploded = means.select(
        "segment", "accounts", posexplode("mean").alias("position", "mean")
    )
    exploded = exploded.join(
        type_index, col("position") - len(FEATURES) == col("place"), "left"
    )
    feature = coalesce(get(lit(list(FEATURES)), "position"), "indicator").alias(
        "feature"
    )
    return exploded.select("segment", "accounts", feature, "mean").filter(
        col("feature").isNotNull()
    )


def _assign_segments(df: DataFrame) -> DataFrame:
    if df.isEmpty():
        return df.withColumn("segment", lit(0))
    # The block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=NUM_SEGMENTS,
        maxIter=MAX_ITERATIONS,
        tol=1e-3,
        solver="row",
        predictionCol="segment",
    )
    models = run_concurrently(
        df.sparkSession,
        *(partial(kmeans.fit, df, {kmeans.seed: seed}) for seed in SEEDS),
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(df)
