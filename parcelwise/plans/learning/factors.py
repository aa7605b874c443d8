"""Recommendations from ALS matrix factorisation.

The model follows Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets" (2008), with
the holding weight as the confidence.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from parcelwise.operators.inner_products import top_k_inner_products
from parcelwise.operators.partitioning import task_count
from parcelwise.operators.ranking import number_rows
from parcelwise.plans.recommend.book import ACCOUNT_PROPERTY_KEY, RecommendationContext
from parcelwise.plans.recommend.jobs import SUGGESTION_KEY, to_output_schema
from parcelwise.plans.recommend.settings import Settings
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.tables import Tables
from parcelwise.stages import run_concurrently
from parcelwise.workspace import materialise

TRAINING_CUTOFF = datetime(2024, 1, 1, tzinfo=timezone.utc)

NUM_FACTORS = 16
ITERATIONS = 8
REGULARISATION = 1.0
SEED = 1

# Shuffle files from earlier iterations can only be cleaned up once a checkpoint has truncated the lineage.
ITERATIONS_PER_CHECKPOINT = 2


def factor_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_ends: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train ALS on the purchases received before `training_ends`, and recommend new properties for each account.

    Writes the fitted `account_factors` and `property_factors`.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    settings = Settings()
    purchases = tables.read("account_properties").filter(
        col("received_at") < training_ends
    )
    holdings = materialise(RecommendationContext(tables).count_holdings(purchases))
    if holdings.isEmpty():
        return to_output_schema(holdings).select(
            *SUGGESTION_KEY, lit(1).alias("rank"), lit(0.0).alias("score")
        )
    account_factors, property_factors = _learn_factors(holdings, settings)
    account_vectors = outputs.write_table("account_factors", account_factors).toDF(
        "id", "vector"
    )
    property_vectors = outputs.write_table("property_factors", property_factors).toDF(
        "id", "vector"
    )
    top_k = top_k_inner_products(
        account_vectors,
        property_vectors,
        holdings.select(*ACCOUNT_PROPERTY_KEY).toDF("id", "match_id"),
        settings.list_length,
    )
    return top_k.toDF(*SUGGESTION_KEY, "score", "rank").select(
        *SUGGESTION_KEY, "rank", "score"
    )


def _learn_factors(
    holdings: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Fit account and property factors. ALS requires 32-bit IDs, so IDs are indexed for training and then mapped back."""
    user_index, item_index = run_concurrently(
        holdings.sparkSession,
        lambda: materialise(
            number_rows(holdings.select("id_accs").distinct(), [], ["id_accs"], "user")
        ),
        lambda: materialise(
            number_rows(
                holdings.select("id_props").distinct(), [], ["id_props"], "item"
            )
        ),
    )
    num_blocks = task_count(holdings.sparkSession, holdings.count())
    als = ALS(
        rank=NUM_FACTORS,
        maxIter=ITERATIONS,
        regParam=REGULARISATION,
        implicitPrefs=True,
        alpha=settings.weight_per_holding,
        ratingCol="holdings",
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=SEED,
        checkpointInterval=ITERATIONS_PER_CHECKPOINT,
    )
    model = als.fit(holdings.join(user_index, "id_accs").join(item_index, "id_props"))
    return (
        user_index.join(model.userFactors.toDF("user", "factors"), "user").drop("user"),
        item_index.join(model.itemFactors.toDF("item", "factors"), "item").drop("item"),
    )
