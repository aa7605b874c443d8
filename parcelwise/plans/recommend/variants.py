"""Cold-start recommendations for new accounts, and content-based recommendations from a target's own holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from parcelwise.operators.ranking import top_per_group
from parcelwise.plans.features.accounts import account_vectors
from parcelwise.plans.recommend.book import ACCOUNT_PROPERTY_KEY, RecommendationContext
from parcelwise.plans.recommend.jobs import SUGGESTION_KEY, to_output_schema
from parcelwise.plans.recommend.recommender import Recommender
from parcelwise.plans.recommend.settings import Settings
from parcelwise.plans.upkeep.accounts import merged_accounts
from parcelwise.sources.tables import Tables
from parcelwise.workspace import materialise


class NewcomerRecommender(Recommender):
    """A recommender for unseen accounts, which are encoded without refitting and never used as neighbours."""

    def __init__(self, context: RecommendationContext, new_accounts: DataFrame):
        super().__init__(context, new_accounts, Settings(veto="none", inherit=False))
        self.target_vectors = materialise(
            account_vectors(context.accounts.fit.encode(new_accounts))
        )
        self.targets = self.target_vectors.selectExpr(
            "0L AS batch", "id AS id_accs", "id AS seat"
        )


def recommend_new_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate cold-start suggestions for accounts inserted by the change feed after the features were fitted."""
    tables = Tables(spark, data_dir)
    recommender = NewcomerRecommender(
        RecommendationContext(tables),
        merged_accounts(tables).filter(col("state") == "inserted"),
    )
    return to_output_schema(recommender.suggestions).select(*SUGGESTION_KEY, "source")


def recommend_from_own_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the catalogue properties most similar to those each target already holds."""
    recommender = Recommender.for_targets(Tables(spark, data_dir)).prepare(
        "withheld", "book.properties"
    )
    space = recommender.book.properties
    seeds = recommender.withheld
    matches = space.most_similar(
        space.vectors_of(seeds), space.vectors_of(recommender.book.catalogue)
    )
    candidates = (
        seeds.join(matches, "id_props")
        .groupBy("id_accs", col("similar_id").alias("id_props"))
        .agg(F.max("similarity").alias("similarity"), count("*").alias("seeds"))
        .join(seeds, ACCOUNT_PROPERTY_KEY, "left_anti")
    )
    top_candidates = top_per_group(
        candidates,
        ["id_accs"],
        [desc("similarity"), "id_props"],
        recommender.settings.list_length,
    )
    return to_output_schema(top_candidates).select(
        *SUGGESTION_KEY, "rank", "similarity", "seeds"
    )
