"""Intermediate results of a default run, and similarity searches over its non-vetoed properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from parcelwise.functions.numbers import rounded_mean
from parcelwise.operators.joins import skewed_join
from parcelwise.plans.matching.properties import PropertyVectorSpace
from parcelwise.plans.recommend.book import (
    ACCOUNT_PROPERTY_KEY,
    get_non_target_accounts,
)
from parcelwise.plans.recommend.recommender import Recommender
from parcelwise.sources.tables import Tables

PROSPECTS = 10


def build_default_recommender(spark: SparkSession, data_dir: str) -> Recommender:
    return Recommender.for_targets(Tables(spark, data_dir))


def known_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated target accounts, excluding unknown and null ids."""
    return build_default_recommender(spark, data_dir).targets.select("id_accs")


def training_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set: purchases by known non-target accounts, including repeat purchases."""
    tables = Tables(spark, data_dir)
    return skewed_join(
        tables.read("account_properties", ACCOUNT_PROPERTY_KEY),
        get_non_target_accounts(tables),
        "id_accs",
    )


def interaction_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account-property interaction weights, excluding the targets' own holdings."""
    return build_default_recommender(spark, data_dir).weights.select(
        *ACCOUNT_PROPERTY_KEY, "holdings", "weight"
    )


def surviving_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the global veto: drop catalogue properties held by an account dissimilar to at least one target."""
    recommender = build_default_recommender(spark, data_dir).prepare(
        "weights", "vetoed"
    )
    holder_counts = recommender.weights.groupBy("id_props").agg(
        count("*").alias("holders")
    )
    return (
        recommender.surviving_catalogue.join(holder_counts, "id_props", "left")
        .fillna(0)
        .select("id_props", "freq", "holders")
    )


def neighbour_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each target to its neighbours' non-vetoed properties and their weights."""
    return build_default_recommender(spark, data_dir).offers.select(
        "id_accs", "neighbour_id", "id_props", "weight"
    )


def neighbour_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every non-vetoed property held by a target's neighbours."""
    return build_default_recommender(spark, data_dir).neighbour_scores.drop("batch")


def propagated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidates, including scores propagated from neighbours that are targets with a lower id."""
    return build_default_recommender(spark, data_dir).candidates.drop("batch")


def prospects_per_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring targets for each property, excluding those that already hold it."""
    recommender = build_default_recommender(spark, data_dir).prepare(
        "neighbour_holdings", "withheld"
    )
    eligible_pairs = recommender.reach(
        {"weight": "sum", "holders": "sum"}, recommender.withheld
    ).unmarked()
    score = rounded_mean(col("weight"), col("holders"))
    top_prospects = eligible_pairs.best_owners(
        [score.desc(), desc("holders")], PROSPECTS
    ).withColumn("score", score)
    with_counts = top_prospects.join(eligible_pairs.owner_counts(), "item")
    return with_counts.selectExpr(
        "item AS id_props",
        "owner AS id_accs",
        "rank",
        "score",
        "holders",
        "owners AS prospects",
    )


def similar_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each non-vetoed property, find the three most similar ones by their attributes."""
    space, vectors = _get_surviving_vectors(spark, data_dir)
    return space.most_similar(vectors, vectors)


def least_similar_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each non-vetoed property, find the three least similar ones."""
    space, vectors = _get_surviving_vectors(spark, data_dir)
    return space.least_similar(vectors, vectors)


def nearest_properties_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each non-vetoed property, find the three nearest ones by Euclidean distance."""
    space, vectors = _get_surviving_vectors(spark, data_dir)
    return space.closest(vectors, vectors)


def _get_surviving_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[PropertyVectorSpace, DataFrame]:
    recommender = build_default_recommender(spark, data_dir).prepare(
        "surviving_catalogue", "book.properties"
    )
    return recommender.book.properties, recommender.book.properties.vectors_of(
        recommender.surviving_catalogue
    )
