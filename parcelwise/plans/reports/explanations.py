"""Reports that explain the default recommender's results per target and per property."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    min_by,
    try_divide,
    when,
)

from parcelwise.operators.joins import flag_members
from parcelwise.plans.features.properties import is_usable, property_type
from parcelwise.plans.recommend.book import ACCOUNT_PROPERTY_KEY
from parcelwise.plans.recommend.jobs import to_output_schema
from parcelwise.plans.recommend.stages import build_default_recommender
from parcelwise.workspace import materialise

NEIGHBOUR_SOURCE_FILTER = "source = 'neighbour'"


def recommendation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each target's suggestions and the candidates they were selected from."""
    recommender = build_default_recommender(spark, data_dir)
    suggestion_count = when(
        col("candidates") > 0,
        least("candidates", lit(recommender.settings.list_length)),
    )
    counts = recommender.candidate_counts
    return counts.select(
        "id_accs",
        suggestion_count.otherwise(recommender.fallback_length()).alias("suggestions"),
        "candidates",
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each suggestion to the neighbours that hold the property or that it was inherited from."""
    recommender = build_default_recommender(spark, data_dir)
    personalised = recommender.suggestions.filter(NEIGHBOUR_SOURCE_FILTER).select(
        *ACCOUNT_PROPERTY_KEY
    )
    with_neighbours = personalised.join(recommender.neighbours, "id_accs")
    holdings = recommender.neighbour_holdings.select("neighbour_id", "id_props")
    # Candidates are inherited in full, so an inherited id among a target's lowest is also among its source's lowest.
    inheritable = personalised.toDF("neighbour_id", "id_props")
    direct = with_neighbours.filter(col("neighbour_seat").isNull()).join(
        holdings, holdings.columns, "left_semi"
    )
    inherited = with_neighbours.filter(col("neighbour_seat") < col("seat")).join(
        inheritable, inheritable.columns, "left_semi"
    )
    support = (
        direct.unionByName(inherited)
        .groupBy(*ACCOUNT_PROPERTY_KEY)
        .agg(
            when(bool_or(col("neighbour_seat").isNull()), "held")
            .otherwise("inherited")
            .alias("reason"),
            count("*").alias("supporters"),
            min_by("neighbour_id", "rank").alias("best_neighbour"),
            F.max("similarity").alias("similarity"),
        )
    )
    fallback = recommender.suggestions.filter(
        f"NOT {NEIGHBOUR_SOURCE_FILTER}"
    ).selectExpr(*ACCOUNT_PROPERTY_KEY, "source AS reason", "0L AS supporters")
    return to_output_schema(support.unionByName(fallback, allowMissingColumns=True))


def unserved_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the targets with no personalised suggestions, with the reason for each."""
    recommender = build_default_recommender(spark, data_dir)
    requested_targets = recommender.book.tables.read("targets").dropna().distinct()
    unserved = requested_targets.join(
        recommender.shortlist("catalogue", 1), "id_accs", "left_anti"
    )
    buyers = (
        recommender.book.purchases.join(recommender.book.catalogue, "id_props")
        .select("id_accs")
        .distinct()
    )
    holders = materialise(
        buyers.join(recommender.targets, "id_accs", "left_anti").toDF("neighbour_id")
    )
    neighbourhoods = (
        flag_members(recommender.neighbours, holders, "holds")
        .groupBy("id_accs")
        .agg(F.max("holds").alias("held"))
    )
    flagged = flag_members(
        unserved, recommender.targets.select("id_accs"), "known"
    ).join(neighbourhoods, "id_accs", "left")
    reason = (
        when(~col("known"), "unknown")
        .when(col("held").isNull(), "no_neighbours")
        .when(col("held"), "vetoed")
        .otherwise("nothing_held")
    )
    fallback_rows = col("known").cast("long") * recommender.fallback_length()
    return flagged.select(
        "id_accs", reason.alias("reason"), fallback_rows.alias("fallback_rows")
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of suggestions across properties, to identify overexposed ones."""
    recommender = build_default_recommender(spark, data_dir)
    suggestions = materialise(recommender.suggestions)
    exposure = (
        flag_members(suggestions, recommender.withheld, "held")
        .groupBy("id_props")
        .agg(
            count_if(expr(NEIGHBOUR_SOURCE_FILTER)).alias("as_candidate"),
            count_if(~expr(NEIGHBOUR_SOURCE_FILTER)).alias("as_fallback"),
            count_if("held").alias("already_held"),
            try_divide(count("*"), lit(suggestions.count())).alias("share"),
        )
        .join(recommender.book.catalogue, "id_props")
    )
    return to_output_schema(exposure).select(
        "id_prop", "as_candidate", "as_fallback", "already_held", "freq", "share"
    )


def catalogue_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the properties remaining after each pipeline stage, by property type."""
    recommender = build_default_recommender(spark, data_dir)
    stages = {
        "in_catalogue": recommender.book.catalogue,
        "surviving": recommender.surviving_catalogue,
        "candidate": recommender.neighbour_holdings,
        "suggested": recommender.suggestions.filter(NEIGHBOUR_SOURCE_FILTER),
    }
    stage_dfs = (
        df.select("id_props", lit(index).alias("stage"))
        for index, df in enumerate(stages.values())
    )
    last_stage = (
        reduce(DataFrame.union, stage_dfs)
        .groupBy("id_props")
        .agg(F.max("stage").alias("stage"))
    )
    properties = recommender.book.tables.read("properties")
    return (
        properties.select(
            "id_props", property_type(), is_usable(properties).alias("usable")
        )
        .join(last_stage, "id_props", "left")
        .groupBy("property_type_1")
        .agg(
            count("*").alias("total"),
            count_if("usable").alias("kept"),
            *(
                count_if(col("stage") >= index).alias(name)
                for index, name in enumerate(stages)
            ),
        )
    )
