"""Build the catalogue of properties eligible for recommendation and compute their popularity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_if, desc

from parcelwise.operators.joins import flag_members
from parcelwise.operators.ranking import top_per_group
from parcelwise.plans.features import deals
from parcelwise.plans.features.properties import (
    NUMBERS,
    is_usable,
    market_code,
    scaled_properties,
)
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.tables import Tables
from parcelwise.stages import run_concurrently
from parcelwise.workspace import materialise

FALLBACK_LENGTH = 2


def link_counts(tables: Tables) -> DataFrame:
    """Count each linked property's deal links (`freq`) and those that reference a known deal (`matched_links`)."""
    links = flag_members(
        deals.read_links(tables), tables.read("opportunities", ["id_deals"]), "matched"
    )
    return links.groupBy("id_props").agg(
        F.count("*").alias("freq"), count_if("matched").alias("matched_links")
    )


def build_catalogue(tables: Tables) -> DataFrame:
    """Return `link_counts` for the usable properties that are linked to a known deal."""
    properties = tables.read("properties")
    usable_ids = properties.filter(is_usable(properties)).select("id_props")
    return (
        link_counts(tables)
        .filter(col("matched_links") > 0)
        .join(usable_ids, "id_props")
    )


def materialise_catalogue(tables: Tables) -> DataFrame:
    return materialise(build_catalogue(tables))


def popularity_order() -> list[Column]:
    return [desc("freq"), asc("id_props")]


def most_popular(catalogue: DataFrame, count: int = FALLBACK_LENGTH) -> DataFrame:
    return catalogue.orderBy(*popularity_order()).limit(count)


def property_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the properties eligible for recommendation: sufficiently complete and linked to a known deal."""
    return build_catalogue(Tables(spark, data_dir))


def property_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deal links per property, and flag the catalogue members and the two fallback properties."""
    tables = Tables(spark, data_dir)
    catalogue = materialise_catalogue(tables)
    counts = (
        deals.read_links(tables).groupBy("id_props").agg(F.count("*").alias("freq"))
    )
    flagged = flag_members(counts, catalogue.select("id_props"), "in_catalogue")
    return flag_members(
        flagged, most_popular(catalogue).select("id_props"), "is_fallback"
    )


def fallback_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two catalogue properties with the most deal links, as the fallback for targets with no candidates."""
    return most_popular(build_catalogue(Tables(spark, data_dir))).select(
        "id_props", "freq"
    )


def top_popular_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two catalogue properties with the most deal links in each market, as a local fallback."""
    tables = Tables(spark, data_dir)
    markets = tables.read("properties").select("id_props", market_code())
    catalogue = materialise(build_catalogue(tables).join(markets, "id_props"))
    market_totals = catalogue.groupBy("market").agg(F.sum("freq").alias("market_freq"))
    top_properties = top_per_group(
        catalogue, ["market"], popularity_order(), FALLBACK_LENGTH
    )
    return top_properties.join(market_totals, "market").select(
        "market", "id_props", "rank", "freq", "market_freq"
    )


def catalogue_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one table with the attribute features and the deal features of every catalogue property."""
    tables = Tables(spark, data_dir)
    attribute_features, deal_features, catalogue = run_concurrently(
        spark,
        lambda: scaled_properties(tables.read("properties")),
        lambda: deals.scaled_totals(tables),
        lambda: materialise_catalogue(tables),
    )
    column_mapping = dict(
        zip(deals.ALWAYS_PRESENT, ("deal_links", "deal_bid", "deal_updates"))
    )
    feature_table = (
        attribute_features.join(catalogue, "id_props")
        .join(deal_features.withColumnsRenamed(column_mapping), "id_props")
        .select("id_props", "market", "freq", *NUMBERS, *column_mapping.values())
    )
    return Outputs(spark, output_dir).write_table("catalogue_features", feature_table)
