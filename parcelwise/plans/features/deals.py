"""Deal history features, aggregated per property and then scaled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from parcelwise.functions.numbers import clamped_mean, total
from parcelwise.operators import encoding, scaling
from parcelwise.plans.features.opportunities import (
    CATEGORIES,
    cleaned_deals,
    unscaled_deals,
)
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.tables import Tables
from parcelwise.workspace import materialise

# Features present for every linked property: link count, mean bid and number of links to updated deals.
LINKS = "id_deals"
MEAN_BID = "best_initial_bid"
UPDATES = "deal_update_flag"
ALWAYS_PRESENT = (LINKS, MEAN_BID, UPDATES)

# Limit on per-category count columns, so that Spark still compiles the aggregate as a single codegen stage.
MAX_COUNT_COLUMNS = 90


def read_links(tables: Tables) -> DataFrame:
    """Read the deal links with a non-null property ID, keeping duplicates."""
    return tables.read("deal_properties", ["id_deals", "id_props"]).filter(
        col("id_props").isNotNull()
    )


def join_links_to_deals(links: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Inner join each link to its deal's features, dropping links to unknown deals."""
    return links.join(unscaled_deals(opportunities), "id_deals")


def build_deal_profile(links: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Aggregate links into rows of `id_props`, `feature` and unscaled `value`. Zero category counts are omitted."""
    link_features = (
        join_links_to_deals(links, opportunities)
        .withColumn(LINKS, lit(1))
        .fillna({UPDATES: 0})
    )
    entries = encoding.feature_rows(
        link_features, "id_props", ALWAYS_PRESENT, encoding.indicator_entries()
    )
    agg_expr = when(col("feature") == MEAN_BID, clamped_mean("value")).otherwise(
        F.sum("value")
    )
    return entries.groupBy("id_props", "feature").agg(agg_expr.alias("value"))


def profile_bounds(profile: DataFrame) -> DataFrame:
    """Compute the scaling bounds of each profile feature, treating a property's missing row as 0."""
    feature_stats = profile.groupBy("feature").agg(
        F.min("value").alias("least"),
        F.max("value").alias("max_value"),
        count("*").alias("rows"),
    )
    property_count = profile.filter(col("feature") == LINKS).agg(count("*")).scalar()
    return feature_stats.withColumn("value_count", property_count).select(
        "feature",
        when(col("rows") == col("value_count"), col("least"))
        .otherwise(0.0)
        .alias("min_value"),
        "max_value",
        "value_count",
    )


def scaled_profile(tables: Tables) -> DataFrame:
    """Return `id_props`, `feature` and scaled `value`, omitting category counts that scale to 0."""
    profile = materialise(
        build_deal_profile(read_links(tables), tables.read("opportunities"))
    )
    scaled = scaling.scale_feature_rows(profile, profile_bounds(profile))
    return scaled.filter(col("feature").isin(*ALWAYS_PRESENT) | (col("value") > 0))


def scaled_totals(tables: Tables, **count_conditions: Column) -> DataFrame:
    """Return one scaled row per linked property: `ALWAYS_PRESENT` and a link count for each of `count_conditions`."""
    agg_exprs = {
        LINKS: count("*"),
        MEAN_BID: clamped_mean(MEAN_BID),
        UPDATES: total(UPDATES),
    }
    agg_exprs |= {
        name: count_if(condition) for name, condition in count_conditions.items()
    }
    linked_deals = read_links(tables).join(
        cleaned_deals(tables.read("opportunities")), "id_deals"
    )
    aggregated = linked_deals.groupBy("id_props").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return scaling.minmax_scale(materialise(aggregated), list(agg_exprs))


def feature_maps(
    tables: Tables, max_count_columns: int = MAX_COUNT_COLUMNS
) -> DataFrame:
    """Return the `scaled_profile` as one row per property, with a `features` map sorted by key.

    Properties are aggregated and scaled in wide format, which takes one shuffle. Above `max_count_columns` category
    values, this falls back to long format, with the same result.
    """
    vocabulary = encoding.fit_vocabulary(tables.read("opportunities"), CATEGORIES).take(
        max_count_columns + 1
    )
    if len(vocabulary) > max_count_columns:
        entries = sort_array(collect_list(struct("feature", "value")))
        return (
            scaled_profile(tables)
            .groupBy("id_props")
            .agg(map_from_entries(entries).alias("features"))
        )
    # Name columns by index, since category values that differ only in case would collide.
    count_columns = {
        entry.feature: f"count_{index}" for index, entry in enumerate(vocabulary)
    }
    count_conditions = {
        count_columns[entry.feature]: col(entry.source_column) == entry.value
        for entry in vocabulary
    }
    feature_names = sorted([*ALWAYS_PRESENT, *count_columns])
    features = map_from_arrays(
        lit(feature_names),
        array(*(count_columns.get(name, name) for name in feature_names)),
    )
    sparse_features = map_filter(
        features, lambda name, value: (value > 0) | name.isin(*ALWAYS_PRESENT)
    )
    return scaled_totals(tables, **count_conditions).select(
        "id_props", sparse_features.alias("features")
    )


def deal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each property's deal history without scaling: link count, mean bid, updates and category counts."""
    tables = Tables(spark, data_dir)
    return build_deal_profile(read_links(tables), tables.read("opportunities"))


def publish_deal_features(tables: Tables, outputs: Outputs) -> DataFrame:
    published = outputs.write_table("deal_features", feature_maps(tables))
    return published.select("id_props", explode("features").alias("feature", "value"))


def deal_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the deal profile to [0, 1]. Writes one row per property and returns one row per property and feature."""
    return publish_deal_features(Tables(spark, data_dir), Outputs(spark, output_dir))
