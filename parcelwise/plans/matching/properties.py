"""Property similarity based on attributes or deal history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
)

from parcelwise.operators.components import connected_components
from parcelwise.operators.encoding import fit_vocabulary
from parcelwise.operators.joins import broadcast_if_small, with_group_totals
from parcelwise.operators.ranking import number_rows
from parcelwise.operators.similarity.metrics import (
    NegativeDistance,
    NegativeCorrelation,
    Correlation,
)
from parcelwise.operators.similarity.vectors import stored, vector_table
from parcelwise.operators.similarity_joins.cells import top_k_correlated
from parcelwise.operators.similarity_joins.pivots import matches_by_pivots
from parcelwise.operators.similarity_joins.prefixes import nearest_by_prefixes
from parcelwise.plans.catalogue import materialise_catalogue
from parcelwise.plans.features import deals
from parcelwise.plans.features.properties import (
    CATEGORIES,
    NUMBERS,
    scaled_properties,
    usable_properties,
)
from parcelwise.plans.features.undeclared import undeclared_features
from parcelwise.sources.tables import Tables
from parcelwise.stages import run_concurrently
from parcelwise.workspace import materialise

MATCHES = 3

# Categorical sort keys for search. The location hierarchy comes first, so each page spans few regions and markets.
SEARCH_ORDER = (
    "region__c",
    "market",
    "county",
    "property_type_1",
    "class",
    "sale_status",
    "building_status",
    "city",
)


class PropertyVectorSpace:
    """Attribute vectors for all usable properties.

    Means, scaling bounds and the indicator count are fitted on all usable properties, even when only a subset is
    compared, because an indicator that is 0 in both vectors still affects their correlation.
    """

    def __init__(self, scaled: DataFrame, indicators: int):
        self._scaled, self.indicators = scaled, indicators

    @classmethod
    def of(cls, tables: Tables) -> PropertyVectorSpace:
        properties = tables.read("properties")
        fitted = run_concurrently(
            tables.spark,
            lambda: scaled_properties(properties),
            lambda: fit_vocabulary(usable_properties(properties), CATEGORIES).count(),
        )
        return cls(*fitted)

    def vectors_of(self, properties: DataFrame) -> DataFrame:
        """Return the vectors for the ids in `properties.id_props`."""
        selected = self._scaled.join(
            properties.select("id_props"), "id_props", "left_semi"
        )
        extra_features = undeclared_features(selected, NUMBERS).values()
        return stored(
            vector_table(selected, "id_props", NUMBERS, SEARCH_ORDER, extra_features),
            properties.count(),
        )

    def most_similar(
        self, vectors: DataFrame, among: DataFrame, k: int = MATCHES
    ) -> DataFrame:
        matches = nearest_by_prefixes(vectors, among, Correlation(self.indicators), k)
        return matches.toDF("id_props", "similar_id", "rank", "similarity")

    def least_similar(
        self, vectors: DataFrame, among: DataFrame, k: int = MATCHES
    ) -> DataFrame:
        matches = matches_by_pivots(
            vectors, among, NegativeCorrelation(self.indicators), k
        )
        return matches.withColumn("score", 0.0 - col("score")).toDF(
            "id_props", "other_id", "rank", "similarity"
        )

    def closest(
        self, vectors: DataFrame, among: DataFrame, k: int = MATCHES
    ) -> DataFrame:
        matches = nearest_by_prefixes(vectors, among, NegativeDistance(), k)
        return matches.withColumn("score", 0.0 - col("score")).toDF(
            "id_props", "similar_id", "rank", "distance"
        )


def similar_properties_by_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every catalogue property, find the three with the most similar deal history."""
    tables = Tables(spark, data_dir)
    features, catalogue = run_concurrently(
        spark,
        lambda: deals.scaled_profile(tables),
        lambda: materialise_catalogue(tables),
    )
    feature_index = broadcast_if_small(
        number_rows(features.select("feature").distinct(), [], ["feature"], "place")
    )
    indexed = features.join(catalogue, "id_props", "left_semi").join(
        feature_index, "feature"
    )
    values = indexed.groupBy("id_props").agg(
        map_from_entries(collect_list(struct("place", "value"))).alias("at")
    )
    indices = sequence(lit(1).cast("long"), lit(feature_index.count()))
    dense_values = transform(
        indices, lambda index: coalesce(try_element_at("at", index), lit(0.0))
    )
    vectors = stored(vector_table(values, "id_props", dense_values), catalogue.count())
    matches = top_k_correlated(vectors, MATCHES)
    return matches.toDF("id_props", "similar_id", "rank", "similarity")


def deal_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group properties into portfolios: the connected components formed by shared deals."""
    tables = Tables(spark, data_dir)
    links = deals.read_links(tables)
    # Connecting each property to its deal's minimum property id needs one edge per link instead of one per pair.
    min_ids = links.groupBy("id_deals").agg(F.min("id_props").alias("node"))
    deal_roots = materialise(
        min_ids.join(tables.read("opportunities", ["id_deals"]), "id_deals")
    )
    edges = links.join(deal_roots, "id_deals").select(
        "node", col("id_props").alias("other")
    )
    members = materialise(
        connected_components(edges).join(
            deal_roots.groupBy("node").count(), "node", "left"
        )
    )
    aggs = (
        F.min("node").alias("portfolio_id"),
        count("*").alias("properties"),
        F.sum("count").alias("deals"),
    )
    portfolios = with_group_totals(members, ["component"], "node", *aggs)
    return portfolios.drop("component", "count").withColumnRenamed("node", "id_props")
