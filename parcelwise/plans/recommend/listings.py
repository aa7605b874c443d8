"""Cold-start recommendations: match new listings, which have no deals or holders, to holders of similar properties."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    forall,
    get,
    sort_array,
    struct,
)

from parcelwise.operators.joins import salted_join
from parcelwise.operators.ranking import top_per_group
from parcelwise.plans.catalogue import materialise_catalogue
from parcelwise.plans.features.property_fit import PropertyFit
from parcelwise.plans.matching.properties import MATCHES, PropertyVectorSpace
from parcelwise.plans.recommend.book import ACCOUNT_PROPERTY_KEY
from parcelwise.plans.recommend.stages import PROSPECTS
from parcelwise.plans.upkeep.deliveries import get_latest_records
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.tables import Tables
from parcelwise.stages import run_concurrently
from parcelwise.workspace import materialise


def market_new_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the top ten prospect accounts for each new listing and publish them as `listing_prospects`.

    A listing is a delivered, usable property whose id is not in `properties`. It is encoded with the saved
    `PropertyFit` of the existing properties, created on the first run for an output folder, and matched to the three
    most similar catalogue properties. Their holders are ranked by the similarity of the best match they hold, then by
    their total purchases across all three.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    fit, incoming, catalogue = run_concurrently(
        spark,
        lambda: PropertyFit.stored(tables, outputs),
        lambda: get_latest_records(tables, outputs, "properties"),
        lambda: materialise_catalogue(tables),
    )
    existing = tables.read("properties")
    listings = incoming.join(existing, "id_props", "left_anti").select(
        *existing.columns
    )
    space = PropertyVectorSpace(
        materialise(fit.encode(existing.union(listings))), fit.vocabulary.count()
    )
    matches = materialise(
        space.most_similar(space.vectors_of(listings), space.vectors_of(catalogue))
    )
    matched_ids = materialise(
        matches.select(col("similar_id").alias("id_props")).distinct()
    )
    purchases = salted_join(
        tables.read("account_properties", ACCOUNT_PROPERTY_KEY),
        matched_ids,
        "id_props",
        "id_accs",
    )
    holdings = purchases.groupBy("id_accs", col("id_props").alias("similar_id")).agg(
        F.count("*").alias("purchases")
    )
    holdings = materialise(
        holdings.join(tables.read("accounts", ["id_accs"]), "id_accs")
    )
    return outputs.write_table(
        "listing_prospects", find_top_prospects(matches, holdings)
    )


def find_top_prospects(
    matches: DataFrame, holdings: DataFrame, count: int = PROSPECTS
) -> DataFrame:
    """Return the top holders of each listing's matches, without joining it to every holder of a popular property.

    An account that holds a subset of the matches can only qualify if it is a top buyer among the accounts holding that
    subset. Each distinct subset is therefore ranked once, starting from the property with the fewest holders.
    """
    counts = matches.join(holdings.groupBy("similar_id").count(), "similar_id")
    rarest_first = sort_array(collect_list(struct("count", "similar_id")))["similar_id"]
    index_subsets = (
        indices
        for size in range(MATCHES)
        for indices in combinations(range(MATCHES), size + 1)
    )
    sets = array(
        *(array(*(get("held", i) for i in indices)) for indices in index_subsets)
    )
    subsets = (
        counts.groupBy("id_props")
        .agg(rarest_first.alias("held"))
        .select("id_props", explode(sets).alias("set"))
    )
    subsets = materialise(
        subsets.filter(forall("set", lambda member: member.isNotNull()))
    )

    first_holders = (
        subsets.select("set", col("set")[0].alias("similar_id"))
        .distinct()
        .join(holdings, "similar_id")
    )
    lookups = first_holders.select("set", "id_accs", explode("set").alias("similar_id"))
    aggs = F.sum("purchases").alias("purchases"), F.count("*").alias("held")
    buyers = (
        lookups.join(holdings, ["id_accs", "similar_id"])
        .groupBy("set", "id_accs")
        .agg(*aggs)
    )
    top_buyers = top_per_group(
        buyers.filter("held = size(set)"),
        ["set"],
        [desc("purchases"), "id_accs"],
        count,
    )

    prospects = (
        subsets.join(top_buyers, "set")
        .select(*ACCOUNT_PROPERTY_KEY)
        .distinct()
        .join(matches, "id_props")
    )
    aggs = F.max("similarity").alias("similarity"), F.sum("purchases").alias(
        "purchases"
    )
    scored = (
        prospects.join(holdings, ["id_accs", "similar_id"])
        .groupBy(*ACCOUNT_PROPERTY_KEY)
        .agg(*aggs)
    )
    ranked = top_per_group(
        scored, ["id_props"], [desc("similarity"), desc("purchases"), "id_accs"], count
    )
    return ranked.select("id_props", "id_accs", "rank", "similarity", "purchases")
