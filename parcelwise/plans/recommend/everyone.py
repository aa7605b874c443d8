"""Ranked suggestions for every account, excluding the properties it already holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    zeroifnull,
)

from parcelwise.functions.numbers import rounded_mean
from parcelwise.operators.joins import broadcast_if_small, salted_join, skewed_join
from parcelwise.operators.partitioning import task_count
from parcelwise.operators.ranking import number_rows, top_per_group
from parcelwise.plans.recommend.book import ACCOUNT_PROPERTY_KEY, RecommendationContext
from parcelwise.plans.recommend.jobs import SUGGESTION_KEY, to_output_schema
from parcelwise.plans.recommend.recommender import by_score
from parcelwise.plans.recommend.settings import Settings
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.tables import Tables
from parcelwise.stages import run_concurrently
from parcelwise.workspace import materialise

# A hub is an account with more than HUB_HOLDINGS_THRESHOLD holdings that is a neighbour of so many accounts that the
# join would produce more than HUB_ROWS rows. Hub holdings are pre-aggregated instead (see `_sum_weights_with_hubs`).
HUB_ROWS = 500_000
HUB_HOLDINGS_THRESHOLD = 128

# Maximum number of an account's holdings to pack into a single row for the shuffle.
SHORT_BOOK = 1_000

SUGGESTION_TABLE = "all_suggestions"


def build_all_suggestions(
    context: RecommendationContext,
    settings: Settings = Settings(),
    hub_rows: int = HUB_ROWS,
    hub_book: int = HUB_HOLDINGS_THRESHOLD,
) -> DataFrame:
    """Return suggestions for every account as `id_accs`, `id_prop`, `rank`, `score` and `holders`.

    Uses all holdings, without applying the veto or inheritance.
    """
    space = context.accounts
    edges, holdings = run_concurrently(
        context.tables.spark,
        lambda: materialise(
            space.neighbours(space.vectors, settings.neighbours).select(
                "id_accs", "neighbour_id"
            )
        ),
        lambda: context.holdings,
    )
    weights = holdings.select(
        col("id_accs").alias("neighbour_id"), "id_props", settings.weight()
    )
    hub_edges = materialise(
        skewed_join(
            edges, _find_hubs(edges, weights, hub_rows, hub_book), "neighbour_id"
        )
    )

    hub_free_edges = edges.join(hub_edges, "id_accs", "left_anti")
    totals = (
        _sum_weights_without_hubs(hub_free_edges, weights)
        .filter(~col("owned"))
        .drop("owned")
    )
    if not hub_edges.isEmpty():
        totals = totals.unionByName(
            _sum_weights_with_hubs(edges, hub_edges, weights, settings.list_length)
        )
    top_candidates = materialise(
        top_per_group(_add_score(totals), ["id_accs"], by_score(), settings.list_length)
    )

    unmatched = space.ids.join(top_candidates, "id_accs", "left_anti")
    popular = context.offer_popular(unmatched, settings.fallback_length).join(
        holdings, ACCOUNT_PROPERTY_KEY, "left_anti"
    )
    fallback = top_per_group(popular, ["id_accs"], ["rank"], settings.fallback_length)
    suggestions = top_candidates.unionByName(fallback, allowMissingColumns=True)
    return to_output_schema(suggestions).select(
        *SUGGESTION_KEY, "rank", "score", "holders"
    )


def recommend_all_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each account's six highest-scoring properties from its neighbours' holdings, excluding its own."""
    suggestions = build_all_suggestions(RecommendationContext(Tables(spark, data_dir)))
    return Outputs(spark, output_dir).write_table(SUGGESTION_TABLE, suggestions)


def _find_hubs(
    edges: DataFrame, weights: DataFrame, hub_rows: int, hub_book: int
) -> DataFrame:
    holding_counts = (
        weights.groupBy("neighbour_id")
        .agg(count("*").alias("size"))
        .filter(col("size") > hub_book)
    )
    fan_out = edges.groupBy("neighbour_id").count().join(holding_counts, "neighbour_id")
    return fan_out.filter(col("size") * col("count") > hub_rows).select("neighbour_id")


def _add_score(totals: DataFrame) -> DataFrame:
    return totals.withColumn("score", rounded_mean(col("total"), col("holders")))


def _sum_weights(
    accounts: DataFrame, edges: DataFrame, weights: DataFrame
) -> DataFrame:
    """Sum weights by account and property, adding self-loops to flag each account's own holdings as `owned`."""
    self_loops = (
        accounts.select("id_accs").distinct().withColumn("neighbour_id", col("id_accs"))
    )
    offers = weights.join(edges.unionByName(self_loops), "neighbour_id")
    return _summed(offers.withColumn("owned", col("neighbour_id") == col("id_accs")))


def _summed(offers: DataFrame) -> DataFrame:
    aggs = (
        F.sum("weight").alias("total"),
        count("*").alias("holders"),
        bool_or("owned").alias("owned"),
    )
    return offers.groupBy(*ACCOUNT_PROPERTY_KEY).agg(*aggs)


def _sum_weights_without_hubs(edges: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the same totals as `_sum_weights` for the accounts in `edges`.

    If an account and its neighbours each have at most SHORT_BOOK holdings, these are shuffled to the account's
    partition as arrays. Aggregation and top-k selection then run locally, without shuffling individual
    account-property pairs. Rows for the remaining accounts are distributed by property.
    """
    holding_counts = weights.groupBy("neighbour_id").count()
    large_holders = broadcast_if_small(
        holding_counts.filter(col("count") > SHORT_BOOK).select("neighbour_id")
    )
    adjacency = materialise(
        edges.groupBy("id_accs").agg(collect_list("neighbour_id").alias("neighbours"))
    )
    sources = adjacency.select(
        "id_accs",
        explode(array_append("neighbours", col("id_accs"))).alias("neighbour_id"),
    )
    skewed_ids = broadcast_if_small(
        sources.join(large_holders, "neighbour_id").select("id_accs").distinct()
    )
    owned = (col("neighbour_id") == col("id_accs")).alias("owned")
    skewed_rows = weights.join(
        sources.join(skewed_ids, "id_accs"), "neighbour_id"
    ).select(*ACCOUNT_PROPERTY_KEY, "weight", owned)

    holdings_array = sort_array(collect_list(struct("weight", "id_props"))).alias(
        "held"
    )
    packed = (
        weights.join(large_holders, "neighbour_id", "left_anti")
        .groupBy("neighbour_id")
        .agg(holdings_array)
    )
    joined = skewed_join(
        sources.join(skewed_ids, "id_accs", "left_anti"), packed, "neighbour_id"
    )
    num_partitions = task_count(edges.sparkSession, sources.count())
    partitioned = joined.select(
        "id_accs", owned, "held.id_props", "held.weight"
    ).repartition(num_partitions, "id_accs")
    exploded = partitioned.select(
        "id_accs", "owned", inline(arrays_zip("id_props", "weight"))
    )
    return _summed(exploded).unionByName(_summed(skewed_rows))


def _sum_weights_with_hubs(
    edges: DataFrame, hub_edges: DataFrame, weights: DataFrame, length: int
) -> DataFrame:
    """Compute totals covering at least the top `length` candidates of each account that has a hub neighbour.

    Accounts with the same set of hubs share a pool of those hubs' holdings, aggregated once. Properties held by the
    account or its non-hub neighbours are looked up in the pool. All other properties keep their order from the pool's
    ranking, so each account reads only the top `length` rows, plus one for each property found by the lookup.
    """
    pools = materialise(
        hub_edges.groupBy("id_accs").agg(
            sort_array(collect_list("neighbour_id")).alias("pool")
        )
    )
    pool_members = (
        pools.select("pool").distinct().withColumn("neighbour_id", explode("pool"))
    )
    pool_totals = materialise(
        weights.join(pool_members, "neighbour_id")
        .groupBy("pool", "id_props")
        .agg(F.sum("weight").alias("total"), count("*").alias("holders"))
    )
    non_hub_edges = (
        edges.join(pools, "id_accs")
        .filter(~array_contains("pool", col("neighbour_id")))
        .drop("pool")
    )
    non_hub_totals = materialise(_sum_weights(pools, non_hub_edges, weights))
    overlap = materialise(
        non_hub_totals.select(*ACCOUNT_PROPERTY_KEY)
        .join(pools, "id_accs")
        .join(pool_totals, ["pool", "id_props"])
    )
    combined = (
        non_hub_totals.unionByName(overlap, allowMissingColumns=True)
        .groupBy(*ACCOUNT_PROPERTY_KEY)
        .agg(
            F.sum("total").alias("total"),
            F.sum("holders").alias("holders"),
            bool_or("owned").alias("owned"),
        )
        .filter(~col("owned"))
    )
    pool_rankings = number_rows(_add_score(pool_totals), ["pool"], by_score(), "place")
    overlap_counts = pools.join(overlap.groupBy("id_accs").count(), "id_accs", "left")
    top_ranks = overlap_counts.withColumn(
        "place", explode(sequence(lit(1), zeroifnull("count") + length))
    )
    hub_only = salted_join(top_ranks, pool_rankings, ["pool", "place"], "id_accs").join(
        non_hub_totals, ACCOUNT_PROPERTY_KEY, "left_anti"
    )
    return combined.drop("owned").union(
        hub_only.select(*ACCOUNT_PROPERTY_KEY, "total", "holders")
    )
