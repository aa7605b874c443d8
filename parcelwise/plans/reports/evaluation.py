"""Holdout evaluation of the suggestions against the targets' own holdings, and parameter sweeps.

Each sweep runs once with its most permissive value and records the value at which each row would first appear.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from parcelwise.functions.numbers import total
from parcelwise.operators.joins import flag_members, skewed_join
from parcelwise.plans.recommend.recommender import Recommender
from parcelwise.plans.recommend.settings import SORT_ORDERS, Settings
from parcelwise.plans.recommend.stages import build_default_recommender
from parcelwise.sources.tables import Tables
from parcelwise.stages import run_concurrently
from parcelwise.workspace import materialise

LIST_LENGTHS = range(1, 21)
NEIGHBOUR_COUNTS = (1, 2, 5, 10, 20, 50)
THRESHOLD_PERCENTS = (0, 10, 20, 30, 40, 50, 53, 60, 70, 80, 90)


def holdout_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure precision and recall of the suggestions for both sort orders and a popularity baseline."""
    recommender = build_default_recommender(spark, data_dir)
    by_order, ground_truth = _get_suggestions_and_ground_truth(
        recommender, recommender.settings.list_length
    )
    baseline = recommender.book.offer_popular(
        recommender.targets, recommender.settings.fallback_length
    )
    methods = {
        "default": by_order["catalogue"],
        "by_score": by_order["score"],
        "popular": baseline,
    }
    counts = (
        flag_members(suggestions, ground_truth, "hit").agg(
            lit(method).alias("method"),
            F.count("*").alias("suggestions"),
            count_if("hit").alias("hits"),
            count_distinct(when(col("hit"), col("id_accs"))).alias("targets_hit"),
        )
        for method, suggestions in methods.items()
    )
    relevant_count = lit(ground_truth.count()).cast("long")
    return reduce(DataFrame.unionByName, counts).select(
        "method",
        "suggestions",
        "hits",
        relevant_count.alias("relevant"),
        "targets_hit",
        try_divide("hits", "suggestions").alias("precision"),
        try_divide("hits", relevant_count).alias("recall"),
        _f1(relevant_count).alias("f1"),
    )


def suggestion_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare list lengths from 1 to 20, for both sort orders, to choose how many suggestions to make."""
    by_order, ground_truth = _get_suggestions_and_ground_truth(
        build_default_recommender(spark, data_dir), max(LIST_LENGTHS)
    )

    def build_counts(k: int) -> list[Column]:
        included = (col("rank") <= k) | (col("source") == "popular")
        return [
            _count_rows_where(included).alias("suggestions"),
            _count_rows_where(included & col("hit")).alias("hits"),
        ]

    def sweep_lengths(order: str) -> DataFrame:
        by_rank = (
            flag_members(by_order[order], ground_truth, "hit")
            .groupBy("source", "rank", "hit")
            .count()
        )
        return _sweep(by_rank, "k", LIST_LENGTHS, build_counts).select(
            lit(order).alias("ordering"), "*"
        )

    return (
        reduce(DataFrame.unionByName, map(sweep_lengths, SORT_ORDERS))
        .withColumn("f1", coalesce(_f1(lit(ground_truth.count())), lit(0.0)))
        .withColumn(
            "is_best",
            row_number().over(Window.partitionBy("ordering").orderBy(desc("f1"), "k"))
            == 1,
        )
    )


def neighbour_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the neighbour count affects the number and quality of candidates."""
    recommender = Recommender.for_targets(
        Tables(spark, data_dir), Settings(neighbours=max(NEIGHBOUR_COUNTS))
    )
    recommender.prepare("neighbour_holdings", "withheld")
    candidate_groups = (
        recommender.reach({"rank": "min"}, recommender.withheld)
        .lots()
        .withColumnsRenamed({"items": "count", "marked": "hit"})
    )

    def build_counts(n: int) -> list[Column]:
        in_top_n = col("rank") <= n
        return [
            _count_rows_where(in_top_n).alias(f"pairs_{n}"),
            _count_rows_where(in_top_n & col("hit")).alias(f"hits_{n}"),
        ]

    def build_totals(n: int) -> list[Column]:
        return [
            total(f"pairs_{n}").alias("candidates"),
            total(f"hits_{n}").alias("hits"),
            count_if(col(f"pairs_{n}") > 0).alias("served"),
            count_if(col(f"pairs_{n}") >= recommender.settings.list_length).alias(
                "full_lists"
            ),
        ]

    per_target = candidate_groups.groupBy("owner").agg(
        *(count for n in NEIGHBOUR_COUNTS for count in build_counts(n))
    )
    return _sweep(per_target, "n", NEIGHBOUR_COUNTS, build_totals)


def veto_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the similarity threshold affects vetoed properties and target coverage.

    An account's `limit` is its minimum similarity to any target: the highest threshold at which it vetoes nothing.
    A property's limit is the minimum over its holders, and a target's limit is the maximum over its candidates.
    """
    recommender = Recommender.for_targets(
        Tables(spark, data_dir), Settings(veto="none")
    )
    space = recommender.book.accounts
    accounts, recommender.neighbour_holdings = run_concurrently(
        spark,
        lambda: materialise(
            space.lowest_similarity(space.vectors, recommender.target_vectors).toDF(
                "id_accs", "limit"
            )
        ),
        lambda: materialise(recommender.neighbour_holdings),
    )
    non_targets = accounts.join(recommender.targets, "id_accs", "left_anti")
    property_limits = (
        skewed_join(recommender.book.purchases, non_targets, "id_accs")
        .groupBy("id_props")
        .agg(F.min("limit").alias("limit"))
    )
    properties = materialise(
        recommender.book.catalogue.join(property_limits, "id_props", "left").fillna(
            1.0, "limit"
        )
    )
    candidate_counts = (
        recommender.reach()
        .owner_counts()
        .toDF("id_props", "count")
        .join(properties, "id_props")
    )
    max_limit = F.max("limit").alias("limit")
    neighbour_limits = (
        recommender.neighbour_holdings.join(properties, "id_props")
        .groupBy("neighbour_id")
        .agg(max_limit)
    )
    targets = (
        skewed_join(recommender.neighbours, neighbour_limits, "neighbour_id")
        .groupBy("id_accs")
        .agg(max_limit)
    )
    limits_by_kind = {"account": accounts, "property": properties, "target": targets}
    limits = [candidate_counts.select(lit("candidate").alias("kind"), "limit", "count")]
    limits += [
        df.select(lit(kind), "limit", lit(1)) for kind, df in limits_by_kind.items()
    ]

    def build_counts(percent: int) -> list[Column]:
        meets_threshold = col("limit") >= percent / 100
        return [
            _count_rows_where((col("kind") == kind) & condition).alias(name)
            for name, kind, condition in (
                ("dissimilar", "account", ~meets_threshold),
                ("vetoed", "property", ~meets_threshold),
                ("surviving", "property", meets_threshold),
                ("candidates", "candidate", meets_threshold),
                ("served", "target", meets_threshold),
            )
        ]

    return _sweep(
        reduce(DataFrame.union, limits),
        "threshold_pct",
        THRESHOLD_PERCENTS,
        build_counts,
    )


def _get_suggestions_and_ground_truth(
    recommender: Recommender, length: int
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return suggestion lists of the given length, keyed by sort order, and the held-out ground truth pairs."""
    ground_truth, *suggestions = run_concurrently(
        recommender.book.tables.spark,
        lambda: recommender.withheld,
        *(partial(recommender.lists, order, length) for order in SORT_ORDERS),
    )
    return dict(zip(SORT_ORDERS, suggestions)), ground_truth


def _sweep(
    df: DataFrame,
    param_name: str,
    values: Sequence[int],
    build_aggs: Callable[[int], list],
) -> DataFrame:
    """Compute one row of `build_aggs(value)` per parameter value in a single pass, even for empty input."""
    rows = (
        struct(lit(value).alias(param_name), *build_aggs(value)) for value in values
    )
    return df.agg(array(*rows).alias("rows")).select(inline("rows"))


def _count_rows_where(condition: Column) -> Column:
    return total(when(condition, col("count")))


def _f1(relevant_count: Column) -> Column:
    return try_divide(2 * col("hits"), col("suggestions") + relevant_count)
