"""Account similarity, measured as the Pearson correlation over the features present in both accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    try_divide,
)

from parcelwise.operators.components import connected_components
from parcelwise.operators.inheritance.ancestry import count_ancestors
from parcelwise.operators.joins import flag_members, with_group_totals
from parcelwise.operators.similarity.metrics import NegativeCorrelation, Correlation
from parcelwise.operators.similarity.search import any_match, best_matches
from parcelwise.operators.similarity.vectors import stored
from parcelwise.operators.similarity_joins.group_matches import find_matching_groups
from parcelwise.operators.similarity_joins.grouping import assign_conflict_free_groups
from parcelwise.operators.similarity_joins.tally import tally_correlations
from parcelwise.plans.features.accounts import RAW_COLUMNS, AccountFit, account_vectors
from parcelwise.sources.schemas import UNDECLARED
from parcelwise.sources.tables import Tables
from parcelwise.stages import run_concurrently, stage
from parcelwise.workspace import materialise

NEIGHBOURS = 10

# Two accounts are dissimilar if their similarity is strictly below this threshold.
THRESHOLD = 0.53


class AccountVectorSpace:
    """Feature vectors for all accounts, with methods for similarity search."""

    def __init__(self, tables: Tables):
        self._spark = tables.spark
        self.table = tables.read("accounts", ["id_accs", *RAW_COLUMNS, UNDECLARED])
        self.ids = self.table.select("id_accs")

    @stage
    def fit(self) -> AccountFit:
        return AccountFit.of(self.table)

    @stage
    def indicators(self) -> int:
        return self.fit.vocabulary.count()

    @stage
    def vectors(self) -> DataFrame:
        """Build and store the account vectors once.

        Every search also needs `indicators`, so it is computed concurrently with fitting the scaling bounds.
        """
        steps = (
            lambda: self.fit.scale(self.table),
            self.table.count,
            lambda: self.indicators,
        )
        scaled, row_count, _ = run_concurrently(self._spark, *steps)
        return stored(account_vectors(scaled), row_count)

    def vectors_of(self, accounts: DataFrame) -> DataFrame:
        """Return the vectors for the ids in `accounts.id_accs`."""
        return materialise(
            self.vectors.join(
                accounts.select(col("id_accs").alias("id")), "id", "left_semi"
            )
        )

    def neighbours(
        self, vectors: DataFrame, k: int = NEIGHBOURS, among: DataFrame | None = None
    ) -> DataFrame:
        """Return each vector's `k` nearest neighbours as `id_accs`, `neighbour_id`, `rank` and `similarity`."""
        matches = best_matches(
            vectors,
            self.vectors if among is None else among,
            Correlation(self.indicators),
            k,
        )
        return matches.toDF("id_accs", "neighbour_id", "rank", "similarity")

    def unlike_any(
        self, vectors: DataFrame, others: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return `scope` and `id_accs` for the `vectors` dissimilar to at least one of `others` in the same scope."""
        return any_match(
            vectors, others, NegativeCorrelation(self.indicators), -threshold
        ).toDF("scope", "id_accs")

    def unlike_groups(
        self, vectors: DataFrame, others: DataFrame, num_groups: int, threshold: float
    ) -> DataFrame:
        """Return each `id_accs` in `vectors` dissimilar to any of `others`, with their scopes as a `batches` bitmap."""
        matches = find_matching_groups(
            vectors,
            others,
            num_groups,
            NegativeCorrelation(self.indicators),
            -threshold,
        )
        return matches.toDF("id_accs", "batches")

    def lowest_similarity(self, vectors: DataFrame, others: DataFrame) -> DataFrame:
        """Return each `id_accs` with its minimum `similarity` to `others`, where defined."""
        matches = best_matches(vectors, others, NegativeCorrelation(self.indicators), 1)
        return matches.select(
            col("id").alias("id_accs"), (-col("score")).alias("similarity")
        )


def nearest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each target account."""
    tables = Tables(spark, data_dir)
    space = AccountVectorSpace(tables)
    return space.neighbours(space.vectors_of(tables.read("targets")))


def dissimilar_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that are dissimilar to at least one target. The veto excludes their holdings."""
    tables = Tables(spark, data_dir)
    space = AccountVectorSpace(tables)
    targets = space.vectors_of(tables.read("targets"))
    dissimilar = space.unlike_any(space.vectors, targets).select("id_accs")
    return flag_members(
        dissimilar, targets.select(col("id").alias("id_accs")), "is_target"
    )


def account_similarity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each target's similarity to all other accounts, including how many fall below the veto threshold."""
    tables = Tables(spark, data_dir)
    space = AccountVectorSpace(tables)
    targets = space.vectors_of(tables.read("targets"))
    stats, min_similarity, max_similarity = run_concurrently(
        spark,
        lambda: tally_correlations(
            targets, space.vectors, Correlation(space.indicators), THRESHOLD
        ),
        lambda: space.lowest_similarity(targets, space.vectors),
        lambda: space.neighbours(targets, 1).select(
            "id_accs", col("similarity").alias("max_similarity")
        ),
    )
    # The aggregates include the target's self-match (similarity 1), so subtract it.
    num_compared = coalesce(col("defined") - 1, lit(0))
    return (
        targets.join(stats, "id", "left")
        .withColumnRenamed("id", "id_accs")
        .join(min_similarity, "id_accs", "left")
        .join(max_similarity, "id_accs", "left")
        .select(
            "id_accs",
            num_compared.alias("compared"),
            (space.vectors.count() - 1 - num_compared).alias("undefined"),
            coalesce("below", lit(0)).alias("dissimilar"),
            col("similarity").alias("min_similarity"),
            try_divide(col("total") - 1, num_compared).alias("mean_similarity"),
            "max_similarity",
        )
    )


def split_targets_into_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all campaign targets into batches of similar accounts, so a batch's veto does not exclude every property.

    No batch contains a dissimilar pair of accounts, and no two batches can be merged without creating one.
    """
    tables = Tables(spark, data_dir)
    space = AccountVectorSpace(tables)
    targets = space.vectors_of(tables.read("campaign_targets"))
    members = materialise(
        assign_conflict_free_groups(
            targets, NegativeCorrelation(space.indicators), -THRESHOLD
        )
    )
    aggs = F.min("id").alias("batch_id"), count("*").alias("batch_size")
    return (
        with_group_totals(members, ["group"], "id", *aggs)
        .drop("group")
        .withColumnRenamed("id", "id_accs")
    )


def account_neighbour_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every account and flag mutual neighbours."""
    space = AccountVectorSpace(Tables(spark, data_dir))
    graph = materialise(space.neighbours(space.vectors))
    return flag_members(
        graph,
        graph.select("id_accs", "neighbour_id").toDF("neighbour_id", "id_accs"),
        "mutual",
    )


def account_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all accounts into cohorts: the connected components of the mutual nearest neighbour graph."""
    mutual = account_neighbour_graph(spark, data_dir).filter(
        "mutual AND id_accs < neighbour_id"
    )
    self_loops = Tables(spark, data_dir).read("accounts").select("id_accs", "id_accs")
    edges = (
        mutual.select("id_accs", "neighbour_id").union(self_loops).toDF("node", "other")
    )
    members = materialise(connected_components(edges)).withColumnRenamed(
        "node", "id_accs"
    )
    aggs = F.min("id_accs").alias("cohort_id"), count("*").alias("cohort_size")
    return with_group_totals(members, ["component"], "id_accs", *aggs).drop("component")


def accounts_with_identical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with identical features, whose neighbours are determined only by tie-breaking."""
    accounts = (
        Tables(spark, data_dir)
        .read("accounts")
        .select("id_accs", struct(*RAW_COLUMNS).alias("profile"))
    )
    aggs = F.min("id_accs").alias("group_id"), count("*").alias("group_size")
    return (
        with_group_totals(accounts, ["profile"], "id_accs", *aggs)
        .filter(col("group_size") > 1)
        .drop("profile")
    )


def inheritance_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target's direct source count, ancestor count and depth in the candidate inheritance graph."""
    tables = Tables(spark, data_dir)
    space = AccountVectorSpace(tables)
    targets = space.vectors_of(tables.read("targets"))
    pairs = space.neighbours(targets).select(
        col("id_accs").alias("heir"), col("neighbour_id").alias("source")
    )
    edges = materialise(
        pairs.filter("source < heir").join(
            targets.select(col("id").alias("source")), "source"
        )
    )
    nodes = materialise(
        targets.orderBy("codes", "dense").select(
            "id", monotonically_increasing_id().alias("seat")
        )
    )
    ancestor_counts = count_ancestors(
        nodes.toDF("node", "seat"), edges
    ).withColumnRenamed("node", "id_accs")
    direct = edges.groupBy(col("heir").alias("id_accs")).agg(count("*").alias("direct"))
    return (
        ancestor_counts.join(direct, "id_accs", "left")
        .fillna(0)
        .select("id_accs", "direct", "ancestors", "depth")
    )
