"""Pipeline stages that generate property recommendations for a list of accounts.

    targets -> neighbours -> veto-filtered holdings -> scores -> propagation -> top N -> fallback

Stages are built lazily, and those shared by several downstream stages are computed once.
"""

from __future__ import annotations

from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from parcelwise.functions import bitmaps
from parcelwise.functions.numbers import rounded_mean
from parcelwise.operators.inheritance.rules import PropagationRule
from parcelwise.operators.inheritance.settle import pass_down
from parcelwise.operators.joins import broadcast_if_small, salted_join, skewed_join
from parcelwise.operators.ranking import top_per_group
from parcelwise.operators.set_unions import SetUnions
from parcelwise.plans.recommend.book import ACCOUNT_PROPERTY_KEY, RecommendationContext
from parcelwise.plans.recommend.scores import (
    MEAN_SCORE_RULE,
    NEIGHBOUR_KEY,
    by_score,
    find_top_candidates,
)
from parcelwise.plans.recommend.settings import Settings
from parcelwise.sources.tables import Tables
from parcelwise.stages import run_concurrently, stage
from parcelwise.workspace import materialise

TARGET_KEY = ["batch", "id_accs"]
FIRST_TRIES_PER_SUGGESTION = 32

# Neighbours with more properties than this are hubs. Top-N scoring avoids joining all their holdings to their targets.
HUB_PROPERTIES = 2_000


class Recommender:
    """A recommendation run for the accounts in `requests.id_accs`.

    If `batches` is greater than 1, `requests.batch` holds the zero-based index of each independent run. Batches are
    computed together, but each has its own holdout set, veto and score propagation. A single run is batch 0.
    """

    def __init__(
        self,
        context: RecommendationContext,
        requests: DataFrame,
        settings: Settings = Settings(),
        batches: int = 1,
    ):
        if batches > 1 and (
            settings.veto == "per_target" or settings.similar_per_suggestion
        ):
            raise ValueError(
                "The per-target veto and similar properties serve one batch at a time"
            )
        self.book = context
        self.settings = settings
        self._batches = batches
        self._requests = (
            requests
            if batches > 1
            else requests.withColumn("batch", lit(0).cast("long"))
        )

    @classmethod
    def for_targets(
        cls, tables: Tables, settings: Settings = Settings()
    ) -> Recommender:
        return cls(RecommendationContext(tables), tables.read("targets"), settings)

    def with_links(
        self, account_properties: DataFrame, deal_properties: DataFrame
    ) -> Recommender:
        """Return a copy with different purchases and deal links, reusing the stages that depend only on accounts."""
        context = RecommendationContext(
            self.book.tables.replacing(
                account_properties=account_properties, deal_properties=deal_properties
            )
        )
        context.accounts = self.book.accounts
        recommender = Recommender(context, self._requests, self.settings, self._batches)
        for name in ("targets", "target_vectors", "neighbours", "vetoing"):
            setattr(recommender, name, getattr(self, name))
        return recommender

    def prepare(self, *stages: str) -> Recommender:
        """Build the named stages, such as `neighbours` or `book.holdings`, concurrently."""
        run_concurrently(
            self.book.tables.spark,
            *(partial(attrgetter(name), self) for name in stages),
        )
        return self

    @stage
    def targets(self) -> DataFrame:
        """Known requested accounts, deduplicated per batch. `seat` is the node id that sets the propagation order."""
        known_targets = (
            self._requests.select(*TARGET_KEY)
            .distinct()
            .join(self.book.accounts.ids, "id_accs")
        )
        if self._batches == 1:
            return materialise(known_targets.withColumn("seat", col("id_accs")))
        return materialise(
            known_targets.orderBy(*TARGET_KEY).withColumn(
                "seat", monotonically_increasing_id()
            )
        )

    @stage
    def target_vectors(self) -> DataFrame:
        return self.book.accounts.vectors_of(self._requests)

    @stage
    def nearest(self) -> DataFrame:
        return self.book.accounts.neighbours(
            self.target_vectors, self.settings.neighbours
        )

    @stage
    def neighbours(self) -> DataFrame:
        """Each target's neighbours. `neighbour_seat` is null unless the neighbour is a target in the same batch."""
        self.prepare("targets", "nearest")
        neighbour_nodes = self.targets.withColumnsRenamed(
            {"id_accs": "neighbour_id", "seat": "neighbour_seat"}
        )
        return materialise(
            self.targets.join(self.nearest, "id_accs").join(
                neighbour_nodes, NEIGHBOUR_KEY, "left"
            )
        )

    @stage
    def weights(self) -> DataFrame:
        """Holdings of non-target accounts, with their `weight`."""
        self.prepare("book.holdings", "targets")
        return self.book.holdings.join(self.targets, "id_accs", "left_anti").select(
            "*", self.settings.weight()
        )

    @stage
    def withheld(self) -> DataFrame:
        """The targets' own account-property pairs, held out from all other stages for evaluation."""
        target_purchases = self.book.purchases.join(
            self.targets, "id_accs", "left_semi"
        ).distinct()
        return materialise(
            target_purchases.join(self.book.catalogue, "id_props", "left_semi").select(
                *ACCOUNT_PROPERTY_KEY
            )
        )

    @stage
    def unlike(self) -> DataFrame:
        """Each `id_accs` dissimilar to at least one target, with a bitmap of the `batches` containing such a target."""
        space = self.book.accounts
        target_vectors = self.target_vectors
        if self._batches > 1:
            target_vectors = materialise(
                _scope_vectors(target_vectors, self.targets, "batch")
            )
        return space.unlike_groups(
            space.vectors, target_vectors, self._batches, self.settings.threshold
        )

    @stage
    def vetoing(self) -> DataFrame:
        """The `unlike` accounts, excluding the `batches` in which they are targets themselves."""
        self.prepare("targets", "unlike")
        target_batches = self.targets.groupBy("id_accs").agg(
            bitmaps.bitmap_agg("batch", self._batches).alias("own")
        )
        dissimilar = self.unlike.join(target_batches, "id_accs", "left").withColumn(
            "batches", bitmaps.without("batches", "own")
        )
        return materialise(
            dissimilar.filter(exists("batches", lambda word: word != 0)).drop("own")
        )

    @stage
    def vetoed(self) -> DataFrame:
        """Each `id_props` held by a `vetoing` account, with the `batches` from which the global veto excludes it."""
        vetoed_purchases = salted_join(
            self.book.purchases, self.vetoing, "id_accs", "id_props"
        )
        return materialise(
            vetoed_purchases.groupBy("id_props").agg(
                bitmaps.bitmap_union_agg("batches", self._batches).alias("batches")
            )
        )

    @stage
    def surviving_catalogue(self) -> DataFrame:
        """The catalogue after applying the global veto of a single-batch run."""
        if self.settings.veto != "global":
            return self.book.catalogue
        self.prepare("vetoed", "book.catalogue")
        return self.book.catalogue.join(self.vetoed, "id_props", "left_anti")

    @stage
    def neighbour_holdings(self) -> DataFrame:
        """Each neighbour's properties and their `weight` per batch, excluding globally vetoed properties."""
        self.prepare("neighbours", "surviving_catalogue")
        non_target_neighbours = (
            self.neighbours.filter(col("neighbour_seat").isNull())
            .select(*NEIGHBOUR_KEY)
            .distinct()
        )
        purchases = self.book.purchases.withColumnRenamed("id_accs", "neighbour_id")
        holdings = (
            salted_join(purchases, non_target_neighbours, "neighbour_id", "id_props")
            .groupBy(*NEIGHBOUR_KEY, "id_props")
            .agg(F.count("*").alias("holdings"))
            .join(self.book.catalogue, "id_props")
            .select(*NEIGHBOUR_KEY, "id_props", self.settings.weight())
        )
        if self.settings.veto != "global":
            return holdings
        return (
            holdings.join(self.vetoed, "id_props", "left")
            .filter(~bitmaps.has_bit("batches", "batch"))
            .drop("batches")
        )

    @stage
    def offers(self) -> DataFrame:
        """`neighbours` joined to `neighbour_holdings`, salted to handle skew from accounts with many properties."""
        return salted_join(
            self.neighbour_holdings, self.neighbours, NEIGHBOUR_KEY, "id_props"
        )

    @stage
    def neighbour_scores(self) -> DataFrame:
        """The number of neighbours holding each property and their rounded mean weight, per target."""
        totals = self.offers.groupBy(*TARGET_KEY, "id_props").agg(
            F.count("*").alias("holders"), F.sum("weight").alias("total")
        )
        return _compute_scores(totals)

    @stage
    def candidates(self) -> DataFrame:
        """All scored candidates per target: `neighbour_scores`, with propagation if `settings.inherit` is enabled."""
        if not self.settings.inherit:
            return self.neighbour_scores
        contributions = self.offers.withColumns(
            {"total": col("weight"), "holders": lit(1)}
        )
        return _compute_scores(self._inherit(contributions, MEAN_SCORE_RULE))

    def reach(
        self, merge: dict[str, str] | None = None, marked: DataFrame | None = None
    ) -> SetUnions:
        """Return the target-property pairs of a single-batch run's `neighbour_scores` as set unions.

        Intended for reports that count or rank the pairs but output few of them. An `owner` is a target and an `item`
        is a property. The columns available to `merge` are the neighbour's `rank`, its `weight`, and `holders` (1).
        """
        memberships = self.neighbours.selectExpr(
            "id_accs AS owner", "neighbour_id AS set", "rank"
        )
        set_items = self.neighbour_holdings.selectExpr(
            "neighbour_id AS set", "id_props AS item", "weight", "1L AS holders"
        )
        unused_columns = {"rank", "weight", "holders"}.difference(merge or ())
        marked = (
            None
            if marked is None
            else marked.select(*ACCOUNT_PROPERTY_KEY).toDF("owner", "item")
        )
        return SetUnions.of(
            memberships.drop(*unused_columns),
            set_items.drop(*unused_columns),
            merge,
            marked,
        )

    @stage
    def candidate_counts(self) -> DataFrame:
        """The number of `candidates` per target. Very large holdings are propagated and counted by equivalence class."""

        def propagate_pairs(pairs: DataFrame) -> DataFrame:
            propagated = pass_down(
                pairs.withColumnRenamed("owner", "node"),
                self._edges(),
                PropagationRule({}),
            )
            return propagated.withColumnRenamed("node", "owner")

        set_key = struct(*NEIGHBOUR_KEY).alias("set")
        memberships = self.neighbours.select(col("seat").alias("owner"), set_key)
        set_items = self.neighbour_holdings.select(
            set_key, col("id_props").alias("item")
        )
        item_groups = SetUnions.of(
            memberships, set_items, spread=propagate_pairs
        ).lots()
        counts = item_groups.groupBy(col("owner").alias("seat")).agg(
            F.sum("items").alias("candidates")
        )
        return self.targets.join(counts, "seat", "left").select(
            *TARGET_KEY, zeroifnull("candidates").alias("candidates")
        )

    def shortlist(self, order: str, length: int) -> DataFrame:
        """Return each target's top `length` candidates by `order`, with their `rank`, after any per-target veto."""
        if self.settings.veto != "per_target":
            return self._first_candidates(order, length)
        # The top candidates fill most lists. Only incomplete lists need the veto applied to all their candidates.
        initial_limit = length * FIRST_TRIES_PER_SUGGESTION
        top_candidates = materialise(self._first_candidates(order, initial_limit))
        accepted = materialise(
            top_per_group(
                self._veto_per_target(top_candidates), TARGET_KEY, ["rank"], length
            )
        )
        incomplete = top_candidates.filter(col("rank") == initial_limit).join(
            accepted.filter(col("rank") == length), TARGET_KEY, "left_anti"
        )
        if incomplete.isEmpty():
            return accepted
        eligible = self._veto_per_target(
            materialise(self.candidates.join(incomplete, TARGET_KEY, "left_semi"))
        )
        reranked = top_per_group(
            eligible,
            TARGET_KEY,
            by_score() if order == "score" else ["id_props"],
            length,
        )
        return accepted.join(incomplete, TARGET_KEY, "left_anti").unionByName(
            reranked.select(*accepted.columns)
        )

    def fallback_length(self) -> int:
        """Return the configured fallback length, capped at the catalogue size."""
        return self.book.catalogue.limit(self.settings.fallback_length).count()

    def lists(self, order: str, length: int) -> DataFrame:
        """Return each target's `shortlist`, or the most popular properties if it has none, labelled by `source`."""
        shortlist = materialise(self.shortlist(order, length))
        fallback_targets = self.targets.select(*TARGET_KEY).join(
            shortlist, TARGET_KEY, "left_anti"
        )
        popular = self.book.offer_popular(
            fallback_targets, self.settings.fallback_length
        )
        return shortlist.withColumn("source", lit("neighbour")).unionByName(
            popular.withColumn("source", lit("popular")), allowMissingColumns=True
        )

    @stage
    def suggestions(self) -> DataFrame:
        """The final output: target, `id_props`, `rank` and `source`, plus `score` and `holders` if ordered by score."""
        if self.settings.similar_per_suggestion:
            self.prepare("neighbour_holdings", "book.properties")
        suggestions = self.lists(self.settings.order, self.settings.list_length)
        return (
            self._widened(suggestions)
            if self.settings.similar_per_suggestion
            else suggestions
        )

    def _first_candidates(self, order: str, count: int) -> DataFrame:
        if order == "score":
            return top_per_group(
                self._well_scored(count), TARGET_KEY, by_score(), count
            )
        # The lowest ids of a union are among the lowest ids of its inputs, so limit each neighbour before the join.
        top_holdings = top_per_group(
            self.neighbour_holdings, NEIGHBOUR_KEY, ["id_props"], count
        )
        candidates = skewed_join(
            self.neighbours, top_holdings.drop("rank"), NEIGHBOUR_KEY
        )
        if self.settings.inherit:
            pairs = self._inherit(candidates, PropagationRule({}, lowest=count))
        else:
            pairs = candidates.select(*TARGET_KEY, "id_props").distinct()
        return top_per_group(pairs, TARGET_KEY, ["id_props"], count)

    def _well_scored(self, count: int) -> DataFrame:
        """Return a subset of `candidates` guaranteed to contain each target's top `count` by score."""
        holdings = materialise(self.neighbour_holdings)
        hubs = broadcast_if_small(
            holdings.groupBy(*NEIGHBOUR_KEY)
            .count()
            .filter(col("count") > HUB_PROPERTIES)
        )
        if hubs.isEmpty():
            self.neighbour_holdings = holdings
            return self.candidates
        return _compute_scores(
            self._by_target(
                find_top_candidates(
                    self.neighbours, holdings, hubs, self._edges(), count
                )
            )
        )

    def _edges(self) -> DataFrame:
        edges = self.neighbours.select(
            col("seat").alias("heir"), col("neighbour_seat").alias("source")
        )
        return edges.filter(expr("source < heir") & self.settings.inherit)

    def _inherit(self, candidates: DataFrame, rule: PropagationRule) -> DataFrame:
        node_items = candidates.select(
            col("seat").alias("node"), col("id_props").alias("item"), *rule.merge
        )
        return self._by_target(pass_down(node_items, self._edges(), rule))

    def _by_target(self, propagated: DataFrame) -> DataFrame:
        propagated = propagated.withColumnsRenamed({"node": "seat", "item": "id_props"})
        if self._batches == 1:
            return propagated.withColumnRenamed("seat", "id_accs").withColumn(
                "batch", lit(0).cast("long")
            )
        return propagated.join(self.targets, "seat").drop("seat")

    def _veto_per_target(self, pairs: DataFrame) -> DataFrame:
        """Drop pairs whose property is held by an account dissimilar to the target. Comparisons are scoped by property."""
        space = self.book.accounts
        holders = self.weights.join(pairs, "id_props", "left_semi")
        target_vectors, holder_vectors = run_concurrently(
            pairs.sparkSession,
            lambda: materialise(_scope_vectors(self.target_vectors, pairs, "id_props")),
            lambda: materialise(_scope_vectors(space.vectors, holders, "id_props")),
        )
        vetoed_pairs = space.unlike_any(
            target_vectors, holder_vectors, self.settings.threshold
        )
        return pairs.join(
            vetoed_pairs.toDF("id_props", "id_accs"), ACCOUNT_PROPERTY_KEY, "left_anti"
        )

    def _widened(self, suggestions: DataFrame) -> DataFrame:
        space = self.book.properties
        seeds = suggestions.filter(col("source") == "neighbour")
        search = (
            space.closest
            if self.settings.similar_by == "distance"
            else space.most_similar
        )
        matches = search(
            space.vectors_of(seeds),
            space.vectors_of(self.surviving_catalogue),
            self.settings.similar_per_suggestion,
        )
        similar_suggestions = (
            seeds.join(matches, "id_props")
            .select(
                *TARGET_KEY,
                col("similar_id").alias("id_props"),
                lit("similar").alias("source"),
            )
            .distinct()
            .join(seeds, [*TARGET_KEY, "id_props"], "left_anti")
        )
        return suggestions.unionByName(similar_suggestions, allowMissingColumns=True)


def _compute_scores(totals: DataFrame) -> DataFrame:
    return totals.select(
        *TARGET_KEY,
        "id_props",
        "holders",
        rounded_mean(col("total"), col("holders")).alias("score"),
    )


def _scope_vectors(vectors: DataFrame, members: DataFrame, scope: str) -> DataFrame:
    """Return one account vector per row of `members`, scoped by the column named in `scope`."""
    return vectors.drop("scope").join(
        members.select(col("id_accs").alias("id"), col(scope).alias("scope")), "id"
    )
