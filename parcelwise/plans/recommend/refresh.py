"""Incremental refresh of recommendations, repeating only the searches that account changes can affect.

The nearest-neighbour and dissimilar-account searches depend only on the account vectors and the set of targets. Their
results are stored in a snapshot with those vectors. Later runs diff their vectors against the snapshot, so they need no
change log and stay correct after any change to the tables, including changes to the scaling bounds.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from parcelwise.plans.recommend.book import RecommendationContext
from parcelwise.plans.recommend.jobs import SUGGESTION_KEY, to_output_schema
from parcelwise.plans.recommend.recommender import Recommender
from parcelwise.plans.recommend.settings import Settings
from parcelwise.plans.upkeep.accounts import merged_accounts
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.tables import Tables
from parcelwise.stages import run_concurrently, stage
from parcelwise.workspace import materialise

SEARCHES_TABLE = "account_searches"
ROUNDING_MARGIN = 2e-9


class SearchSnapshot(NamedTuple):
    """A run's search inputs and results. `terms` is a single row holding the search signature."""

    terms: DataFrame
    vectors: DataFrame
    target_vectors: DataFrame
    nearest: DataFrame
    unlike: DataFrame

    @classmethod
    def of(cls, recommender: Recommender) -> SearchSnapshot:
        recommender.prepare("nearest", "unlike")
        signature = recommender.book.tables.spark.range(1, numPartitions=1).select(
            lit(_get_search_signature(recommender)).alias("terms")
        )
        return cls(
            signature,
            recommender.book.accounts.vectors,
            recommender.target_vectors,
            recommender.nearest,
            recommender.unlike,
        )

    @classmethod
    def stored(cls, outputs: Outputs) -> SearchSnapshot | None:
        return (
            cls(*outputs.read_together(SEARCHES_TABLE, cls._fields))
            if outputs.current(SEARCHES_TABLE)
            else None
        )


class IncrementalRecommender(Recommender):
    """A recommender that matches a full run's output but reuses unaffected results from the `earlier` snapshot."""

    def __init__(
        self,
        context: RecommendationContext,
        requests: DataFrame,
        earlier: SearchSnapshot | None,
        settings: Settings = Settings(),
    ):
        super().__init__(context, requests, settings)
        self._earlier = earlier

    @stage
    def changed(self) -> DataFrame | None:
        """New and changed vectors, or None to force a full search if most changed or no compatible snapshot exists."""
        if self._earlier is None or self._earlier.terms.first()[
            0
        ] != _get_search_signature(self):
            return None
        changed = materialise(
            _subtract_vectors(self.book.accounts.vectors, self._earlier.vectors)
        )
        return (
            changed
            if 2 * changed.count() <= self.book.accounts.vectors.count()
            else None
        )

    @stage
    def changed_targets(self) -> DataFrame:
        return materialise(
            _subtract_vectors(self.target_vectors, self._earlier.target_vectors)
        )

    @stage
    def affected(self) -> DataFrame:
        """Targets that changed, had a neighbour changed or deleted, or could gain a changed account as a neighbour."""
        space = self.book.accounts
        previous_nearest = self._earlier.nearest
        stale_ids = _subtract_vectors(self._earlier.vectors, space.vectors).select(
            col("id").alias("neighbour_id")
        )
        stale_matches = previous_nearest.join(stale_ids, "neighbour_id", "left_semi")
        cutoffs = previous_nearest.filter(
            col("rank") == self.settings.neighbours
        ).selectExpr("id_accs", "similarity AS floor")
        nearest_changed = space.neighbours(
            self.target_vectors, 1, among=self.changed
        ).join(cutoffs, "id_accs", "left")
        new_matches = nearest_changed.filter(
            isnull("floor") | (col("similarity") >= col("floor") - ROUNDING_MARGIN)
        )
        affected_ids = (
            self.changed_targets.select("id")
            .union(stale_matches.select("id_accs"))
            .union(new_matches.select("id_accs"))
        )
        return materialise(self.target_vectors.join(affected_ids, "id", "left_semi"))

    @stage
    def nearest(self) -> DataFrame:
        if self.changed is None:
            return materialise(
                self.book.accounts.neighbours(
                    self.target_vectors, self.settings.neighbours
                )
            )
        unaffected_ids = self.target_vectors.join(
            self.affected, "id", "left_anti"
        ).select(col("id").alias("id_accs"))
        reused = self._earlier.nearest.join(unaffected_ids, "id_accs", "left_semi")
        return materialise(
            reused.unionByName(
                self.book.accounts.neighbours(self.affected, self.settings.neighbours)
            )
        )

    @stage
    def unlike(self) -> DataFrame:
        """Accounts dissimilar to at least one target.

        Verifying that an account is similar to all targets is the expensive case, so unchanged accounts that were
        already verified are compared only with changed targets.
        """
        space = self.book.accounts
        threshold = self.settings.threshold
        if self.changed is None:
            return materialise(
                space.unlike_groups(space.vectors, self.target_vectors, 1, threshold)
            )
        recheck_ids = self.changed.select("id").union(
            self._earlier.unlike.select("id_accs")
        )
        to_recheck, verified = (
            space.vectors.join(recheck_ids, "id", how)
            for how in ("left_semi", "left_anti")
        )
        dissimilar = space.unlike_groups(to_recheck, self.target_vectors, 1, threshold)
        return materialise(
            dissimilar.union(
                space.unlike_groups(verified, self.changed_targets, 1, threshold)
            )
        )


def refresh_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rerun the job after applying account changes and label each suggestion as kept, added or withdrawn.

    If `suggestion_list` does not exist, it is first written for the old accounts. It is then overwritten with the list
    for the updated accounts. `suggestion_changes` records the diff, and `account_searches` stores the search snapshot
    for later runs to reuse.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    old_context = RecommendationContext(tables)
    new_context = RecommendationContext(
        tables.replacing(accounts=materialise(merged_accounts(tables)))
    )
    new_context.catalogue = old_context.catalogue
    old_recommender = IncrementalRecommender(
        old_context, tables.read("targets"), snapshot := SearchSnapshot.stored(outputs)
    )
    new_recommender = IncrementalRecommender(
        new_context,
        tables.read("targets"),
        snapshot or SearchSnapshot.of(old_recommender),
    )

    def compute_suggestions(recommender: Recommender) -> DataFrame:
        return materialise(
            to_output_schema(recommender.suggestions).select(*SUGGESTION_KEY)
        )

    old, new = run_concurrently(
        spark,
        lambda: compute_suggestions(old_recommender),
        lambda: compute_suggestions(new_recommender),
    )
    joined = old.withColumn("was", lit(True)).join(
        new.withColumn("is", lit(True)), SUGGESTION_KEY, "full"
    )
    action = (
        when(col("was").isNull(), "added")
        .when(col("is").isNull(), "withdrawn")
        .otherwise("kept")
    )
    actions = joined.select(*SUGGESTION_KEY, action.alias("action"))
    if outputs.current("suggestion_list") is None:
        outputs.write_table("suggestion_list", old)
    outputs.write_table("suggestion_changes", actions.filter(col("action") != "kept"))
    outputs.write_table("suggestion_list", new)
    outputs.write_together(
        SEARCHES_TABLE, **SearchSnapshot.of(new_recommender)._asdict()
    )
    return actions


def _get_search_signature(recommender: Recommender) -> str:
    """Return a signature of the search parameters that must match for a snapshot to be reused.

    The indicator count is included because even an indicator that is 0 in both vectors changes their correlation.
    """
    return f"{recommender.book.accounts.indicators} types, {recommender.settings.neighbours} neighbours, below {recommender.settings.threshold}"


def _subtract_vectors(vectors: DataFrame, other_vectors: DataFrame) -> DataFrame:
    return vectors.join(other_vectors, ["id", "dense", "codes"], "left_anti").select(
        *vectors.columns
    )
