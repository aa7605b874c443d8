"""End-to-end recommendation jobs that read the input tables and write suggestions as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelwise.plans.recommend.book import RecommendationContext
from parcelwise.plans.recommend.recommender import Recommender
from parcelwise.plans.recommend.renumbering import Renumbering
from parcelwise.plans.recommend.settings import Settings
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.tables import Tables
from parcelwise.workspace import materialise

# The output schema uses `id_prop` instead of `id_props`.
SUGGESTION_KEY = ["id_accs", "id_prop"]


def to_output_schema(suggestions: DataFrame) -> DataFrame:
    return suggestions.withColumnRenamed("id_props", "id_prop")


def recommend(
    tables: Tables,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    targets_table: str = "targets",
    id_order: str = "number",
    single_file: bool = False,
) -> DataFrame:
    """Serve the accounts listed in the table `requests`, into the CSV folder `suggestions` or `suggestions.csv`."""

    def build_suggestions(inputs: Tables) -> DataFrame:
        return Recommender(
            RecommendationContext(inputs),
            inputs.read(targets_table, ["id_accs"]),
            settings,
        ).suggestions

    if id_order == "number":
        suggestions = build_suggestions(tables)
    else:
        renumbering = Renumbering(tables, id_order, targets_table)
        suggestions = renumbering.restore(build_suggestions(renumbering.tables))
    suggestions = materialise(to_output_schema(suggestions))
    outputs = Outputs(tables.spark, output_dir)
    if single_file:
        outputs.write_csv_file(
            "suggestions.csv", suggestions, SUGGESTION_KEY, order=SUGGESTION_KEY
        )
    else:
        outputs.write_csv("suggestions", suggestions.select(*SUGGESTION_KEY))
    return suggestions


def recommend_properties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    id_order: str = "number",
) -> DataFrame:
    """Recommend properties held by similar accounts to each target, falling back to the most popular properties.

    The six inputs may be Parquet tables or CSV files. A rerun overwrites the entire output. Targets and properties
    are ordered by integer id, unless `id_order` is `text` (treat ids as strings) or `file` (use file order).
    """
    return recommend(
        Tables(spark, data_dir), output_dir, settings, id_order=id_order
    ).select(*SUGGESTION_KEY)


def recommend_by_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend each target's six highest-scoring candidates instead of its first six."""
    suggestions = recommend(
        Tables(spark, data_dir), output_dir, Settings(order="score")
    )
    return suggestions.select(*SUGGESTION_KEY, "rank", "score", "holders")


def recommend_with_similar_properties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend each target's list with the two non-vetoed properties most similar to each of its suggestions."""
    suggestions = recommend(
        Tables(spark, data_dir), output_dir, Settings(similar_per_suggestion=2)
    )
    return suggestions.select(*SUGGESTION_KEY, "source")


def recommend_without_veto(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend properties to all campaign targets from their neighbours' holdings, with no veto or inheritance."""
    settings = Settings(veto="none", inherit=False)
    return recommend(
        Tables(spark, data_dir), output_dir, settings, "campaign_targets"
    ).select(*SUGGESTION_KEY, "source")


def recommend_per_target_veto(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend properties to each campaign target, excluding only those held by accounts dissimilar to that target."""
    settings = Settings(veto="per_target", inherit=False)
    return recommend(
        Tables(spark, data_dir), output_dir, settings, "campaign_targets"
    ).select(*SUGGESTION_KEY, "source")
