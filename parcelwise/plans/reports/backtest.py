"""Yearly point-in-time backtests of the recommendations against the targets' subsequent purchases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    make_timestamp,
    try_divide,
    when,
)

from parcelwise.functions.dates import utc_date
from parcelwise.operators.joins import flag_members
from parcelwise.plans.catalogue import most_popular
from parcelwise.plans.recommend.book import ACCOUNT_PROPERTY_KEY
from parcelwise.plans.recommend.jobs import SUGGESTION_KEY, to_output_schema
from parcelwise.plans.recommend.recommender import Recommender
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.tables import Tables
from parcelwise.stages import run_concurrently
from parcelwise.workspace import materialise, measured_broadcasts

LINK_TABLES = {
    "account_properties": ACCOUNT_PROPERTY_KEY,
    "deal_properties": ["id_deals", "id_props"],
}
COUNTS = (
    "catalogue",
    "surviving",
    "served",
    "suggestions",
    "already_held",
    "relevant",
    "hits",
    "popular_hits",
)


def backtest_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rerun the job on the purchases and deal links received before each year, and evaluate it on that year's purchases.

    Returns one row per UTC year with purchases, except the first. A pair is `relevant` if the target first bought that
    catalogue property in that year. `hits` counts relevant suggestions, `already_held` counts those bought earlier, and
    `popular_hits` counts the hits of the popularity fallback alone. Writes the `backtest_suggestions` table.
    """
    tables = Tables(spark, data_dir)
    recommender = Recommender.for_targets(tables)
    links = {
        name: tables.read(name, [*keys, "received_at"])
        for name, keys in LINK_TABLES.items()
    }
    purchases = links["account_properties"].withColumn(
        "year", F.year(utc_date(col("received_at")))
    )
    first_purchases = purchases.groupBy(*ACCOUNT_PROPERTY_KEY).agg(
        F.min("year").alias("first_year")
    )

    def backtest_year(year: int) -> tuple[DataFrame, DataFrame]:
        historical_links = {
            name: df.filter(col("received_at") < _start_of_year(year))
            for name, df in links.items()
        }
        return _judge(
            recommender.with_links(**historical_links), target_purchases, year
        )

    with measured_broadcasts(spark):
        years, target_purchases, _ = run_concurrently(
            spark,
            lambda: sorted(purchases.agg(collect_set("year")).first()[0])[1:],
            lambda: materialise(
                first_purchases.join(recommender.targets, "id_accs", "left_semi")
            ),
            lambda: recommender.prepare("neighbours", "vetoing"),
        )
        # Process years sequentially so the driver holds only one year's broadcasts at a time.
        yearly_results = [backtest_year(year) for year in years]
    schemas = (
        "year int, id_accs long, id_prop long, source string",
        f"year int, {' long, '.join(COUNTS)} long",
    )
    suggestions, counts = (
        reduce(DataFrame.union, dfs)
        for dfs in zip(
            *yearly_results
            or [[spark.createDataFrame([], schema) for schema in schemas]]
        )
    )
    Outputs(spark, output_dir).write_table("backtest_suggestions", suggestions)
    return counts.withColumns(
        {
            "precision": try_divide("hits", "suggestions"),
            "recall": try_divide("hits", "relevant"),
        }
    )


def _start_of_year(year: int) -> Column:
    return make_timestamp(*map(lit, (year, 1, 1, 0, 0, 0, "UTC")))


def _judge(
    run: Recommender, bought: DataFrame, year: int
) -> tuple[DataFrame, DataFrame]:
    """Return one year's suggestions and a single row of its `COUNTS` metrics, both materialised."""
    catalogue = run.book.catalogue
    year_column = lit(year).alias("year")
    suggestions = materialise(
        run.suggestions.join(bought, ACCOUNT_PROPERTY_KEY, "left")
    )
    relevant = bought.filter(col("first_year") == year).join(
        catalogue, "id_props", "left_semi"
    )
    popular = most_popular(catalogue, run.settings.fallback_length).select("id_props")

    def tag_metrics(df: DataFrame, **conditions: Column | bool) -> DataFrame:
        metric_names = array(
            *(when(lit(condition), name) for name, condition in conditions.items())
        )
        return df.select(year_column, explode(metric_names).alias("counted"))

    tagged_dfs = (
        tag_metrics(bought.sparkSession.range(1, numPartitions=1), catalogue=False),
        tag_metrics(catalogue, catalogue=True),
        tag_metrics(run.surviving_catalogue, surviving=True),
        tag_metrics(
            flag_members(relevant, popular, "popular"),
            relevant=True,
            popular_hits=col("popular"),
        ),
        tag_metrics(
            suggestions,
            suggestions=True,
            served=(col("source") == "neighbour") & (col("rank") == 1),
            already_held=col("first_year") < year,
            hits=col("first_year") == year,
        ),
    )
    aggregations = (count_if(col("counted") == name).alias(name) for name in COUNTS)
    counts = materialise(
        reduce(DataFrame.union, tagged_dfs).groupBy("year").agg(*aggregations)
    )
    return (
        to_output_schema(suggestions).select(year_column, *SUGGESTION_KEY, "source"),
        counts,
    )
