"""Approximate aggregations using fixed-size sketches, where exact results would need a row per key or value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    year,
)

from parcelwise.functions.dates import utc_date
from parcelwise.operators.cleaning import null_non_finite
from parcelwise.plans.features.deals import read_links
from parcelwise.plans.features.properties import market_code, property_type
from parcelwise.sources.schemas import PROPERTY_MEASURES
from parcelwise.sources.tables import Tables

# A property with 0.1% of all links must be included, and one with 0.05% must be excluded. The sketch error is
# about 0.01% of all links, so a threshold at the midpoint leaves a safe margin on both sides.
POPULAR_SHARE = 0.00075
TRACKED_PROPERTIES = 20_000

# 2 ** 14 HyperLogLog registers, for a standard error below 1%.
REACH_PRECISION = 14

PERCENTILES = (1, 25, 50, 75, 99)
QUANTILE_ACCURACY = 10_000


def approx_popular_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find properties with at least 0.1% of all deal links, using a top-k sketch instead of exact counts."""
    top_k = expr(
        f"approx_top_k(id_props, {round(2 / POPULAR_SHARE)}, {TRACKED_PROPERTIES})"
    )
    aggregated = read_links(Tables(spark, data_dir)).agg(
        top_k.alias("leaders"), count("*").alias("total")
    )
    estimates = aggregated.select(
        inline("leaders").alias("id_props", "estimate"), "total"
    )
    return estimates.filter(col("estimate") >= POPULAR_SHARE * col("total"))


def approx_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct accounts bought property in each market, per year and over all years."""
    tables = Tables(spark, data_dir)
    purchases = (
        tables.read("account_properties")
        .filter(col("acquired_at").isNotNull())
        .join(tables.read("accounts", ["id_accs"]), "id_accs")
        .join(tables.read("properties").select("id_props", market_code()), "id_props")
    )
    yearly_sketches = purchases.groupBy(
        "market", year(utc_date(col("acquired_at"))).alias("year")
    ).agg(
        count("*").alias("holdings"),
        hll_sketch_agg("id_accs", REACH_PRECISION).alias("sketch"),
    )
    return (
        yearly_sketches.withColumn(
            "period", explode(array(col("year").cast("string"), lit("all")))
        )
        .groupBy("market", "period")
        .agg(
            F.sum("holdings").alias("holdings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("holders"),
        )
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each raw measure by property type, to expose outliers that skew means and bounds."""
    measures = null_non_finite(
        Tables(spark, data_dir)
        .read("properties")
        .select(property_type(), *PROPERTY_MEASURES)
    )
    quantiles = percentile_approx(
        "value", [pct / 100 for pct in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        measures.unpivot("property_type_1", None, "measure", "value")
        .filter(col("value").isNotNull())
        .groupBy("property_type_1", "measure")
        .agg(
            count("*").alias("value_count"),
            map_from_arrays(lit(list(PERCENTILES)), quantiles).alias("by_pct"),
        )
        .select("*", explode("by_pct").alias("pct", "estimate"))
        .select("property_type_1", "measure", "pct", "value_count", "estimate")
    )
