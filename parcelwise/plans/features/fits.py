"""Fit the vocabularies and scaling bounds of all four feature jobs and persist them for later runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from parcelwise.operators.encoding import fit_vocabulary
from parcelwise.operators.joins import literal_rows
from parcelwise.operators.ranking import number_rows
from parcelwise.operators.scaling import bounds_table
from parcelwise.plans.features import deals, opportunities, properties
from parcelwise.plans.features.accounts import AccountFit
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.schemas import PROPERTY_MEASURES
from parcelwise.sources.tables import Tables
from parcelwise.stages import run_concurrently
from parcelwise.workspace import materialise


def category_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write the ordered vocabulary of every one-hot encoded column."""
    tables = Tables(spark, data_dir)
    vocabulary = (
        fit_vocabulary(tables.read("accounts"), ["investor_type"])
        .unionByName(
            fit_vocabulary(tables.read("opportunities"), opportunities.CATEGORIES)
        )
        .unionByName(
            fit_vocabulary(
                properties.usable_properties(tables.read("properties")),
                properties.CATEGORIES,
            )
        )
    )
    ordered = number_rows(
        vocabulary, ["source_column"], ["number", "value"], "ordinal"
    ).select(
        "source_column", "value", "feature", col("ordinal").cast("int"), "row_count"
    )
    return Outputs(spark, output_dir).write_table("category_vocabulary", ordered)


def scaling_bounds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write the minimum and maximum of every scaled feature, labelled with the job that scales it."""
    tables = Tables(spark, data_dir)
    raw_deals = tables.read("opportunities")
    unscaled_properties, deal_bounds = run_concurrently(
        spark,
        lambda: properties.unscaled_properties(tables.read("properties")),
        lambda: _compute_deal_bounds(deals.read_links(tables), raw_deals),
    )
    bounds_by_job = {
        "account_features": AccountFit.of(tables.read("accounts")).bounds,
        "opportunity_features": bounds_table(
            opportunities.unscaled_deals(raw_deals), opportunities.SCALED_COLUMNS
        ),
        "property_features": bounds_table(unscaled_properties, PROPERTY_MEASURES),
        "deal_features": deal_bounds,
    }
    labelled_bounds = (
        bounds.select(lit(job).alias("job"), "*")
        for job, bounds in bounds_by_job.items()
    )
    return Outputs(spark, output_dir).write_table(
        "scaling_bounds", reduce(DataFrame.unionByName, labelled_bounds)
    )


def _compute_deal_bounds(links: DataFrame, raw_deals: DataFrame) -> DataFrame:
    """Compute the deal profile bounds, including categories found only in unlinked deals, whose counts are all 0."""
    profile = materialise(deals.build_deal_profile(links, raw_deals))
    property_count = profile.filter(col("feature") == deals.LINKS).count()
    base_features = literal_rows(links.sparkSession, "feature", deals.ALWAYS_PRESENT)
    features = (
        fit_vocabulary(raw_deals, opportunities.CATEGORIES)
        .select("feature")
        .unionByName(base_features)
    )
    bounds = features.join(deals.profile_bounds(profile), "feature", "left").fillna(
        {"value_count": property_count}
    )
    return bounds.fillna(0.0) if property_count else bounds
