"""Property features: drop sparse rows, impute missing values with group means, transform, scale and encode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from parcelwise.functions.codes import parse_prefixed_code
from parcelwise.functions.numbers import log1p, log1p_abs, power
from parcelwise.operators import cleaning, encoding, imputation, scaling
from parcelwise.plans.features.undeclared import (
    select_with_undeclared,
    undeclared_entries,
)
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.schemas import PROPERTY_MEASURES
from parcelwise.sources.tables import Tables
from parcelwise.workspace import materialise

# Maximum number of missing raw values for a property to be usable.
MAX_MISSING = 9

# Length of the prefix before the code in "Market 12", "County 345" and "City 1789".
PREFIX_LENGTHS = {"market": 7, "county": 7, "city": 5}

# Defaults for missing categorical values.
NOT_DEFINED_FILL_VALUES = {
    "building_status": "NotDefined",
    "property_type_1": "NotDefined",
}
UNKNOWN_MARKET = 258

# Impute from the fine group, then the coarse group. Two measures then fall back to the property type "Other".
FINE_GROUP = ("county", "building_status", "property_type_1")
COARSE_GROUP = ("building_status", "property_type_1")
DONOR_TYPE = "Other"
DONATED_MEASURES = ("occupancy_rate", "sale_amount__c")

# Transforms that reduce the skewness of each measure.
TRANSFORMS = {
    "num_buildings": log1p,
    "num_floors": log1p,
    "occupancy_rate": power(2 / 3),
    "price_per_sq_ft": log1p,
    "sale_amount__c": log1p,
    "size_acres": log1p_abs,
    "size_sf": log1p_abs,
}

CATEGORIES = (
    "county",
    "market",
    "region__c",
    "city",
    "building_status",
    "property_type_1",
    "class",
    "sale_status",
)
NUMBERS = ("portfolio", *PROPERTY_MEASURES)


def is_usable(properties: DataFrame) -> Column:
    """Return a predicate matching raw property rows with at most `MAX_MISSING` missing values."""
    return cleaning.missing_count(properties) <= MAX_MISSING


def market_code() -> Column:
    """Parse the numeric market code of a raw property, defaulting to `UNKNOWN_MARKET`."""
    return coalesce(
        parse_prefixed_code(col("market"), PREFIX_LENGTHS["market"]),
        lit(UNKNOWN_MARKET),
    ).alias("market")


def property_type() -> Column:
    """Return the type of a raw property, using the default fill value if it is null."""
    return coalesce(
        "property_type_1", lit(NOT_DEFINED_FILL_VALUES["property_type_1"])
    ).alias("property_type_1")


def usable_properties(properties: DataFrame) -> DataFrame:
    """Return the feature columns of usable properties, with integer location codes and measures not yet imputed."""
    return (
        cleaning.drop_sparse_rows(properties, MAX_MISSING)
        .transform(select_with_undeclared, ["id_props", *CATEGORIES, *NUMBERS])
        .transform(cleaning.null_non_finite)
        .transform(cleaning.extract_codes, PREFIX_LENGTHS)
        .transform(
            cleaning.fill_constants,
            {**NOT_DEFINED_FILL_VALUES, "market": UNKNOWN_MARKET},
        )
    )


def fill_from_donor_type(df: DataFrame) -> DataFrame:
    return imputation.impute_from_group(
        df, DONATED_MEASURES, col("property_type_1") == DONOR_TYPE
    )


def imputed_properties(properties: DataFrame) -> DataFrame:
    usable = materialise(usable_properties(properties))
    imputed = materialise(
        imputation.impute_hierarchical(
            usable, PROPERTY_MEASURES, [FINE_GROUP, COARSE_GROUP]
        )
    )
    return fill_from_donor_type(imputed)


def unscaled_properties(properties: DataFrame) -> DataFrame:
    return cleaning.transform_columns(
        encoding.encode_booleans(imputed_properties(properties)), TRANSFORMS
    )


def scaled_properties(properties: DataFrame) -> DataFrame:
    """Return `id_props`, the unencoded `CATEGORIES` and the fully preprocessed `NUMBERS`."""
    return scaling.minmax_scale(unscaled_properties(properties), PROPERTY_MEASURES)


def publish_property_features(properties: DataFrame, outputs: Outputs) -> DataFrame:
    encoded = encoding.sparse_one_hot(scaled_properties(properties), CATEGORIES)
    published = outputs.write_table("property_features", encoded)
    extra_entries = concat(
        encoding.indicator_entries(), undeclared_entries(published, NUMBERS)
    )
    return encoding.feature_rows(published, "id_props", NUMBERS, extra_entries)


def property_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode every usable property. Writes one row per property and returns long format, omitting zero indicators."""
    return publish_property_features(
        Tables(spark, data_dir).read("properties"), Outputs(spark, output_dir)
    )


def screen_sparse_properties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write usable and overly sparse properties to separate tables, and report each property's missing columns."""
    properties = Tables(spark, data_dir).read("properties")
    outputs = Outputs(spark, output_dir)
    outputs.write_table("kept_properties", properties.filter(is_usable(properties)))
    outputs.write_table("dropped_properties", properties.filter(~is_usable(properties)))
    return properties.select(
        "id_props",
        cleaning.missing_count(properties).alias("missing_count"),
        cleaning.missing_column_names(properties).alias("missing_columns"),
        is_usable(properties).alias("kept"),
    )


def property_location_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the market, county and city codes of every property, and count the malformed values."""
    non_null_count = sum(col(name).isNotNull().cast("int") for name in PREFIX_LENGTHS)
    raw_properties = (
        Tables(spark, data_dir).read("properties").withColumn("texts", non_null_count)
    )
    parsed = cleaning.extract_codes(raw_properties, PREFIX_LENGTHS)
    return parsed.select(
        "id_props", *PREFIX_LENGTHS, (col("texts") - non_null_count).alias("malformed")
    )


def property_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fine and coarse group means used to impute missing measures."""
    usable = usable_properties(Tables(spark, data_dir).read("properties"))
    fine_means = imputation.group_means(usable, FINE_GROUP, PROPERTY_MEASURES)
    imputed = imputation.fill_from_means(
        usable, fine_means, FINE_GROUP, PROPERTY_MEASURES
    )
    coarse_means = imputation.group_means(imputed, COARSE_GROUP, PROPERTY_MEASURES)
    return (
        fine_means.withColumn("level", lit("fine"))
        .unionByName(
            coarse_means.withColumn("level", lit("coarse")), allowMissingColumns=True
        )
        .select(
            "level",
            *FINE_GROUP,
            col(imputation.ROW_COUNT_COLUMN).alias("properties"),
            *PROPERTY_MEASURES,
        )
    )


def impute_property_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the missing measures of usable properties with the means of progressively coarser groups."""
    imputed = imputed_properties(Tables(spark, data_dir).read("properties"))
    return imputed.select("id_props", *COARSE_GROUP, *PROPERTY_MEASURES)
