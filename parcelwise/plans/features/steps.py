"""Individual preprocessing steps, each run on a full input table so that its output can be inspected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelwise.functions.numbers import log1p
from parcelwise.operators import cleaning, encoding, scaling
from parcelwise.plans.features import accounts, deals, opportunities, properties
from parcelwise.sources.schemas import ACCOUNT_COUNTS, ACCOUNT_FLAGS, SERVICE_ROLES
from parcelwise.sources.tables import Tables


def accounts_without_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the service role columns, leaving the account columns used to build features."""
    return cleaning.project(
        Tables(spark, data_dir).read("accounts"), drop=SERVICE_ROLES
    )


def account_flag_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each account's flags as 1, 0 or null."""
    return encoding.encode_booleans(
        Tables(spark, data_dir).read("accounts", ["id_accs", *ACCOUNT_FLAGS])
    )


def account_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's activity count minus active deals, and its client deals minus those won."""
    derived = cleaning.derive_differences(
        Tables(spark, data_dir).read("accounts"), accounts.DIFFERENCES
    )
    return derived.select("id_accs", *accounts.DIFFERENCES)


def account_logarithms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log1p-transformed account counts, before scaling."""
    return _transformed_counts(spark, data_dir, logarithms=True)


def account_powers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the power-transformed account counts, before scaling."""
    return _transformed_counts(spark, data_dir, logarithms=False)


def _transformed_counts(
    spark: SparkSession, data_dir: str, logarithms: bool
) -> DataFrame:
    transforms = {
        name: transform
        for name, transform in accounts.TRANSFORMS.items()
        if (transform is log1p) == logarithms
    }
    return cleaning.transform_columns(
        Tables(spark, data_dir).read("accounts", ["id_accs", *transforms]), transforms
    )


def scaled_account_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the raw account counts to [0, 1], skipping the log and power transforms."""
    return scaling.minmax_scale(
        Tables(spark, data_dir).read("accounts", ["id_accs", *ACCOUNT_COUNTS]),
        ACCOUNT_COUNTS,
    )


def drop_sparse_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw properties with too many missing values, and replace NaN and infinite values with null."""
    usable = cleaning.drop_sparse_rows(
        Tables(spark, data_dir).read("properties"), properties.MAX_MISSING
    )
    return cleaning.null_non_finite(usable)


def property_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorical columns of usable properties, with defaults for a missing status, type or market."""
    usable = properties.usable_properties(Tables(spark, data_dir).read("properties"))
    return usable.select("id_props", *properties.CATEGORIES)


def deal_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per deal with its three date columns parsed."""
    raw_dates = Tables(spark, data_dir).read(
        "opportunities", ["id_deals", *opportunities.DATE_COLUMNS]
    )
    return cleaning.parse_dates(raw_dates, opportunities.DATE_COLUMNS)


def deal_indicator_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each deal with a 0/1 column per category value, for tools that require a dense matrix."""
    categories = Tables(spark, data_dir).read(
        "opportunities", ["id_deals", *opportunities.CATEGORIES]
    )
    return encoding.one_hot(categories, opportunities.CATEGORIES)


def matched_deal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the deal profile aggregates: each link to a known deal, with its bid and update flag."""
    tables = Tables(spark, data_dir)
    linked_deals = deals.join_links_to_deals(
        deals.read_links(tables), tables.read("opportunities")
    )
    return linked_deals.select("id_deals", "id_props", deals.MEAN_BID, deals.UPDATES)
