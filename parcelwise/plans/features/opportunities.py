"""Deal-level features: close date, bid and categorical columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, dayofmonth, lit, month, when, year

from parcelwise.functions import dates
from parcelwise.operators import cleaning, encoding, scaling
from parcelwise.plans.features.undeclared import (
    select_with_undeclared,
    undeclared_entries,
)
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.tables import Tables
from parcelwise.workspace import materialise

CATEGORIES = ("fiscalquarter", "deal_type", "platform", "property_group")
RAW_COLUMNS = (
    "id_deals",
    "closedate",
    "best_initial_bid",
    "deal_update_flag",
    *CATEGORIES,
)
DATE_COLUMNS = ("closedate", "date_closed", "accounting_date")
NUMBERS = (
    "closedate_day",
    "closedate_month",
    "closedate_year",
    "best_initial_bid",
    "deal_update_flag",
)
SCALED_COLUMNS = ("closedate_year",)


def cleaned_deals(opportunities: DataFrame) -> DataFrame:
    """Return `id_deals`, the `NUMBERS` (year still unscaled) and the `CATEGORIES`. Missing bids default to 0."""
    return (
        select_with_undeclared(opportunities, RAW_COLUMNS)
        .transform(cleaning.parse_dates, ["closedate"])
        .transform(cleaning.split_dates, ["closedate"], scaled=True)
        .transform(cleaning.null_non_finite)
        .transform(cleaning.fill_constants, {"best_initial_bid": 0.0})
        .transform(encoding.encode_booleans)
    )


def unscaled_deals(opportunities: DataFrame) -> DataFrame:
    """Return the `cleaned_deals` with their categories one-hot encoded as sparse `indicators`."""
    return encoding.sparse_one_hot(cleaned_deals(opportunities), CATEGORIES)


def date_texts(opportunities: DataFrame) -> DataFrame:
    """Unpivot the three date columns into rows of `id_deals`, `date_column` and `text`."""
    return opportunities.unpivot("id_deals", list(DATE_COLUMNS), "date_column", "text")


def with_normalised_close_dates(opportunities: DataFrame) -> DataFrame:
    """Return the deal feature columns with the free-form `closedate` normalised to an ISO date or null."""
    parsed = cleaning.parse_free_form_date_column(opportunities, "closedate")
    normalised = parsed.withColumn("closedate", col("parsed_date").cast("string"))
    return materialise(select_with_undeclared(normalised, RAW_COLUMNS))


def publish_opportunity_features(
    opportunities: DataFrame, outputs: Outputs
) -> DataFrame:
    published = outputs.write_table(
        "opportunity_features",
        scaling.minmax_scale(unscaled_deals(opportunities), SCALED_COLUMNS),
    )
    extra_entries = concat(
        encoding.indicator_entries(), undeclared_entries(published, NUMBERS)
    )
    return encoding.feature_rows(published, "id_deals", NUMBERS, extra_entries)


def opportunity_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode every deal. Writes one row per deal and returns one row per deal and feature, omitting zero indicators."""
    return publish_opportunity_features(
        Tables(spark, data_dir).read("opportunities"), Outputs(spark, output_dir)
    )


def deal_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three date strings of each deal and extract unscaled and scaled date parts."""
    raw_dates = date_texts(Tables(spark, data_dir).read("opportunities"))
    date = col("parsed_date")
    status = (
        when(col("text").isNull(), "missing")
        .when(date.isNull(), "unreadable")
        .otherwise("ok")
    )
    return raw_dates.withColumn("parsed_date", dates.parse_date(col("text"))).select(
        "id_deals",
        "date_column",
        status.alias("status"),
        date,
        dayofmonth(date).alias("day"),
        month(date).alias("month"),
        year(date).alias("year"),
        dates.scaled_day(date).alias("day_scaled"),
        dates.scaled_month(date).alias("month_scaled"),
    )


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three dates of each head office and branch deal, regardless of format or language.

    See `cleaning.parse_free_form_date_column` for the output columns.
    """
    head_office_dates, branch_dates = (
        date_texts(Tables(spark, data_dir).read(table)).select(
            lit(table).alias("source_table"), "*"
        )
        for table in ("opportunities", "branch_opportunities")
    )
    return cleaning.parse_free_form_date_column(
        head_office_dates.union(branch_dates), "text"
    ).drop("text")
