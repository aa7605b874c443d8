"""Merge the account change feed and monitor the resulting feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, rint

from parcelwise.operators.joins import upsert
from parcelwise.operators.ranking import latest_per_key
from parcelwise.plans.features.accounts import AccountFit
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.schemas import SCHEMAS
from parcelwise.sources.tables import Tables

# Select the latest change per account by timestamp, breaking ties by last arrival.
CHANGE_ORDER = ("changed_at", "change_id")


def merge_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each account's latest change as an upsert or delete, adding `state` and `change_id`."""
    key, *attributes = SCHEMAS["accounts"].names
    merged = upsert(
        accounts.select(key, *attributes),
        latest_per_key(changes, [key], CHANGE_ORDER),
        key,
    )
    return merged.filter("deleted IS NOT TRUE").select(
        key, "state", "change_id", *attributes
    )


def merged_accounts(tables: Tables) -> DataFrame:
    return merge_changes(tables.read("accounts"), tables.read("account_changes"))


def upsert_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply inserts, updates and deletes from the account change feed, handling late and duplicate changes."""
    return Outputs(spark, output_dir).write_table(
        "merged_accounts", merged_accounts(Tables(spark, data_dir))
    )


def account_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare features before and after the changes, using the original fit, to check whether a refit is needed."""
    tables = Tables(spark, data_dir)
    accounts = tables.read("accounts")
    fit = AccountFit.of(accounts)

    def summarise(df: DataFrame, stage: str) -> DataFrame:
        return (
            fit.feature_rows(fit.encode(df))
            .groupBy("feature")
            .agg(
                avg("value").alias(f"mean_{stage}"),
                count_if(col("value").isNull()).alias(f"nulls_{stage}"),
                count_if(~rint(col("value") * 1e9).between(0, 1e9)).alias(
                    "out_of_range"
                ),
            )
        )

    before = summarise(accounts, "before").drop("out_of_range")
    after = summarise(merged_accounts(tables), "after")
    return (
        before.join(after, "feature", "left")
        .fillna(0, ["nulls_after", "out_of_range"])
        .select(
            "feature",
            "mean_before",
            "mean_after",
            "nulls_before",
            "nulls_after",
            "out_of_range",
        )
    )
