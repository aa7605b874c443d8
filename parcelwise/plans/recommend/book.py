"""Shared recommendation inputs: accounts, the property catalogue and holdings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    posexplode,
    sort_array,
    struct,
)

from parcelwise.plans.catalogue import most_popular, materialise_catalogue
from parcelwise.plans.features.accounts import RAW_COLUMNS
from parcelwise.plans.matching.accounts import AccountVectorSpace
from parcelwise.plans.matching.properties import PropertyVectorSpace
from parcelwise.sources.schemas import UNDECLARED
from parcelwise.sources.tables import Tables
from parcelwise.stages import run_concurrently, stage
from parcelwise.workspace import materialise

ACCOUNT_PROPERTY_KEY = ["id_accs", "id_props"]

# Columns to read from each table; None means all columns.
COLUMNS_READ = {
    "accounts": ["id_accs", *RAW_COLUMNS, UNDECLARED],
    "properties": None,
    "opportunities": ["id_deals"],
    "account_properties": ACCOUNT_PROPERTY_KEY,
    "deal_properties": ["id_deals", "id_props"],
}


def get_non_target_accounts(tables: Tables) -> DataFrame:
    """Return the ids of the accounts that are not in the target list."""
    return tables.read("accounts", ["id_accs"]).join(
        tables.read("targets"), "id_accs", "left_anti"
    )


class RecommendationContext:
    """Target-independent data shared by recommendation runs on the same tables."""

    def __init__(self, tables: Tables):
        self.tables = tables
        # Fail fast on a missing table or column, before any computation starts.
        run_concurrently(
            tables.spark,
            *(
                partial(tables.read, name, columns)
                for name, columns in COLUMNS_READ.items()
            ),
        )

    @stage
    def accounts(self) -> AccountVectorSpace:
        return AccountVectorSpace(self.tables)

    @stage
    def properties(self) -> PropertyVectorSpace:
        return PropertyVectorSpace.of(self.tables)

    @stage
    def catalogue(self) -> DataFrame:
        return materialise_catalogue(self.tables)

    @stage
    def purchases(self) -> DataFrame:
        """Raw account-property pairs, including duplicates.

        This is the largest input, so stages filter it before aggregating.
        """
        return self.tables.read("account_properties", ACCOUNT_PROPERTY_KEY)

    @stage
    def holdings(self) -> DataFrame:
        """Purchase counts (`holdings`) by `id_accs` and `id_props`, for known accounts and catalogue properties."""
        return materialise(self.count_holdings(self.purchases))

    def count_holdings(self, purchases: DataFrame) -> DataFrame:
        counts = purchases.groupBy(*ACCOUNT_PROPERTY_KEY).agg(
            count("*").alias("holdings")
        )
        return counts.join(self.catalogue.select("id_props"), "id_props").join(
            self.accounts.ids, "id_accs"
        )

    def popular_ids(self, k: int) -> Column:
        """Return the ids of the `k` most popular properties as a single array in rank order."""
        sorted_by_freq = sort_array(collect_list(struct(-col("freq"), "id_props")))
        return most_popular(self.catalogue, k).agg(sorted_by_freq["id_props"]).scalar()

    def offer_popular(self, accounts: DataFrame, k: int) -> DataFrame:
        """Pair each row of `accounts` with the `k` most popular properties, adding `id_props` and `rank`."""
        with_popular = accounts.withColumn("popular", self.popular_ids(k))
        exploded = with_popular.select(
            *accounts.columns, posexplode("popular").alias("rank", "id_props")
        )
        return exploded.withColumn("rank", col("rank") + 1)
