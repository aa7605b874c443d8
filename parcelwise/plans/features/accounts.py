"""Account similarity features: ten boolean flags, ten scaled numeric columns and the investor type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from parcelwise.functions.numbers import log1p, power
from parcelwise.operators import cleaning, encoding, scaling
from parcelwise.operators.joins import broadcast_if_small, cross_join_labels
from parcelwise.operators.similarity.vectors import vector_table
from parcelwise.plans.features.undeclared import (
    select_with_undeclared,
    undeclared_entries,
    undeclared_features,
)
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.schemas import ACCOUNT_COUNTS, ACCOUNT_FLAGS, SERVICE_ROLES
from parcelwise.sources.tables import Tables
from parcelwise.stages import run_concurrently, stage

# Derived from the raw counts, before those are transformed.
DIFFERENCES = {
    "non_actives": ("activity_count", "active_deals"),
    "number_of_failed_deals_as_client": (
        "num_deals_as_client",
        "number_of_won_deals_as_client",
    ),
}

# Transforms that reduce the skewness of each count.
TRANSFORMS = {
    "active_deals": log1p,
    "activity_count": power(1 / 3),
    "num_deals_as_client": power(2 / 3),
    "num_deals_as_investor": power(1 / 3),
    "number_of_related_deals": log1p,
    "number_of_won_deals_as_client": power(2 / 3),
    "number_of_properties": log1p,
    "number_of_related_properties": log1p,
}

NUMBERS = (*ACCOUNT_COUNTS, *DIFFERENCES)
RAW_COLUMNS = ("investor_type", *ACCOUNT_COUNTS, *ACCOUNT_FLAGS)
ENCODED_COLUMNS = ("indicator", *NUMBERS, *ACCOUNT_FLAGS)


def unscaled_accounts(accounts: DataFrame) -> DataFrame:
    """Apply the stateless steps: encode flags as 0/1, derive the differences and transform the counts."""
    return (
        accounts.transform(cleaning.project, drop=SERVICE_ROLES)
        .transform(encoding.encode_booleans, ACCOUNT_FLAGS)
        .transform(cleaning.derive_differences, DIFFERENCES)
        .transform(cleaning.transform_columns, TRANSFORMS)
    )


class AccountFit:
    """Investor type vocabulary and scaling bounds, fitted on one accounts table and applicable to any account rows."""

    def __init__(self, vocabulary: DataFrame, bounds: DataFrame):
        self.vocabulary = vocabulary
        self.bounds = bounds

    @classmethod
    def of(cls, accounts: DataFrame) -> AccountFit:
        vocabulary = encoding.fit_vocabulary(accounts, ["investor_type"])
        return cls(
            vocabulary, scaling.bounds_table(unscaled_accounts(accounts), NUMBERS)
        )

    @classmethod
    def stored(cls, tables: Tables, outputs: Outputs) -> AccountFit:
        """Load the fit from the output directory. Read the accounts and persist a new fit only if none exists."""
        if outputs.current("account_bounds") is None:
            fit = cls.of(tables.read("accounts"))
            outputs.write_table("account_vocabulary", fit.vocabulary)
            outputs.write_table("account_bounds", fit.bounds)
        return cls(
            outputs.read_table("account_vocabulary"),
            outputs.read_table("account_bounds"),
        )

    @stage
    def indicators(self) -> DataFrame:
        """Lookup table from each known `investor_type` to its `indicator`, with no limit on cardinality."""
        return broadcast_if_small(
            self.vocabulary.select("value", "feature").toDF(
                "investor_type", "indicator"
            )
        )

    @stage
    def _bounds(self) -> dict[str, scaling.Bounds]:
        return scaling.collect_bounds(self.bounds)

    def scale(self, accounts: DataFrame) -> DataFrame:
        """Return the flags and scaled numeric features, leaving the investor type as a string."""
        return scaling.apply_bounds(unscaled_accounts(accounts), self._bounds)

    def encode(self, accounts: DataFrame) -> DataFrame:
        """Apply `scale` and add `indicator` and `unseen_type`. Out-of-vocabulary investor types become null."""
        scaled, indicators = run_concurrently(
            accounts.sparkSession, lambda: self.scale(accounts), lambda: self.indicators
        )
        in_vocabulary = col("indicator").isNotNull()
        return scaled.join(indicators, "investor_type", "left").withColumns(
            {
                "unseen_type": col("investor_type").isNotNull() & ~in_vocabulary,
                "investor_type": when(in_vocabulary, col("investor_type")),
            }
        )

    def feature_rows(self, encoded: DataFrame) -> DataFrame:
        """Unpivot to one row per account and feature, with a dense one-hot encoding of the investor type."""
        numeric_columns = (*ACCOUNT_FLAGS, *NUMBERS)
        indicator_names = self.indicators.select(col("indicator").alias("feature"))
        one_hot_rows = cross_join_labels(encoded, indicator_names).selectExpr(
            "id_accs", "feature", "double(feature <=> indicator)"
        )
        extra_entries = undeclared_entries(encoded, numeric_columns)
        return encoding.feature_rows(
            encoded, "id_accs", numeric_columns, extra_entries
        ).union(one_hot_rows)


def account_vectors(scaled: DataFrame) -> DataFrame:
    """Build account vectors. Flags come first because they dominate the correlation and searches sort in column order."""
    extra_features = undeclared_features(scaled, NUMBERS).values()
    return vector_table(
        scaled, "id_accs", (*ACCOUNT_FLAGS, *NUMBERS), ["investor_type"], extra_features
    )


def publish_account_features(accounts: DataFrame, outputs: Outputs) -> DataFrame:
    fit = AccountFit.of(accounts)
    encoded = select_with_undeclared(
        fit.encode(accounts), ["id_accs", *ENCODED_COLUMNS]
    )
    return fit.feature_rows(outputs.write_table("account_features", encoded))


def account_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode every account. Writes one row per account and returns one row per account and feature."""
    return publish_account_features(
        Tables(spark, data_dir).read("accounts"), Outputs(spark, output_dir)
    )


def apply_account_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each inserted or updated account version with the persisted fit, without refitting or clipping.

    The first run against an output directory creates the fit. To refit, use a new directory.
    """
    tables = Tables(spark, data_dir)
    fit = AccountFit.stored(tables, Outputs(spark, output_dir))
    versions = tables.read("account_changes").filter(~col("deleted")).distinct()
    return fit.encode(versions).select(
        "change_id", "id_accs", "unseen_type", *ENCODED_COLUMNS
    )


def enrich_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join account features onto the target list, keeping rows that match no account."""
    tables = Tables(spark, data_dir)
    accounts = tables.read("accounts")
    encoded = AccountFit.of(accounts).encode(accounts).withColumn("known", lit(True))
    enriched = tables.read("targets").join(encoded, "id_accs", "left")
    return enriched.select(
        "id_accs", col("known").isNotNull().alias("known"), *ENCODED_COLUMNS
    )
