"""Streaming job that updates interaction weights from property purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from parcelwise.plans.catalogue import build_catalogue
from parcelwise.plans.recommend.book import (
    ACCOUNT_PROPERTY_KEY,
    get_non_target_accounts,
)
from parcelwise.plans.recommend.settings import Settings
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.tables import Tables
from parcelwise.streaming.sinks import (
    FILES_PER_BATCH,
    UpsertTable,
    process_available_batches,
)
from parcelwise.workspace import materialise


def stream_interaction_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert interaction weights for non-target accounts as purchases arrive, with no lateness cutoff.

    Purchases are aggregated per account-property pair before joining the static tables, so even a hot pair
    contributes only one row.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    catalogue = materialise(build_catalogue(tables).select("id_props"))
    non_target_accounts = materialise(get_non_target_accounts(tables))
    weights = (
        tables.stream("account_properties", files_per_batch)
        .dropna(subset=ACCOUNT_PROPERTY_KEY)
        .groupBy(*ACCOUNT_PROPERTY_KEY)
        .agg(
            count("*").alias("holdings"),
            F.min("acquired_at").alias("first_acquired"),
            F.max("acquired_at").alias("last_acquired"),
        )
        .select(
            *ACCOUNT_PROPERTY_KEY,
            Settings().weight(),
            "first_acquired",
            "last_acquired",
        )
    )
    table = UpsertTable(
        outputs, "interaction_weights", weights.schema, ACCOUNT_PROPERTY_KEY
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            batch_df.join(catalogue, "id_props").join(non_target_accounts, "id_accs"),
            batch_id,
        )

    process_available_batches(weights, outputs, "interaction_weights", write_batch)
    return table.read()
