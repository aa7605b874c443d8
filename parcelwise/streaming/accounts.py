"""Streaming job that updates account features from account changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from parcelwise.plans.features.accounts import ENCODED_COLUMNS, RAW_COLUMNS, AccountFit
from parcelwise.plans.upkeep.accounts import CHANGE_ORDER
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.tables import Tables
from parcelwise.streaming.sinks import (
    FILES_PER_BATCH,
    UpsertTable,
    process_available_batches,
)


def stream_account_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the features of each changed account, using the encoder fitted and saved by the first run.

    The state store keeps each account's latest change, including deletes, so a late-arriving older change cannot
    overwrite it.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    encoder = AccountFit.stored(tables, outputs)
    latest_changes = (
        tables.stream("account_changes", files_per_batch)
        .dropDuplicates(["change_id"])
        .groupBy("id_accs")
        .agg(
            F.max(struct(*CHANGE_ORDER, "deleted", *RAW_COLUMNS)).alias("winner"),
            count("*").alias("versions"),
        )
        .select("id_accs", "versions", "winner.*")
    )

    def encode(changes: DataFrame) -> DataFrame:
        return encoder.encode(changes).select(
            "id_accs", "change_id", "versions", *ENCODED_COLUMNS, "deleted"
        )

    table = UpsertTable(
        outputs, "current_account_features", encode(latest_changes).schema, ["id_accs"]
    )
    process_available_batches(
        latest_changes,
        outputs,
        "current_account_features",
        lambda batch_df, batch_id: table.upsert(encode(batch_df), batch_id),
    )
    return table.read().drop("deleted")
