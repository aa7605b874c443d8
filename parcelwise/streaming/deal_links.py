"""Streaming jobs that clean deal links and track the properties with the most deal links per month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, trunc, when

from parcelwise.functions.dates import is_more_than_days_after, utc_date
from parcelwise.operators.joins import flag_members
from parcelwise.operators.ranking import top_per_group
from parcelwise.plans.catalogue import (
    FALLBACK_LENGTH,
    popularity_order,
    build_catalogue,
)
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.tables import Tables
from parcelwise.streaming.sinks import (
    FILES_PER_BATCH,
    AppendTable,
    UpsertTable,
    process_available_batches,
)
from parcelwise.workspace import materialise

MAX_DELAY_DAYS = 30


def is_late() -> Column:
    """Flag late rows by their own timestamps rather than a watermark, so the result is independent of batching."""
    return is_more_than_days_after(col("received_at"), col("linked_at"), MAX_DELAY_DAYS)


def with_status(links: DataFrame, deal_ids: DataFrame) -> DataFrame:
    status = (
        when(
            col("id_deals").isNull()
            | col("id_props").isNull()
            | col("linked_at").isNull(),
            "incomplete",
        )
        .when(~col("matched"), "unknown_deal")
        .when(is_late(), "late")
        .otherwise("ok")
    )
    return flag_members(links, deal_ids, "matched").select(
        *links.columns, status.alias("status")
    )


def stream_clean_deal_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest and deduplicate deal links, quarantining incomplete, unmatched and late ones.

    Duplicates can arrive arbitrarily late, so seen IDs are kept in the state store indefinitely.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    deal_ids = tables.read("opportunities", ["id_deals"])
    links = tables.stream("deal_properties", files_per_batch).dropDuplicates(["id"])
    schema = with_status(links, deal_ids).schema
    clean_table, quarantine_table = (
        AppendTable(outputs, name, schema)
        for name in ("clean_links", "quarantined_links")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        classified_links = with_status(batch_df, deal_ids)
        clean_table.write(classified_links.filter(col("status") == "ok"), batch_id)
        quarantine_table.write(classified_links.filter(col("status") != "ok"), batch_id)

    process_available_batches(links, outputs, "clean_links", write_batch)
    return clean_table.read().unionByName(quarantine_table.read())


def stream_monthly_popularity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert link counts per month and catalogue property, ignoring late links, and return each month's top two."""
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    catalogue = materialise(build_catalogue(tables).select("id_props"))
    counts = (
        tables.stream("deal_properties", files_per_batch)
        .filter(col("id_props").isNotNull() & ~is_late())
        .groupBy(trunc(utc_date(col("linked_at")), "month").alias("month"), "id_props")
        .agg(count("*").alias("freq"))
    )
    table = UpsertTable(outputs, "monthly_counts", counts.schema, ["month", "id_props"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df.join(catalogue, "id_props"), batch_id)

    process_available_batches(counts, outputs, "monthly_counts", write_batch)
    top_properties = top_per_group(
        table.read(), ["month"], popularity_order(), FALLBACK_LENGTH
    )
    return top_properties.select("month", "id_props", "rank", "freq")
