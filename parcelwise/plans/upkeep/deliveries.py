"""Incremental CSV ingestion: parse raw records, quarantine invalid ones and upsert the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, expr, size, transform, when
from pyspark.sql.types import StructType

from parcelwise.functions import csv_text
from parcelwise.operators.cleaning import null_non_finite
from parcelwise.operators.joins import upsert
from parcelwise.operators.ranking import latest_per_key
from parcelwise.plans.features import deals, opportunities
from parcelwise.plans.features.properties import is_usable
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.schemas import SCHEMAS
from parcelwise.sources.tables import Tables
from parcelwise.stages import run_concurrently
from parcelwise.workspace import materialise

RAW_TABLES = {"opportunities": "opportunity_csv", "properties": "property_csv"}
ORIGINAL_PROFILE = "original_deal_profile"


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV records, skipping headers. The first column of `schema` is the key, which must not be null.

    Returns `record_no`, `file_name`, `status` (`ok`, `malformed` or `bad_value`), the typed columns of valid
    records, and the raw `csv_text` of invalid ones.
    """
    key = schema.names[0]
    fields = csv_text.split_record(col("csv_text"), len(schema))
    tokenised = records.filter(~col("csv_text").startswith(f"{key},")).withColumn(
        "texts",
        transform(
            fields,
            lambda field: csv_text.normalise_nulls(csv_text.unquote_field(field)),
        ),
    )
    raw_cols = {name: col("texts")[index] for index, name in enumerate(schema.names)}
    typed = tokenised.withColumns(
        {
            field.name: csv_text.try_cast_strict(raw_cols[field.name], field.dataType)
            for field in schema
        }
    )
    non_null_count = expr(
        " + ".join(f"int(`{name}` IS NOT NULL)" for name in schema.names)
    )
    status = (
        when(col("texts").isNull(), "malformed")
        .when(
            col(key).isNull() | (non_null_count < size(array_compact("texts"))),
            "bad_value",
        )
        .otherwise("ok")
    )
    is_valid = col("status") == "ok"
    return typed.withColumn("status", status).select(
        "record_no",
        "file_name",
        when(~is_valid, col("csv_text")).alias("csv_text"),
        "status",
        *(when(is_valid, col(name)).alias(name) for name in schema.names),
    )


def ingest(tables: Tables, outputs: Outputs, table: str) -> DataFrame:
    """Parse a table's raw CSV records and write `delivered_<table>` and `quarantined_<table>`."""
    parsed = materialise(parse_records(tables.read(RAW_TABLES[table]), SCHEMAS[table]))
    is_valid = col("status") == "ok"
    outputs.write_table(
        f"delivered_{table}",
        parsed.filter(is_valid).select("record_no", *SCHEMAS[table].names),
    )
    outputs.write_table(
        f"quarantined_{table}",
        parsed.filter(~is_valid).select("record_no", "file_name", "csv_text", "status"),
    )
    return parsed.drop("file_name", "csv_text")


def get_latest_records(tables: Tables, outputs: Outputs, table: str) -> DataFrame:
    """Ingest a table's raw records and return the latest valid one per key, ignoring any later invalid ones."""
    valid_records = (
        ingest(tables, outputs, table).filter(col("status") == "ok").drop("status")
    )
    return materialise(
        latest_per_key(valid_records, SCHEMAS[table].names[:1], ["record_no"])
    )


def ingest_opportunity_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw deal records, whose header has a duplicate name, into typed rows and quarantine invalid ones."""
    return ingest(Tables(spark, data_dir), Outputs(spark, output_dir), "opportunities")


def ingest_property_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw property records into typed rows and quarantine invalid ones."""
    return ingest(Tables(spark, data_dir), Outputs(spark, output_dir), "properties")


def merge_property_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming records into the properties table, and flag rows that are still complete enough to use."""
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    properties = null_non_finite(tables.read("properties"))
    merged = upsert(
        properties, get_latest_records(tables, outputs, "properties"), "id_props"
    )
    return outputs.write_table(
        "merged_properties", merged.withColumn("kept", is_usable(properties))
    )


def merge_into_profile(
    profile: DataFrame, links: DataFrame, base_deals: DataFrame, updates: DataFrame
) -> DataFrame:
    """Update a deal profile, recomputing only the properties linked to a deal in `updates`."""
    affected = materialise(
        links.join(updates, "id_deals", "left_semi").select("id_props").distinct()
    )
    merged = materialise(
        upsert(base_deals, updates, "id_deals").select(*opportunities.RAW_COLUMNS)
    )
    recomputed = deals.build_deal_profile(links.join(affected, "id_props"), merged)
    return profile.join(affected, "id_props", "left_anti").unionByName(recomputed)


def merge_deal_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored deal profile with deals that were revised or arrived after their links.

    The first run in an output directory stores a baseline profile of the original tables. Later runs reuse it and
    recompute only the properties affected by the incoming records.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    links = deals.read_links(tables)
    base_deals = tables.read("opportunities")

    def get_or_create_baseline() -> DataFrame:
        if outputs.current(ORIGINAL_PROFILE):
            return outputs.read_table(ORIGINAL_PROFILE)
        return outputs.write_table(
            ORIGINAL_PROFILE, deals.build_deal_profile(links, base_deals)
        )

    before, updates = run_concurrently(
        spark,
        get_or_create_baseline,
        lambda: get_latest_records(tables, outputs, "opportunities"),
    )
    after = outputs.write_table(
        "deal_profile", merge_into_profile(before, links, base_deals, updates)
    )
    return after.join(
        before.withColumnRenamed("value", "old_value"), ["id_props", "feature"], "left"
    )
