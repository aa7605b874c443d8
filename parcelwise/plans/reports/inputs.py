"""Data quality reports for the input tables and feature preprocessing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    when,
)

from parcelwise.functions.numbers import total
from parcelwise.operators.cleaning import transform_columns
from parcelwise.operators.imputation import impute_hierarchical
from parcelwise.operators.profiling import moments
from parcelwise.plans.features import accounts, properties
from parcelwise.sources.schemas import PROPERTY_MEASURES
from parcelwise.sources.tables import Tables
from parcelwise.workspace import materialise

# (child table, foreign key column, parent table). The column has the same name in both tables.
FOREIGN_KEYS = (
    ("account_properties", "id_accs", "accounts"),
    ("targets", "id_accs", "accounts"),
    ("account_properties", "id_props", "properties"),
    ("deal_properties", "id_props", "properties"),
    ("deal_properties", "id_deals", "opportunities"),
)


def link_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity before a run, reporting null foreign keys, orphans and key skew."""
    tables = Tables(spark, data_dir)
    return reduce(
        DataFrame.unionByName,
        (_check_foreign_key(tables, *foreign_key) for foreign_key in FOREIGN_KEYS),
    )


def _check_foreign_key(
    tables: Tables, child_table: str, column: str, parent_table: str
) -> DataFrame:
    child_keys = tables.read(child_table, [column]).withColumn("is_key", lit(False))
    parent_keys = tables.read(parent_table, [column]).withColumn("is_key", lit(True))
    key_counts = (
        child_keys.union(parent_keys)
        .groupBy(column)
        .agg(count_if(~col("is_key")).alias("rows"), bool_or("is_key").alias("known"))
    )
    row_count = col("rows")
    is_null = col(column).isNull()
    is_orphan = ~is_null & ~col("known")
    return key_counts.agg(
        lit(f"{child_table}.{column}").alias("reference"),
        total(row_count).alias("row_count"),
        total(when(is_null, row_count)).alias("null_rows"),
        total(when(is_orphan, row_count)).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
        count_if(row_count == 0).alias("unused_keys"),
        coalesce(F.max(when(~is_null, row_count)), lit(0)).alias("top_key_rows"),
    )


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report imputed value counts per stage and the mean before and after, by property type and measure."""
    snapshot = array(*PROPERTY_MEASURES)
    df = properties.usable_properties(
        Tables(spark, data_dir).read("properties")
    ).withColumn("raw", snapshot)
    for stage, group in (
        ("fine", properties.FINE_GROUP),
        ("coarse", properties.COARSE_GROUP),
    ):
        df = impute_hierarchical(df, PROPERTY_MEASURES, [group]).withColumn(
            stage, snapshot
        )
    df = properties.fill_from_donor_type(materialise(df))
    df = df.withColumns({"final": snapshot, "measure": lit(list(PROPERTY_MEASURES))})
    return (
        df.select(
            "property_type_1",
            inline(arrays_zip("measure", "raw", "fine", "coarse", "final")),
        )
        .groupBy("property_type_1", "measure")
        .agg(
            count("raw").alias("given"),
            (count("fine") - count("raw")).alias("filled_fine"),
            (count("coarse") - count("fine")).alias("filled_coarse"),
            (count("final") - count("coarse")).alias("filled_other"),
            (count("*") - count("final")).alias("still_null"),
            avg("raw").alias("mean_before"),
            avg("final").alias("mean_after"),
        )
    )


def transform_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the skewness of account counts and property measures before and after log and power transforms."""
    tables = Tables(spark, data_dir)
    sources = (
        (tables.read("accounts"), accounts.TRANSFORMS),
        (
            properties.imputed_properties(tables.read("properties")),
            properties.TRANSFORMS,
        ),
    )
    stats = (
        moments(df, list(transforms)).withColumn("stage", lit(stage))
        for raw, transforms in sources
        for stage, df in (
            ("before", raw),
            ("after", transform_columns(raw, transforms)),
        )
    )
    columns = ("feature", "stage", "value_count", "mean", "stddev", "skewness")
    return reduce(DataFrame.unionByName, stats).select(*columns)
