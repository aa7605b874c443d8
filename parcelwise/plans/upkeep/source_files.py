"""Load the six CSV inputs into typed tables, and convert third-party exports to standard CSV."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from parcelwise.operators.profiling import column_profile
from parcelwise.sources.csv_files import CsvFiles
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.schemas import JOB_INPUTS, SCHEMAS
from parcelwise.sources.tables import Tables
from parcelwise.workspace import materialise


def load_typed_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the six inputs with their declared schemas, write them as Parquet and profile each column.

    All headers are validated before anything is written. The output directory can be used as input to any other job.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    inputs = {name: tables.read(name) for name in JOB_INPUTS}
    profiles = (
        column_profile(outputs.write_table(f"{name}.parquet", df)).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in inputs.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def standardise_export(
    spark: SparkSession, export: str, table: str, destination: str
) -> DataFrame:
    """Convert a third-party export of `table` to a single RFC 4180 file, preserving record order.

    The export may have a byte order mark, CRLF line endings, blank lines, bare quotes and a duplicate column name.
    Returns the typed rows with a 1-based `record_no`. A rerun overwrites the entire `destination` file.
    """
    schema = SCHEMAS[table]
    records = materialise(CsvFiles(spark, export).read(schema, position="record_no"))
    output_dir, _, file_name = destination.rpartition("/")
    Outputs(spark, output_dir or ".").write_csv_file(
        file_name, records, schema.names, ["record_no"]
    )
    return records
