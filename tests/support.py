"""Helpers for writing small input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from parcelwise.definitions import build_definition_sql
from parcelwise.sources.schemas import PROPERTY_MEASURES, SCHEMAS

NOON = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)

# Once an ID is added, this row has nine missing values, the maximum allowed for a valid property.
DEFAULT_PROPERTY = {
    **dict.fromkeys(PROPERTY_MEASURES, 1.0),
    **dict.fromkeys(["market", "county", "city", "class"], "?"),
    **dict.fromkeys(["id_deals", "size_units", "year_built"], 1),
}


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows of an input table to a single Parquet file. Omitted columns are set to null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write all input tables and return their directory. Tables with no rows supplied are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet" / "part-0.parquet",
            table_name,
            rows.get(table_name, []),
        )
    return str(folder)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for table_name in SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return connection


def run_reference_sql(data_dir: str | Path, job_name: str) -> pa.Table:
    """Run a job's SQL definition in DuckDB and return the result."""
    return connect_duckdb(data_dir).sql(build_definition_sql(job_name)).to_arrow_table()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return _sort_rows(map(tuple, df.collect()))


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = _normalise_types(actual_df.toArrow()), _normalise_types(expected)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    actual_rows, expected_rows = (
        _sort_rows(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, left, right)
        ), f"{actual.schema.names}: got {left}, wanted {right}"
    assert len(actual_rows) == len(expected_rows)


def _normalise_types(table: pa.Table) -> pa.Table:
    def normalise_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_list(data_type):
            return pa.list_(data_type.value_type)
        return (
            pa.timestamp("us", "UTC") if pa.types.is_timestamp(data_type) else data_type
        )

    return table.cast(
        pa.schema((field.name, normalise_type(field.type)) for field in table.schema)
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right
