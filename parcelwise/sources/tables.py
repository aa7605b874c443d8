"""Read a run's input tables from Parquet or from CSV files with a header."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import DataType, StructField, StructType

from parcelwise.functions.names import quoted
from parcelwise.sources.csv_files import CsvFiles
from parcelwise.sources.errors import InputError, require_columns
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.schemas import ID_COLUMNS, SCHEMAS, TEXT_TYPE, UNDECLARED
from parcelwise.sources.storage import HadoopPath


@dataclasses.dataclass(frozen=True)
class Tables:
    """Reads input tables using their declared schemas.

    `location` is either a directory containing each table as `<name>.parquet` or `<name>.csv`, or a mapping of table
    names to paths, which are read as CSV unless they end in `.parquet`. A table can be a single file or a directory.
    With `text_ids`, IDs are read as strings. With `undeclared`, columns outside the declared schema are passed through
    in the `UNDECLARED` struct.
    """

    spark: SparkSession
    location: str | Mapping[str, str]
    text_ids: bool = False
    undeclared: bool = False
    _opened: dict[str, CsvFiles | _TypedTable] = dataclasses.field(default_factory=dict)
    _further_fields: dict[str, list[StructField]] = dataclasses.field(
        default_factory=dict, init=False
    )

    def replacing(self, **dfs: DataFrame) -> Tables:
        """Return a copy in which the given DataFrames override the tables of the same name."""
        overrides = {
            name: _TypedTable(_flatten_undeclared(df), name) for name, df in dfs.items()
        }
        return dataclasses.replace(self, _opened=self._opened | overrides)

    def with_text_ids(self) -> Tables:
        return dataclasses.replace(self, text_ids=True)

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read `columns` (default: all) from a table. Raises `InputError` if any except `UNDECLARED` is missing."""
        schema = SCHEMAS[name]
        columns = columns or [*schema.names, UNDECLARED]
        string_id_fields = {
            column: StructField(column, TEXT_TYPE)
            for column in ID_COLUMNS
            if self.text_ids
        }
        fields = [
            string_id_fields.get(column, schema[column])
            for column in columns
            if column != UNDECLARED
        ]
        undeclared_fields = (
            self._undeclared_fields(name)
            if self.undeclared and UNDECLARED in columns
            else []
        )
        df = self._open(name).read(StructType(fields + undeclared_fields))
        if not undeclared_fields:
            return df
        undeclared_struct = struct(
            *(quoted(field.name) for field in undeclared_fields)
        ).alias(UNDECLARED)
        return df.select(*(field.name for field in fields), undeclared_struct)

    def keys_in_file_order(self, name: str, key: str, position: str) -> DataFrame:
        """Return a `position` column that sorts rows in file order, followed by the `key` column as a string."""
        return self._open(name).read(
            StructType([StructField(key, TEXT_TYPE)]), position
        )

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a Parquet table as a streaming file source."""
        path, is_parquet = self._find(name)
        if not is_parquet:
            raise InputError(
                f"Only a Parquet table can be read as a stream, which {path} is not"
            )
        parent_dir, separator, basename = path.rpartition("/")
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The braces make the path a glob, so the file source accepts a single file as well as a directory.
        return reader.parquet(f"{parent_dir}{separator}{{{basename}}}")

    def _open(self, name: str) -> CsvFiles | _TypedTable:
        if name not in self._opened:
            path, is_parquet = self._find(name)
            reader = (
                _TypedTable(self.spark.read.parquet(path), path)
                if is_parquet
                else CsvFiles(self.spark, path)
            )
            self._opened[name] = reader
        return self._opened[name]

    def _find(self, name: str) -> tuple[str, bool]:
        """Return a table's path and whether it is Parquet. A table being replaced resolves to its last version."""
        if isinstance(self.location, str):
            for file_format in ("parquet", "csv"):
                if path := Outputs(self.spark, self.location).current(
                    f"{name}.{file_format}"
                ):
                    return str(path), file_format == "parquet"
            raise InputError(
                f"The input {name} is missing: found no {self.location}/{name}.parquet or .csv"
            )
        if (
            name not in self.location
            or not (path := HadoopPath(self.spark, self.location[name])).exists()
        ):
            raise InputError(
                f"The input {name} is missing: found no {self.location.get(name, 'path for it')}"
            )
        return str(path), str(path).endswith(".parquet")

    def _undeclared_fields(self, name: str) -> list[StructField]:
        if name not in self._further_fields:
            reader = self._open(name)
            columns = [
                column for column in reader.columns if column not in SCHEMAS[name].names
            ]
            self._further_fields[name] = (
                list(map(StructField, columns, reader.types_of(columns)))
                if columns
                else []
            )
        return self._further_fields[name]


class _TypedTable:
    """Adapts an already typed DataFrame to the `CsvFiles` reader interface."""

    def __init__(self, df: DataFrame, origin: str):
        self._frame = df
        self._origin = origin
        self.columns = df.columns

    def read(self, schema: StructType, position: str | None = None) -> DataFrame:
        require_columns(self._origin, self.columns, schema.names)
        casts = (
            f"CAST({quoted(field.name)} AS {field.dataType.simpleString()})"
            for field in schema
        )
        position_expr = f"struct(input_file_name(), input_file_block_start(), monotonically_increasing_id()) AS {position}"
        return (
            self._frame.selectExpr(position_expr, *casts)
            if position
            else self._frame.selectExpr(*casts)
        )

    def types_of(self, columns: Sequence[str]) -> list[DataType]:
        return [self._frame.schema[column].dataType for column in columns]


def _flatten_undeclared(df: DataFrame) -> DataFrame:
    if UNDECLARED not in df.columns:
        return df
    return df.select(
        *(name for name in df.columns if name != UNDECLARED), f"{UNDECLARED}.*"
    )
