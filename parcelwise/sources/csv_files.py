"""Read and write CSV files with headers so that values round-trip losslessly."""

from __future__ import annotations

import csv
import io
from collections import Counter
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_format,
    explode,
    format_string,
    lit,
    raise_error,
    replace,
    trim,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from parcelwise.functions import csv_text
from parcelwise.functions.names import quoted
from parcelwise.operators.cleaning import null_non_finite
from parcelwise.sources.csv_records import CsvRecords, read_lines
from parcelwise.sources.errors import InputError, require_columns
from parcelwise.sources.storage import HadoopPath
from parcelwise.stages import stage

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"

# Spark validates a record's field count only when column pruning is disabled.
_STRICT_OPTIONS = {
    "mode": "FAILFAST",
    "columnPruning": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new CSV directory. Nulls are written as `NULL`, since a row with one empty field is a blank line."""
    writer = df.write.options(**DIALECT).partitionBy(*partition_by)
    writer.csv(path, header=True, nullValue="NULL", timestampFormat=TIMESTAMP_FORMAT)


def write_csv_file(
    df: DataFrame, columns: Sequence[str], order: Sequence[str], path: HadoopPath
) -> None:
    """Write `columns` to a single new RFC 4180 file with a header, sorted by `order`. Nulls become empty fields."""

    def to_string(name: str) -> Column:
        value = col(quoted(name))
        is_timestamp = df.schema[name].dataType == TimestampType()
        return (
            date_format(value, TIMESTAMP_FORMAT)
            if is_timestamp
            else value.cast("string")
        )

    header = io.StringIO()
    csv.writer(header, lineterminator="").writerow(columns)
    write_text_file(
        header.getvalue(),
        df.orderBy(*order).select(csv_text.join_record(*map(to_string, columns))),
        path,
    )


def write_text_file(header: str, lines: DataFrame, path: HadoopPath) -> None:
    """Write sorted lines to one new file with CRLF endings. Part files are written in parallel, then concatenated."""
    parts_dir = path.sibling("parts")
    lines.write.text(str(parts_dir), compression="none", lineSep="\r\n")
    part_names = (name for name in parts_dir.children() if name.startswith("part-"))
    sorted_names = sorted(part_names, key=lambda name: int(name.split("-")[1]))
    (parts_dir / "whole").write_text(f"{header}\r\n")
    (parts_dir / "whole").joined_with(
        [parts_dir / name for name in sorted_names]
    ).move_to(path)
    parts_dir.remove()


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of `schema`, by name, from a CSV file or directory. See `CsvFiles`."""
    return CsvFiles(spark, path).read(schema)


class CsvFiles:
    """Strict reader for a CSV file or a directory of files with the same header. Never drops or repairs records.

    Initialisation scans the files once and raises `InputError` for a mismatched header or an unclosed quote. A
    record with the wrong field count, or a value that cannot be cast to its type, fails the job that reads it. All
    these errors include the file name. Duplicate column names get a suffix, so a second `id_deals` is `id_deals_1`.

    Quotes inside unquoted fields are literal, blank lines are skipped, and quoted line breaks are preserved. Large
    files are always split across tasks: by Spark's reader if every record is one line, otherwise by `CsvRecords`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        header = _read_header(spark, path)
        self.columns = _deduplicate_column_names(header)
        if _check_files(spark, path, header):
            self._texts = self._split(self._records.read())
        else:
            string_schema = StructType(
                [StructField(name, StringType()) for name in self.columns]
            )
            raw_df = spark.read.options(**DIALECT, **_STRICT_OPTIONS).csv(
                path, string_schema, header=True
            )
            raw_cols = (
                col(quoted(name)).alias(f"_{index}")
                for index, name in enumerate(self.columns)
            )
            self._texts = raw_df.select(
                raw_df.metadataColumn("_metadata")["file_path"].alias("file"), *raw_cols
            )

    def read(self, schema: StructType, position: str | None = None) -> DataFrame:
        """Read the columns of `schema`, converting all null markers, NaN and infinities to null.

        If given, `position` names an extra leading column with the 1-based record number, in file order.
        """
        require_columns(self._path, self.columns, schema.names)
        columns = list(map(self._checked_cast, schema))
        if position is None:
            return null_non_finite(self._texts.select(*columns))
        raw_df = self._split(self._records.read_numbered())
        return null_non_finite(raw_df.select(col("number").alias(position), *columns))

    def types_of(self, columns: Sequence[str]) -> list[DataType]:
        """Infer each column's type as the first of double, boolean or string that fits its values in all files."""
        type_exprs = (
            when(count_if(~csv_text.is_number(raw_col)) == 0, "double")
            .when(
                count(raw_col)
                == count(csv_text.try_cast_strict(raw_col, BooleanType())),
                "boolean",
            )
            .otherwise("string")
            for raw_col in map(self._text, columns)
        )
        return [DataType.fromDDL(name) for name in self._texts.agg(*type_exprs).first()]

    @stage
    def _records(self) -> CsvRecords:
        return CsvRecords(self._spark, self._path)

    def _split(self, records: DataFrame) -> DataFrame:
        field_count = len(self.columns)
        message = format_string(
            f"%s: record %d does not have {field_count} well-formed fields",
            "file",
            "number",
        )
        fields = coalesce(
            csv_text.split_record(col("text"), field_count, bare_quotes=True),
            raise_error(message),
        )
        # Using a generator (explode) ensures each record is split once, however many columns and filters reference it.
        tokenised = records.select(
            "file", "number", explode(array(fields)).alias("fields")
        )
        raw_cols = (
            csv_text.unquote_field(col("fields")[index]).alias(f"_{index}")
            for index in range(field_count)
        )
        return tokenised.select("file", "number", *raw_cols)

    def _text(self, column: str) -> Column:
        return csv_text.normalise_nulls(col(f"_{self.columns.index(column)}"))

    def _checked_cast(self, field: StructField) -> Column:
        raw_col = self._text(field.name)
        message = lit(
            f": column {field.name} must be {field.dataType.simpleString()} but holds "
        )
        cast_error = when(
            raw_col.isNotNull(), raise_error(concat("file", message, raw_col))
        )
        return coalesce(raw_col.try_cast(field.dataType), cast_error).alias(field.name)


def _read_header(spark: SparkSession, path: str) -> list[str]:
    first_row = spark.read.options(**DIALECT).csv(path).first()
    return [name or "" for name in first_row or ()]


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    names, suffix_counts = [], Counter()
    for name in header:
        unique_name = name = name or "unnamed"
        while unique_name.lower() in map(str.lower, names):
            suffix_counts[name] += 1
            unique_name = f"{name}_{suffix_counts[name]}"
        names.append(unique_name)
    return names


def _check_files(spark: SparkSession, path: str, header: Sequence[str]) -> bool:
    """Validate that every file starts with `header`, and return whether any line ends inside a quoted field."""
    lines = read_lines(spark, path).filter(trim("line") != "")
    is_header = replace("line", lit('"')) == ",".join(header).replace('"', "")
    first_split_position = when(lines.split == 0, lines.place)
    files = lines.groupBy("file").agg(
        bool_or(csv_text.ends_inside_quotes(lines.line)).alias("open"),
        F.min(first_split_position)
        .eqNullSafe(F.min(when(is_header, first_split_position)))
        .alias("ok"),
    )
    invalid_file, has_open_quote = files.agg(
        F.min(when(~files.ok, files.file)), bool_or("open")
    ).first()
    if invalid_file:
        actual_header = _read_header(spark, unquote(invalid_file))
        require_columns(invalid_file, actual_header, header)
        raise InputError(
            f"{invalid_file} has the header {','.join(actual_header)}, but others have {','.join(header)}"
        )
    return bool(has_open_quote)
