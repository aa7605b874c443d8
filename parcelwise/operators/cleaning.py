"""Row-level data cleaning. None of these transformations causes a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat_ws,
    date_add,
    dayofmonth,
    expr,
    lit,
    when,
    year,
)
from pyspark.sql.types import DoubleType, FloatType, StructType

from parcelwise.functions import dates, free_form_dates
from parcelwise.functions.codes import parse_prefixed_code
from parcelwise.functions.names import quoted
from parcelwise.functions.numbers import Transform, difference, finite

_FLOAT_TYPES = (DoubleType, FloatType)


def project(
    frame: DataFrame, drop: Iterable[str] = (), rename: Mapping[str, str] | None = None
) -> DataFrame:
    return frame.drop(*drop).withColumnsRenamed(dict(rename or {}))


def null_non_finite(frame: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_columns = [
        field.name for field in frame.schema if isinstance(field.dataType, _FLOAT_TYPES)
    ]
    return transform_columns(frame, dict.fromkeys(float_columns, finite))


def missing_count(frame: DataFrame) -> Column:
    """Count the null, NaN and infinite values in each row. Struct fields are counted individually."""
    return expr(
        " + ".join(
            f"int({predicate})"
            for _, predicate in _iter_missing_predicates(frame.schema)
        )
    )


def missing_column_names(frame: DataFrame) -> Column:
    """Return the comma-separated names of each row's missing fields, in schema order."""
    return concat_ws(
        ",",
        *(
            when(expr(predicate), name)
            for name, predicate in _iter_missing_predicates(frame.schema)
        ),
    )


def _iter_missing_predicates(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, str]]:
    for field in schema:
        field_path = prefix + quoted(field.name)
        if isinstance(field.dataType, StructType):
            yield from _iter_missing_predicates(field.dataType, f"{field_path}.")
        elif isinstance(field.dataType, _FLOAT_TYPES):
            yield field.name, f"(abs({field_path}) < double('inf')) IS NOT TRUE"
        else:
            yield field.name, f"{field_path} IS NULL"


def drop_sparse_rows(frame: DataFrame, max_missing: int) -> DataFrame:
    """Drop rows with more than `max_missing` missing values across all columns."""
    return frame.filter(missing_count(frame) <= max_missing)


def fill_constants(
    frame: DataFrame, values: Mapping[str, str | int | float]
) -> DataFrame:
    return frame.withColumns(
        {
            name: coalesce(col(quoted(name)), lit(value))
            for name, value in values.items()
        }
    )


def transform_columns(
    frame: DataFrame, transforms: Mapping[str, Transform]
) -> DataFrame:
    """Replace each named column with the result of its transform, such as a logarithm or a power."""
    return frame.withColumns(
        {name: transform(col(quoted(name))) for name, transform in transforms.items()}
    )


def derive_differences(
    frame: DataFrame, differences: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add a `left - right` column for each `name: (left, right)` entry in `differences`."""
    return frame.withColumns(
        {
            name: difference(col(quoted(left)), col(quoted(right)))
            for name, (left, right) in differences.items()
        }
    )


def extract_codes(frame: DataFrame, prefix_lengths: Mapping[str, int]) -> DataFrame:
    """Replace prefixed strings such as `City 42` with their integer code, or null if there is none."""
    return frame.withColumns(
        {
            name: parse_prefixed_code(col(quoted(name)), length)
            for name, length in prefix_lengths.items()
        }
    )


def parse_dates(
    frame: DataFrame,
    columns: Iterable[str],
    layouts: Sequence[str] = dates.EXPORT_DATE_PATTERNS,
) -> DataFrame:
    """Parse string columns as dates, trying the formats in `layouts` in order. Unparseable values become null."""
    return frame.withColumns(
        {name: dates.parse_date(col(quoted(name)), layouts) for name in columns}
    )


def parse_free_form_date_column(frame: DataFrame, column: str) -> DataFrame:
    """Parse a column of dates in any format or language, adding `status`, `parsed_date` and `period_end`.

    `status` is `missing`, `ok` for a single day, `period` for an imprecise date such as "early 2021", or `unreadable`.
    The two dates are the inclusive bounds of the range. Times and time zones are accepted but never shift the date.
    """
    text = col(quoted(column))
    fixed_format_date = col("_fixed")
    tokens = col("_clues")
    classified_words = free_form_dates.classify_date_words(
        tokens["words"], *free_form_dates.load_calendar_names(frame.sparkSession)
    )
    parsed_df = (
        frame.withColumn("_fixed", dates.parse_date(text))
        .withColumn(
            "_leftover",
            when(fixed_format_date.isNull(), free_form_dates.normalise_date_text(text)),
        )
        .withColumn(
            "_clues",
            when(
                col("_leftover").isNotNull(),
                free_form_dates.extract_date_tokens(col("_leftover")),
            ),
        )
        .withColumn("_meanings", when(tokens.isNotNull(), classified_words))
        .withColumn(
            "_free", free_form_dates.resolve_date_range(tokens, col("_meanings"))
        )
    )
    start_date = col("parsed_date")
    end_date = col("period_end")
    free_form_end = date_add(
        add_months("_free.first", "_free.months"), col("_free.days") - 1
    )
    resolved_df = parsed_df.withColumns(
        {
            "parsed_date": coalesce(fixed_format_date, "_free.first"),
            "period_end": coalesce(fixed_format_date, free_form_end),
        }
    )
    status = (
        when(text.isNull(), "missing")
        .when(start_date == end_date, "ok")
        .when(start_date < end_date, "period")
    )
    return resolved_df.select(
        *map(quoted, frame.columns),
        status.otherwise("unreadable").alias("status"),
        start_date,
        end_date,
    )


def split_dates(
    frame: DataFrame, columns: Sequence[str], scaled: bool = False
) -> DataFrame:
    """Replace each date with `<name>_day`, `<name>_month` and `<name>_year`. `scaled` maps day and month to [0, 1]."""
    day, month = (
        (dates.scaled_day, dates.scaled_month) if scaled else (dayofmonth, F.month)
    )
    extractors = {"day": day, "month": month, "year": year}
    return frame.withColumns(
        {
            f"{name}_{part}": extract(col(quoted(name)))
            for name in columns
            for part, extract in extractors.items()
        }
    ).drop(*columns)
