"""CSV column expressions for detecting unclosed quotes, splitting and joining records, and casting fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DoubleType, IntegralType

from parcelwise.functions.numbers import finite

# Null markers used in the exports.
NULL_VALUES = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

# An RFC 4180 field. Possessive quantifiers keep the regex engine from backtracking or recursing on long text.
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_FIELD = rf'{_QUOTED_FIELD_PREFIX}"|[^",\r\n]*+'
# Many tools quote a field only if it starts with a quote or contains a delimiter, and leave other quotes unescaped.
_LAX_FIELD = rf'{_QUOTED_FIELD_PREFIX}"|(?!")[^,\r\n]*+'
_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INFINITE = r"\A[+-]?(?i:inf|infinity)\z"
_BOOLEAN = r"\A(?i:true|false)\z"


def ends_inside_quotes(line: Column, starts_in_quotes: bool = False) -> Column:
    """Check whether a line ends inside a quoted field. Only a quote at the start of a field opens one."""
    prefixed_line = concat(lit('"'), line) if starts_in_quotes else line
    ends_in_quotes = prefixed_line.rlike(
        rf'\A(?:(?:{_QUOTED_FIELD_PREFIX}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PREFIX}\z'
    )
    return when(line.contains('"'), ends_in_quotes).otherwise(starts_in_quotes)


def split_record(record: Column, field_count: int, bare_quotes: bool = False) -> Column:
    """Split a record into fields, keeping their quotes; null unless it is well formed and has `field_count` fields."""
    field_pattern = _LAX_FIELD if bare_quotes else _FIELD
    is_well_formed = record.rlike(
        rf"\A(?:(?>{field_pattern}),){{{field_count - 1}}}(?>{field_pattern})\z"
    )
    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({field_pattern}),"))
    comma_count = octet_length(record) - octet_length(replace(record, lit(",")))
    is_plain = ~(record.contains('"') | record.contains("\r") | record.contains("\n"))
    return when(is_plain & (comma_count == field_count - 1), split(record, ",")).when(
        is_well_formed, fields
    )


def join_record(*fields: Column) -> Column:
    """Join fields into an RFC 4180 record. Nulls become empty fields, quoted if the line would otherwise be blank."""

    def quote_if_needed(text: Column) -> Column:
        quoted_text = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(
            text.rlike(r'[",\r\n]' + r"|\A\s*\z" * (len(fields) == 1)), quoted_text
        ).otherwise(text)

    return concat_ws(
        ",", *(quote_if_needed(coalesce(field, lit(""))) for field in fields)
    )


def unquote_field(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape its inner quotes."""
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def normalise_nulls(text: Column) -> Column:
    return when(~text.isin(*NULL_VALUES), text)


def is_number(text: Column) -> Column:
    return text.rlike(_DECIMAL) | text.rlike(_INFINITE)


def try_cast_strict(text: Column, data_type: DataType) -> Column:
    """Cast text to `data_type`, or return null if invalid. Unlike a plain cast, this rejects `yes`, `1d` and ` 7`."""
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER), value)
    if isinstance(data_type, DoubleType):
        return when(text.rlike(_DECIMAL), finite(value))
    if isinstance(data_type, BooleanType):
        return when(text.rlike(_BOOLEAN), value)
    return value
