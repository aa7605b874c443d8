"""Parsing of integer codes with a fixed-width prefix, such as `County 345`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, substr, trim, when


def parse_prefixed_code(text: Column, prefix_length: int) -> Column:
    """Parse the integer after `prefix_length` characters; null unless it is an optional sign and 1 to 9 digits."""
    suffix = trim(substr(text, lit(prefix_length + 1)))
    return when(suffix.rlike(r"\A[+-]?[0-9]{1,9}\z"), suffix.try_cast("int"))
