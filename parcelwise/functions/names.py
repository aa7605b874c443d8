"""Helpers for column names that are derived from data and may contain any character."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit


def quoted(name: str) -> str:
    """Quote and escape a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def indicator_name(column: str) -> Column:
    """Return the one-hot column name `<column>_<value>` for a row's category, or null if the category is null."""
    return concat(lit(f"{column}_"), col(quoted(column)).cast("string"))
