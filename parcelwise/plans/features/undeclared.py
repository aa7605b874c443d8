"""Features from source columns that are not declared in any schema."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import BooleanType, NumericType

from parcelwise.functions.numbers import finite
from parcelwise.operators.encoding import feature_entry
from parcelwise.sources.schemas import UNDECLARED


def select_with_undeclared(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns`, plus the struct of undeclared columns if present."""
    return frame.select(*columns, *{UNDECLARED}.intersection(frame.columns))


def undeclared_features(
    frame: DataFrame, reserved_names: Collection[str]
) -> dict[str, Column]:
    """Return the undeclared boolean and numeric columns as unscaled doubles, skipping any in `reserved_names`."""
    fields = frame.schema[UNDECLARED].dataType if UNDECLARED in frame.columns else ()
    return {
        field.name: finite(col(UNDECLARED)[field.name].cast("double"))
        for field in fields
        if isinstance(field.dataType, (BooleanType, NumericType))
        and field.name not in reserved_names
    }


def undeclared_entries(frame: DataFrame, reserved_names: Collection[str]) -> Column:
    """Return the `undeclared_features` as an array of (feature, value) structs."""
    return array(
        *(
            feature_entry(lit(name), value)
            for name, value in undeclared_features(frame, reserved_names).items()
        )
    )
