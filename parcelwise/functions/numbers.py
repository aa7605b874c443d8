"""Numeric expressions that return null for undefined results instead of NaN or an error."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, rint, try_subtract, when

from parcelwise.functions.names import quoted

Transform = Callable[[Column], Column]


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < math.inf, value)


def log1p(value: Column) -> Column:
    """Return ln(1 + x), or null for x <= -1."""
    return F.log1p(value)


def log1p_abs(value: Column) -> Column:
    """Return ln(1 + |x|), for sizes that are sometimes recorded as negative."""
    return F.log1p(F.abs(value))


def power(exponent: float) -> Transform:
    """Return a transform that computes x ** exponent, or null for negative x."""
    return lambda value: when(value >= 0, F.pow(value, exponent))


def difference(left: Column, right: Column) -> Column:
    """Return left - right as a double. Integers are subtracted exactly, falling back to doubles on overflow."""
    return coalesce(
        try_subtract(left, right).cast("double"), left.cast("double") - right
    )


def rounded_mean(total: Column, count: Column) -> Column:
    """Return total / count as an integer, rounding half to even."""
    return rint(total / count).cast("long")


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def clamped_mean(name: str) -> Column:
    """Return the mean clamped to [min, max], so floating-point error cannot make a constant column appear to vary."""
    column = quoted(name)
    return expr(f"greatest(min({column}), least(avg({column}), max({column})))")
