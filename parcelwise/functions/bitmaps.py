"""Bitmaps: sets of small integers stored as arrays of 64-bit words, so they work with integer aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    expr,
    zip_with,
)


def word_count(num_bits: int) -> int:
    return -(-num_bits // 64)


def bitmap_agg(position_col: str, num_bits: int) -> Column:
    """Aggregate a column of bit positions below `num_bits` into a bitmap."""
    bit_mask = f"shiftleft(1L, int({position_col} % 64))"
    return array(
        *(
            expr(f"bit_or(if({position_col} div 64 = {i}, {bit_mask}, 0))")
            for i in range(word_count(num_bits))
        )
    )


def bitmap_union_agg(bitmap_col: str, num_bits: int) -> Column:
    """Aggregate a column of bitmaps into their union."""
    return array(*(bit_or(col(bitmap_col)[i]) for i in range(word_count(num_bits))))


def without(bitmap_col: str, exclude_col: str) -> Column:
    """Return the set difference of two bitmaps. A null in `exclude_col` is treated as empty."""
    return coalesce(
        zip_with(
            bitmap_col,
            exclude_col,
            lambda word, mask: word.bitwiseAND(bitwise_not(mask)),
        ),
        bitmap_col,
    )


def has_bit(bitmap_col: str, position_col: str) -> Column:
    """Check whether the bit at a position is set. Returns false for a null bitmap."""
    return expr(
        f"getbit({bitmap_col}[int({position_col} div 64)], int({position_col} % 64)) <=> 1"
    )
