"""Sort orders that cluster similar vectors. They never affect the result of an exact search.

A layout encodes each vector's numeric features and category codes as a binary sort key for Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from parcelwise.operators.similarity.blocks import NO_CODE, Block, to_numpy

Layout = Callable[[np.ndarray, np.ndarray], np.ndarray]

LEADING_FEATURES = 8


def by_categories(dense: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Build nearest-neighbour sort keys: NaN count, first category, missing-value mask, other categories, Z-order."""
    is_nan = np.isnan(dense)
    missing = _pack_flags(np.hstack([is_nan, codes == NO_CODE]))
    return np.hstack(
        [
            _to_bytes(is_nan.sum(axis=1), "u1"),
            _encode_codes(codes[:, :1]),
            missing,
            _encode_codes(codes[:, 1:]),
            _encode_z_order(dense),
        ]
    )


def by_numbers(dense: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Build sort keys from numeric features only, for dissimilarity search where the best matches share no category."""
    return np.hstack([_pack_flags(np.isnan(dense)), _encode_z_order(dense)])


def by_leading_features(dense: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Build sort keys from the indices of the largest features, for sparse counts where only direction matters."""
    return _to_bytes(
        np.argsort(-dense, axis=1, kind="stable")[:, :LEADING_FEATURES], ">u2"
    )


def by_chance(seeds: Iterable[int], dense: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Concatenate one Z-order key per seed, on a randomly shifted grid with permuted codes and numeric features."""
    keys = []
    for rng in map(np.random.default_rng, seeds):
        shifted = (np.clip(np.nan_to_num(dense), 0, 1) + rng.random(dense.shape[1])) / 2
        prefix = np.hstack([codes, shifted >= 0.5])
        keys += [
            _to_bytes(rng.permutation(prefix, axis=1), ">u2"),
            _encode_z_order(rng.permutation(shifted, axis=1)),
        ]
    return np.hstack(keys)


def laid_out(layout: Layout, block: Block) -> Block:
    return (
        block.take(np.lexsort(layout(block.dense, block.codes).T[::-1]))
        if block.size
        else block
    )


def sort_key(layout: Layout) -> Column:
    """Return a binary column with the `layout` sort key for each row of a vector table."""

    @arrow_udf("binary")
    def key(dense: pa.Array, codes: pa.Array) -> pa.Array:
        key_bytes = np.ascontiguousarray(layout(to_numpy(dense), to_numpy(codes)))
        fixed_width = pa.Array.from_buffers(
            pa.binary(key_bytes.shape[1]),
            len(key_bytes),
            [None, pa.py_buffer(key_bytes)],
        )
        return fixed_width.cast(pa.binary())

    return key("dense", "codes")


def _encode_z_order(dense: np.ndarray) -> np.ndarray:
    """Encode values in [0, 1] as a Z-order key by interleaving their bits, most significant first."""
    quantised = (np.clip(np.nan_to_num(dense), 0, 1) * 255).astype(np.uint8)
    return _pack_flags(
        np.unpackbits(quantised[:, None, :], axis=1).reshape(len(quantised), -1)
    )


def _encode_codes(codes: np.ndarray) -> np.ndarray:
    return _to_bytes(codes, ">u4")


def _pack_flags(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, axis=1)


def _to_bytes(values: np.ndarray, big_endian_dtype: str) -> np.ndarray:
    return np.ascontiguousarray(values.reshape(len(values), -1), big_endian_dtype).view(
        np.uint8
    )
