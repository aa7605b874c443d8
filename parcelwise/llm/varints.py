"""Vectorised encoding and decoding of unsigned LEB128 varints (seven data bits per byte)."""

from __future__ import annotations

import numpy as np

from parcelwise.llm.arrays import sizes_to_offsets
from parcelwise.llm.texts import Texts


def encode_varints(values: np.ndarray) -> Texts:
    """Encode each value as a LEB128 byte string."""
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << shift
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | 128
        remaining = np.flatnonzero(values >= 128)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    data[offsets[1:] - 1] &= 127
    return Texts(data, offsets)


def decode_varints(data: np.ndarray) -> np.ndarray:
    end_positions = np.flatnonzero(data < 128)
    values = data[end_positions].astype(np.uint64)
    pending = np.flatnonzero(data[end_positions - 1] >= 128)
    positions = end_positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        remaining = np.flatnonzero(data[positions - 1] >= 128)
        pending = pending[remaining]
        positions = positions[remaining] - 1
    return values
