"""Size-limited batches of vectors, held as NumPy arrays for comparison within a Spark task."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

NO_CODE = 0

# Matrices are computed in tiles of about this many cells so that each tile fits in the CPU cache.
TILE_CELLS = 32_768

Batches = Iterator[pa.RecordBatch]


class Block(NamedTuple):
    """A batch of rows from a vector table (see `vectors.vector_table`), stored as one array per column."""

    id: np.ndarray
    scope: np.ndarray
    dense: np.ndarray
    codes: np.ndarray
    copies: np.ndarray

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch) -> Block:
        return cls(*(to_numpy(batch[name]) for name in cls._fields))

    @classmethod
    def from_bytes(cls, packed: bytes) -> Block:
        return cls(*unpack(packed))

    def to_bytes(self) -> bytes:
        return pack(tuple(self))

    @property
    def size(self) -> int:
        return len(self.id)

    def take(self, rows: np.ndarray | slice) -> Block:
        return Block(*(column[rows] for column in self))

    def split(self, max_rows: int) -> Iterator[Block]:
        return (self.take(rows) for rows in even_slices(self.size, max_rows))

    def grouped(self) -> Block:
        """Sort by scope, NaN count, category codes and numeric features to get tight zones and NaN-free tiles."""
        sort_keys = [
            self.scope,
            np.isnan(self.dense).sum(axis=1),
            *self.codes.T,
            *self.dense.T,
            self.id,
        ]
        return self.take(np.lexsort(sort_keys[::-1]))


def pack(arrays: Any, codec: str = "lz4") -> bytes:
    """Serialise arrays into one compressed binary value, which Spark transfers much faster than individual rows."""
    pickled = pickle.dumps(arrays)
    return len(pickled).to_bytes(8, "big") + pa.compress(pickled, codec, asbytes=True)


def unpack(packed: bytes, codec: str = "lz4") -> Any:
    return pickle.loads(
        pa.decompress(packed[8:], int.from_bytes(packed[:8], "big"), codec)
    )


def even_slices(length: int, max_rows: int) -> list[slice]:
    """Split `range(length)` into the fewest slices of at most `max_rows` rows, all of roughly equal size."""
    num_slices = -(-length // max_rows)
    return [
        slice(length * i // num_slices, length * (i + 1) // num_slices)
        for i in range(num_slices)
    ]


def tile_rows(num_rows: int, num_columns: int) -> list[slice]:
    return even_slices(num_rows, max(TILE_CELLS // num_columns, 1))


def to_numpy(column: pa.Array) -> np.ndarray:
    """Convert a scalar column to a 1-D array, or a column of equal-length lists to a 2-D array."""
    if not pa.types.is_list(column.type):
        return column.to_numpy()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))
