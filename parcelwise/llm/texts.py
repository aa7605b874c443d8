"""Text batches stored in a single UTF-8 byte buffer for vectorised tokenisation and hashing."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from parcelwise.llm.arrays import (
    GOLDEN_RATIO_64,
    bounded_slices,
    expand_ranges,
    mix64,
    sizes_to_offsets,
)

# Matches one word character, where words are delimited by ASCII whitespace.
NOT_SPACE = r"[^\x20\x09-\x0D]"
SPANS_TYPE = "array<struct<start: long, end: long>>"

_LANES_PER_BATCH = 1 << 16
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte buffer, where text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Create a batch from an Arrow string or binary array. Nulls become empty texts."""
        array = column.cast(pa.large_binary()).fill_null(b"")
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        if not len(array):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.offsets)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def joined(self, bounds: np.ndarray) -> Texts:
        """Concatenate the texts between each pair of adjacent indices in `bounds`."""
        return Texts(self.data, self.offsets[bounds])

    def ascii_lower(self) -> Texts:
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(self, starts, ends, np.searchsorted(starts, self.offsets))

    def words(self, char_class: str = NOT_SPACE) -> Spans:
        """Find maximal runs of a regex character class, which must match either all non-ASCII characters or none."""
        matches = re.compile(char_class).match
        lookup_table = bytes(bool(matches(chr(byte))) for byte in range(256))
        in_word = np.frombuffer(self.data.tobytes().translate(lookup_table), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[self.offsets] = False
        return self.spans(
            np.flatnonzero(in_word > continues_word[:-1]),
            np.flatnonzero(in_word > continues_word[1:]) + 1,
        )

    def lanes(self) -> np.ndarray:
        """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of the buffer."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)

    def grid(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte matrix with one row per range, as wide as the longest range, and a mask of in-range bytes."""
        width = int(sizes.max(initial=1))
        padded = np.concatenate([self.data, np.zeros(width, np.uint8)])
        mask = np.tri(width + 1, width, -1, bool)[sizes]
        return np.lib.stride_tricks.sliding_window_view(padded, width)[starts], mask

    def excerpts(self, starts: np.ndarray, sizes: np.ndarray) -> Texts:
        """Extract short, possibly overlapping byte ranges as a new batch of texts."""
        byte_matrix, mask = self.grid(starts, sizes)
        return Texts(byte_matrix[mask], sizes_to_offsets(sizes))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each text."""
        return self.range_hashes(self.offsets[:-1], self.sizes, seed)

    def range_hashes(
        self, starts: np.ndarray, sizes: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of each byte range."""
        lanes = self.lanes()
        hash_sums = mix64(
            (lanes[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")) + np.uint64(seed)
        )
        hash_sums += sizes.astype(np.uint64) * GOLDEN_RATIO_64
        long_ranges = np.flatnonzero(sizes > 8)
        extra_lane_counts = (sizes[long_ranges] - 1) >> 3
        for chunk in bounded_slices(extra_lane_counts, _LANES_PER_BATCH):
            lane_offsets = 8 * expand_ranges(1, extra_lane_counts[chunk])
            range_indices = np.repeat(long_ranges[chunk], extra_lane_counts[chunk])
            extra_lanes = lanes[
                starts[range_indices] + lane_offsets
            ] & _LOW_BYTE_MASKS.take(sizes[range_indices] - lane_offsets, mode="clip")
            np.add.at(
                hash_sums,
                range_indices,
                mix64(
                    extra_lanes
                    + (lane_offsets + seed).astype(np.uint64) * GOLDEN_RATIO_64
                ),
            )
        return mix64(hash_sums)


@dataclass(frozen=True)
class Spans:
    """Sorted, non-empty, non-overlapping byte ranges of `texts`. Text `i` contains spans `bounds[i]:bounds[i + 1]`."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span integer values by text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every sliding window of `window_size` spans that fits within a single text."""
        return expand_ranges(
            self.bounds[:-1], np.maximum(self.counts - window_size + 1, 0)
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        return self.texts.range_hashes(self.starts, self.ends - self.starts, seed)

    def contents(self) -> pa.Array:
        """Return the bytes of each span."""
        return self._gaps_and_spans().take(np.arange(1, 2 * len(self), 2))

    def cut_out(self) -> Texts:
        """Return the texts with these spans removed."""
        gaps = Texts.of(self._gaps_and_spans().take(np.arange(0, 2 * len(self) + 1, 2)))
        return Texts(
            gaps.data,
            self.texts.offsets - sizes_to_offsets(self.ends - self.starts)[self.bounds],
        )

    def to_arrow(self, **fields: pa.Array | np.ndarray) -> pa.Array:
        """Return a list of span structs per text, with `start` and `end` relative to that text, plus any `fields`."""
        text_offsets = self.texts.offsets[self.owners]
        spans = make_struct_array(
            start=self.starts - text_offsets, end=self.ends - text_offsets, **fields
        )
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), spans)

    def _gaps_and_spans(self) -> pa.Array:
        boundaries = np.concatenate(
            [
                [0],
                np.column_stack([self.starts, self.ends]).ravel(),
                [len(self.texts.data)],
            ]
        )
        return Texts(self.texts.data, boundaries).to_arrow()


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
