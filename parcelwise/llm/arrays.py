"""Vectorised index arithmetic and 64-bit hashing on NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    mixed = values >> 30
    mixed ^= values
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def run_hashes(
    hashes: np.ndarray, starts: np.ndarray, window_size: int | np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a rolling hash of the `window_size` values at each start. The cost is independent of the window size."""
    base = int(mix64(np.array([seed + 1], np.uint64))[0]) | 1
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), base, np.uint64).cumprod(), out=prefix_sums[1:]
    )
    inverse_powers = np.full(len(hashes), pow(base, -1, 2**64), np.uint64).cumprod()
    return mix64(
        (prefix_sums[starts + window_size] - prefix_sums[starts])
        * inverse_powers[starts]
    )


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes in ascending order and their original indices, matching a stable argsort.

    Sorting values is several times faster than argsort, so each index is packed into its hash's lowest bits.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        full_hash_order = np.argsort(sorted_hashes, kind="stable")
        return sorted_hashes[full_hash_order], order[full_hash_order]
    return sorted_hashes, order


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes, their first-occurrence indices and the inverse indices, like `np.unique`."""
    sorted_hashes, order = sort_hashes(hashes)
    offsets = run_offsets(sorted_hashes)
    inverse = np.empty(len(hashes), np.int64)
    inverse[order] = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return sorted_hashes[offsets[:-1]], order[offsets[:-1]], inverse


def assign_hash_ranges(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    """Assign each hash to one of `num_ranges` equal-width ranges. Sorted hashes give sorted range indices."""
    return ((hashes >> 32) * np.uint64(num_ranges) >> 32).astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with the given sizes, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def merge_ranges(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges, but never across a boundary in `offsets`. They must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    segment_ids = np.searchsorted(offsets, starts, side="right")
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (
        segment_ids[1:] != segment_ids[:-1]
    )
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def find_in_sorted(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the matching `query_keys` and their positions in `sorted_keys`."""
    positions = np.searchsorted(sorted_keys, query_keys)
    matches = (
        np.flatnonzero(sorted_keys.take(positions, mode="clip") == query_keys)
        if len(sorted_keys)
        else positions[:0]
    )
    return matches, positions[matches]


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total item size is at most `limit`. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop
