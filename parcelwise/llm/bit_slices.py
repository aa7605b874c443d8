"""Bit-sliced Hamming distance, comparing one fingerprint with 64 others at a time.

Fingerprints are stored as bit planes: plane `b` holds bit `b` of every fingerprint, 64 per word, and a block is the 64
fingerprints in one word. The counters for their distances to a query are also bit-sliced, with one word per bit.
"""

from __future__ import annotations

import numpy as np

from parcelwise.llm.arrays import bounded_slices, expand_ranges

BITS = LANES = 64
COMPARISON_BATCH_SIZE = 1 << 14

_LANE_PREFIX_MASKS = np.array([2**lane - 1 for lane in range(LANES + 1)], np.uint64)


def find_components_within_groups(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Label each fingerprint with the lowest index in its connected component.

    Two fingerprints are linked if they are in the same group and their Hamming distance is at most `radius`.
    Group `i` is `fingerprints[offsets[i]:offsets[i + 1]]`. Pairs are merged as found, so they are never all in memory.
    """
    planes = to_bit_planes(fingerprints)
    roots = np.arange(len(fingerprints))
    starts = roots + 1
    ends = np.repeat(offsets[1:], np.diff(offsets))
    block_counts = np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    for batch in bounded_slices(block_counts, COMPARISON_BATCH_SIZE):
        queries = np.repeat(np.arange(batch.start, batch.stop), block_counts[batch])
        blocks = expand_ranges(starts[batch] // LANES, block_counts[batch])
        start_mask, end_mask = (
            _LANE_PREFIX_MASKS.take(bounds[queries] - blocks * LANES, mode="clip")
            for bounds in (starts, ends)
        )
        matches, lane_masks = find_lanes_within_radius(
            planes, fingerprints[queries], blocks, end_mask & ~start_mask, radius
        )
        rows, lanes = np.nonzero(_unpack_bits(lane_masks))
        _union_components(
            roots, queries[matches[rows]], blocks[matches[rows]] * LANES + lanes
        )
    return roots


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into an array of words indexed by `[plane, block]`."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of a block. Returns the indices and lane masks of the matches.

    The counters are initialised to overflow exactly when a distance exceeds the radius. A carry-save adder consumes
    two planes per step, and a block is pruned once all its lanes have overflowed.
    """
    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counters = [
        lane_masks * np.uint64(initial_count >> i & 1) for i in range(counter_bits)
    ]
    indices = np.arange(len(queries))
    for bit in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[plane][blocks] ^ -(queries >> plane & 1) for plane in (bit, bit + 1)
        )
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for counter in counters[1:]:
            counter ^= carry
            carry &= ~counter
        lane_masks = lane_masks & ~carry
        if bit % 8 == 6:
            active = np.flatnonzero(lane_masks)
            indices, queries, blocks, lane_masks, *counters = (
                arr[active] for arr in (indices, queries, blocks, lane_masks, *counters)
            )
            if not len(active):
                break
    return indices, lane_masks


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
