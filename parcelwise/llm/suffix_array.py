"""Suffix, longest common prefix (LCP) and longest previous factor (LPF) arrays for a batch of short texts.

A suffix's longest match with an earlier suffix comes from one of two candidates: its nearest predecessor or nearest
successor in suffix order that has a smaller position (Crochemore and Ilie, "Computing Longest Previous Factor in
Linear Time and Applications", 2008).
"""

from __future__ import annotations

import numpy as np

from parcelwise.llm.texts import Texts


def longest_previous_factors(
    texts: Texts, starts: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of the longest earlier match for each suffix in `starts`, or 0 if it is below `min_length`.

    `starts` must be ascending. Each suffix stops at the end of its text, so matches never cross text boundaries.
    """
    order, lcp = build_suffix_array(texts, starts)
    lcp[lcp < min_length] = 0
    # Skip suffixes whose LCP with both neighbours is too short: they have no match and cannot lie between two matches.
    has_match = (lcp > 0) | np.roll(lcp > 0, -1)
    order, lcp = order[has_match], lcp[has_match]
    left_match = _match_with_previous_smaller(order, lcp)
    right_match = _match_with_previous_smaller(order[::-1], np.roll(lcp, -1)[::-1])[
        ::-1
    ]
    factors = np.zeros(len(starts), np.int64)
    factors[order] = np.maximum(left_match, right_match)
    return factors


def build_suffix_array(
    texts: Texts, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of `starts` in suffix order, and each suffix's LCP with its predecessor in bytes."""
    sizes = texts.offsets[np.searchsorted(texts.offsets, starts, side="right")] - starts
    # Sort by length first, so that zero-padded short suffixes stay ahead of those containing actual zero bytes.
    order = np.argsort(sizes, kind="stable")
    suffixes, valid_mask = texts.grid(starts[order], sizes[order])
    suffixes *= valid_mask
    sorted_idx = np.argsort(
        suffixes.view(f"S{suffixes.shape[1]}").ravel(), kind="stable"
    )
    order = order[sorted_idx]
    suffixes = suffixes[sorted_idx]
    mismatches = np.ones((len(order), suffixes.shape[1] + 1), bool)
    np.not_equal(suffixes[1:], suffixes[:-1], out=mismatches[1:, :-1])
    return order, np.minimum(
        mismatches.argmax(axis=1), np.minimum(sizes[order], np.roll(sizes[order], 1))
    )


def _match_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the range minimum of `lcp` back to each entry's previous smaller position, using binary lifting."""
    ranks = np.arange(len(positions))
    levels = [(1, np.append(-1, positions)[:-1].astype(np.int32), lcp.astype(np.int32))]
    while levels[-1][2].any():
        step, min_position, min_lcp = levels[-1]
        prev_ranks = np.maximum(ranks - step, 0)
        next_level = np.minimum(min_position, min_position[prev_ranks]), np.minimum(
            min_lcp, min_lcp[prev_ranks]
        )
        levels.append((2 * step, *next_level))
    match_lengths = lcp
    for step, min_position, min_lcp in reversed(levels):
        can_jump = min_position[ranks] > positions
        match_lengths = np.where(
            can_jump, np.minimum(match_lengths, min_lcp[ranks]), match_lengths
        )
        ranks = ranks - step * can_jump
    return np.minimum(match_lengths, lcp[ranks])
