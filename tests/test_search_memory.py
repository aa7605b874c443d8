"""Task memory usage must not scale with the number of queries times the number of candidates."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable

import numpy as np

from parcelwise.operators.similarity.blocks import Block
from parcelwise.operators.similarity.goals import AnyMatch
from parcelwise.operators.similarity.metrics import NegativeDistance
from parcelwise.operators.similarity.pages import Page


def make_1d_block(coordinates: np.ndarray) -> Block:
    ids = np.arange(len(coordinates))
    return Block(
        ids,
        ids * 0,
        coordinates[:, None].astype(float),
        np.zeros((len(ids), 0), np.int64),
        ids * 0 + 1,
    )


def measure_peak_memory(func: Callable) -> tuple:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


QUERIES = make_1d_block(np.arange(4_000))
GOAL = AnyMatch(NegativeDistance(), -0.5)
PAGE = Page.of(make_1d_block(np.arange(0, 4_000, 4)), GOAL.metric, zone_rows=1)
CELLS = QUERIES.size * len(PAGE.parts)


def test_large_page_search_does_not_allocate_full_bound_matrix():
    matched, peak_bytes = measure_peak_memory(
        lambda: GOAL.matches_in(QUERIES, GOAL.floors(QUERIES), PAGE)
    )
    np.testing.assert_array_equal(matched, QUERIES.id % 4 == 0)
    assert peak_bytes < 3 * CELLS


def test_routing_allocates_boolean_mask_instead_of_full_bound_matrix():
    distant_sample = make_1d_block(np.array([-9]))
    (zone_mask, _), peak_bytes = measure_peak_memory(
        lambda: GOAL.route(QUERIES, GOAL.floors(QUERIES), PAGE.zones, distant_sample)
    )
    np.testing.assert_array_equal(
        zone_mask, QUERIES.id[:, None] == np.arange(0, 4_000, 4)
    )
    assert peak_bytes < 3 * CELLS
