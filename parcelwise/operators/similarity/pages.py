"""Pages of candidate vectors and the protocol for searching them."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa

from parcelwise.operators.similarity.blocks import Block, pack, tile_rows, unpack
from parcelwise.operators.similarity.metrics import Metric, Zones


class Page(NamedTuple):
    """Candidates that are adjacent in sort order, split into parts. Each part has a zone and is sorted by id."""

    parts: list[Block]
    zones: Zones

    @classmethod
    def of(cls, candidates: Block, metric: Metric, zone_rows: int) -> Page:
        parts = [part.take(np.argsort(part.id)) for part in candidates.split(zone_rows)]
        return cls(parts, Zones.concat([metric.zone(part) for part in parts]))

    @classmethod
    def from_bytes(cls, packed: bytes) -> Page:
        parts, zones = unpack(packed)
        return cls([Block(*part) for part in parts], Zones(*zones))

    def to_bytes(self) -> bytes:
        return pack(([tuple(part) for part in self.parts], tuple(self.zones)))


class SearchTask(Protocol):
    """Protocol for evaluating queries against candidates. `floors` holds each query's minimum score threshold."""

    metric: Metric
    schema: pa.Schema
    # Whether a query first searches the page it was sorted into, raising its threshold before being shuffled to others.
    starts_at_home: bool

    def floors(self, queries: Block) -> np.ndarray:
        """Return the initial score thresholds, before any page is searched."""

    def route(
        self, queries: Block, floors: np.ndarray, zones: Zones, samples: Block
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return a mask of zones each query must search, plus any early results. `samples` has one vector per zone."""

    def search(self, queries: Block, floors: np.ndarray, page: Page) -> pa.RecordBatch:
        """Return the results from one page. May increase `floors` in place."""


def tiles(
    metric: Metric, queries: Block, query_mask: np.ndarray, part: Block
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the queries in `query_mask` and their scores against `part`, one tile at a time."""
    rows = np.flatnonzero(query_mask)
    for tile in tile_rows(len(rows), part.size):
        yield rows[tile], metric.scores(queries.take(rows[tile]), part)


def empty_result_batch(task: SearchTask) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([], task.schema)
