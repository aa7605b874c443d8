"""Search tasks for finding the top-k matches or checking whether any match exists."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from parcelwise.operators.similarity.blocks import Block, even_slices
from parcelwise.operators.similarity.metrics import Metric, Zones
from parcelwise.operators.similarity.pages import Page, empty_result_batch, tiles

ZONES_PER_BATCH = 64


@dataclass(frozen=True)
class BestMatches:
    """Find the `k` highest-scoring matches for each query, breaking ties by lowest id.

    `favourites` are candidates likely to score well against any query. They are only used to seed the score thresholds.
    """

    metric: Metric
    k: int
    favourites: Page | None = None

    schema = pa.schema(
        {"id": pa.int64(), "match_id": pa.int64(), "score": pa.float64()}
    )
    starts_at_home = True

    def floors(self, queries: Block) -> np.ndarray:
        floors = np.full(queries.size, -np.inf)
        if self.favourites is not None and queries.size:
            self.search(queries, floors, self.favourites)
        # Leave a tolerance: seed candidates must match again in their own pages, where scores may round differently.
        return floors - 2e-9

    def route(
        self, queries: Block, floors: np.ndarray, zones: Zones, samples: Block
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        return self.metric.within_reach(queries, floors, zones), empty_result_batch(
            self
        )

    def search(self, queries: Block, floors: np.ndarray, page: Page) -> pa.RecordBatch:
        """Search the part with the highest upper bound first, raising each query's threshold to prune most others."""
        upper_bounds = self.metric.ceiling(queries, page.zones)
        is_best_part = (
            np.arange(len(page.parts))
            == np.fmax(upper_bounds, -np.inf).argmax(axis=1)[:, None]
        )
        top_k = _TopKBuffer(self.k, floors)
        for mask in (is_best_part, ~is_best_part):
            for index, part in enumerate(page.parts):
                for rows, scores in tiles(
                    self.metric,
                    queries,
                    mask[:, index] & (upper_bounds[:, index] >= floors),
                    part,
                ):
                    top_k.offer(rows, part.id, scores)
        return self._answers(queries, top_k)

    def within(self, block: Block) -> pa.RecordBatch:
        """Return the top-k matches from scoring a small block against itself."""
        block, top_k = block.take(np.argsort(block.id)), _TopKBuffer(
            self.k, self.floors(block)
        )
        top_k.offer(np.arange(block.size), block.id, self.metric.scores(block, block))
        return self._answers(block, top_k)

    def _answers(self, queries: Block, top_k: _TopKBuffer) -> pa.RecordBatch:
        rows, match_ids, scores = top_k.best()
        return pa.record_batch(
            [queries.id[rows], match_ids, scores], schema=self.schema
        )


@dataclass(frozen=True)
class AnyMatch:
    """Find queries with any candidate scoring strictly greater than `above`. Each query stops at its first match."""

    metric: Metric
    above: float

    schema = pa.schema({"scope": pa.int64(), "id": pa.int64()})
    starts_at_home = True

    def floors(self, queries: Block) -> np.ndarray:
        return np.full(queries.size, np.nextafter(self.above, np.inf))

    def route(
        self, queries: Block, floors: np.ndarray, zones: Zones, samples: Block
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        matched = self._try(queries, floors, np.isfinite(floors), samples)
        return self.metric.within_reach(queries, floors, zones), self._answers(
            queries, matched
        )

    def search(self, queries: Block, floors: np.ndarray, page: Page) -> pa.RecordBatch:
        return self._answers(queries, self.matches_in(queries, floors, page))

    def matches_in(self, queries: Block, floors: np.ndarray, page: Page) -> np.ndarray:
        """Return a mask of queries that match in `page`. Bounds are computed in batches, for unmatched queries only."""
        matched = np.zeros(queries.size, dtype=bool)
        for batch in even_slices(len(page.parts), ZONES_PER_BATCH):
            rows = np.flatnonzero(floors < np.inf)
            active_queries = queries.take(rows)
            active_floors = floors[rows]
            for part, upper_bounds in zip(
                page.parts[batch],
                self.metric.ceiling(active_queries, page.zones.take(batch)).T,
            ):
                matched[rows] |= self._try(
                    active_queries, active_floors, upper_bounds >= active_floors, part
                )
            floors[rows] = active_floors
        return matched

    def _try(
        self, queries: Block, floors: np.ndarray, query_mask: np.ndarray, part: Block
    ) -> np.ndarray:
        matched = np.zeros(queries.size, dtype=bool)
        for rows, scores in tiles(self.metric, queries, query_mask, part):
            matched[rows] = (scores >= floors[rows, None]).any(axis=1)
        floors[matched] = np.inf
        return matched

    def _answers(self, queries: Block, matched: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            [queries.scope[matched], queries.id[matched]], schema=self.schema
        )


class _TopKBuffer:
    """The running top-k matches for each query in a block. Raises `floors` in place to each query's k-th best score."""

    def __init__(self, k: int, floors: np.ndarray):
        self._k = k
        self._floors = floors
        self._top_scores = np.full((len(floors), k), -np.inf)
        self._found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]

    def offer(
        self, rows: np.ndarray, ascending_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        meets_threshold = (scores >= self._floors[rows, None]).any(axis=1)
        if not meets_threshold.any():
            return
        rows = rows[meets_threshold]
        scores = scores[meets_threshold]
        combined_scores = np.hstack([self._top_scores[rows], np.fmax(scores, -np.inf)])
        self._top_scores[rows] = np.partition(combined_scores, -self._k, axis=1)[
            :, -self._k :
        ]
        self._floors[rows] = floors = np.maximum(
            self._floors[rows], self._top_scores[rows, 0]
        )
        tied = scores == floors[:, None]
        row, column = np.nonzero(
            (scores > floors[:, None]) | (tied & (tied.cumsum(axis=1) <= self._k))
        )
        self._found.append((rows[row], ascending_ids[column], scores[row, column]))

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query row indices, match ids and scores of at most k matches per query."""
        rows, ids, scores = map(np.concatenate, zip(*self._found))
        eligible = np.flatnonzero(scores >= self._top_scores[rows, 0])
        order = eligible[np.lexsort((ids[eligible], -scores[eligible], rows[eligible]))]
        top_indices = order[
            np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < self._k
        ]
        return rows[top_indices], ids[top_indices], scores[top_indices]
