"""Partition vectors around pivots and bound their scores using the triangle inequality.

Each vector is assigned to the nearest pivot of the same shape (missing-value pattern and number of category codes).
Distance uses only the numeric features, because one-hot categories make all vectors nearly equidistant. The bounds
assume the best case for the categorical features.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np

from parcelwise.operators.similarity.blocks import NO_CODE, Block, tile_rows
from parcelwise.operators.similarity.metrics import NegativeDistance, Correlation

NO_PIVOT = -1


class Balls(NamedTuple):
    """Bounding balls, each covering the vectors of its pivot's shape whose numeric features lie within its radius."""

    pivots: Block
    radii: np.ndarray


def choose_pivots(block: Block, rows_per_pivot: int) -> Block:
    """Sample about one pivot per `rows_per_pivot` vectors of each shape, with at least one per shape."""
    shapes = _get_shape_ids(block)
    order = np.lexsort((np.random.default_rng(0).random(block.size), shapes))
    return block.take(
        order[
            (np.arange(block.size) - np.searchsorted(shapes[order], shapes[order]))
            % rows_per_pivot
            == 0
        ]
    )


def nearest_pivots(block: Block, pivots: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest pivot index and distance, or `NO_PIVOT` and infinity if no pivot has its shape."""
    shapes, pivot_shapes = np.split(
        _get_shape_ids(Block(*map(np.concatenate, zip(block, pivots)))), [block.size]
    )
    points = np.nan_to_num(block.dense)
    centres = np.nan_to_num(pivots.dense)
    assignments = np.full(block.size, NO_PIVOT)
    distances = np.full(block.size, np.inf)
    for shape in np.unique(pivot_shapes):
        member_rows, pivot_rows = np.flatnonzero(shapes == shape), np.flatnonzero(
            pivot_shapes == shape
        )
        for rows in (
            member_rows[tile] for tile in tile_rows(len(member_rows), len(pivot_rows))
        ):
            assignments[rows] = pivot_rows[
                (
                    points[rows] @ centres[pivot_rows].T
                    - (centres[pivot_rows] ** 2).sum(axis=1) / 2
                ).argmax(axis=1)
            ]
            distances[rows] = np.linalg.norm(
                points[rows] - centres[assignments[rows]], axis=1
            )
    return assignments, distances


def ball_upper_bound(
    metric: Correlation | NegativeDistance, queries: Block, balls: Balls
) -> np.ndarray:
    """Return an upper bound on the score for each query and ball, or NaN if none can be defined."""
    bound_fn = (
        _distance_score_upper_bound
        if isinstance(metric, NegativeDistance)
        else partial(_correlation_upper_bound, metric)
    )
    upper_bounds = np.empty((queries.size, len(balls.radii)))
    with np.errstate(all="ignore"):
        for rows in tile_rows(*upper_bounds.shape):
            upper_bounds[rows] = bound_fn(queries.take(rows), balls) + 1e-7
    return upper_bounds


def _distance_score_upper_bound(queries: Block, balls: Balls) -> np.ndarray:
    """Bound the negative distance: no vector in a ball is closer than the distance to its pivot minus the radius."""
    pivot_distances = np.sqrt(
        np.nansum((queries.dense[:, None] - balls.pivots.dense) ** 2, axis=2)
    )
    min_mismatches = np.abs(
        _count_present_codes(queries)[:, None] - _count_present_codes(balls.pivots)
    )
    return -np.sqrt(np.maximum(pivot_distances - balls.radii, 0) ** 2 + min_mismatches)


def _correlation_upper_bound(
    metric: Correlation, queries: Block, balls: Balls
) -> np.ndarray:
    """Bound the correlation score for each query and ball.

    Within a ball, the centred norm varies by at most the radius, and the dot product by at most the radius times
    the norm of the query's centred numeric features.
    """
    (x, x_mask), (y, y_mask) = (
        (np.nan_to_num(v.dense), 1.0 * ~np.isnan(v.dense))
        for v in (queries, balls.pivots)
    )
    x_code_count = _count_present_codes(queries)[:, None]
    y_code_count = _count_present_codes(balls.pivots)
    shared_dims = x_mask @ y_mask.T
    x_sum = x @ y_mask.T
    x_sum_sq = x**2 @ y_mask.T
    y_total = x_mask @ y.T + y_code_count
    total_dims = shared_dims + metric.indicators
    mean = (x_sum + x_code_count) / total_dims
    product = x @ y.T - mean * y_total
    product = (
        -product
        if metric.favours_outliers
        else product + np.minimum(x_code_count, y_code_count)
    )
    product += balls.radii * np.sqrt(
        np.maximum(x_sum_sq + mean * (shared_dims * mean - 2 * x_sum), 0)
    )
    y_norm = np.sqrt(
        np.maximum(x_mask @ (y**2).T + y_code_count - y_total**2 / total_dims, 0)
    )
    y_norm = np.maximum(y_norm - np.copysign(balls.radii, product), 1e-300)
    return product / y_norm / np.sqrt(x_sum_sq + x_code_count - total_dims * mean**2)


def _count_present_codes(block: Block) -> np.ndarray:
    return (block.codes != NO_CODE).sum(axis=1)


def _get_shape_ids(block: Block) -> np.ndarray:
    shape_keys = np.column_stack(
        [np.packbits(np.isnan(block.dense), axis=1), _count_present_codes(block)]
    )
    return np.unique(shape_keys, axis=0, return_inverse=True)[1].ravel()
