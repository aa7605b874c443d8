"""Similarity metrics: pairwise scores between blocks of vectors, and score upper bounds for zones.

A higher score is always a better match. A zone is the column-wise minimum and maximum of a set of vectors, like
the statistics of a Parquet row group; `ceiling` turns it into an upper bound that lets a search prune the whole set.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    greatest,
    isnan,
    lit,
    size,
    sqrt,
    try_divide,
    zeroifnull,
)

from parcelwise.operators.similarity.blocks import NO_CODE, Block, tile_rows

# Category codes are hashed into this many presence bits per zone. A collision only loosens a bound.
CODE_BITS = 4096

# A variance this small relative to the sum of squares is rounding error, so the vector is treated as constant.
CONSTANT_TOLERANCE = 1e-13

Profile = dict[str, np.ndarray]


class Zones(NamedTuple):
    """Zone maps with one row per zone: min and max profile values, and a presence bitmap of category codes."""

    low: Profile
    high: Profile
    seen: np.ndarray

    @classmethod
    def concat(cls, parts: Sequence[tuple]) -> Zones:
        *bounds, seen = zip(*parts)
        stacked = (
            {
                name: np.concatenate([profile[name] for profile in profiles])
                for name in profiles[0]
            }
            for profiles in bounds
        )
        return cls(*stacked, np.concatenate(seen))

    def take(self, rows: np.ndarray) -> Zones:
        *profiles, seen = self
        return Zones(
            *(
                {name: values[rows] for name, values in profile.items()}
                for profile in profiles
            ),
            seen[rows],
        )

    def merged(self) -> Zones:
        """Merge all zones into one. NaN marks an invalid value and is ignored when taking the minimum and maximum."""
        return Zones(
            {
                name: np.fmin.reduce(values, keepdims=True)
                for name, values in self.low.items()
            },
            {
                name: np.fmax.reduce(values, keepdims=True)
                for name, values in self.high.items()
            },
            self.seen.any(axis=0, keepdims=True),
        )


class Metric(ABC):
    """Base class for scoring pairs of vectors. Undefined scores, including all pairs from different scopes, are NaN."""

    # Whether the best matches tend to be a few outliers rather than vectors that resemble the query.
    favours_outliers = False

    def scores(self, left: Block, right: Block) -> np.ndarray:
        """Score `left` (rows) against `right` (columns), rounding to 9 decimals so float error cannot break ties."""
        with np.errstate(all="ignore"):
            scores = self._scores(left, right)
        if np.ptp(np.concatenate([left.scope, right.scope])):
            scores[left.scope[:, None] != right.scope] = np.nan
        return np.round(scores, 9, out=scores)

    def zone(self, block: Block) -> Zones:
        with np.errstate(all="ignore"):
            profile = {"scope": block.scope, **self._profile(block)}
        seen = np.zeros((1, CODE_BITS), dtype=bool)
        seen[0, block.codes[block.codes != NO_CODE] % CODE_BITS] = True
        return Zones(profile, profile, seen).merged()

    def ceiling(self, queries: Block, zones: Zones) -> np.ndarray:
        """Return an upper bound on the score for each query and zone, or NaN where it is undefined."""
        upper_bounds = np.empty((queries.size, len(zones.seen)))
        with np.errstate(all="ignore"):
            for rows in tile_rows(*upper_bounds.shape):
                tile = queries.take(rows)
                upper_bounds[rows] = self._ceiling(
                    self._profile(tile),
                    _max_shared_codes(tile, zones),
                    zones.low,
                    zones.high,
                )
        scope = queries.scope[:, None]
        upper_bounds[(scope < zones.low["scope"]) | (scope > zones.high["scope"])] = (
            np.nan
        )
        return upper_bounds + 1e-8

    def within_reach(
        self, queries: Block, floors: np.ndarray, zones: Zones
    ) -> np.ndarray:
        """Return a mask of zones whose upper bound meets each query's threshold, computed per tile to limit memory."""
        meets_threshold = np.empty((queries.size, len(zones.seen)), dtype=bool)
        for rows in tile_rows(*meets_threshold.shape):
            meets_threshold[rows] = (
                self.ceiling(queries.take(rows), zones) >= floors[rows, None]
            )
        return meets_threshold

    @abstractmethod
    def _scores(self, left: Block, right: Block) -> np.ndarray: ...

    @abstractmethod
    def _profile(self, block: Block) -> Profile: ...

    @abstractmethod
    def _ceiling(
        self, query: Profile, code_matches: np.ndarray, low: Profile, high: Profile
    ) -> np.ndarray: ...


@dataclass(frozen=True)
class Correlation(Metric):
    """Pearson correlation over the features present in both vectors.

    `indicators` is the number of one-hot features that the category codes represent. They are never expanded: the
    correlation depends only on how many there are, how many are set, and how many of those match.
    """

    indicators: int = 0

    def best_without(self, num_mismatches: Column) -> Column:
        """Return a score upper bound for candidates that lack `num_mismatches` of a vector table row's codes.

        Such a candidate is 0 on those and on nearly all other indicators, leaving part of the variance unexplained.
        """
        values = F.filter("dense", lambda x: ~isnan(x))
        num_codes = size(array_remove("codes", NO_CODE))
        sum_squares = aggregate(
            values, num_codes.cast("double"), lambda acc, x: acc + x * x
        )
        num_unset = greatest(self.indicators - 2 * size("codes"), lit(0))
        return sqrt(
            1
            - zeroifnull(
                try_divide(
                    num_mismatches * num_unset,
                    (num_mismatches + num_unset) * sum_squares,
                )
            )
        )

    def inverse_lengths(self, block: Block) -> np.ndarray:
        """Return the inverse L2 norm of each centred vector, or NaN for a constant vector."""
        with np.errstate(all="ignore"):
            return self._profile(block)["scale"]

    def _scores(self, left: Block, right: Block) -> np.ndarray:
        x, x_present = _fill_missing(left)
        y, y_present = _fill_missing(right)
        x_num_codes = _count_present_codes(left)[:, None]
        y_num_codes = _count_present_codes(right)
        num_shared = x_present @ y_present.T + self.indicators
        x_sum = x @ y_present.T + x_num_codes
        y_sum = x_present @ y.T + y_num_codes
        scores = x @ y.T
        scores += _count_shared_codes(left.codes, right.codes)
        scores -= x_sum / num_shared * y_sum
        scores *= _inverse_spread(x_sum, x**2 @ y_present.T + x_num_codes, num_shared)
        scores *= _inverse_spread(y_sum, x_present @ (y**2).T + y_num_codes, num_shared)
        return scores

    def _profile(self, block: Block) -> Profile:
        """Centre each vector and normalise it to unit length, filling missing features with 0."""
        missing = np.isnan(block.dense)
        values = np.nan_to_num(block.dense)
        num_codes = _count_present_codes(block)
        num_features = (~missing).sum(axis=1) + self.indicators
        total = values.sum(axis=1) + num_codes
        scale = _inverse_spread(
            total, (values**2).sum(axis=1) + num_codes, num_features
        )
        offset = -total / num_features * scale
        return {
            "unit": (values * scale[:, None] + offset[:, None]) * ~missing,
            "zero": offset,
            "one": offset + scale,
            "scale": scale,
            "indicator_sum": self.indicators * offset + num_codes * scale,
            "codes": block.codes,
            "codes_set": num_codes,
            "missing": missing,
            "gaps": missing.sum(axis=1),
        }

    def _ceiling(
        self, query: Profile, code_matches: np.ndarray, low: Profile, high: Profile
    ) -> np.ndarray:
        """Bound the inner product of the unit vectors, then correct for the norm excluded by missing features."""
        squares = query["unit"] ** 2
        num_missing = query["gaps"][:, None]
        num_shared = np.maximum(
            squares.shape[1] + self.indicators - num_missing - high["gaps"], 2
        )
        query_excluded_sq = np.minimum(
            squares @ high["missing"].T, np.outer(squares.max(axis=1), high["gaps"])
        )
        zone_excluded_sq = (
            query["missing"] @ np.maximum(low["unit"] ** 2, high["unit"] ** 2).T
        )
        recentring = (
            np.sqrt(query_excluded_sq * zone_excluded_sq * num_missing * high["gaps"])
            / num_shared
        )
        product = self._product_ceiling(query, code_matches, low, high) + recentring
        query_sq_norm = np.maximum(
            1 - query_excluded_sq * (1 + high["gaps"] / num_shared), 0
        )
        zone_sq_norm = np.maximum(
            1 - zone_excluded_sq * (1 + num_missing / num_shared), 0
        )
        return np.where(
            product > 0,
            np.minimum(product / np.sqrt(query_sq_norm * zone_sq_norm), 1),
            product,
        )

    def _product_ceiling(
        self, query: Profile, code_matches: np.ndarray, low: Profile, high: Profile
    ) -> np.ndarray:
        """Bound the inner product, which is at most 1 - d * d / 2 for unit vectors at least a distance d apart."""
        sq_dist = _squared_box_distance(query["unit"], low["unit"], high["unit"])
        sq_dist += (query["codes_set"][:, None] - code_matches) * np.maximum(
            query["one"][:, None] - high["zero"], 0
        ) ** 2
        sq_dist += (
            np.maximum(low["codes_set"] - code_matches, 0)
            * np.maximum(low["one"] - query["zero"][:, None], 0) ** 2
        )
        return 1 - sq_dist / 2


@dataclass(frozen=True)
class NegativeCorrelation(Correlation):
    """Negated correlation, so the least similar vector is the best match."""

    favours_outliers = True

    def best_without(self, num_mismatches: Column) -> Column:
        return lit(1.0)

    def _scores(self, left: Block, right: Block) -> np.ndarray:
        return -super()._scores(left, right)

    def _product_ceiling(
        self, query: Profile, code_matches: np.ndarray, low: Profile, high: Profile
    ) -> np.ndarray:
        upper_bounds = _max_inner_product(-query["unit"], low["unit"], high["unit"])
        if not self.indicators:
            return upper_bounds
        common_codes = np.where(low["codes"] == high["codes"], low["codes"], NO_CODE)
        expected_matches = (
            np.outer(query["codes_set"], high["codes_set"]) / self.indicators
        )
        match_deficit = (
            expected_matches - _count_shared_codes(query["codes"], common_codes)
        ) * query["scale"][:, None]
        negated_mean = -query["indicator_sum"][:, None] / self.indicators
        upper_bounds += np.maximum(
            match_deficit * low["scale"], match_deficit * high["scale"]
        )
        return upper_bounds + np.maximum(
            negated_mean * low["indicator_sum"], negated_mean * high["indicator_sum"]
        )


@dataclass(frozen=True)
class NegativeDistance(Metric):
    """Negated Euclidean distance over the features present in both vectors."""

    def best_without(self, num_mismatches: Column) -> Column:
        """Return a score upper bound for candidates that lack `num_mismatches` of a vector table row's codes."""
        return -sqrt(num_mismatches)

    def _scores(self, left: Block, right: Block) -> np.ndarray:
        x, x_present = _fill_missing(left)
        y, y_present = _fill_missing(right)
        code_mismatches = (
            _count_present_codes(left)[:, None]
            + _count_present_codes(right)
            - 2.0 * _count_shared_codes(left.codes, right.codes)
        )
        sum_squares = x**2 @ y_present.T + x_present @ (y**2).T
        sq_dist = sum_squares + code_mismatches - 2 * x @ y.T
        # Recompute distances that are small relative to the values: the expanded square suffers from cancellation.
        row, column = np.nonzero(sq_dist < 1e-4 * np.maximum(sum_squares, 3) ** 2)
        exact_sq_dist = np.nansum((left.dense[row] - right.dense[column]) ** 2, axis=1)
        sq_dist[row, column] = exact_sq_dist + code_mismatches[row, column]
        return -np.sqrt(sq_dist)

    def _profile(self, block: Block) -> Profile:
        missing = np.isnan(block.dense)
        return {
            "least": np.where(missing, -np.inf, block.dense),
            "most": np.where(missing, np.inf, block.dense),
            "codes_set": _count_present_codes(block),
        }

    def _ceiling(
        self, query: Profile, code_matches: np.ndarray, low: Profile, high: Profile
    ) -> np.ndarray:
        sq_dist = (
            query["codes_set"][:, None]
            - code_matches
            + np.maximum(low["codes_set"] - code_matches, 0)
        )
        for query_min, query_max, zone_min, zone_max in zip(
            query["least"].T, query["most"].T, low["least"].T, high["most"].T
        ):
            sq_dist += (
                np.maximum(
                    np.maximum(
                        zone_min - query_max[:, None], query_min[:, None] - zone_max
                    ),
                    0,
                )
                ** 2
            )
        return -np.sqrt(sq_dist)


def _fill_missing(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the values with NaN replaced by 0, and a 0/1 presence mask that is a single row if all rows share it."""
    present = ~np.isnan(block.dense)
    mask = present[:1] if (present == present[0]).all() else present
    return np.where(present, block.dense, 0.0), mask.astype(float)


def _inverse_spread(
    total: np.ndarray, sum_squares: np.ndarray, count: np.ndarray
) -> np.ndarray:
    centred_sum_squares = sum_squares - total**2 / count
    centred_sum_squares[centred_sum_squares <= CONSTANT_TOLERANCE * sum_squares] = (
        np.nan
    )
    return 1 / np.sqrt(centred_sum_squares)


def _count_present_codes(block: Block) -> np.ndarray:
    return (block.codes != NO_CODE).sum(axis=1, dtype=float)


def _count_shared_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the codes shared by each pair of left and right rows. Assumes no code occurs in more than one column."""
    if not left.shape[1]:
        return np.zeros((1, 1))
    codes, right_indices = np.unique(right, return_inverse=True)
    has_code = np.zeros(
        (len(codes) + 1, len(right)), dtype=np.min_scalar_type(left.shape[1])
    )
    has_code[right_indices, np.arange(len(right))[:, None]] = right != NO_CODE
    left_indices = np.searchsorted(codes, left.T)
    left_indices[codes.take(left_indices, mode="clip") != left.T] = len(codes)
    return has_code[left_indices].sum(axis=0, dtype=has_code.dtype)


def _max_shared_codes(queries: Block, zones: Zones) -> np.ndarray:
    code_matches = np.zeros((queries.size, len(zones.seen)), dtype=np.int16)
    for codes in queries.codes.T:
        code_matches += zones.seen[:, codes % CODE_BITS].T & (codes != NO_CODE)[:, None]
    return code_matches


def _squared_box_distance(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to each bounding box."""
    sq_dist = np.zeros((len(points), len(low)))
    for values, box_min, box_max in zip(
        points.T, np.ascontiguousarray(low.T), np.ascontiguousarray(high.T)
    ):
        sq_dist += (np.clip(values[:, None], box_min, box_max) - values[:, None]) ** 2
    return sq_dist


def _max_inner_product(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the maximum inner product of each point with any vector in each bounding box."""
    return np.maximum(points, 0) @ high.T + np.minimum(points, 0) @ low.T
