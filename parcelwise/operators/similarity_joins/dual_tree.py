"""Count the correlations below a threshold between two blocks using a dual-tree traversal.

A node pair whose bounds fall on one side of the threshold is resolved in bulk; any other pair is expanded into child
pairs (Gray and Moore, "'N-Body' Problems in Statistical Learning", 2000). Only leaf pairs that still straddle the
threshold are scored. Denser tables have tighter leaves, so a smaller fraction of their pairs needs scoring.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from parcelwise.operators.similarity.blocks import (
    NO_CODE,
    Block,
    even_slices,
    tile_rows,
)
from parcelwise.operators.similarity.metrics import Correlation

LEAF_ROWS = 16
# Split even a small node if any feature has at least this range, e.g. a flag that takes both values in the node.
LEAF_SPAN = 0.75
NODE_PAIRS_AT_ONCE = 4_096
ROUNDING_MARGIN = 1e-7


class BallTree(NamedTuple):
    """An array-backed ball tree over a block of vectors.

    Each node covers rows `start` to `end`, which share the same null pattern and category codes and lie within `radius`
    of its `centre`. Only the features marked in `varying` differ between them. Its children are `child` and
    `child + 1`; `child` is 0 for a leaf. The first `roots` nodes are the root nodes.
    """

    block: Block
    roots: int
    start: np.ndarray
    end: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    varying: np.ndarray
    child: np.ndarray

    @classmethod
    def of(cls, block: Block) -> BallTree:
        """Build the tree level by level, splitting each node at the mean of the feature with the largest range."""
        root_keys = np.column_stack(
            [block.scope, np.packbits(np.isnan(block.dense), axis=1), block.codes]
        )
        _, root_ids, sizes = np.unique(
            root_keys, axis=0, return_inverse=True, return_counts=True
        )
        order = np.argsort(root_ids.ravel())
        starts = sizes.cumsum() - sizes
        levels = []
        num_nodes = 0
        while len(sizes):
            node_ids = np.repeat(np.arange(len(sizes)), sizes)
            offsets = sizes.cumsum() - sizes
            positions = _concat_ranges(starts, sizes)
            values = block.dense[order[positions]]
            centre = np.add.reduceat(values, offsets) / sizes[:, None]
            spans = np.nan_to_num(
                np.maximum.reduceat(values, offsets)
                - np.minimum.reduceat(values, offsets)
            )
            deviations = np.nan_to_num(values - centre[node_ids])
            radius = np.sqrt(np.maximum.reduceat((deviations**2).sum(axis=1), offsets))
            is_upper = (
                deviations[np.arange(len(node_ids)), spans.argmax(axis=1)[node_ids]] > 0
            )
            lower_sizes = np.bincount(node_ids[~is_upper], minlength=len(sizes))
            should_split = (
                ((sizes > LEAF_ROWS) | (spans.max(axis=1) >= LEAF_SPAN))
                & (0 < lower_sizes)
                & (lower_sizes < sizes)
            )
            num_nodes += len(sizes)
            levels.append(
                (
                    starts,
                    starts + sizes,
                    centre,
                    radius,
                    spans > 0,
                    (num_nodes + 2 * should_split.cumsum() - 2) * should_split,
                )
            )
            order[positions] = order[
                positions[np.argsort(2 * node_ids + is_upper, kind="stable")]
            ]
            starts = np.column_stack([starts, starts + lower_sizes])[
                should_split
            ].ravel()
            sizes = np.column_stack([lower_sizes, sizes - lower_sizes])[
                should_split
            ].ravel()
        return cls(
            block.take(order), len(levels[0][0]), *map(np.concatenate, zip(*levels))
        )


def count_below(
    metric: Correlation, queries: BallTree, candidates: BallTree, threshold: float
) -> np.ndarray:
    """For each row of `queries.block`, count the candidates that correlate below the threshold, including duplicates."""
    cumulative_copies = np.r_[0, candidates.block.copies.cumsum()]
    count_deltas = np.zeros(queries.block.size + 1, np.int64)
    counts = np.zeros(queries.block.size, np.int64)
    for root_pairs in even_slices(queries.roots * candidates.roots, NODE_PAIRS_AT_ONCE):
        stack = [np.array(np.divmod(np.r_[root_pairs], candidates.roots))]
        while stack:
            query_nodes, candidate_nodes = pairs = stack.pop()
            is_below, is_resolved = _classify_node_pairs(
                metric.indicators,
                threshold,
                queries,
                query_nodes,
                candidates,
                candidate_nodes,
            )
            bulk_counts = (
                cumulative_copies[candidates.end[candidate_nodes[is_below]]]
                - cumulative_copies[candidates.start[candidate_nodes[is_below]]]
            )
            np.add.at(count_deltas, queries.start[query_nodes[is_below]], bulk_counts)
            np.subtract.at(
                count_deltas, queries.end[query_nodes[is_below]], bulk_counts
            )
            is_leaf_pair = (queries.child[query_nodes] == 0) & (
                candidates.child[candidate_nodes] == 0
            )
            _score_leaves(
                metric,
                threshold,
                queries,
                candidates,
                pairs[:, is_leaf_pair & ~is_resolved],
                counts,
            )
            child_pairs = _split_node_pairs(
                queries, candidates, pairs[:, ~is_leaf_pair & ~is_resolved]
            )
            stack += [
                child_pairs[:, batch]
                for batch in even_slices(child_pairs.shape[1], NODE_PAIRS_AT_ONCE)
            ]
    return counts + count_deltas.cumsum()[:-1]


def _classify_node_pairs(
    num_indicators: int,
    threshold: float,
    left: BallTree,
    one: np.ndarray,
    right: BallTree,
    other: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the node pairs that are entirely below the threshold, and entirely on either side of it.

    A correlation is below t when x.y - t|x||y| is negative for the centred vectors. This is expanded around the two
    centres: the gradient is taken along the varying features only, and the radii bound all higher-order terms.
    """
    shared_features = ~np.isnan(left.centre[one] + right.centre[other])
    num_features = shared_features.sum(axis=1) + num_indicators

    def standardise_centres(
        tree: BallTree, nodes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        values = np.where(shared_features, tree.centre[nodes], 0)
        codes = tree.block.codes[tree.start[nodes]]
        num_codes = (codes != NO_CODE).sum(axis=1)
        mean = (values.sum(axis=1) + num_codes) / num_features
        sum_squares = _products(values, values) + num_codes
        squared_norm = sum_squares - num_features * mean**2
        norm = np.sqrt(
            np.where(squared_norm > 1e-6 * sum_squares, squared_norm, np.nan)
        )
        return (
            values,
            codes,
            mean,
            norm,
            (values - mean[:, None]) / norm[:, None],
            tree.radius[nodes] / norm,
        )

    with np.errstate(all="ignore"):
        x, x_codes, x_mean, x_norm, x_unit, x_rel_radius = standardise_centres(
            left, one
        )
        y, y_codes, y_mean, y_norm, y_unit, y_rel_radius = standardise_centres(
            right, other
        )
        code_matches = ((x_codes == y_codes) & (x_codes != NO_CODE)).sum(axis=1)
        excess = (_products(x, y) + code_matches - num_features * x_mean * y_mean) / (
            x_norm * y_norm
        ) - threshold
    x_grad = (y_unit - threshold * x_unit) * left.varying[one]
    y_grad = (x_unit - threshold * y_unit) * right.varying[other]
    error_bound = x_rel_radius * np.sqrt(
        _products(x_grad, x_grad)
    ) + y_rel_radius * np.sqrt(_products(y_grad, y_grad))
    error_bound += (
        x_rel_radius * y_rel_radius
        + abs(threshold) * (x_rel_radius + y_rel_radius) ** 2 / 2
        + ROUNDING_MARGIN
    )
    scopes_differ = (
        left.block.scope[left.start[one]] != right.block.scope[right.start[other]]
    )
    return (excess < -error_bound) & ~scopes_differ, (
        np.abs(excess) > error_bound
    ) | scopes_differ


def _split_node_pairs(left: BallTree, right: BallTree, pairs: np.ndarray) -> np.ndarray:
    """Split the non-leaf node with the larger radius in each pair, keeping the pairs sorted by left node."""
    left_nodes, right_nodes = pairs
    split_left = (right.child[right_nodes] == 0) | (left.child[left_nodes] > 0) & (
        left.radius[left_nodes] >= right.radius[right_nodes]
    )
    first_pairs = np.where(
        split_left,
        [left.child[left_nodes], right_nodes],
        [left_nodes, right.child[right_nodes]],
    )
    child_pairs = np.hstack([first_pairs, first_pairs + [split_left, ~split_left]])
    return child_pairs[:, np.argsort(left.start[child_pairs[0]], kind="stable")]


def _score_leaves(
    metric: Correlation,
    threshold: float,
    left: BallTree,
    right: BallTree,
    pairs: np.ndarray,
    counts: np.ndarray,
) -> None:
    for leaf in np.unique(pairs[0]):
        left_rows = slice(left.start[leaf], left.end[leaf])
        right_leaves = pairs[1, pairs[0] == leaf]
        right_rows = _concat_ranges(
            right.start[right_leaves],
            right.end[right_leaves] - right.start[right_leaves],
        )
        for tile in tile_rows(len(right_rows), left_rows.stop - left_rows.start):
            right_block = right.block.take(right_rows[tile])
            counts[left_rows] += (
                metric.scores(left.block.take(left_rows), right_block) < threshold
            ) @ right_block.copies


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(starts - (sizes.cumsum() - sizes), sizes) + np.arange(sizes.sum())


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)
