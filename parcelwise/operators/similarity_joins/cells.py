"""Top-k correlation self-join for high-dimensional numeric vectors, using a distributed k-d tree.

Once vectors are centred and scaled to unit length, smaller distance means higher correlation. The top of the tree is
fitted on a sample and partitions the table into disjoint cells; each task builds the subtree for its own cell. A query
searches its own cell first, then only the cells and leaves close enough to improve its matches. Its distance to a node
is updated one axis at a time (Arya and Mount, "Algorithms for Fast Vector Quantization", 1993), regardless of the
number of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from parcelwise.operators.joins import broadcast_if_small
from parcelwise.operators.partitioning import task_count
from parcelwise.operators.similarity.blocks import Batches, tile_rows, to_numpy
from parcelwise.operators.similarity.layouts import by_leading_features
from parcelwise.operators.similarity.metrics import CONSTANT_TOLERANCE, Correlation
from parcelwise.operators.similarity.routing import SearchLimits
from parcelwise.operators.similarity.search import best_matches, expand_to_duplicates
from parcelwise.operators.similarity.vectors import limit_duplicates
from parcelwise.workspace import materialise

CELL_ROWS = 65_536
LEAF_ROWS = 256
SAMPLE_ROWS = 32_768
# A score this far below a query's threshold (`floor`) may still round up to it.
ROUNDING_MARGIN = 0.6e-9

_MATCH_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "match_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)
_MATCH_DDL = "id long, match_ids array<long>, scores array<double>"


class _Split(NamedTuple):
    """An internal node covering `span` along its axis. Each side holds a span and a child node or leaf index."""

    axis: int
    cut: float
    span: tuple[float, float]
    sides: list[tuple[tuple[float, float], _Split | int]]


def top_k_correlated(
    vectors: DataFrame,
    k: int,
    sizes: SearchLimits = SearchLimits(),
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return the `k` most correlated other vectors for each vector in a materialised table.

    Falls back to `best_matches` if the table is small or has missing values, categorical features or scopes.
    """
    is_supported = expr(
        "scope = 0 AND size(codes) = 0 AND NOT array_contains(dense, double('nan'))"
    )
    if (row_count := vectors.count()) <= sizes.broadcast_rows or not vectors.filter(
        ~is_supported
    ).isEmpty():
        return best_matches(
            vectors, vectors, Correlation(), k, by_leading_features, sizes=sizes
        )
    num_partitions = task_count(vectors.sparkSession, row_count)
    candidates = materialise(
        limit_duplicates(vectors, k + 1).select(
            "id", "dense", (col("rank") == 1).alias("asks")
        )
    )
    sample_step = -(-candidates.count() // SAMPLE_ROWS)
    sample = (
        candidates.filter(pmod(xxhash64("id"), lit(sample_step)) == 0)
        .limit(2 * SAMPLE_ROWS)
        .toArrow()
    )
    top, _ = _build_tree(
        _filter_defined_rows(sample)[1],
        max(min(cell_rows, row_count // num_partitions) // sample_step, 1),
        tight=False,
    )

    @arrow_udf("long")
    def assign_cell(dense: pa.Array) -> pa.Array:
        return pa.array(_assign_leaves(top, _centre_and_normalise(to_numpy(dense))))

    # Split a cell into several pages if it is much larger than the sample predicted.
    assigned = materialise(candidates.withColumn("cell", assign_cell("dense")))
    page_counts = broadcast_if_small(
        assigned.groupBy("cell").agg(ceil(count("*") / (2 * cell_rows)).alias("pages"))
    )
    pages = (
        assigned.join(page_counts, "cell")
        .withColumn("page", pmod(F.hash("id"), "pages"))
        .drop("pages")
    )
    grouped_pages = pages.repartition(num_partitions, "cell", "page").groupBy(
        "cell", "page"
    )
    local_schema = f"{_MATCH_DDL}, dense array<double>, home long, home_page long"
    local_matches = materialise(
        grouped_pages.applyInArrow(
            lambda page: _search_within_page(k + 1, page), local_schema
        )
    )

    queries = local_matches.select(
        "id", "dense", "home", "home_page", array_min("scores").alias("floor")
    )
    routed = materialise(
        queries.mapInArrow(
            partial(_route, top), f"{queries.schema.toDDL()}, cells array<long>"
        )
    )
    visits = routed.withColumn("cell", explode("cells")).join(page_counts, "cell")
    visits = visits.withColumn("page", explode(sequence(lit(0), col("pages") - 1)))
    remote_matches = _cogroup_and_search(
        visits.filter("cell <> home OR page <> home_page"), pages, k + 1, cell_rows
    )
    matches = (
        local_matches.select(*_MATCH_SCHEMA.names)
        .union(remote_matches)
        .select("id", inline(arrays_zip("match_ids", "scores")))
    )
    return expand_to_duplicates(
        matches.toDF("id", "match_id", "score").filter(col("score") > -np.inf),
        vectors,
        k,
        True,
    )


def _cogroup_and_search(
    visits: DataFrame, pages: DataFrame, k: int, party_rows: int
) -> DataFrame:
    """Salt the queries routed to each page into buckets (`party`) and search the page once per bucket."""
    page_keys = ["cell", "page"]
    group_keys = ["cell", "page", "party"]
    bucket_counts = broadcast_if_small(
        visits.groupBy(*page_keys).agg(
            ceil(count("*") / (2 * party_rows)).alias("parties")
        )
    )
    salted_visits = visits.join(bucket_counts, page_keys).withColumn(
        "party", pmod(xxhash64("id"), "parties")
    )
    replicas = pages.join(bucket_counts, page_keys).withColumn(
        "party", explode(sequence(lit(0), col("parties") - 1))
    )
    inputs = salted_visits.select(*group_keys, "id", "dense", "floor"), replicas.select(
        *group_keys, "id", "dense"
    )
    num_partitions = task_count(visits.sparkSession, visits.count())
    salted_visits, replicas = (
        df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in inputs
    )

    def search_bucket(query_table: pa.Table, page: pa.Table) -> pa.Table:
        (query_table, queries), (page, points) = _filter_defined_rows(
            query_table
        ), _filter_defined_rows(page.sort_by("id"))
        floors = query_table["floor"].to_numpy().copy()
        match_ids, scores = _search_top_k(
            k, queries, floors, page["id"].to_numpy(), points
        )
        return _to_match_table(query_table, match_ids, scores).filter(
            scores[:, 0] > -np.inf
        )

    return salted_visits.cogroup(replicas).applyInArrow(search_bucket, _MATCH_DDL)


def _search_within_page(k: int, page: pa.Table) -> pa.Table:
    page, points = _filter_defined_rows(page.sort_by("id"))
    query_table = page.filter(page["asks"])
    queries = points[page["asks"].to_numpy()]
    matches = _to_match_table(
        query_table,
        *_search_top_k(
            k, queries, np.full(len(queries), -np.inf), page["id"].to_numpy(), points
        ),
    )
    for name, source in {"dense": "dense", "home": "cell", "home_page": "page"}.items():
        matches = matches.append_column(name, query_table[source])
    return matches


def _route(top: _Split | int, batches: Batches) -> Batches:
    for batch in batches:
        reachable = list(
            _iter_reachable_leaves(
                top,
                _centre_and_normalise(to_numpy(batch["dense"])),
                batch["floor"].to_numpy(),
            )
        )
        rows = np.concatenate([rows for _, rows in reachable])
        cells = np.concatenate([np.full(len(rows), cell) for cell, rows in reachable])
        offsets = np.r_[0, np.bincount(rows, minlength=len(batch)).cumsum()]
        yield batch.append_column(
            "cells",
            pa.ListArray.from_arrays(offsets, cells[np.argsort(rows, kind="stable")]),
        )


def _to_match_table(
    query_table: pa.Table, match_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    offsets = np.arange(len(scores) + 1) * scores.shape[1]
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values.ravel())
        for values in (match_ids, scores)
    )
    return pa.table([query_table["id"], *list_arrays], schema=_MATCH_SCHEMA)


def _centre_and_normalise(dense: np.ndarray) -> np.ndarray:
    """Centre each vector and scale it to unit length. Constant vectors become NaN."""
    centred = dense - dense.mean(axis=1, keepdims=True)
    squared_norms = np.vecdot(centred, centred)
    centred /= np.sqrt(
        np.where(
            squared_norms > CONSTANT_TOLERANCE * np.vecdot(dense, dense),
            squared_norms,
            np.nan,
        )
    )[:, None]
    return centred


def _filter_defined_rows(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the rows whose correlations are defined, along with their unit vectors."""
    points = (
        _centre_and_normalise(to_numpy(rows["dense"].combine_chunks()))
        if rows.num_rows
        else np.empty((0, 1))
    )
    is_defined = ~np.isnan(points[:, 0])
    return (
        (rows, points)
        if is_defined.all()
        else (rows.filter(is_defined), points[is_defined])
    )


def _build_tree(
    points: np.ndarray, leaf_size: int, tight: bool
) -> tuple[_Split | int, list[np.ndarray]]:
    """Return a k-d tree and each leaf's row indices. Spans cover only these points if `tight`, else the whole space."""
    leaves = []

    def build_node(
        rows: np.ndarray, spans: dict[int, tuple[float, float]]
    ) -> _Split | int:
        if len(rows) > leaf_size:
            axis = points[rows[:: len(rows) // 512 + 1]].var(axis=0).argmax()
            values, (start, end) = points[rows, axis], spans.get(axis, (-1.0, 1.0))
            # A sparse feature's median falls among its zeros, so split in the gap midway between the two sides' means.
            above_mean = values > values.mean()
            midpoint = (
                (values[above_mean].mean() + values[~above_mean].mean()) / 2
                if 0 < above_mean.sum() < len(rows)
                else values[0]
            )
            split_value = np.clip(midpoint, *np.quantile(values, [1 / 32, 31 / 32]))
            if 0 < (is_left := values <= split_value).sum() < len(rows):
                halves = [
                    (values[mask].min(), values[mask].max())
                    for mask in (is_left, ~is_left)
                ]
                halves = zip(
                    halves if tight else [(start, split_value), (split_value, end)],
                    (rows[is_left], rows[~is_left]),
                )
                children = [
                    (span, build_node(members, spans | {axis: span}))
                    for span, members in halves
                ]
                return _Split(axis, split_value, (start, end), children)
        leaves.append(rows)
        return len(leaves) - 1

    return build_node(np.arange(len(points)), {}), leaves


def _assign_leaves(tree: _Split | int, points: np.ndarray) -> np.ndarray:
    """Return the index of the leaf that contains each point."""
    leaf_ids = np.empty(len(points), np.int64)
    stack = [(tree, np.arange(len(points)))]
    while stack:
        node, rows = stack.pop()
        if isinstance(node, int):
            leaf_ids[rows] = node
        elif len(rows):
            is_left = points[rows, node.axis] <= node.cut
            stack += [
                (child, rows[mask])
                for (_, child), mask in zip(node.sides, (is_left, ~is_left))
            ]
    return leaf_ids


def _iter_reachable_leaves(
    tree: _Split | int, points: np.ndarray, floors: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf with the points whose threshold it could reach. Callers may increase `floors` while iterating."""
    coordinates = np.ascontiguousarray(points.T)
    stack = [(tree, np.arange(len(points)), np.zeros(len(points)))]
    while stack:
        node, rows, squared_distances = stack.pop()
        reachable = np.flatnonzero(
            1 + ROUNDING_MARGIN - squared_distances / 2 >= floors[rows]
        )
        if not len(reachable):
            continue
        rows = rows[reachable]
        if isinstance(node, int):
            yield node, rows
            continue
        values = coordinates[node.axis][rows]
        other_axes_sum_sq = (
            squared_distances[reachable] - (values - values.clip(*node.span)) ** 2
        )
        stack += [
            (child, rows, other_axes_sum_sq + (values - values.clip(*span)) ** 2)
            for span, child in node.sides
        ]


def _search_top_k(
    k: int,
    queries: np.ndarray,
    floors: np.ndarray,
    sorted_ids: np.ndarray,
    points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scores of each query's top `k` points that meet its threshold, padded with scores of -inf."""
    match_ids = np.zeros((len(queries), k), np.int64)
    scores = np.full((len(queries), k), -np.inf)
    if not len(queries) or not len(points):
        return match_ids, scores
    tree, leaves = _build_tree(points, LEAF_ROWS, tight=True)

    def scan_leaf(leaf: int, query_rows: np.ndarray) -> None:
        members = points[leaves[leaf]]
        ids = sorted_ids[leaves[leaf]]
        for rows in (
            query_rows[tile] for tile in tile_rows(len(query_rows), len(ids) // 4 + 1)
        ):
            products = _products(queries[rows], members)
            improved = np.flatnonzero(
                products.max(axis=1) + ROUNDING_MARGIN >= floors[rows]
            )
            if not len(improved):
                continue
            rows = rows[improved]
            products = np.round(products[improved], 9)
            positions = np.arange(len(improved))
            merged_ids = np.tile(match_ids[rows], 2)
            merged_scores = np.tile(scores[rows], 2)
            for slot in range(k, 2 * k):
                best = products.argmax(axis=1)
                merged_ids[:, slot], merged_scores[:, slot] = (
                    ids[best],
                    products[positions, best],
                )
                products[positions, best] = -np.inf
            merged_scores[merged_scores < floors[rows, None]] = -np.inf
            top_k_indices = (
                positions[:, None],
                np.lexsort((merged_ids, -merged_scores))[:, :k],
            )
            match_ids[rows], scores[rows] = (
                merged_ids[top_k_indices],
                merged_scores[top_k_indices],
            )
            floors[rows] = np.maximum(floors[rows], scores[rows, -1])

    leaf_ids = _assign_leaves(tree, queries)
    for leaf in np.unique(leaf_ids):
        scan_leaf(leaf, np.flatnonzero(leaf_ids == leaf))
    for leaf, rows in _iter_reachable_leaves(tree, queries, floors):
        scan_leaf(leaf, rows[leaf_ids[rows] != leaf])
    return match_ids, scores


def _products(queries: np.ndarray, members: np.ndarray) -> np.ndarray:
    return queries @ members.T
