"""Exact top-k and any-match searches between two vector tables, and an approximate top-k search within one table.

Inputs are scanned more than once, so they should be materialised. Unless one table is small, identical vectors
are deduplicated first, so a large group of duplicates costs no more than a small one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema

from parcelwise.operators.joins import skewed_join
from parcelwise.operators.partitioning import task_count
from parcelwise.operators.ranking import number_rows, top_per_group
from parcelwise.operators.similarity.blocks import Batches, Block, pack, unpack
from parcelwise.operators.similarity.goals import AnyMatch, BestMatches
from parcelwise.operators.similarity.layouts import (
    Layout,
    by_categories,
    by_chance,
    sort_key,
)
from parcelwise.operators.similarity.metrics import Metric
from parcelwise.operators.similarity.pages import Page
from parcelwise.operators.similarity.routing import (
    SearchLimits,
    broadcast_candidates,
    broadcast_queries,
    route,
)
from parcelwise.operators.similarity.vectors import (
    COLUMNS,
    collect_block,
    assign_representatives,
    distinct_vectors,
    limit_duplicates,
    has_heavy_duplicates,
    sample_block,
)
from parcelwise.workspace import materialise

# Number of queries searched up front when the same few candidates tend to rank highest for every query.
QUERY_SAMPLE_SIZE = 64
RUNS_PER_SECTION = 64
SECTIONS_PER_GROUP = 16
BATCHES_PER_PAYLOAD = 8


def best_matches(
    queries: DataFrame,
    candidates: DataFrame,
    metric: Metric,
    k: int,
    layout: Layout = by_categories,
    exclude_self: bool = True,
    sizes: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return `id`, `match_id`, `rank` and `score` for each query's top `k` candidates, breaking ties by lowest id.

    Pairs with an undefined score never match. `exclude_self` also excludes the candidate with the query's own id.
    """
    search_task = BestMatches(metric, k + exclude_self)
    if (query_count := queries.count()) <= sizes.broadcast_rows:
        matches = broadcast_queries(
            search_task, collect_block(queries), candidates, sizes
        )
        return rank_matches(matches, k, exclude_self)
    if (candidate_count := candidates.count()) <= sizes.broadcast_rows:
        matches = broadcast_candidates(
            search_task, queries, collect_block(candidates), sizes
        )
        return rank_matches(matches, k, exclude_self)
    if metric.favours_outliers:
        search_task = replace(
            search_task,
            favourites=select_seed_candidates(
                search_task, sample_block(queries, QUERY_SAMPLE_SIZE), candidates, sizes
            ),
        )
    distinct_queries = distinct_vectors(queries)
    matches = route(
        search_task,
        distinct_queries,
        limit_duplicates(candidates, search_task.k),
        query_count + candidate_count,
        layout,
        sizes,
    )
    return expand_to_duplicates(matches, queries, k, exclude_self)


def approximate_matches(
    vectors: DataFrame, metric: Metric, k: int, orders: int, run_rows: int
) -> DataFrame:
    """Approximate `best_matches` of a table with itself, using at most `orders * run_rows` comparisons per vector.

    The table is sorted in `orders` random locality-preserving orders and split into runs. Only vectors in the same
    run are compared. The scores are exact, and the result does not depend on the partitioning.

    Only the sort keys are sorted globally, to find the boundaries of each large group of runs. The vectors are then
    shuffled once per order, packed by group.
    """
    search_task = BestMatches(metric, k + 1)
    group_rows = run_rows * RUNS_PER_SECTION * SECTIONS_PER_GROUP
    candidates = materialise(limit_duplicates(vectors, search_task.k).select(*COLUMNS))
    row_count = candidates.count()
    starts = (
        _group_starts(candidates, orders, group_rows)
        if row_count > group_rows
        else [[]] * orders
    )

    def search_group(payloads: pa.Table) -> pa.Table:
        unpacked = (
            unpack(payload, "zstd") for payload in payloads["vectors"].to_pylist()
        )
        group = Block(*(np.concatenate(column, axis=-1).T for column in zip(*unpacked)))
        group = group.take(np.argsort(_places(payloads["order"][0].as_py(), group)))
        section_rows = run_rows * RUNS_PER_SECTION
        sections = (
            group.take(slice(start, start + section_rows))
            for start in range(0, group.size, section_rows)
        )
        runs = (run for section in sections for run in section.split(run_rows))
        return pa.Table.from_batches(map(search_task.within, runs)).combine_chunks()

    packed = candidates.mapInArrow(
        partial(_pack_group_payloads, starts), "order long, group long, vectors binary"
    )
    partitioned = packed.repartition(
        task_count(vectors.sparkSession, row_count * orders), "order", "group"
    )
    matches = partitioned.groupBy("order", "group").applyInArrow(
        search_group, from_arrow_schema(search_task.schema)
    )
    distinct_matches = (
        matches.repartition("id")
        .groupBy("id", "match_id")
        .agg(F.max("score").alias("score"))
    )
    return expand_to_duplicates(distinct_matches, vectors, k, True)


def _group_starts(
    vectors: DataFrame, orders: int, group_rows: int
) -> list[list[bytes]]:
    """For each order, return the starting sort key (see `_places`) of every group after the first."""
    keyed = vectors.select(
        "id", sort_key(partial(by_chance, range(orders))).alias("key")
    )
    key_width = (length("key") / orders).cast("int")
    keys = keyed.withColumn("order", explode(sequence(lit(0), lit(orders - 1))))
    keys = keys.withColumn(
        "key", substring("key", col("order") * key_width + 1, key_width)
    )
    numbered = number_rows(keys, ["order"], ["key", "id"], "place")
    starts = [[] for _ in range(orders)]
    for start in numbered.where(
        f"place > 1 AND (place - 1) % {group_rows} = 0"
    ).collect():
        starts[start.order].append(
            bytes(start.key) + (start.id + 2**63).to_bytes(8, "big")
        )
    return list(map(sorted, starts))


def _places(order: int, block: Block) -> np.ndarray:
    """Build binary sort keys for one random order, each made of the vector's layout key followed by its id."""
    ids = (
        (block.id.view(np.uint64) ^ np.uint64(2**63))
        .astype(">u8")[:, None]
        .view(np.uint8)
    )
    keys = np.ascontiguousarray(
        np.hstack([by_chance([order], block.dense, block.codes), ids])
    )
    return keys.view(f"S{keys.shape[1]}").ravel()


def _pack_group_payloads(starts: list[list[bytes]], batches: Batches) -> Batches:
    """Serialise the vectors by order and group. A sorted, columnar layout makes similar vectors compress well."""
    while blocks := [
        Block.from_arrow(batch) for batch in islice(batches, BATCHES_PER_PAYLOAD)
    ]:
        block = Block(*map(np.concatenate, zip(*blocks)))
        for order, order_starts in enumerate(starts):
            sort_keys = _places(order, block)
            sorted_indices = np.argsort(sort_keys)
            split_indices = np.searchsorted(
                sort_keys[sorted_indices], np.array(order_starts, sort_keys.dtype)
            )
            for group, rows in enumerate(np.split(sorted_indices, split_indices)):
                if len(rows):
                    payload = pack(
                        [np.ascontiguousarray(column.T) for column in block.take(rows)],
                        "zstd",
                    )
                    yield pa.record_batch(
                        {"order": [order], "group": [group], "vectors": [payload]}
                    )


def any_match(
    queries: DataFrame,
    candidates: DataFrame,
    metric: Metric,
    above: float,
    sizes: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return `scope` and `id` of queries whose score with any candidate in the same scope strictly exceeds `above`.

    Deduplication shuffles whole vectors several times, so it only runs if some vector is heavily duplicated.
    """
    search_task = AnyMatch(metric, above)
    if (candidate_count := candidates.count()) <= sizes.broadcast_rows:
        return broadcast_candidates(
            search_task, queries, collect_block(candidates), sizes
        )
    if (query_count := queries.count()) <= sizes.broadcast_rows:
        return broadcast_queries(
            search_task, collect_block(queries), candidates, sizes
        ).distinct()
    if not has_heavy_duplicates(queries, candidates):
        return route(
            search_task,
            queries,
            candidates,
            query_count + candidate_count,
            by_categories,
            sizes,
        ).distinct()
    distinct_queries = distinct_vectors(queries)
    matches = route(
        search_task,
        distinct_queries,
        distinct_vectors(candidates),
        query_count + candidate_count,
        by_categories,
        sizes,
    )
    matched_keys = matches.toDF("scope", "delegate")
    return (
        assign_representatives(queries)
        .join(matched_keys, matched_keys.columns, "left_semi")
        .select("scope", "id")
    )


def select_seed_candidates(
    search_task: BestMatches,
    sample_queries: Block,
    candidates: DataFrame,
    sizes: SearchLimits,
    sort_fn: Callable[[Block], Block] = Block.grouped,
) -> Page | None:
    """Return a page of the sample queries' top matches, used to seed every query's score threshold."""
    top_matches = _top_k_rows(
        broadcast_queries(search_task, sample_queries, candidates, sizes, sort_fn),
        search_task.k,
    )
    seeds = candidates.join(
        broadcast(top_matches.select(col("match_id").alias("id"))), "id", "left_semi"
    )
    block = collect_block(seeds.limit(sizes.run_rows))
    return Page.of(block, search_task.metric, sizes.zone_rows) if block.size else None


def rank_matches(matches: DataFrame, k: int, exclude_self: bool = True) -> DataFrame:
    """Return the top `k` matches for each query. The input pairs must be distinct."""
    eligible = matches.where("match_id <> id") if exclude_self else matches
    return _top_k_rows(eligible, k).select("id", "match_id", "rank", "score")


def _top_k_rows(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, ["id"], [desc("score"), "match_id"], k)


def _top_k_lists(matches: DataFrame, k: int) -> DataFrame:
    sorted_matches = sort_array(collect_list(struct("rank", "match_id", "score")))
    return _top_k_rows(matches, k).groupBy("id").agg(sorted_matches.alias("matches"))


def expand_to_duplicates(
    matches: DataFrame, queries: DataFrame, k: int, exclude_self: bool
) -> DataFrame:
    """Join each query to the top matches of its representative, the lowest id with an identical vector."""
    match_lists = _top_k_lists(matches, k + exclude_self).withColumnRenamed(
        "id", "delegate"
    )
    return _explode_ranked_matches(
        skewed_join(assign_representatives(queries), match_lists, "delegate"),
        k,
        exclude_self,
    )


def _explode_ranked_matches(
    match_lists: DataFrame, k: int, exclude_self: bool
) -> DataFrame:
    matches = (
        F.filter("matches", lambda match: match["match_id"] != col("id"))
        if exclude_self
        else "matches"
    )
    exploded = match_lists.select(
        "id", posexplode(F.slice(matches, 1, k)).alias("position", "match")
    )
    return exploded.select(
        "id", "match.match_id", (col("position") + 1).alias("rank"), "match.score"
    )
