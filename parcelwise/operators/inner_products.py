"""Top-k maximum inner product search, with any number of excluded pairs per query.

Few candidates reach any query's top k. Every query first searches one page of seed candidates, chosen using a sample of
queries, which gives it a score threshold (`floor`). Candidates that could still beat the threshold lie in a half-space.
Queries with similar half-spaces are grouped under a bounding box, and a candidate is shuffled only to the groups whose
box it could satisfy. Each box is then bisected until few pairs are left to score. An excluded pair is masked in its
candidate's page, so no result list holds more than `k` matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from parcelwise.operators.joins import broadcast_if_small
from parcelwise.operators.partitioning import task_count
from parcelwise.operators.ranking import top_per_group
from parcelwise.operators.similarity.blocks import (
    TILE_CELLS,
    Batches,
    tile_rows,
    to_numpy,
)
from parcelwise.workspace import materialise

PAGE_ROWS = 65_536
QUERIES_PER_GROUP = 65_536

# Tuning parameters: these affect search performance, never the result.
QUERY_SAMPLE_SIZE = 512
MATCHES_PER_SAMPLE_QUERY = 32
NUM_SEED_CANDIDATES = 2_048
NUM_LOWEST_IDS = 64
NUM_DIRECTIONS = 128
QUERIES_PER_DIRECTION = 512
NUM_BANDS = 8
MIN_QUERIES_PER_BOX = 32

_MATCH_SCHEMA = pa.schema(
    {"id": pa.int64(), "match_id": pa.int64(), "score": pa.float64()}
)
_MATCH_DDL = "id long, match_id long, score double"


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    excluded: DataFrame,
    k: int,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Return `id`, `match_id`, `score` and `rank` for each query's top `k` candidates, breaking ties by lower id.

    `queries` and `candidates` are materialised tables of `id` and `vector`. `excluded` holds (`id`, `match_id`) pairs.
    """
    query_sample = _sample_vectors(queries)
    candidate_sample = _sample_vectors(candidates)
    if not len(query_sample) or not len(candidate_sample):
        return _top_k_matches(queries.sparkSession.createDataFrame([], _MATCH_DDL), k)
    # Bounding boxes are tightest along the principal axes of the candidates.
    axes = np.linalg.eigh(candidate_sample.T @ candidate_sample).eigenvectors
    low_id_cutoff = (
        candidates.orderBy("id")
        .limit(min(page_rows, NUM_LOWEST_IDS))
        .agg(F.max("id"))
        .first()[0]
    )
    seed_ids = _select_seed_candidates(
        query_sample, candidates, min(page_rows, NUM_SEED_CANDIDATES)
    )
    is_seed = (col("id") <= low_id_cutoff) | expr(
        f"id IN ({', '.join(map(str, seed_ids))})"
    )
    seeds = candidates.filter(is_seed).select("id", "vector").toArrow()

    masks = excluded.selectExpr("id AS query", "match_id AS id").filter(is_seed)
    masks = masks.groupBy(col("query")).agg(collect_set("id")).toDF("id", "masked")
    query_count = queries.count()
    with_masks = queries.join(masks, "id", "left").repartition(
        task_count(queries.sparkSession, query_count), xxhash64("id")
    )
    seed_matches = materialise(
        with_masks.mapInArrow(partial(_search_seed_candidates, k, seeds), _MATCH_DDL)
    )

    # Scores are rounded to 9 decimals. No other candidate can win a tie against one of the lowest ids.
    worst_match = F.max(struct((-col("score")).alias("loss"), "match_id"))
    threshold = (
        when(worst_match["match_id"] <= low_id_cutoff, 0.49e-9).otherwise(-0.51e-9)
        - worst_match["loss"]
    )
    thresholds = seed_matches.groupBy("id").agg(
        when(F.count("*") == k, threshold).alias("floor")
    )
    directions = _normalise(
        query_sample[: min(NUM_DIRECTIONS, query_count // QUERIES_PER_DIRECTION + 1)]
    )
    grouped = _assign_query_groups(
        queries.join(thresholds, "id", "left"), directions, _to_matrix(seeds)
    )
    prune = partial(_prune_candidates, axes, *_boxes(grouped, axes))
    non_seeds = candidates.filter(~is_seed).select("id", "vector")
    non_seeds = non_seeds.repartition(
        task_count(queries.sparkSession, candidates.count()), "id"
    )
    unpruned = materialise(
        non_seeds.mapInArrow(
            prune, non_seeds.withColumn("group", lit(0).cast("long")).schema
        )
    )
    return _top_k_matches(
        seed_matches.union(
            _cogroup_and_search(
                grouped, unpruned, excluded, partial(_search_page, k, axes), page_rows
            )
        ),
        k,
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, ["id"], [desc("score"), "match_id"], k)


def _sample_vectors(vectors: DataFrame) -> np.ndarray:
    return _to_matrix(
        vectors.orderBy(xxhash64("id")).limit(QUERY_SAMPLE_SIZE).toArrow()
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return to_numpy(pa.table(rows)["vector"].combine_chunks()).astype(float)


def _normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _select_seed_candidates(
    query_sample: np.ndarray, candidates: DataFrame, count: int
) -> list[int]:
    """Return the ids of up to `count` candidates, ordered by their best rank for any sampled query."""

    def search(batches: Batches) -> Batches:
        ids, scores = np.empty((len(query_sample), 0), np.int64), np.empty(
            (len(query_sample), 0)
        )
        for batch in (
            batch[tile]
            for batch in batches
            for tile in tile_rows(len(batch), MATCHES_PER_SAMPLE_QUERY)
        ):
            products = query_sample @ _to_matrix(batch).T
            thresholds = (
                scores.min(axis=1, keepdims=True)
                if scores.shape[1] == MATCHES_PER_SAMPLE_QUERY
                else -np.inf
            )
            beats_threshold = ~(products <= thresholds).all(axis=0)
            ids = np.hstack(
                [
                    ids,
                    np.tile(
                        batch["id"].to_numpy()[beats_threshold], (len(query_sample), 1)
                    ),
                ]
            )
            scores = np.hstack([scores, products[:, beats_threshold]])
            top_indices = np.argsort(-scores, axis=1)[:, :MATCHES_PER_SAMPLE_QUERY]
            ids, scores = (
                np.take_along_axis(values, top_indices, axis=1)
                for values in (ids, scores)
            )
        yield pa.record_batch(
            [
                np.arange(len(query_sample)).repeat(ids.shape[1]),
                ids.ravel(),
                scores.ravel(),
            ],
            schema=_MATCH_SCHEMA,
        )

    ranked = _top_k_matches(
        candidates.mapInArrow(search, _MATCH_DDL), MATCHES_PER_SAMPLE_QUERY
    )
    best_ranks = ranked.groupBy("match_id").agg(F.min("rank").alias("rank"))
    return [row.match_id for row in best_ranks.orderBy("rank", "match_id").take(count)]


def _assign_query_groups(
    queries: DataFrame, directions: np.ndarray, favourites: np.ndarray
) -> DataFrame:
    """Add a `group` column that combines each query's nearest direction with its threshold band.

    Bands bucket, on a log2 scale, the ratio of the threshold to the best seed score in that direction. Queries with the
    very lowest thresholds need most candidates regardless of direction, so they share one group.
    """
    best_seed_scores = (directions @ favourites.T).max(axis=1)

    @arrow_udf("long")
    def assign_group(vector: pa.Array, threshold: pa.Array) -> pa.Array:
        vectors = to_numpy(vector).astype(float)
        nearest = (vectors @ directions.T).argmax(axis=1)
        with np.errstate(all="ignore"):
            ratio = threshold.to_numpy(zero_copy_only=False) / (
                np.linalg.norm(vectors, axis=1) * best_seed_scores[nearest]
            )
            band = np.floor(np.maximum(-np.log2(ratio), 0))
        return pa.array(
            np.where(band < NUM_BANDS, nearest * NUM_BANDS + band, -1).astype(np.int64)
        )

    return materialise(
        queries.select(
            "id", "vector", "floor", assign_group("vector", "floor").alias("group")
        )
    )


def _query_bound_terms(
    queries: pa.Table | pa.RecordBatch, axes: np.ndarray
) -> np.ndarray:
    """Return one row of bound terms per query, used to prune candidates.

    A row's inner product with `_candidate_bound_terms` is negative only if that candidate misses the query's threshold.
    Candidate terms are non-negative, so the column-wise maximum over a set of queries is their bounding box.
    """
    vectors = _to_matrix(queries) @ axes
    thresholds = queries["floor"].to_numpy(zero_copy_only=False)[:, None]
    planes = np.nan_to_num(np.hstack([vectors, -thresholds]) / np.abs(thresholds))
    return np.hstack([planes, -planes]) + 1e-12 * np.linalg.norm(
        planes, axis=1, keepdims=True
    )


def _candidate_bound_terms(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    points = np.hstack([vectors @ axes, np.ones((len(vectors), 1))])
    return np.maximum(np.hstack([points, -points]), 0)


def _boxes(grouped: DataFrame, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Collect the group ids and their bounding boxes. The number of groups is bounded regardless of table size."""

    def summarise(batches: Batches) -> Batches:
        for batch in batches:
            batch = batch.sort_by("group")
            groups, starts = np.unique(batch["group"].to_numpy(), return_index=True)
            yield pa.record_batch(
                {
                    "group": groups,
                    "box": list(
                        np.maximum.reduceat(_query_bound_terms(batch, axes), starts)
                    ),
                }
            )

    bounds = array(*(F.max(col("box")[i]) for i in range(2 * len(axes) + 2))).alias(
        "vector"
    )
    boxes = (
        grouped.mapInArrow(summarise, "group long, box array<double>")
        .groupBy("group")
        .agg(bounds)
        .toArrow()
    )
    return boxes["group"].to_numpy(), _to_matrix(boxes)


def _prune_candidates(
    axes: np.ndarray, groups: np.ndarray, boxes: np.ndarray, batches: Batches
) -> Batches:
    for batch in (
        batch[tile]
        for batch in batches
        for tile in tile_rows(len(batch), len(groups) // NUM_BANDS + 1)
    ):
        rows, columns = np.nonzero(
            _candidate_bound_terms(_to_matrix(batch), axes) @ boxes.T >= 0
        )
        if len(rows):
            yield batch.take(rows).append_column("group", pa.array(groups[columns]))


def _cogroup_and_search(
    queries: DataFrame,
    candidates: DataFrame,
    excluded: DataFrame,
    search: partial,
    page_rows: int,
) -> DataFrame:
    """Hash each group's queries into blocks (`party`) and its candidates into pages, then `search` every pairing."""
    sizes = queries.groupBy("group").agg(
        ceil(F.count("*") / QUERIES_PER_GROUP).alias("parties")
    )
    page_counts = candidates.groupBy("group").agg(
        ceil(F.count("*") / page_rows).alias("pages")
    )
    sizes = broadcast_if_small(sizes.join(page_counts, "group"))
    query_blocks = queries.join(sizes, "group").withColumn(
        "party", pmod(xxhash64("id"), "parties")
    )
    pages = candidates.join(sizes, "group").withColumn(
        "page", pmod(xxhash64("id"), "pages")
    )
    page_lookup = pages.select("group", col("id").alias("match_id"), "page")
    masks = excluded.join(query_blocks.select("id", "group"), "id").join(
        page_lookup, ["group", "match_id"]
    )
    masks = masks.groupBy("id", "page").agg(collect_set("match_id").alias("masked"))
    query_replicas = query_blocks.withColumn(
        "page", explode(sequence(lit(0), col("pages") - 1))
    )
    page_replicas = pages.withColumn(
        "party", explode(sequence(lit(0), col("parties") - 1))
    )
    keys = ["group", "party", "page"]
    num_tasks = task_count(queries.sparkSession, queries.count() + candidates.count())
    query_replicas = query_replicas.join(masks, ["id", "page"], "left").select(
        *keys, "id", "vector", "floor", "masked"
    )
    left, right = (
        side.repartition(num_tasks, *keys)
        for side in (query_replicas, page_replicas.select(*keys, "id", "vector"))
    )
    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(lambda a, b: search(a, b), _MATCH_DDL)
    )


def _search_seed_candidates(k: int, favourites: pa.Table, batches: Batches) -> Batches:
    page = favourites.sort_by("id")
    for batch in batches:
        yield from _score_page(
            k, batch, _to_matrix(batch), page["id"].to_numpy(), _to_matrix(page)
        ).to_batches()


def _search_page(k: int, axes: np.ndarray, party: pa.Table, page: pa.Table) -> pa.Table:
    if not party.num_rows or not page.num_rows:
        return _MATCH_SCHEMA.empty_table()
    (party,), page = party.combine_chunks().to_batches(), page.sort_by("id")
    queries = _to_matrix(party)
    candidates = _to_matrix(page)
    match_ids = page["id"].to_numpy()
    matches = (
        _score_page(
            k, party.take(rows), queries[rows], match_ids[columns], candidates[columns]
        )
        for rows, columns in _iter_unpruned_pairs(
            _query_bound_terms(party, axes), _candidate_bound_terms(candidates, axes)
        )
    )
    return pa.concat_tables([_MATCH_SCHEMA.empty_table(), *matches]).combine_chunks()


def _iter_unpruned_pairs(
    query_terms: np.ndarray, candidate_terms: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield disjoint sets of query indices, each with the indices of candidates that could satisfy its bounding box."""
    stack = [(np.arange(len(query_terms)), np.arange(len(candidate_terms)))]
    while stack:
        rows, columns = stack.pop()
        box_terms = query_terms[rows]
        columns = columns[candidate_terms[columns] @ box_terms.max(axis=0) >= 0]
        if len(rows) > MIN_QUERIES_PER_BOX and len(rows) * len(columns) > TILE_CELLS:
            slack = np.ptp(box_terms, axis=0) * candidate_terms[
                columns[:: len(columns) // 64 + 1]
            ].mean(axis=0)
            stack += [
                (half, columns)
                for half in np.array_split(
                    rows[np.argsort(box_terms[:, slack.argmax()])], 2
                )
            ]
        elif len(columns):
            yield rows, columns


def _score_page(
    k: int,
    party: pa.RecordBatch,
    queries: np.ndarray,
    match_ids: np.ndarray,
    page: np.ndarray,
) -> pa.Table:
    """Return each query's top `k` matches in a page sorted by id, skipping masked and below-threshold candidates."""
    ids = party["id"].to_numpy()
    masks = party["masked"]
    kth = -min(k, len(page))
    matches = []
    thresholds = (
        party["floor"].fill_null(-np.inf).to_numpy()
        if "floor" in party.schema.names
        else [-np.inf] * len(ids)
    )
    for tile in tile_rows(len(queries), len(page)):
        scores = np.round(queries[tile] @ page.T, 9)
        tile_masks = masks[tile]
        excluded_ids = tile_masks.flatten().to_numpy()
        positions = np.searchsorted(match_ids, excluded_ids)
        in_page = match_ids.take(positions, mode="clip") == excluded_ids
        scores[
            tile_masks.value_parent_indices().to_numpy()[in_page], positions[in_page]
        ] = -np.inf
        min_scores = np.maximum(np.partition(scores, kth)[:, kth], thresholds[tile])
        rows, columns = np.nonzero((scores >= min_scores[:, None]) & (scores > -np.inf))
        order = np.lexsort((-scores[rows, columns], rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        matches.append(
            (
                ids[tile][rows[top_k]],
                match_ids[columns[top_k]],
                scores[rows[top_k], columns[top_k]],
            )
        )
    return pa.table(list(map(np.concatenate, zip(*matches))), schema=_MATCH_SCHEMA)
