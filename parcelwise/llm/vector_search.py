"""Approximate maximum inner product search using random rotation and one-bit quantisation.

Each vector is randomly rotated and quantised to its sign bits. Together with a few correction scalars, these give an
unbiased estimate of its inner product with any query, and an error bound (Gao and Long, "RaBitQ", 2024). Only vectors
whose upper bound reaches the best exact scores so far are reranked exactly. Each vector's projection onto the mean
direction is stored as an exact scalar, so no bits are wasted on the component that all vectors share.

Inner products require equal dimensions, so vectors of each dimension are searched separately.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from parcelwise.llm.tasks import limit_arrow_batch_size, share
from parcelwise.llm.texts import Texts
from parcelwise.operators.joins import broadcast_if_small
from parcelwise.operators.ranking import top_per_group
from parcelwise.sources.errors import InputError
from parcelwise.sources.outputs import Outputs
from parcelwise.workspace import materialise

MIN_CODE_BITS = 128
ROTATION_STEPS = 3
# In vector elements. Blocks grow once there are enough to keep tasks busy, because each side is replicated once per
# block of the other side.
SMALLEST_BLOCK, LARGEST_BLOCK = 1 << 19, 1 << 22
TARGET_BLOCK_COUNT = 64
# Minimum dimension assumed when sizing blocks, since upper bounds use memory per vector regardless of dimension.
MIN_VECTOR_ELEMENTS = 64
QUERIES_AT_ONCE = 32
QUERY_NUMBERS_AT_ONCE = 1 << 17
ROUNDING_MARGIN = 1e-5

_BYTE_TO_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * np.float32(2) - 1
)
# Scale from signed sums to estimates, exact projection onto the mean direction, error per unit query norm, L2 norm.
_SCALARS = ("scale", "along", "deviation", "norm")
_CELL_KEYS = ("size", "block", "batch")
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """An index of quantised vectors.

    `rows` holds each `vec_id` and `vector` with its packed `code` and correction scalars. `lengths` holds the vector
    count for each dimension (`size`).
    """

    rows: DataFrame
    lengths: DataFrame
    quantiser: Broadcast

    @classmethod
    def build(cls, vectors: DataFrame, seed: int = 0) -> VectorIndex:
        """Index the valid rows of `vectors` (`vec_id`, `embedding`), of any dimension. Other columns are ignored.

        A row is dropped if its id is null, or its vector is null, all zeros, or contains a null or non-finite value.
        Rows are deduplicated by id, keeping the vector with the lowest hash.
        """
        limit_arrow_batch_size(vectors.sparkSession)
        valid_df = _filter_valid_vectors(vectors)
        dim_counts = materialise(valid_df.groupBy("size").count())
        most_common_dim, _ = dim_counts.orderBy(desc("count"), "size").first() or (0, 0)
        means = (
            valid_df.filter(col("size") == most_common_dim)
            .select(posexplode("vector"))
            .groupBy("pos")
            .avg("col")
            .toArrow()
        )
        quantiser = share(
            vectors.sparkSession,
            Quantiser.fit(means.sort_by("pos")[1].to_numpy(), seed),
        )

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for input_batch in batches:
                dims = input_batch["size"].to_numpy()
                for batch in (
                    input_batch.filter(dims == dim) for dim in np.unique(dims)
                ):
                    codes, scalars = quantiser.value.encode(_to_matrix(batch["vector"]))
                    packed_codes = Texts(
                        codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
                    ).to_arrow()
                    names = [*batch.schema.names, "code", *_SCALARS]
                    yield pa.record_batch(
                        [*batch.columns, packed_codes, *scalars.T], names
                    )

        schema = ", ".join(
            [
                valid_df.schema.toDDL(),
                "code binary",
                *(f"{name} double" for name in _SCALARS),
            ]
        )
        return cls(
            _deduplicate_by_id(valid_df).mapInArrow(encode, schema),
            dim_counts,
            quantiser,
        )

    def save(self, index_dir: str) -> None:
        """Write the encoded rows and their quantiser together, so later searches can skip encoding."""
        outputs = Outputs(self.rows.sparkSession, index_dir)
        quantiser_df = outputs.spark.createDataFrame(self.quantiser.value.to_arrow())
        outputs.write_together(
            "index", rows=self.rows, lengths=self.lengths, quantiser=quantiser_df
        )

    @classmethod
    def load(cls, spark: SparkSession, index_dir: str) -> VectorIndex:
        """Load the most recently saved index from `index_dir`."""
        if not (outputs := Outputs(spark, index_dir)).current("index"):
            raise InputError(f"No vector index has been saved in {index_dir}")
        limit_arrow_batch_size(spark)
        index_df, dim_counts, quantiser_df = outputs.read_together(
            "index", ["rows", "lengths", "quantiser"]
        )
        direction, seed = quantiser_df.first()
        return cls(
            index_df, dim_counts, share(spark, Quantiser(np.array(direction), seed))
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = 2.5,
        block_numbers: int = LARGEST_BLOCK,
    ) -> DataFrame:
        """Return the top `k` matches per valid query, excluding its own id: `query_id`, `rank`, `vec_id`, `score`.

        The score is the exact inner product in double precision, with ties broken by the smaller id. Error bounds are
        `confidence` standard deviations wide, so the default misses at most about one true neighbour in 160. Both
        sides are hash-partitioned by id into blocks of up to about `block_numbers` elements, and a task holds one
        block from each side at a time. The result is empty if either side is empty.
        """
        queries = _deduplicate_by_id(_filter_valid_vectors(queries))
        quantiser = self.quantiser
        effective_dim = greatest("size", lit(MIN_VECTOR_ELEMENTS))
        block_size = least(
            greatest(
                col("count") * effective_dim / TARGET_BLOCK_COUNT, lit(SMALLEST_BLOCK)
            ),
            lit(block_numbers),
        )
        dim_counts = self.lengths.join(
            queries.groupBy("size").agg(count("*").alias("asked")), "size"
        )
        block_counts = (
            least(floor(col(count_col) * effective_dim / block_size) + 1, count_col)
            for count_col in ("count", "asked")
        )
        grid = broadcast_if_small(
            dim_counts.select("size", *block_counts).toDF("size", "n_block", "n_batch")
        )
        cell_count = grid.agg(F.sum(col("n_block") * col("n_batch"))).first()[0] or 0
        num_partitions = max(
            queries.sparkSession.sparkContext.defaultParallelism, cell_count // 4
        )

        def partition_and_replicate(
            frame: DataFrame, hash_key: str, replication_key: str
        ):
            bucketed_df = frame.join(grid, "size").withColumn(
                hash_key, pmod(F.hash("vec_id"), f"n_{hash_key}")
            )
            replicated_df = bucketed_df.withColumn(
                replication_key,
                explode(sequence(lit(0), col(f"n_{replication_key}") - 1)),
            )
            return (
                replicated_df.drop("n_block", "n_batch")
                .repartition(num_partitions, *_CELL_KEYS)
                .groupBy(*_CELL_KEYS)
            )

        cogrouped = partition_and_replicate(self.rows, "block", "batch").cogroup(
            partition_and_replicate(queries, "batch", "block")
        )
        matches = cogrouped.applyInArrow(
            lambda index_block, query_batch: _search_block(
                quantiser.value, k, confidence, index_block, query_batch
            ),
            "query_id long, vec_id long, score double",
        )
        top_matches = top_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
        return top_matches.select("query_id", "rank", "vec_id", "score")


class Quantiser:
    """A one-bit quantiser that randomly rotates vectors of any dimension.

    For vectors with the same dimension as `direction`, the projection onto it is removed before rotating.
    """

    def __init__(self, direction: np.ndarray, seed: int):
        self._direction, self._seed = direction, seed

    @classmethod
    def fit(cls, mean: np.ndarray, seed: int) -> Quantiser:
        return cls(mean / (np.linalg.norm(mean) or 1), seed)

    def to_arrow(self) -> pa.Table:
        return pa.table({"direction": [self._direction], "seed": [self._seed]})

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits, and its correction scalars in `_SCALARS` order."""
        projections, rotated = self._split(vectors)
        squared_norms = (rotated**2).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        scale = squared_norms / np.where(l1_norms > 0, l1_norms, 1)
        deviation = np.sqrt(
            np.maximum(rotated.shape[1] * scale**2 - squared_norms, 0)
            / (rotated.shape[1] - 1)
        )
        norm = np.sqrt(squared_norms + projections**2)
        return np.packbits(rotated > 0, axis=1), np.column_stack(
            [scale, projections, deviation, norm]
        )

    def upper_bounds(
        self,
        codes: np.ndarray,
        scalars: np.ndarray,
        queries: np.ndarray,
        confidence: float,
    ) -> np.ndarray:
        """Return a query-by-vector matrix of estimated inner products plus `confidence` standard errors."""
        projections, rotated = self._split(queries)
        norms = np.linalg.norm(queries, axis=1)
        normalised = (rotated / norms[:, None]).astype(np.float32)
        # For each code byte and each of its 256 values, precompute the signed sum of those 8 coordinates per query.
        lookup_tables = _BYTE_TO_SIGNS @ normalised.T.reshape(-1, 8, len(queries))
        signed_sums = np.zeros((len(codes), len(queries)), np.float32)
        for lookup_table, code_bytes in zip(lookup_tables, codes.T):
            signed_sums += lookup_table.take(code_bytes, axis=0)
        factors = np.column_stack(
            [
                projections,
                confidence * np.linalg.norm(rotated, axis=1),
                ROUNDING_MARGIN * norms,
            ]
        )
        return (
            np.outer(norms, scalars[:, 0]) * signed_sums.T + factors @ scalars[:, 1:].T
        )

    def _split(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        direction = (
            self._direction
            if len(self._direction) == vectors.shape[1]
            else np.zeros(vectors.shape[1])
        )
        projections = vectors @ direction
        return projections, self._rotated(vectors - np.outer(projections, direction))

    def _rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Pad to a power of two, then apply a matrix-free rotation using random sign flips and Hadamard transforms."""
        padded_dim = max(MIN_CODE_BITS, 1 << (vectors.shape[1] - 1).bit_length())
        coords = np.pad(vectors.T, [(0, padded_dim - vectors.shape[1]), (0, 0)]).copy()
        for signs in np.random.default_rng(self._seed).choice(
            [-1, 1], (ROTATION_STEPS, padded_dim, 1)
        ):
            coords *= signs / np.sqrt(padded_dim)
            for _ in range(padded_dim.bit_length() - 1):
                coords = np.vstack(
                    [coords[::2] + coords[1::2], coords[::2] - coords[1::2]]
                )
        return coords.T


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    frame = vectors.select(col("vec_id").cast("long"), col("embedding").alias("vector"))
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    valid_df = frame.filter(
        col("vec_id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return valid_df.withColumn("size", size("vector"))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _deduplicate_by_id(frame: DataFrame) -> DataFrame:
    """Keep one row per id. Blocks are hash-partitioned by id, so a heavily duplicated id would cause skew."""
    return top_per_group(frame, ["vec_id"], [xxhash64("vector")], 1).drop("rank")


def _search_block(
    quantiser: Quantiser,
    k: int,
    confidence: float,
    index_block: pa.Table,
    query_batch: pa.Table,
) -> pa.Table:
    if not len(index_block) or not len(query_batch):
        return _MATCH_SCHEMA.empty_table()
    (index_block,), (query_batch,) = (
        table.sort_by("vec_id").combine_chunks().to_batches()
        for table in (index_block, query_batch)
    )
    ids = index_block["vec_id"].to_numpy()
    vectors = _to_matrix(index_block["vector"])
    codes = Texts.of(index_block["code"]).data.reshape(len(index_block), -1)
    scalars = np.column_stack([index_block[name].to_numpy() for name in _SCALARS])
    results = []
    chunk_size = min(QUERIES_AT_ONCE, QUERY_NUMBERS_AT_ONCE // vectors.shape[1] + 1)
    for start in range(0, len(query_batch), chunk_size):
        chunk = query_batch.slice(start, chunk_size)
        query_ids = chunk["vec_id"].to_numpy()
        queries = _to_matrix(chunk["vector"])
        bounds = quantiser.upper_bounds(codes, scalars, queries, confidence)
        bounds[query_ids[:, None] == ids] = -np.inf
        query_indices, match_indices, scores = _rerank(bounds, queries, vectors, k)
        results.append(
            pa.record_batch(
                [query_ids[query_indices], ids[match_indices], scores],
                schema=_MATCH_SCHEMA,
            )
        )
    return pa.Table.from_batches(results).combine_chunks()


def _rerank(
    bounds: np.ndarray, queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return each query's top `k` matches by exact score.

    A shortlist of the vectors with the highest upper bounds is scored first. Other vectors are pruned unless their
    upper bound reaches the shortlist's `k`-th best score.
    """
    shortlist_size = min(4 * k, len(vectors))
    shortlists = np.argpartition(bounds, -shortlist_size, axis=1)[:, -shortlist_size:]
    top_matches = []
    for query, query_bounds, shortlist in zip(queries, bounds, shortlists):
        shortlist = shortlist[query_bounds[shortlist] > -np.inf]
        threshold = (
            np.sort(vectors[shortlist] @ query)[-k] if len(shortlist) >= k else np.inf
        )
        is_candidate = query_bounds >= threshold
        is_candidate[shortlist] = True
        candidates = np.flatnonzero(is_candidate)
        # A row-wise sum gives identical vectors identical scores, which a matrix product does not guarantee.
        scores = (vectors[candidates] * query).sum(axis=1)
        top_indices = np.argsort(-scores, kind="stable")[:k]
        top_matches.append((candidates[top_indices], scores[top_indices]))
    query_indices = np.repeat(
        np.arange(len(queries)), [len(scores) for _, scores in top_matches]
    )
    return query_indices, *map(np.concatenate, zip(*top_matches))
