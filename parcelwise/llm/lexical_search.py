"""Exact top-k BM25 search over a persisted inverted index of all terms in all documents.

Each partition is indexed locally into shards of a few megabytes, so postings are never shuffled and frequent terms
cause no skew. Spark aggregates per-shard document frequencies into IDF weights, joins query batches to the shards, and
merges the top results from each task. When there are too many queries to broadcast, the cross join is partitioned into
tiles: each task decodes a few shards once and streams many query batches against them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_first,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from parcelwise.llm.arrays import bounded_slices
from parcelwise.llm.posting_blocks import (
    MAX_DOCS,
    SHARD_SCHEMA,
    TERM_CHARACTER,
    Bm25,
    PostingBlocks,
    extract_terms,
)
from parcelwise.llm.tasks import map_texts, encode_utf8
from parcelwise.llm.texts import Texts
from parcelwise.operators.ranking import top_per_group
from parcelwise.sources.outputs import Outputs
from parcelwise.workspace import materialise

SHARD_BYTES = 9 << 19
BATCH_BYTES = 1 << 20
MAX_BROADCAST_BATCHES = 16
SHARDS_PER_TILE, BATCHES_PER_TILE = 6, 64
BYTES_PER_QUERY_TERM = 48

# Each shard is a single multi-megabyte row, so Parquet must check the row group size after every row.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class LexicalIndex:
    """A sharded inverted index. `shards` has one `PostingBlocks` row for every few megabytes of text."""

    shards: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        index_dir: str | None = None,
        shard_bytes: int = SHARD_BYTES,
    ) -> LexicalIndex:
        """Index each full `text` by its integer `doc_id`. Without `index_dir`, the index lasts until application exit.

        Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Rows with a null or empty
        text, or a null id, do not count as documents. Rows with duplicate ids are indexed as separate documents, and
        other columns are ignored. Empty input produces an empty index.
        """
        texts = docs.select(
            col("doc_id").cast("long"), encode_utf8("text").alias("text")
        ).where("doc_id IS NOT NULL")
        lengths = texts.select(map_texts("text", _lengths, "long").alias("length"))
        scoring = Bm25(
            *lengths.agg(
                count_if(col("length") > 0), zeroifnull(F.sum("length"))
            ).first()
        )
        shards = texts.mapInArrow(
            partial(_index, scoring, shard_bytes), from_arrow_schema(SHARD_SCHEMA)
        )
        if index_dir:
            return cls(
                Outputs(docs.sparkSession, index_dir).write_table(
                    "shards", shards, _LARGE_ROW_PARQUET_OPTIONS
                )
            )
        return cls(materialise(shards, options=_LARGE_ROW_PARQUET_OPTIONS))

    @classmethod
    def load(cls, spark: SparkSession, index_dir: str) -> LexicalIndex:
        return cls(Outputs(spark, index_dir).read_table("shards"))

    def search(
        self, queries: DataFrame, k: int, batch_bytes: int = BATCH_BYTES
    ) -> DataFrame:
        """Return `item_id`, `rank`, `doc_id` and `score` of the top `k` documents for each query `text`, of any length.

        Query terms are deduplicated. Only positive scores are returned, with ties broken by ascending `doc_id`. Rows
        with the same `item_id`, including null, are merged into one query. A query with no indexed terms returns no rows.
        """
        tokenised = queries.select(
            "item_id",
            map_texts("text", _extract_term_lists, "array<binary>").alias("terms"),
        )
        query_terms = materialise(
            tokenised.select("item_id", explode("terms").alias("term")).distinct()
        )
        query_bytes = query_terms.agg(
            zeroifnull(F.sum(octet_length("term") + BYTES_PER_QUERY_TERM))
        ).first()[0]
        n_shards, n_docs = self.shards.agg(
            F.count("*"), zeroifnull(F.sum("n_docs"))
        ).first()
        n_batches = query_bytes // batch_bytes + 1
        batches = (
            query_terms.join(self._weights(query_terms, n_docs), "term")
            .groupBy("item_id")
            .agg(collect_list(struct("term", "weight")).alias("terms"))
            .groupBy(pmod(F.hash("item_id"), lit(n_batches)).alias("batch"))
            .agg(collect_list(struct("item_id", "terms")).alias("queries"))
        )
        # Materialise so that every shard sees a batch's queries in the same order.
        batches = materialise(batches)
        schema = (
            StructType([query_terms.schema["item_id"]])
            .add("doc_id", "long")
            .add("score", "long")
        )
        if n_batches <= MAX_BROADCAST_BATCHES:
            shard_batches = self.shards.withColumn(
                "batch", _explode_range(n_batches)
            ).join(broadcast(batches), "batch")
            hits = shard_batches.mapInArrow(partial(_search_partition, k), schema)
        else:
            hits = build_search_tiles(
                self.shards, n_shards, batches, n_batches
            ).mapInArrow(partial(_search_tile, k), schema)
        top_hits = top_per_group(hits, ["item_id"], [desc("score"), "doc_id"], k)
        return top_hits.select("item_id", "rank", "doc_id", "score")

    def _weights(self, query_terms: DataFrame, n_docs: int) -> DataFrame:
        """Compute the inverse document frequency, scaled by 1000, of each query `term` present in the index."""
        doc_freqs = self.shards.select(inline(arrays_zip("terms", "sizes"))).toDF(
            "term", "size"
        )
        idf = floor(1000 * log((2.0 * n_docs + 2) / (2 * F.sum("size") + 1)))
        return (
            doc_freqs.join(query_terms, "term", "left_semi")
            .groupBy("term")
            .agg(idf.alias("weight"))
        )


def build_search_tiles(
    shards: DataFrame, n_shards: int, batches: DataFrame, n_batches: int
) -> DataFrame:
    """Co-partition shards and query batches so that every shard-batch pair shares a partition, with shards first.

    Shards are assigned round-robin by their position in the stored files, since many may have identical content.
    """
    n_rows = n_shards // SHARDS_PER_TILE + 1
    n_cols = (n_batches - 1) // BATCHES_PER_TILE + 1
    position = monotonically_increasing_id() + F.hash(spark_partition_id())
    tiled_shards = shards.withColumn("row", pmod(position, lit(n_rows))).withColumn(
        "column", _explode_range(n_cols)
    )
    tiled_batches = batches.withColumn("column", col("batch") % n_cols).withColumn(
        "row", _explode_range(n_rows)
    )
    tile_id = (col("row") * n_cols + col("column")).cast("int")
    tiles = tiled_shards.unionByName(
        tiled_batches, allowMissingColumns=True
    ).repartitionById(n_rows * n_cols, tile_id)
    return tiles.sortWithinPartitions(asc_nulls_first("batch"))


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _lengths(texts: pa.Array) -> pa.Array:
    return pa.array(Texts.of(texts).words(TERM_CHARACTER).counts)


def _extract_term_lists(texts: pa.Array) -> pa.Array:
    terms = extract_terms(texts)
    return pa.ListArray.from_arrays(terms.bounds.astype(np.int32), terms.contents())


def _index(
    scoring: Bm25, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Give each text a minimum size so that a shard of short texts cannot exceed MAX_DOCS.
        sizes = np.maximum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(),
            shard_bytes // MAX_DOCS + 1,
        )
        for rows in bounded_slices(sizes, shard_bytes):
            yield PostingBlocks.of(
                batch["doc_id"][rows].to_numpy(), batch["text"][rows], scoring
            ).to_arrow()


def _search_partition(
    k: int, visits: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each shard-batch pair, carrying each query's top-k scores across shards to prune more blocks."""
    top_scores_by_batch = {}
    for rows in visits:
        for row_idx, batch_id in enumerate(rows["batch"].to_pylist()):
            queries = rows["queries"][row_idx].values
            top_scores = top_scores_by_batch.setdefault(
                batch_id, np.zeros((len(queries), k), np.int64)
            )
            yield _search_shard(
                PostingBlocks.from_arrow(rows, row_idx), queries, top_scores
            )


def _search_tile(k: int, tile: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shards = []
    for rows in tile:
        for row_idx, queries in enumerate(rows["queries"]):
            if queries.is_valid:
                top_scores = np.zeros((len(queries), k), np.int64)
                yield from (
                    _search_shard(shard, queries.values, top_scores) for shard in shards
                )
            else:
                shards.append(PostingBlocks.from_arrow(rows, row_idx))


def _search_shard(
    shard: PostingBlocks, queries: pa.StructArray, top_scores: np.ndarray
) -> pa.RecordBatch:
    """Run a query batch against one shard. `top_scores` holds each query's running top-k and is updated in place."""
    item_ids, term_lists = queries.flatten()
    terms, weights = term_lists.flatten().flatten()
    term_ids = pc.index_in(terms, shard.terms).fill_null(-1).to_numpy().astype(np.int64)
    splits = np.cumsum(term_lists.value_lengths().to_numpy())[:-1]
    hits = []
    for query_term_ids, query_weights, scores in zip(
        np.split(term_ids, splits), np.split(weights.to_numpy(), splits), top_scores
    ):
        matched_idx = np.argsort(query_term_ids)[np.count_nonzero(query_term_ids < 0) :]
        hits.append(
            shard.search(
                query_term_ids[matched_idx], query_weights[matched_idx], scores
            )
        )
    query_idx = np.repeat(np.arange(len(hits)), [len(doc_ids) for doc_ids, _ in hits])
    columns = [item_ids.take(query_idx), *map(np.concatenate, zip(*hits))]
    return pa.record_batch(columns, names=["item_id", "doc_id", "score"])
