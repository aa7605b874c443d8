from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from parcelwise.llm import posting_blocks
from parcelwise.llm.lexical_search import (
    SHARDS_PER_TILE,
    LexicalIndex,
    build_search_tiles,
)
from parcelwise.llm.posting_blocks import IMPACT_STEP, Bm25, PostingBlocks
from parcelwise.sources.errors import InputError
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns
from tests.support import collect_sorted_rows


def generate_topic_text(seed: int, num_words: int) -> str:
    """Generate synthetic text that alternates common words with words from one of twenty topics."""
    word_ids = np.random.default_rng(seed).zipf(1.3, num_words) % 300
    return " ".join(
        f"C{word_id}" if i % 2 else f"t{seed % 20}é{word_id},"
        for i, word_id in enumerate(word_ids)
    )


def rank_brute_force(docs, queries, k: int) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    doc_terms = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text in docs
        if doc_id is not None and tokenize(text)
    ]
    doc_freqs = Counter(term for _, tf in doc_terms for term in tf)
    total_tokens = sum(tf.total() for _, tf in doc_terms)
    idf = {
        term: math.floor(1000 * math.log((2 * len(doc_terms) + 2) / (2 * freq + 1)))
        for term, freq in doc_freqs.items()
    }
    terms_by_query, rows = defaultdict(set), []
    for item_id, text in queries:
        terms_by_query[item_id].update(tokenize(text))

    def bm25_score(tf: Counter, query_terms: set) -> int:
        norm = 8 * (10 + 90 * tf.total() * len(doc_terms) // total_tokens)
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + norm))
            for term in query_terms & tf.keys()
        )

    for item_id, query_terms in terms_by_query.items():
        top_k = sorted(
            (-bm25_score(tf, query_terms), doc_id) for doc_id, tf in doc_terms
        )[:k]
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return sorted(rows, key=lambda row: (row[0] is not None, row))


def make_queries_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id string, text string")


def build_shard(texts: list[str]) -> PostingBlocks:
    scorer = Bm25(len(texts), sum(len(text.split()) for text in texts))
    return PostingBlocks.from_arrow(
        PostingBlocks.of(np.arange(len(texts)), pa.array(texts), scorer).to_arrow(), 0
    )


def test_blocks_cover_posting_lists_and_summaries_round_up_block_maxima():
    shard = build_shard([generate_topic_text(seed, 80) for seed in range(400)])
    ones = np.ones(1, np.int64)
    postings = np.split(shard.docs, np.cumsum(shard.sizes))
    terms = range(len(shard.block_docs))
    vectors = np.column_stack(
        [shard.scores(np.arange(400), ones * term, ones) for term in terms]
    )
    assert len(terms) > 100 and all(
        np.array_equal(np.unique(shard.blocks(term)), postings[term]) for term in terms
    )
    maxima = [
        vectors[block_docs, : term + 1].max(axis=0)
        for term in terms
        for block_docs in shard.blocks(term)
    ]
    assert np.array_equal(
        shard.summaries, np.ceil(np.concatenate(maxima) / IMPACT_STEP)
    )


def test_search_prunes_most_matches_and_clustering_improves_pruning(monkeypatch):
    texts = [
        " ".join(f"t{seed % 6}x{word}" for word in range(9))
        + " "
        + prose(seed, 12, 150)
        for seed in range(3_000)
    ]

    def measure_scored_fraction(shard: PostingBlocks) -> float:
        with patch.object(
            PostingBlocks, "scores", autospec=True, side_effect=PostingBlocks.scores
        ) as scores_spy:
            for seed in range(30):
                words = [
                    *prose(-seed - 0.5, 5, 150).split(),
                    *(f"t{topic}x0" for topic in range(6)),
                ]
                terms = np.flatnonzero(np.isin(shard.terms.cast("string"), words))
                shard.search(
                    terms,
                    (1000 * np.log(3_000 / shard.sizes[terms])).astype(int),
                    np.zeros(10, int),
                )
        return (
            sum(len(call.args[1]) for call in scores_spy.call_args_list)
            / 30
            / len(texts)
        )

    clustered_fraction = measure_scored_fraction(build_shard(texts))
    monkeypatch.setattr(
        posting_blocks, "_by_cluster", lambda sketches, count: np.arange(len(sketches))
    )
    assert clustered_fraction < min(
        0.25, 0.7 * measure_scored_fraction(build_shard(texts))
    )


@pytest.mark.parametrize(
    ("shard_bytes", "batch_bytes"), [(1 << 20, 1 << 20), (9_000, 3_000), (30_000, 500)]
)
def test_ranking_matches_brute_force(spark, shard_bytes, batch_bytes):
    texts = [
        *(generate_topic_text(seed, 5 + seed % 90) for seed in range(600)),
        *[generate_topic_text(7, 30)] * 300,
        *EDGE_CASE_TEXTS,
    ]
    docs = [
        *zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts),
        (-5, generate_topic_text(3, 150_000)),
    ]
    docs += [(None, "one"), (-1, "twice"), (-1, "twice")]
    query_texts = [
        *(generate_topic_text(1_000 + seed, 1 + seed) for seed in range(25)),
        generate_topic_text(7, 30),
        "TWICE unheard",
        *EDGE_CASE_TEXTS,
    ]
    queries = [(f"q{i}", text) for i, text in enumerate(query_texts)]
    queries += [("q1", "c5 one"), (None, "c9"), (None, "c8")]
    index = LexicalIndex.build(
        add_conflicting_columns(documents(spark, docs), "terms", "length").coalesce(2),
        None,
        shard_bytes,
    )
    result_df = index.search(
        add_conflicting_columns(
            make_queries_df(spark, queries), "doc_id", "score", "terms"
        ),
        10,
        batch_bytes,
    )
    assert collect_sorted_rows(result_df) == rank_brute_force(docs, queries, 10)


def test_tiles_cover_each_shard_batch_pair_once_and_replicate_shards_per_tile(spark):
    shards_df = spark.range(40, numPartitions=2).toDF("shard")
    batches_df = spark.range(100).toDF("batch")
    tiles_df = build_search_tiles(shards_df, 40, batches_df, 100)
    shards_by_tile = defaultdict(list)
    pair_counts = Counter()
    for tile, shard, batch in tiles_df.select(
        spark_partition_id(), "shard", "batch"
    ).collect():
        if batch is None:
            shards_by_tile[tile].append(shard)
        else:
            pair_counts.update((shard_id, batch) for shard_id in shards_by_tile[tile])
    assert len(pair_counts) == pair_counts.total() == 40 * 100
    assert (
        sum(map(len, shards_by_tile.values())) == 2 * 40
        and max(map(len, shards_by_tile.values())) <= SHARDS_PER_TILE + 2
    )


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    docs_df = spark.range(25_000, numPartitions=1).selectExpr(
        "id AS doc_id", "if(id = 9, 'all rare', 'all') AS text"
    )
    result_df = LexicalIndex.build(docs_df).search(
        make_queries_df(spark, [("a", "all"), ("b", "all rare")]), 3
    )
    assert collect_sorted_rows(result_df.drop("score")) == [("b", 1, 9)]


def test_saved_index_can_be_loaded_and_searched(spark, tmp_path):
    with pytest.raises(InputError):
        LexicalIndex.load(spark, str(tmp_path))
    docs = [(seed, generate_topic_text(seed, 40)) for seed in range(50)]
    queries = [("q", generate_topic_text(99, 50_000))]
    LexicalIndex.build(documents(spark, docs), str(tmp_path))
    result_df = LexicalIndex.load(spark, str(tmp_path)).search(
        make_queries_df(spark, queries), 70
    )
    assert collect_sorted_rows(result_df) == rank_brute_force(docs, queries, 70)


@pytest.mark.parametrize(
    ("texts", "queries"), [([], [("q", "a")]), ([None, "?"], [("q", "a")]), (["a"], [])]
)
def test_empty_index_or_query_set_returns_no_rows(spark, texts, queries):
    index = LexicalIndex.build(documents(spark, enumerate(texts)))
    assert index.search(make_queries_df(spark, queries), 10).collect() == []
