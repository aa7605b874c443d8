from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from parcelwise.llm.vector_search import Quantiser, VectorIndex
from parcelwise.sources.errors import InputError
from tests.llm.corpora import add_conflicting_columns
from tests.support import collect_sorted_rows


def embeddings(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")


def test_estimates_are_unbiased_and_upper_bounds_hold_and_prune_most_vectors():
    vectors = np.random.default_rng(0).normal(size=(20_000, 64)) + 0.5
    quantiser = Quantiser.fit(vectors.mean(axis=0), seed=0)
    queries = vectors[:30]
    codes, scalars = quantiser.encode(vectors)
    exact_scores = queries @ vectors.T
    errors = (
        quantiser.upper_bounds(codes, scalars, queries, confidence=0) - exact_scores
    )
    bounds = quantiser.upper_bounds(codes, scalars, queries, confidence=2.5)
    assert codes.shape == (20_000, 16) and abs(errors.mean()) < 0.01 * errors.std()
    assert (bounds >= exact_scores).mean() > 0.99
    assert (bounds >= np.sort(exact_scores, axis=1)[:, [-20]]).mean() < 0.06


@pytest.mark.parametrize("block_numbers", [1 << 19, 4_000])
def test_recall_against_brute_force(spark, block_numbers):
    rng = np.random.default_rng(1)
    vectors = (
        (rng.normal(size=(3_000, 48)) * rng.uniform(0.5, 2, (3_000, 1)))
        .astype("f4")
        .astype("f8")
    )
    df = embeddings(spark, enumerate(vectors.tolist()))
    actual = VectorIndex.build(df).search(
        df.filter(col("vec_id") % 20 == 0), 20, block_numbers=block_numbers
    )
    query_ids, ranks, match_ids, scores = (
        np.reshape(column, (150, 20)) for column in zip(*collect_sorted_rows(actual))
    )
    exact_scores = vectors @ vectors.T
    np.fill_diagonal(exact_scores, -np.inf)
    assert scores == pytest.approx(exact_scores[query_ids, match_ids], rel=1e-12)
    assert (ranks == np.arange(1, 21)).all() and (np.diff(scores) <= 0).all()
    assert (
        scores >= np.sort(exact_scores[::20], axis=1)[:, [-20]] - 1e-9
    ).mean() >= 0.99


def test_searches_each_vector_length_separately_including_rare_and_large_lengths(spark):
    rng, rows, expected = np.random.default_rng(4), [], []
    for count, length in [(60, 8), (40, 16), (12, 5_120), (1, 3)]:
        vectors = rng.normal(size=(count, length)).astype("f4").astype("f8")
        ranked_ids = np.argsort(np.diag(np.full(count, np.inf)) - vectors @ vectors.T)[
            :, : min(3, count - 1)
        ] + len(rows)
        expected += [
            (len(rows) + query, rank + 1, match_id)
            for (query, rank), match_id in np.ndenumerate(ranked_ids)
        ]
        rows += vectors.tolist()
    df = embeddings(spark, enumerate(rows))
    actual = collect_sorted_rows(VectorIndex.build(df).search(df, 3).drop("score"))
    assert len(actual) == len(expected) and len(
        set(actual) & set(expected)
    ) >= 0.99 * len(expected)


def test_save_and_load_preserve_search_results(spark, tmp_path):
    with pytest.raises(InputError, match="No vector index"):
        VectorIndex.load(spark, str(tmp_path))
    df = embeddings(
        spark, enumerate(np.random.default_rng(3).normal(size=(2_000, 70)).tolist())
    )
    index = VectorIndex.build(df, seed=5)
    queries = df.filter("vec_id < 30")
    index.save(str(tmp_path))
    loaded = VectorIndex.load(spark, str(tmp_path))
    assert collect_sorted_rows(loaded.lengths) == [(70, 2_000)]
    assert collect_sorted_rows(loaded.search(queries, 3)) == collect_sorted_rows(
        index.search(queries, 3)
    )


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 16)) / 4
    vectors[::3] = 1.1
    df = embeddings(spark, enumerate(vectors.tolist()))
    actual = VectorIndex.build(df).search(
        df.filter("vec_id = 6"), 4, block_numbers=3_000
    )
    assert [row[2] for row in collect_sorted_rows(actual)] == [0, 3, 9, 12]


def test_deduplicates_skewed_id_independently_of_row_order(spark):
    rows = [(min(i, 3), [1.0, float(i)]) for i in range(900)]
    forward, backward = (
        VectorIndex.build(embeddings(spark, ordered_rows)).rows
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward.count() == 4
    assert collect_sorted_rows(
        forward.select("vec_id", "vector")
    ) == collect_sorted_rows(backward.select("vec_id", "vector"))


def test_handles_invalid_rows_duplicates_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 2.0**100]),
        (3, [0.5, 0.0]),
        (None, [1.0, 1.0]),
    ]
    df = add_conflicting_columns(
        embeddings(spark, [*rows, *enumerate(invalid_vectors, 4)]),
        "score",
        "rank",
        "vector",
        "block",
    )
    assert collect_sorted_rows(VectorIndex.build(df).search(df, 20)) == [
        (1, 1, 3, 0.5),
        (1, 2, 2, -2.0),
        (2, 1, 3, -1.0),
        (2, 2, 1, -2.0),
        (3, 1, 1, 0.5),
        (3, 2, 2, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]])
def test_returns_no_matches_without_candidates(spark, rows):
    assert (
        VectorIndex.build(embeddings(spark, rows))
        .search(embeddings(spark, rows), 20)
        .collect()
        == []
    )
