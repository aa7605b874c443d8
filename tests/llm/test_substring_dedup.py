from __future__ import annotations

from collections import Counter

import pytest

from parcelwise.llm.substring_dedup import (
    find_difference_cover,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_overlapping_texts,
    prose,
    add_conflicting_columns,
)


def brute_force(texts, window):
    words_by_doc = [(text or "").encode().split() for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield len(words), len(removed_indices), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


@pytest.mark.parametrize(
    ("period", "size"), [(1, 1), (7, 3), (13, 4), (21, 5), (31, 6)]
)
def test_difference_cover_covers_every_distance(period, size):
    cover = find_difference_cover(period)
    assert len(cover) == size
    assert all(
        any((offset + distance) % period in cover for offset in cover)
        for distance in range(period)
    )


@pytest.mark.parametrize(
    ("window", "period", "shard_bytes"),
    [(35, 21, 1 << 22), (35, 31, 20_000), (4, 3, 50_000)],
)
def test_matches_brute_force_regardless_of_sharding(spark, window, period, shard_bytes):
    long_text = prose(1, 20_000)
    texts = [
        *generate_overlapping_texts(5, 120),
        *EDGE_CASE_TEXTS,
        "a " * 35,
        "b " * 36,
        f"{long_text} {long_text[:900]}",
        "c" * 100_000,
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, enumerate(texts)), window, period, shard_bytes
    )
    actual = [
        (row.n_words, row.n_removed, row.text.encode().split())
        for row in sorted(deduped_df.collect())
    ]
    assert actual == list(brute_force(texts, window))


def test_detects_full_window_at_every_alignment_and_ignores_shorter_passages(spark):
    rows = [
        (
            num_words,
            f"{padding * offset}{prose(10_000 * num_words + 100 * left + right, num_words)}",
        )
        for num_words in (34, 35)
        for left in range(21)
        for right in range(21)
        for padding, offset in (("left ", left), ("right ", right))
    ]
    result_df = (
        remove_repeated_passages(documents(spark, rows))
        .select("doc_id", "n_removed")
        .distinct()
    )
    assert sorted(map(tuple, result_df.collect())) == [(34, 0), (35, 35)]


def test_preserves_whitespace_outside_removed_spans(spark):
    passage = prose(2, 35)
    first_row, _ = sorted(
        remove_repeated_passages(
            documents(spark, [(1, f"é\n\n{passage}\tz"), (2, passage)])
        ).collect()
    )
    assert (first_row.text, first_row.removed) == ("é\n\n\tz", [(4, 4 + len(passage))])


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [(7, prose(3, 40)), (7, prose(3, 40)), (None, prose(4, 40))]
    deduped_df = remove_repeated_passages(
        add_conflicting_columns(documents(spark, rows), "n_removed", "target")
    )
    assert Counter((row.doc_id, row.n_removed) for row in deduped_df.collect()) == {
        (7, 40): 2,
        (None, 0): 1,
    }


def test_returns_one_result_per_row_for_heavily_duplicated_input(spark):
    rows = (
        [(7, prose(3, 40))] * 2_002
        + [(None, "too short")] * 1_001
        + [(8, prose(4, 40))]
    )
    deduped_df = remove_repeated_passages(documents(spark, rows), shard_bytes=20_000)
    actual = Counter((row.doc_id, row.n_removed) for row in deduped_df.collect())
    assert actual == {(7, 40): 2_002, (None, 0): 1_001, (8, 0): 1}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
