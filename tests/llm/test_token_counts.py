from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import length, raise_error

from parcelwise.llm.token_counts import (
    TokenTotals,
    count_tokens,
    count_words,
    deleted,
    inserted,
    compute_revision_deltas,
)
from tests.llm.corpora import prose, add_conflicting_columns
from tests.support import collect_sorted_rows


def counts(spark, *rows, **tokenizers):
    docs = spark.createDataFrame(
        list(rows), "doc_id long, source string, lang string, text string"
    )
    return count_tokens(
        add_conflicting_columns(docs, "n_tokens", "tokenizer", "counts"),
        tokenizers or {"v1": count_words},
    )


def test_totals_reflect_inserts_deletes_and_revisions(spark, tmp_path):
    totals = TokenTotals(spark, str(tmp_path))
    first = (1, "web", "en", "a b c")
    second = (2, "web", "en", "d")
    third = (3, "books", "fr", "é f")
    assert collect_sorted_rows(totals.read()) == []
    totals.commit(inserted(counts(spark, first, second, third)), 0)
    assert collect_sorted_rows(totals.read()) == [
        ("books", "fr", "v1", 1, 4, 2),
        ("web", "en", "v1", 2, 6, 4),
    ]
    relabelled = compute_revision_deltas(
        counts(spark, second), counts(spark, (2, "web", "de", "d e"))
    )
    retokenised = compute_revision_deltas(
        counts(spark, first), counts(spark, first, v2=length)
    )
    totals.commit(deleted(counts(spark, third)).union(relabelled).union(retokenised), 1)
    assert collect_sorted_rows(totals.read()) == [
        ("web", "de", "v1", 1, 3, 2),
        ("web", "en", "v2", 1, 5, 5),
    ]


def test_incremental_totals_match_full_recount_after_random_changes(spark):
    rng, totals, current_docs, texts_by_group = (
        random.Random(0),
        TokenTotals(spark),
        {},
        defaultdict(list),
    )
    for batch_id in range(4):
        before = [
            current_docs.pop(doc_id)
            for doc_id in rng.sample(sorted(current_docs), len(current_docs) // 2)
        ]
        doc_ids = [
            doc_id
            for doc_id in range(60)
            if doc_id not in current_docs and rng.random() < 0.6
        ]
        after = [
            (
                doc_id,
                rng.choice("ab"),
                rng.choice(["en", None]),
                prose(rng.random(), doc_id),
            )
            for doc_id in doc_ids
        ]
        current_docs |= {row[0]: row for row in after}
        totals.commit(
            compute_revision_deltas(counts(spark, *before), counts(spark, *after)),
            batch_id,
        )
    for _, source, lang, text in current_docs.values():
        texts_by_group[source, lang, "v1"].append(text)
    expected = {
        (*key, len(texts), sum(map(len, texts)), len(" ".join(texts).split()))
        for key, texts in texts_by_group.items()
    }
    assert set(collect_sorted_rows(totals.read())) == expected


def test_commit_is_idempotent_across_failure_and_restart(spark, tmp_path):
    batch = inserted(counts(spark, (1, "web", "en", "a b")))
    with pytest.raises(PySparkException, match="lost"):
        TokenTotals(spark, str(tmp_path)).commit(
            batch.filter(raise_error("lost").isNull()), "day-1"
        )
    applied = [
        TokenTotals(spark, str(tmp_path)).commit(batch, batch_id)
        for batch_id in ("day-1", "1", "day-1")
    ]
    assert applied == [True, True, False]
    assert TokenTotals(spark, str(tmp_path)).batch_ids() == ["day-1", "1"]
    assert collect_sorted_rows(TokenTotals(spark, str(tmp_path)).read()) == [
        ("web", "en", "v1", 2, 6, 4)
    ]


def test_handles_out_of_order_delete_and_insert(spark):
    totals = TokenTotals(spark)
    counts_df = counts(spark, (1, "web", "en", "a b"))
    totals.commit(deleted(counts_df), "delete")
    assert collect_sorted_rows(totals.read()) == [("web", "en", "v1", -1, -3, -2)]
    totals.commit(inserted(counts_df), "insert")
    assert collect_sorted_rows(totals.read()) == []


def test_handles_nulls_duplicates_long_texts_and_empty_batches(spark):
    totals = TokenTotals(spark)
    long_doc = (7, "web", None, prose(1, 100_000))
    assert totals.commit(inserted(counts(spark)), "empty")
    totals.commit(
        inserted(
            counts(spark, (None,) * 4, (None, None, None, " "), long_doc, long_doc)
        ),
        "odd",
    )
    assert collect_sorted_rows(totals.read()) == [
        (None, None, "v1", 2, 1, 0),
        ("web", None, "v1", 2, 2 * len(long_doc[3]), 200_000),
    ]


def test_rejects_batch_id_with_path_separator(spark):
    with pytest.raises(ValueError, match="batch id"):
        TokenTotals(spark).commit(inserted(counts(spark)), "a/b")
