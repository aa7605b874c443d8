from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelwise.llm.arrays import distinct_hashes
from parcelwise.llm.hash_arrays import SHIPPING_SETTING, FileBuilder, HashArrays
from parcelwise.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    NgramModel,
    discounts,
    score_documents,
)
from parcelwise.llm.ngram_counts import choose_file_bits
from parcelwise.llm.varints import decode_varints, encode_varints
from tests.llm.brute_force import KneserNey
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, add_conflicting_columns


def generate_skewed_text(seed: int, num_words: int) -> str:
    """Generate Zipf-distributed text in which every second word is determined by the previous word."""
    samples = np.random.default_rng(seed).zipf(1.4, num_words // 2)
    return " ".join(f"W{sample} after{sample % 40}" for sample in samples)


TRAINING_TEXTS = [
    *(generate_skewed_text(seed % 70, 80) for seed in range(80)),
    *EDGE_CASE_TEXTS,
    generate_skewed_text(99, 20_000),
]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_varints_round_trip(values):
    assert (
        decode_varints(encode_varints(np.array(values, np.uint64)).data).tolist()
        == values
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)))
def test_distinct_hashes_distinguishes_low_order_bits(values):
    hashes = np.array(values, np.uint64)
    np.testing.assert_equal(
        distinct_hashes(hashes),
        np.unique(hashes, return_index=True, return_inverse=True),
    )


@pytest.mark.parametrize("distinct_rows", [3, 100_000])
def test_lookup_returns_stored_rows_and_zeros_for_missing_hashes(
    tmp_path, distinct_rows
):
    hashes = np.sort(np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64))
    rows = np.column_stack([hashes % distinct_rows, np.ones_like(hashes)])
    rows[1::2] = 0
    table = HashArrays(tmp_path.as_uri(), segment_bits=1, file_bits=0, width=2)
    builder = FileBuilder(table)
    masks = [(table.segment_of(hashes) == i) & (rows[:, 1] > 0) for i in range(2)]
    (tmp_path / "file=0").mkdir()
    chunks = [
        *(builder.add(hashes[mask], rows[mask]) for mask in masks),
        *builder.close(),
    ]
    (tmp_path / "file=0/part-0").write_bytes(b"".join(chunks))
    result_rows, row_indices = table.lookup(hashes[::-1])
    assert np.array_equal(result_rows[row_indices], rows[::-1])


def test_file_count_is_capped_for_large_models():
    assert [
        choose_file_bits(segment_bits, cores=6) for segment_bits in (0, 4, 8, 11, 16)
    ] == [0, 3, 5, 8, 8]


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts({"n1": 100, "n2": 50, "n3": 20, "n4": 10}) == pytest.approx(
        [0.5, 1.4, 2.0]
    )
    assert discounts({"n1": 100, "n2": 0, "n3": 0, "n4": 0}) == FALLBACK_DISCOUNTS


def test_reference_probabilities_sum_to_one():
    reference = KneserNey(TRAINING_TEXTS, 3)
    for context in [
        ("begin",),
        (b"w1", b"after1"),
        (b"never", b"after2"),
        (b"never", b"seen"),
    ]:
        assert sum(
            reference.probability(context, token)
            for token in [*reference.followers[()], "?"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "segment_bytes"), [(1, 1 << 20), (3, 10_000), (4, 1 << 20)]
)
def test_scores_match_reference(spark, order, segment_bytes):
    docs_df = add_conflicting_columns(
        documents(spark, [(None, text) for text in TRAINING_TEXTS]), "file", "rows"
    )
    model = NgramModel.train(docs_df, order, text_bytes_per_segment=segment_bytes)
    reference = KneserNey(TRAINING_TEXTS, order)
    texts = [
        *TRAINING_TEXTS[-12:],
        generate_skewed_text(100, 500),
        "never seen w1 after1 unheard",
    ]
    rows = sorted(
        documents(spark, enumerate(texts))
        .select("doc_id", model.scores("text"))
        .collect()
    )
    np.testing.assert_allclose(
        [metrics for _, metrics in rows], list(map(reference.figures, texts)), rtol=1e-9
    )


def test_model_on_hadoop_only_filesystem_matches_local_and_beats_unigram_baseline(
    spark, tmp_path
):
    session = spark.newSession()
    model_dir = "viewfs://store/models/the model"
    session.conf.set("fs.viewfs.mounttable.store.link./models", tmp_path.as_uri())
    model = NgramModel.train(
        documents(session, enumerate(TRAINING_TEXTS)), model_dir=model_dir
    )
    holdout_df = add_conflicting_columns(
        documents(session, [(1, generate_skewed_text(101, 2_000))]), "score"
    )
    row = score_documents(holdout_df, model).first()
    assert (
        row
        == score_documents(
            holdout_df, NgramModel.load(spark, str(tmp_path / "the model"))
        ).first()
    )
    assert (
        row.score == pytest.approx(KneserNey(TRAINING_TEXTS, 3).figures(row.text)[3])
        and row.score > 0.8 * row.base_score
    )
    session.conf.set(SHIPPING_SETTING, 1_000)
    with pytest.raises(ValueError, match=SHIPPING_SETTING):
        NgramModel.load(session, model_dir)


def test_model_trained_on_empty_input(spark):
    model = NgramModel.train(documents(spark, []), order=2)
    assert score_documents(documents(spark, [(1, "a b")]), model).first()[2:] == (
        3,
        0,
        0,
        0,
        1,
    )
    assert score_documents(documents(spark, []), model).collect() == []
