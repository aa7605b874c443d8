from __future__ import annotations

import itertools
import random
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc

from parcelwise.llm.arrays import GOLDEN_RATIO_64
from parcelwise.llm.crf import CHUNK_LENGTH, Posterior
from parcelwise.llm.language_id import (
    FEATURE_BITS,
    identify_languages,
    train_language_tagger,
)
from parcelwise.llm.pipeline import keep_identified_languages
from parcelwise.llm.texts import Texts
from tests.llm.corpora import documents, add_conflicting_columns

# Three synthetic languages that all share the word "xx".
SYLLABLES = {
    "ka": "ka ri to mu na".split(),
    "el": "λα μο κι τε".split(),
    "sh": "sch ü ung na er".split(),
}


def generate_language_text(lang: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )
    return " ".join("xx" if i % 7 == 3 else word for i, word in enumerate(words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_language_text(lang, 60, seed), lang)
        for lang in SYLLABLES
        for seed in range(1, 30)
    ]
    rows += [
        (None, "nothing"),
        ("12 + 3", "digits"),
        (generate_language_text("ka", 50), None),
    ]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_tagger(labelled)


def test_forward_backward_matches_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    lengths = [1, 7, 2, 1, 5]
    scores = rng.normal(size=(sum(lengths), 3)) * 2
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    counts = np.zeros((3, 3))
    start = 0
    for length in lengths:
        paths = np.array(list(itertools.product(range(3), repeat=length)))
        positions = np.arange(start, start + length)
        weights = np.exp(
            scores[positions, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(counts, (path[:-1], path[1:]), probability)
        start += length
    posterior = Posterior(
        scores,
        np.concatenate([np.arange(length) == 0 for length in lengths]),
        transitions,
    )
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.transition_counts() == pytest.approx(counts)


@pytest.mark.parametrize(("labels", "evidence"), [(3, 2.0), (3, 0.001), (150, 2.0)])
def test_chunked_marginals_match_sequential_pass_with_long_range_dependencies(
    labels, evidence
):
    scores = (
        np.random.default_rng(1).normal(size=(5 * CHUNK_LENGTH + 7, labels)) * evidence
    )
    scores[0, 1], transitions = 8, 12 * np.eye(labels)
    potentials = np.exp(scores)
    transition_potentials = np.exp(transitions)
    forward = np.ones_like(scores)
    backward = np.ones_like(scores)
    for messages, ordered_potentials in (
        (forward, potentials),
        (backward[::-1], potentials[::-1]),
    ):
        for i in range(1, len(scores)):
            messages[i] = (
                messages[i - 1] * ordered_potentials[i - 1] @ transition_potentials
            )
            messages[i] /= messages[i].sum()
    joint = forward * potentials * backward
    actual = Posterior(scores, np.arange(len(scores)) == 0, transitions).marginals()
    assert np.allclose(
        actual, joint / joint.sum(axis=1, keepdims=True), rtol=1e-9, atol=0
    )


def test_learned_transitions_favour_the_same_language(model):
    assert model.languages == ["el", "ka", "sh"]
    assert model.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_detects_language_switches_and_tags_shared_words_by_context(spark, model):
    parts = [
        ("ka", generate_language_text("ka", 30)),
        ("el", generate_language_text("el", 8).upper()),
        ("sh", generate_language_text("sh", 12)),
    ]
    text = ", ".join(part for _, part in parts)
    row = identify_languages(documents(spark, [(1, text)]), model).first()
    assert [
        (lang, text.encode()[start:end].decode()) for start, end, lang in row.segments
    ] == parts
    assert (row.lang_pred, row.n_words, row.score) == (
        "ka",
        50,
        pytest.approx(0.6, abs=0.03),
    )


def test_features_and_score_match_reference(model):
    def hash_feature(ngram: str, kind: int) -> int:
        ngram_hash = reduce(
            lambda acc, char: (acc + ord(char)) * int(GOLDEN_RATIO_64) % 2**64, ngram, 0
        )
        return (ngram_hash + kind) * int(GOLDEN_RATIO_64) % 2**64 >> 64 - FEATURE_BITS

    def score_word(word: str) -> np.ndarray:
        affix_lengths = range(1, min(len(word), 4) + 1)
        features = [
            hash_feature(affix, kind)
            for n in affix_lengths
            for kind, affix in enumerate([word[:n], word[-n:]])
        ]
        features += [
            hash_feature(word[i : i + n], 2)
            for n in (1, 2, 3)
            for i in range(len(word) - n + 1)
        ]
        in_lexicon = [
            Texts.of(pa.array([word])).hashes()[0] in lexicon
            for lexicon in model.lexicons
        ]
        return (
            model.weights[:, features].sum(axis=1)
            + model.weights[:, 2**FEATURE_BITS :] @ in_lexicon
        )

    words = [
        *generate_language_text("ka", 2).split(),
        "é",
        *generate_language_text("sh", 2).split(),
        "unheard",
    ]
    paths = np.array(list(itertools.product(range(3), repeat=6)))
    scores = np.array(list(map(score_word, words)))
    weights = np.exp(
        scores[range(6), paths].sum(axis=1)
        + model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    )
    shares = [
        np.average((paths == label).mean(axis=1), weights=weights) for label in range(3)
    ]
    (actual,) = model.describe(
        pa.array([", 7 ".join(words).upper().encode()])
    ).to_pylist()
    assert (actual["lang_pred"], actual["score"]) == (
        model.languages[np.argmax(shares)],
        pytest.approx(max(shares)),
    )


def test_long_text_is_scored_without_truncation(spark, model):
    text = f"{generate_language_text('ka', 60_000)} {generate_language_text('sh', 140_000)}"
    row = identify_languages(documents(spark, [(1, text)]), model).first()
    assert (row.lang_pred, row.score) == ("sh", pytest.approx(0.7, abs=0.02))


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    texts = [None, "", "12 + 3", "— … 🙂", "karito", "karito", "λα" * 50_000]
    docs_df = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "SCORE", "lang", "row"
    )
    for df in (docs_df, docs_df.coalesce(1)):
        rows = identify_languages(df, model).collect()
        assert [row.lang_pred for row in rows] == ["und"] * 4 + ["ka", "ka", "el"]
        assert [round(row.score) for row in rows] == [0] * 4 + [1] * 3
        assert {(row.lang, row.row) for row in rows} == {("clash", "clash")}
    assert identify_languages(docs_df.limit(0), model).collect() == []


def test_pipeline_keeps_bilingual_text_and_drops_evenly_mixed_trilingual_text(
    spark, labelled
):
    bilingual, trilingual = (
        " ".join(generate_language_text(lang, 40) for lang in list(SYLLABLES)[:count])
        for count in (2, 3)
    )
    docs_df = labelled.union(
        spark.createDataFrame([(bilingual, None), (trilingual, None)], labelled.schema)
    )
    filtered_rows = keep_identified_languages(spark, docs_df, "").collect()
    assert {row.text for row in docs_df.collect()} - {
        row.text for row in filtered_rows
    } == {None, "12 + 3", trilingual}
    assert [
        row.lang in list(SYLLABLES)[:2]
        for row in filtered_rows
        if row.text == bilingual
    ] == [True]


def test_training_is_invariant_to_row_order_and_duplicates(labelled, model):
    retrained_model = train_language_tagger(
        labelled.union(labelled).repartition(5).orderBy(desc("text"))
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_model_trained_without_labels_predicts_undetermined(labelled):
    result_df = identify_languages(labelled, train_language_tagger(labelled.limit(0)))
    assert result_df.select("lang_pred", "score").distinct().collect() == [("und", 0)]
