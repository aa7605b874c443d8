"""Word-level language identification with support for code-switched text.

The model is a linear-chain conditional random field over words. Its features are each word's prefixes, suffixes,
character n-grams and membership in each language's lexicon; learned transition scores link adjacent words.
Documents have only one label each, so training sequences are built by concatenating passages from different documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from parcelwise.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_ranges,
    find_in_sorted,
    sizes_to_offsets,
    run_offsets,
)
from parcelwise.llm.crf import Posterior
from parcelwise.llm.tasks import CHUNK_BYTES, map_texts, share, with_struct_fields
from parcelwise.llm.texts import Spans, Texts, make_struct_array
from parcelwise.workspace import materialise

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
FEATURE_BITS = 17

EPOCHS = 2
MIN_TRAINING_STEPS = 40
PASSAGES_PER_STEP = 100
PASSAGES_PER_SEQUENCE = 5
LEARNING_RATE = 0.1
TRANSITION_LEARNING_RATE = 0.5
WEIGHT_DECAY = 0.05

_LETTER_OR_NOT_ASCII = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]"
_PASSAGE = r"(?s).{1,200}(?:\s|$)|.{200}"
_RESULT_SCHEMA = "lang_pred string, score double, n_words long, segments array<struct<start: long, end: long, lang: string>>"


def train_language_tagger(
    docs: DataFrame, texts_per_language: int = 500, passages_per_text: int = 4
) -> LanguageTagger:
    """Train a tagger on `text`, using `lang` as the label. Rows with a null `lang` or no letters are ignored.

    Training uses a bounded sample: up to `texts_per_language` distinct texts, and `passages_per_text` passages of up to
    200 characters from anywhere in each. Sampling is by content hash, so ids, row order and duplicate rows have no
    effect. Without usable rows the model has no languages. More than `MAX_LANGUAGES` labels raise a ValueError.
    """
    labelled = docs.select(
        col("lang").cast("string"), "text", xxhash64("text").alias("hash")
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    buckets = labelled.groupBy(
        "lang", pmod("hash", lit(texts_per_language)).alias("slot")
    )
    sampled_hashes = materialise(buckets.agg(F.min("hash").alias("hash")))
    if sampled_hashes.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it is hardly a language label"
        )
    passages = regexp_extract_all(make_valid_utf8("text"), lit(_PASSAGE), 0)
    passages = F.filter(passages, lambda passage: passage.rlike(r"\p{L}"))
    shuffled = sort_array(
        transform(
            passages, lambda passage: struct(xxhash64(passage), passage.alias("text"))
        )
    )
    sample = labelled.join(broadcast(sampled_hashes), ["lang", "hash"], "left_semi")
    sample = sample.select(
        "lang", explode(F.slice(shuffled["text"], 1, passages_per_text))
    ).distinct()
    return _fit(sorted(map(tuple, sample.collect())))


def identify_languages(docs: DataFrame, model: LanguageTagger) -> DataFrame:
    """Add the fields of `predict_language(text)` as columns, replacing existing columns with the same names."""
    return with_struct_fields(docs, predict_language("text", model))


def predict_language(text: Column | str, model: LanguageTagger) -> Column:
    """Return a struct column of language predictions for each text, without truncation.

    `lang_pred` is the language with the highest expected fraction of the `n_words` words, with ties broken by name, and
    `score` is that fraction. `segments` are the byte spans of consecutive words with the same most probable `lang`.
    The result is `und` with score 0 if the text is null or has no letters, or if the model has no languages. Rows are
    processed independently, so other columns, duplicate rows and empty input need no special handling.
    """
    shared_model = share(SparkSession.active(), model)
    chunk_bytes = 4 * CHUNK_BYTES // max(len(model.languages), 4)
    return map_texts(
        make_valid_utf8(text),
        lambda chunk: shared_model.value.describe(chunk),
        _RESULT_SCHEMA,
        chunk_bytes,
    )


@dataclass(frozen=True)
class LanguageTagger:
    """A CRF language tagger.

    `lexicons` holds each language's word hashes. `weights` has one row per language, with columns for the hashed
    features followed by one column per lexicon.
    """

    languages: Sequence[str]
    lexicons: Sequence[np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray

    def describe(self, texts: pa.Array) -> pa.StructArray:
        words, forms, form_idx = _words(texts)
        marginals = np.zeros((len(words), 1))
        if self.languages:
            scores = self.scores(*self.features(forms))[form_idx]
            marginals = Posterior(
                scores, expand_ranges(0, words.counts) == 0, self.transitions
            ).marginals()
        label_names = pa.array([*self.languages, UNDETERMINED])
        text_idx = words.owners
        labels = marginals.argmax(axis=1)
        fractions = np.array(
            [np.bincount(text_idx, column, len(texts)) for column in marginals.T]
        )
        fractions = (fractions / np.maximum(words.counts, 1)).round(9)
        runs = run_offsets(text_idx, labels)
        segments = words.texts.spans(words.starts[runs[:-1]], words.ends[runs[1:] - 1])
        return make_struct_array(
            lang_pred=label_names.take(
                np.where(words.counts, fractions.argmax(axis=0), len(self.languages))
            ),
            score=fractions.max(axis=0),
            n_words=words.counts,
            segments=segments.to_arrow(lang=label_names.take(labels[runs[:-1]])),
        )

    def features(self, forms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Extract sparse features as parallel arrays of word form indices and feature indices."""
        form_texts = Texts.of(forms)
        code_points = np.frombuffer(
            form_texts.data.tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        lengths = pc.utf8_length(forms).to_numpy()
        offsets = sizes_to_offsets(lengths)
        char_to_form = np.repeat(np.arange(len(lengths)), lengths)
        pairs = []
        ngram_hashes = np.zeros_like(code_points)
        for n in range(1, MAX_AFFIX_LENGTH + 1):
            ngram_hashes = (
                ngram_hashes + np.roll(code_points, 1 - n)
            ) * GOLDEN_RATIO_64
            eligible = np.flatnonzero(lengths >= n)
            starts_by_kind = [offsets[eligible], offsets[eligible + 1] - n]
            if n <= MAX_NGRAM_LENGTH:
                starts_by_kind.append(
                    expand_ranges(offsets[eligible], lengths[eligible] - n + 1)
                )
            for kind, starts in enumerate(starts_by_kind):
                pairs.append(
                    (
                        char_to_form[starts],
                        (
                            (ngram_hashes[starts] + kind) * GOLDEN_RATIO_64
                            >> 64 - FEATURE_BITS
                        ).view(np.int64),
                    )
                )
        form_hashes = form_texts.hashes()
        order = np.argsort(form_hashes)
        for language_idx, lexicon in enumerate(self.lexicons):
            matched_forms = order[find_in_sorted(lexicon, form_hashes[order])[0]]
            pairs.append(
                (
                    matched_forms,
                    np.full(len(matched_forms), 2**FEATURE_BITS + language_idx),
                )
            )
        return tuple(map(np.concatenate, zip(*pairs)))

    def scores(self, form_idx: np.ndarray, feature_idx: np.ndarray) -> np.ndarray:
        """Sum the feature weights of each word form for each language."""
        return np.column_stack(
            [np.bincount(form_idx, weights[feature_idx]) for weights in self.weights]
        )


def _words(texts: pa.Array) -> tuple[Spans, pa.Array, np.ndarray]:
    """Return the spans of words containing a letter, the distinct forms in lowercase, and each word's form index."""
    tokens = Texts.of(texts).ascii_lower().words(_LETTER_OR_NOT_ASCII)
    encoded = tokens.contents().dictionary_encode()
    forms = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
    form_idx = encoded.indices.to_numpy()
    is_word = pc.match_substring_regex(forms, r"\pL").to_numpy(False)[form_idx]
    return (
        tokens.texts.spans(tokens.starts[is_word], tokens.ends[is_word]),
        forms,
        form_idx[is_word],
    )


def _fit(sample: Sequence[tuple[str, str]]) -> LanguageTagger:
    """Fit the CRF with AdaGrad, maximising the conditional likelihood of randomly concatenated passages."""
    languages = sorted({lang for lang, _ in sample})
    labels = np.array([languages.index(lang) for lang, _ in sample])
    passages = pa.array([passage for _, passage in sample], pa.string())
    n_langs = len(languages)
    lexicons = [
        _build_lexicon(passages.filter(labels == label)) for label in range(n_langs)
    ]
    model = LanguageTagger(
        languages,
        lexicons,
        np.zeros((n_langs, 2**FEATURE_BITS + n_langs)),
        np.zeros((n_langs, n_langs)),
    )
    weight_grad_sq = np.ones_like(model.weights)
    transition_grad_sq = np.ones_like(model.transitions)
    rng = np.random.default_rng(0)
    steps_per_epoch = -(-len(sample) // PASSAGES_PER_STEP)
    for _ in range(max(EPOCHS, MIN_TRAINING_STEPS // steps_per_epoch) if sample else 0):
        for batch in np.array_split(rng.permutation(len(sample)), steps_per_epoch):
            active_features, weight_grad, transition_grad = _compute_gradient(
                model, passages.take(batch), labels[batch]
            )
            weight_grad_sq[:, active_features] += weight_grad**2
            transition_grad_sq += transition_grad**2
            model.weights[:, active_features] += (
                LEARNING_RATE
                * weight_grad
                / np.sqrt(weight_grad_sq[:, active_features])
            )
            model.transitions[:] += (
                TRANSITION_LEARNING_RATE * transition_grad / np.sqrt(transition_grad_sq)
            )
    return model


def _build_lexicon(passages: pa.Array) -> np.ndarray:
    """Return hashes of words seen at least twice. Singletons are dropped so training sees out-of-vocabulary words."""
    _, forms, form_idx = _words(passages)
    hashes, counts = np.unique(Texts.of(forms).hashes()[form_idx], return_counts=True)
    return hashes[counts > 1]


def _compute_gradient(
    model: LanguageTagger, passages: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the active features and the weight and transition gradients (observed minus expected counts)."""
    words, forms, form_idx = _words(passages)
    feature_form_idx, feature_idx = model.features(forms)
    is_sequence_start = np.diff(words.owners // PASSAGES_PER_SEQUENCE, prepend=-1) > 0
    posterior = Posterior(
        model.scores(feature_form_idx, feature_idx)[form_idx],
        is_sequence_start,
        model.transitions,
    )
    observed = np.eye(len(model.languages))[labels[words.owners]]
    active_features, inverse_idx = np.unique(feature_idx, return_inverse=True)
    form_errors = [
        np.bincount(form_idx, error, len(forms))
        for error in (observed - posterior.marginals()).T
    ]
    weight_grad = np.array(
        [np.bincount(inverse_idx, error[feature_form_idx]) for error in form_errors]
    )
    successor_idx = np.flatnonzero(~is_sequence_start)
    transition_grad = (
        observed[successor_idx - 1].T @ observed[successor_idx]
        - posterior.transition_counts()
    )
    return (
        active_features,
        weight_grad - WEIGHT_DECAY * model.weights[:, active_features],
        transition_grad,
    )
