"""Text scoring with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

N-grams are counted in Spark and stored as sorted hash arrays. Scoring is a plain column function: each worker
memory-maps the arrays and looks up each chunk's n-grams in bulk, so the texts are never shuffled.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from parcelwise.llm.hash_arrays import (
    HashArrays,
    extend_hashes,
    ensure_memory_mappable,
    hash_rows,
)
from parcelwise.llm.ngram_counts import (
    ADJUSTED_SHORTFALL,
    CHUNK_BYTES,
    COUNT,
    FOLLOWERS_SHORTFALL,
    OFTEN,
    ONCE_SHORTFALL,
    TEXT_BYTES_PER_SEGMENT,
    TWICE,
    count_ngrams,
    tokenise,
)
from parcelwise.llm.tasks import map_texts, share, with_struct_fields
from parcelwise.llm.texts import make_struct_array
from parcelwise.sources.errors import InputError
from parcelwise.sources.storage import HadoopPath
from parcelwise.workspace import new_folder

# Used when an order has too few n-grams to estimate its own discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_METADATA_NAME = "descriptions"
_RESULT_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class NgramModel:
    """A persisted n-gram model: the vocabulary, plus a count table and summary per order, lowest order first."""

    vocabulary: HashArrays
    tables: Sequence[HashArrays]
    summaries: Sequence[Mapping[str, int]]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 3,
        model_dir: str | None = None,
        text_bytes_per_segment: int = TEXT_BYTES_PER_SEGMENT,
    ) -> NgramModel:
        """Train on all n-grams in the `text` column. Without `model_dir`, the model is deleted on application exit.

        Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null texts are treated as
        empty, duplicate rows are counted each time, and other columns are ignored. Empty input produces a model with an
        empty vocabulary that assigns probability 1 to every text.
        """
        if order < 1:
            raise ValueError("order must be at least 1")
        spark = docs.sparkSession
        model_path = (
            HadoopPath(spark, model_dir)
            if model_dir
            else new_folder(spark, "ngram-model")
        )
        model_path.create()
        if not model_dir:
            model_path.remove_at_exit()
        vocabulary, tables, summaries = count_ngrams(
            docs, order, model_path, text_bytes_per_segment
        )
        layouts = [
            (
                table.uri.removeprefix(model_path.uri),
                table.segment_bits,
                table.file_bits,
                table.width,
            )
            for table in (vocabulary, *tables)
        ]
        metadata = json.dumps({"tables": layouts, "summaries": summaries})
        (model_path / f"{_METADATA_NAME}/{time.time_ns()}.json").write_text(metadata)
        return cls.load(spark, str(model_path))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> NgramModel:
        """Load the latest model saved in `model_dir`.

        On a mounted filesystem, workers memory-map the model in place regardless of size. From any other storage it is
        copied to each executor, unless that would exceed `hash_arrays.SHIPPING_SETTING`.
        """
        model_path = HadoopPath(spark, model_dir)
        if not (versions := (model_path / _METADATA_NAME).children()):
            raise InputError(f"No n-gram model has been stored in {model_dir}")
        metadata = json.loads((model_path / _METADATA_NAME / versions[-1]).read_text())
        tables = [
            HashArrays(model_path.uri + relative_path, *layout)
            for relative_path, *layout in metadata["tables"]
        ]
        ensure_memory_mappable(spark, *tables)
        return cls(tables[0], tables[1:], metadata["summaries"])

    @property
    def train_tokens(self) -> int:
        return self.summaries[0]["count"]

    def scores(self, text: Column | str) -> Column:
        """Return a struct column of scores for each text, without truncation. Null texts are treated as empty.

        `score` is the model's log10 probability of the `n_tokens` tokens, of which `n_known` were seen in training, and
        `perplexity` is the inverse probability per token. `base_score` is the log10 probability under a unigram model
        with add-0.5 smoothing. All out-of-vocabulary words share one extra token type. Rows are scored independently,
        so other columns, duplicate rows and empty input need no special handling.
        """
        # Share only the file names, so that workers can reuse their memory maps across tasks.
        shared_model = share(SparkSession.active(), self)
        return map_texts(
            text,
            lambda chunk: shared_model.value._score_chunk(chunk),
            _RESULT_SCHEMA,
            CHUNK_BYTES,
        )

    def _score_chunk(self, texts: pa.Array) -> pa.StructArray:
        unique_ids, token_idx, offsets = tokenise(self.vocabulary, texts)
        unigrams = self.summaries[0]
        vocab_size = (
            unigrams["n1"]
            + unigrams["n2"]
            + unigrams["n3"]
            + unigrams["n4"]
            + unigrams["more"]
        )
        probabilities = 1 / (vocab_size + 1)
        # Per context: the sum of its continuations' adjusted counts, and how many of those counts are 1, 2 and 3+.
        contexts = np.array(
            [
                [
                    unigrams["adjusted"],
                    unigrams["n1"],
                    unigrams["n2"],
                    vocab_size - unigrams["n1"] - unigrams["n2"],
                ]
            ],
            float,
        )
        context_idx = 0
        for table, summary, (rows, row_idx) in zip(
            self.tables, self.summaries, self._look_up(unique_ids, token_idx)
        ):
            rows = rows.view(np.int64).T
            if table is self.tables[0]:
                unigram_counts = rows[COUNT][row_idx]
            adjusted_counts = (
                rows[COUNT] - rows[ADJUSTED_SHORTFALL]
                if table.width > 1
                else rows[COUNT]
            )
            discount = np.array([0, *discounts(summary)])
            inv_totals = 1 / np.maximum(contexts[:, 0], 1)
            backoff_weights = np.where(
                contexts[:, 0] > 0, contexts @ discount * inv_totals, 1
            )
            discounted = adjusted_counts - discount.take(adjusted_counts, mode="clip")
            probabilities = (
                discounted[row_idx] * inv_totals[context_idx]
                + backoff_weights[context_idx] * probabilities
            )
            if table.width > 1:
                total = rows[COUNT] - rows[FOLLOWERS_SHORTFALL]
                n_singletons = rows[COUNT] - rows[ONCE_SHORTFALL]
                contexts = np.array(
                    [total, n_singletons, rows[TWICE], rows[OFTEN]], float
                ).T
                context_idx = np.roll(row_idx, 1)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            values[offsets[:-1]] = 0
            return np.add.reduceat(values, offsets[:-1])

        n_tokens = np.diff(offsets) - 1
        score = sum_per_text(np.log10(probabilities))
        return make_struct_array(
            n_tokens=n_tokens,
            n_known=sum_per_text(np.sign(unigram_counts)),
            base_score=sum_per_text(
                np.log10(
                    (unigram_counts + 0.5)
                    / (self.train_tokens + 0.5 * (vocab_size + 1))
                )
            ),
            score=score,
            perplexity=10 ** (-score / n_tokens),
        )

    def _look_up(
        self, unique_ids: np.ndarray, token_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each order, the count rows and the row index of the n-gram ending at each token."""
        hashes = hash_rows(unique_ids[:, None])
        rows, row_idx = self.tables[0].lookup(hashes)
        token_ids = unique_ids.take(token_idx)
        hashes = hashes.take(token_idx)
        row_idx = row_idx.take(token_idx)
        yield rows, row_idx
        for table in self.tables[1:]:
            # An n-gram that crosses a text boundary has an end token followed by a start token, so it never matches.
            hashes = extend_hashes(np.roll(hashes, 1), token_ids)
            # An n-gram can only be in the table if both its prefix and suffix were found.
            candidates = np.flatnonzero((row_idx > 0) & np.roll(row_idx > 0, 1))
            row_idx = np.zeros(len(token_ids), np.int64)
            rows, row_idx[candidates] = table.lookup(hashes.take(candidates))
            yield rows, row_idx


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Add the fields of `model.scores(text)` as columns, replacing existing columns with the same names."""
    return with_struct_fields(docs, model.scores("text"))


def discounts(summary: Mapping[str, int]) -> Sequence[float]:
    """Estimate the discounts for adjusted counts of 1, 2 and 3+ from the counts of counts."""
    n1, n2, n3, _ = counts_of_counts = [summary[f"n{count}"] for count in range(1, 5)]
    if not (n1 and n2 and n3):
        return FALLBACK_DISCOUNTS
    estimates = [
        k - (k + 1) * n1 / (n1 + 2 * n2) * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS
