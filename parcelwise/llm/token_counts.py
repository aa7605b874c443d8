"""Token totals by source, language and tokenizer, maintained incrementally without rescanning the corpus.

All measures are additive: an insert adds a document's counts, a delete subtracts them, and an update does both.
Each batch of signed deltas is aggregated by group on the executors and added to the previous totals.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    regexp_extract_all,
    size,
)

from parcelwise.llm.texts import NOT_SPACE
from parcelwise.sources.outputs import Outputs

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_bytes", "n_tokens")

_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in GROUP_COLUMNS),
        *(f"{name} long" for name in MEASURES),
    ]
)


def count_tokens(
    docs: DataFrame, tokenizers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `tokenizer`, `n_bytes` and `n_tokens` per document and tokenizer version.

    `tokenizers` maps each version name to a column function that counts tokens. Texts are not truncated, and nulls
    are treated as empty. Rows are not filtered or deduplicated by id, and other columns are ignored. Store the result
    to avoid tokenising the old text again on a later delete or update.
    """
    text = coalesce("text", lit(""))
    counts = map_from_arrays(
        lit(list(tokenizers)),
        array(*(count_fn(text) for count_fn in tokenizers.values())),
    )
    counts_df = docs.select(
        "doc_id",
        "source",
        "lang",
        octet_length(text).alias("n_bytes"),
        counts.alias("counts"),
    )
    return counts_df.select(
        *counts_df.columns[:-1], explode("counts").alias("tokenizer", "n_tokens")
    )


def count_words(text: Column) -> Column:
    """Count tokens delimited by ASCII whitespace."""
    return size(regexp_extract_all(text, lit(f"{NOT_SPACE}+"), 0))


def inserted(counts: DataFrame) -> DataFrame:
    """Convert `count_tokens` rows to positive deltas. Deltas of any type can be unioned into one batch."""
    return _signed(counts, 1)


def deleted(counts: DataFrame) -> DataFrame:
    """Convert `count_tokens` rows to negative deltas."""
    return _signed(counts, -1)


def compute_revision_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return the deltas for documents whose text, source, language or tokenizer version has changed."""
    return deleted(old_counts).unionByName(inserted(new_counts))


class TokenTotals:
    """A single-writer store of token totals in one directory, which defaults to a new shared directory.

    Each commit atomically publishes the new totals under its sequence number and batch id. If a run is interrupted,
    the batch is either fully applied and recorded, or not applied at all.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self._outputs = Outputs(spark, output_dir)

    def batch_ids(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return [name.partition("-")[2] for name in self._commits()]

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply a batch idempotently, returning False if its id was already committed. Works with `foreachBatch`."""
        if not re.fullmatch(r"[\w.-]+", str(batch_id), re.ASCII):
            raise ValueError(
                f"A batch id may hold only letters, digits, '_', '.' and '-': {batch_id!r}"
            )
        committed_ids = self.batch_ids()
        if str(batch_id) in committed_ids:
            return False
        aggregated_df = (
            self.read()
            .unionByName(deltas)
            .groupBy(*GROUP_COLUMNS)
            .agg(*(F.sum(name).alias(name) for name in MEASURES))
        )
        totals = aggregated_df.filter(" OR ".join(f"{name} != 0" for name in MEASURES))
        self._outputs.write_table(
            f"commits/{len(committed_ids):012}-{batch_id}", totals
        )
        return True

    def read(self) -> DataFrame:
        """Read the latest totals: `source`, `lang`, `tokenizer`, `n_docs`, `n_bytes` and `n_tokens`.

        The result is empty before the first commit. A null source or language forms its own group, and groups whose
        measures are all zero are omitted. Batches may arrive out of order: a delete committed before its insert
        temporarily produces negative totals.
        """
        if commits := self._commits():
            return self._outputs.read_table(f"commits/{commits[-1]}", _SCHEMA)
        return self._outputs.spark.createDataFrame([], _SCHEMA).limit(0)

    def _commits(self) -> list[str]:
        return self._outputs.members("commits")


def _signed(counts: DataFrame, sign: int) -> DataFrame:
    signed_measures = (
        (sign * coalesce(name, lit(0)).cast("long")).alias(name) for name in MEASURES
    )
    return counts.withColumn("n_docs", lit(1)).select(
        *(col(name).cast("string") for name in GROUP_COLUMNS), *signed_measures
    )
