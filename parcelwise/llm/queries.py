"""Report queries that run each operator on a corpus directory: `documents`, `benchmark`, `embeddings` and `pages`.

Where an operator returns text or token ids, its report contains their SHA-256, so that two runs are cheap to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from parcelwise.llm.bpe import DEFAULT_VOCABULARY, Tokenizer
from parcelwise.llm.decontamination import find_contamination
from parcelwise.llm.kneser_ney import NgramModel, score_documents
from parcelwise.llm.language_id import identify_languages, train_language_tagger
from parcelwise.llm.lexical_search import LexicalIndex
from parcelwise.llm.main_text import extract_main_text
from parcelwise.llm.pseudonyms import pseudonymise, get_session_secret
from parcelwise.llm.simhash import find_near_duplicate_groups
from parcelwise.llm.substring_dedup import remove_repeated_passages
from parcelwise.llm.suffix_dedup import deduplicate_substrings
from parcelwise.llm.tasks import make_arrow_udf
from parcelwise.llm.texts import make_struct_array
from parcelwise.llm.token_counts import TokenTotals, count_tokens, inserted
from parcelwise.llm.vector_search import VectorIndex


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def later_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals after deduplicating 100-byte substrings, keeping the first occurrence."""
    return deduplicate_substrings(
        read_table(spark, data_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        _sha256_hex("kept").alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals after dropping every occurrence of any repeated 35-word sequence."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    single_spaced = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256_hex(single_spaced).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are flagged `held_out` and excluded from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(3)
    )
    model = train_language_tagger(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        "n_words",
        size("segments").alias("n_segments"),
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    round_trip = Tokenizer.load(spark, folder=tokenizer_dir).round_trip("text")
    digests = make_arrow_udf(
        _hash_round_trips, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )(round_trip)
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", digests.alias("trip"))
        .select("doc_id", "trip.*")
    )


def add_to_token_totals(
    spark: SparkSession,
    data_dir: str,
    totals_dir: str,
    batch_id: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Add the documents' token counts to the totals in `totals_dir` and return them. Idempotent per `batch_id`."""
    tokenizers = {DEFAULT_VOCABULARY: Tokenizer.load(spark, folder=tokenizer_dir).count}
    totals = TokenTotals(spark, totals_dir)
    totals.commit(
        inserted(count_tokens(read_table(spark, data_dir, "documents"), tokenizers)),
        batch_id,
    )
    return totals.read()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model. A fifth of them are flagged `held_out` and excluded from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _is_held_out(5)
    )
    model = NgramModel.train(docs.filter(~col("held_out")), order=3)
    scored = score_documents(docs, model).withColumn(
        "train_tokens", lit(model.train_tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle=4, radius=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words fall in a 13-gram shared with the benchmark, and which items match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(
        docs.select("doc_id", "text"), benchmark, window=13, one_in=20
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256_hex(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document using the session secret, and count the matches by type."""
    return pseudonymise(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        get_session_secret(spark),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text, with its length in code points."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    index = LexicalIndex.build(read_table(spark, data_dir, "documents"))
    return index.search(read_table(spark, data_dir, "benchmark"), k=10)


def _is_held_out(num_buckets: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % num_buckets)
        .eqNullSafe(1)
        .alias("held_out")
    )


def _hash_round_trips(trips: pa.StructArray) -> Iterator[pa.Array]:
    token_ids, decoded = trips.flatten()
    yield make_struct_array(
        n_tokens=token_ids.value_lengths().cast(pa.int64()),
        ids_sha256=pa.array(
            [sha256(ids.astype("<u4")).hexdigest() for ids in token_ids.to_numpy(False)]
        ),
        decoded_sha256=pa.array(
            [sha256(text_bytes).hexdigest() for text_bytes in decoded.to_pylist()]
        ),
    )


def _sha256_hex(value: Column | str) -> Column:
    return sha2(value, 256)
