"""Pipeline stages that transform raw documents into token ids.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages but the last
preserve the input columns, regardless of their names. Texts are never truncated, and empty input yields empty output.
"""

from __future__ import annotations

from hashlib import pbkdf2_hmac, sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, nullif, size, struct

from parcelwise.llm.bpe import Tokenizer, vocabulary_file
from parcelwise.llm.decontamination import drop_contaminated
from parcelwise.llm.identifiers import PATTERN
from parcelwise.llm.language_id import (
    UNDETERMINED,
    predict_language,
    train_language_tagger,
)
from parcelwise.llm.pipeline_runs import depends_on, table_version
from parcelwise.llm.pseudonyms import pseudonyms, get_session_secret
from parcelwise.llm.queries import read_table
from parcelwise.llm.simhash import drop_near_duplicates
from parcelwise.llm.tasks import encode_utf8

# Set below 0.5 so that a document split evenly between two languages is retained.
MIN_LANGUAGE_SHARE = 0.4
NEAR_DEDUP_PARAMS = {"shingle": 4, "radius": 4}
DECONTAMINATION_PARAMS = {"window": 13, "one_in": 20}
SECRET_HASH_ITERATIONS = 200_000


def _get_pseudonym_dependencies(spark: SparkSession, data_dir: str) -> tuple:
    """Return the PII pattern and a hash of the secret. PBKDF2 makes the stored fingerprint costly to brute-force."""
    return PATTERN.pattern, pbkdf2_hmac(
        "sha256", get_session_secret(spark).encode(), b"origin", SECRET_HASH_ITERATIONS
    )


@depends_on(lambda spark, data_dir: MIN_LANGUAGE_SHARE)
def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain no letters, or in which no language accounts for at least 40% of the words.

    The model is trained on the documents' own labels, and a null `lang` is filled with the prediction. With fewer than
    three languages, only the first rule can apply. Null and empty texts are dropped. Duplicate rows are treated
    identically.
    """
    model = train_language_tagger(docs)
    predictions = docs.select(
        struct("*").alias("row"), predict_language("text", model).alias("found")
    )
    min_score = MIN_LANGUAGE_SHARE if model.languages else 0
    filtered = predictions.filter(
        (col("found.n_words") > 0) & (col("found.score") >= min_score)
    )
    lang = coalesce("row.lang", nullif(col("found.lang_pred"), lit(UNDETERMINED)))
    return filtered.select(col("row").withField("lang", lang).alias("row")).select(
        "row.*"
    )


@depends_on(lambda spark, data_dir: NEAR_DEDUP_PARAMS)
def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Documents are linked when their SimHashes over 4-word shingles are within Hamming distance 4. Null and empty texts
    all have fingerprint zero, so only one is kept. Duplicate rows are also reduced to one.
    """
    return drop_near_duplicates(docs, **NEAR_DEDUP_PARAMS)


@depends_on(
    lambda spark, data_dir: (
        DECONTAMINATION_PARAMS,
        table_version(spark, data_dir, "benchmark"),
    )
)
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams that also occur in `benchmark`.

    Null and empty texts have no words and are kept. An empty benchmark drops nothing. Duplicate rows are treated
    identically.
    """
    return drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark"), **DECONTAMINATION_PARAMS
    )


@depends_on(_get_pseudonym_dependencies)
def replace_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and adjust `n_chars`, if present, by the change in length. Nulls are preserved."""
    pseudonymised = docs.select(
        struct("*").alias("row"),
        pseudonyms("text", get_session_secret(spark))["text"].alias("new"),
    )
    row = col("row").withField("text", col("new"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", col("row.n_chars") + length("new") - length("row.text")
        )
    return pseudonymised.select(row.alias("row")).select("row.*")


@depends_on(lambda spark, data_dir: sha256(vocabulary_file().read_bytes()).digest())
def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add or overwrite `token_ids`, `n_tokens` and `round_trips` (whether decoding reproduces the text).

    No rows are dropped. A null or empty text has no tokens.
    """
    round_trip = col("token_ids")
    return docs.withColumn(
        "token_ids", Tokenizer.load(spark).round_trip("text")
    ).withColumns(
        {
            "token_ids": round_trip["ids"],
            "n_tokens": size(round_trip["ids"]).cast("long"),
            "round_trips": round_trip["decoded"]
            == coalesce(encode_utf8("text"), lit(b"")),
        }
    )
