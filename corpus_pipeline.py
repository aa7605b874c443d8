"""Pipeline that converts raw documents to token ids for language-model training.

spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from parcelwise.llm.pipeline import (
    drop_benchmark_leaks,
    encode_tokens,
    keep_identified_languages,
    keep_one_of_near_copies,
    replace_personal_data,
)
from parcelwise.llm.pipeline_runs import run_stages
from parcelwise.llm.pseudonyms import SECRET_SETTING
from parcelwise.session import build_session

STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Return the documents in `data_dir` that pass every stage, pseudonymised and with their token ids."""
    return run_stages(spark, STAGES, data_dir, output_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, pseudonymise and tokenise a corpus."
    )
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="folder for each stage's result; a run that stopped there is resumed",
    )
    parser.add_argument(
        "--trial",
        action="store_true",
        help="allow the public secret, which protects nothing",
    )
    options = parser.parse_args()
    session = build_session()
    if not options.trial and not session.conf.get(SECRET_SETTING, None):
        parser.error(f"set {SECRET_SETTING}, or ask for a --trial")
    run(session, options.input, options.output)
