"""Run corpus pipeline stages sequentially, reusing previous outputs that are still up to date."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from parcelwise.llm.queries import read_table
from parcelwise.sources.outputs import Outputs

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def depends_on(
    get_dependencies: Callable[[SparkSession, str], object],
) -> Callable[[Stage], Stage]:
    """Declare a stage's dependencies besides its input documents, as a function of the session and input directory."""

    def decorator(stage: Stage) -> Stage:
        stage.dependencies = get_dependencies
        return stage

    return decorator


def run_stages(
    spark: SparkSession,
    stages: Iterable[tuple[str, Stage]],
    data_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply named stages to `documents`, publishing each result as a Parquet table that the next stage reads.

    Each result is tagged with a lineage fingerprint covering the input files and the names and `depends_on` values of
    this and all upstream stages. A rerun with the same `output_dir` resumes at the first stage without a matching
    fingerprint.
    """
    outputs = Outputs(spark, output_dir)
    docs = read_table(spark, data_dir, "documents")
    fingerprint = table_version(spark, data_dir, "documents")
    can_reuse = True
    for name, stage in stages:
        dependencies = getattr(stage, "dependencies", lambda *_: None)(spark, data_dir)
        fingerprint = sha256(
            repr((fingerprint, name, dependencies)).encode()
        ).hexdigest()
        marker = f"_origin-{fingerprint}"
        published_path = outputs.current(name)
        if (
            can_reuse := can_reuse
            and published_path is not None
            and (published_path / marker).exists()
        ):
            docs = outputs.read_table(name)
            continue
        result = stage(spark, docs, data_dir)
        staging_path = outputs.staging_folder(name)
        result.write.parquet(str(staging_path))
        (staging_path / marker).write_text("")
        docs = spark.read.schema(result.schema).parquet(
            str(outputs.publish(name, staging_path))
        )
    return docs


def table_version(spark: SparkSession, data_dir: str, name: str) -> int | None:
    """Hash the paths, sizes and modification times of a table's files without reading their contents."""
    files = spark.read.load(
        f"{data_dir}/{name}.parquet", "binaryFile", recursiveFileLookup=True
    )
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
