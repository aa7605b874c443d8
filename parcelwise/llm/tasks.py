"""Helpers for running vectorised Arrow and NumPy code on executors in memory-bounded batches."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from parcelwise.llm.arrays import bounded_slices

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TASK_COUNT_THRESHOLD = 10_000
MAX_GROUPS_PER_TASK = 256


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for long texts, unless the session already configures it. Does not affect results."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def get_shuffle_partition_count(
    spark: SparkSession, num_groups: int, groups_per_task: int
) -> int:
    """Return the shuffle partition count for groups of a few megabytes that each task processes sequentially.

    The number of shuffle blocks is quadratic in the task count, so past a threshold each task gets more groups instead.
    """
    parallelism = spark.sparkContext.defaultParallelism
    return max(
        min(parallelism, num_groups),
        min(num_groups // groups_per_task, TASK_COUNT_THRESHOLD),
        num_groups // MAX_GROUPS_PER_TASK,
    )


def encode_utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes."""
    return (col(text) if isinstance(text, str) else text).cast("string").cast("binary")


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about `chunk_bytes` to bound working memory. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (texts[row_slice] for row_slice in bounded_slices(sizes, chunk_bytes))


def make_arrow_udf(
    batch_fn: Callable[[pa.Array], Iterator[pa.Array]], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that yields one or more result arrays per input batch."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from batch_fn(batch)

    limit_arrow_batch_size(SparkSession.active())
    # The UDF is deterministic. Marking it otherwise stops Catalyst from duplicating it in every filter that uses it.
    return arrow_udf(evaluate, result_type).asNondeterministic()


def map_texts(
    text: Column | str,
    chunk_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute one value per text by applying `chunk_fn` to chunks of whole texts, passed as Arrow binary arrays."""
    return make_arrow_udf(
        lambda batch: map(chunk_fn, iter_text_chunks(batch, chunk_bytes)), result_type
    )(encode_utf8(text))


def with_struct_fields(frame: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = f"_{uuid.uuid4().hex}"
    struct_df = frame.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: struct_df[temp_col][field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a bounded-size object and its code using cloudpickle. Python workers cache it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
