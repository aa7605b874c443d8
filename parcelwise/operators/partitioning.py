"""Helpers for partitioning rows across tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

MIN_ROWS_PER_TASK = 1_000
MAX_ROWS_PER_TASK = 200_000


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for a compute-heavy step that adaptive execution would coalesce into too few partitions.

    Uses one task per core, unless `row_count` would make the tasks very small or very large.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(
        min(cores, row_count // MIN_ROWS_PER_TASK), row_count // MAX_ROWS_PER_TASK, 1
    )


def group_batches_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group a task's batches, already sorted by the integer column `key`, into (key value, batch iterator) pairs."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.diff(batch[key].to_numpy())) + 1
        return (
            batch[start:end] for start, end in pairwise([0, *starts, len(batch)]) if end
        )

    return groupby(
        (run for batch in batches for run in split_by_key(batch)),
        key=lambda run: run[key][0].as_py(),
    )
