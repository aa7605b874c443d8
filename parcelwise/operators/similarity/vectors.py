"""Vector tables: the input format for similarity search queries and candidates."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    transform,
    xxhash64,
)

from parcelwise.functions.names import quoted
from parcelwise.operators.joins import with_group_totals
from parcelwise.operators.partitioning import task_count
from parcelwise.operators.ranking import top_per_group
from parcelwise.operators.similarity.blocks import NO_CODE, Block
from parcelwise.workspace import materialise

COLUMNS = Block._fields
VECTOR_COLUMNS = ("scope", "dense", "codes")

CROWD = 256


def vector_table(
    df: DataFrame,
    id_col: str,
    numeric_cols: Sequence[str] | Column,
    categorical_cols: Sequence[str] = (),
    extra_features: Collection[Column] = (),
) -> DataFrame:
    """Assemble feature columns into a vector table.

    - `id`: the integer key from `id_col`.
    - `scope`: 0. Set it to restrict a search: vectors are only compared within the same scope.
    - `dense`: `numeric_cols` (column names, or one array column) followed by `extra_features`, with NaN for null.
    - `codes`: a 64-bit hash per categorical column, representing its one-hot encoding; 0 for a null category.
    - `copies`: the number of identical vectors the row represents, initially 1.
    """
    if isinstance(numeric_cols, Column):
        dense = transform(
            numeric_cols.cast("array<double>"),
            lambda value: coalesce(value, lit(math.nan)),
        )
    else:
        dense = _typed_array(
            (
                f"coalesce(double({quoted(name)}), double('nan'))"
                for name in numeric_cols
            ),
            "double",
        )
    if extra_features:
        dense = concat(
            dense, array(*(coalesce(value, lit(math.nan)) for value in extra_features))
        )
    codes = (
        f"if({name} IS NULL, {NO_CODE}, xxhash64({position}, {name}))"
        for position, name in enumerate(map(quoted, categorical_cols))
    )
    return df.select(
        col(id_col).cast("long").alias("id"),
        lit(0).cast("long").alias("scope"),
        dense.alias("dense"),
        _typed_array(codes, "long").alias("codes"),
        lit(1).cast("long").alias("copies"),
    )


def stored(vectors: DataFrame, row_count: int) -> DataFrame:
    """Materialise a table of at most `row_count` vectors in enough partitions for a scan-only search to use every core."""
    return materialise(
        vectors.repartition(task_count(vectors.sparkSession, row_count), "id")
    )


def has_heavy_duplicates(
    queries: DataFrame, candidates: DataFrame, threshold: int = CROWD
) -> bool:
    """Check whether any vector occurs more than `threshold` times across both tables. Only hashes are shuffled."""
    hashes = (
        queries.select(xxhash64(*VECTOR_COLUMNS))
        .union(candidates.select(xxhash64(*VECTOR_COLUMNS)))
        .toDF("hash")
    )
    return not hashes.groupBy("hash").count().filter(col("count") > threshold).isEmpty()


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate identical vectors, keeping the lowest id and summing `copies`."""
    return vectors.groupBy(*VECTOR_COLUMNS).agg(
        F.min("id").alias("id"), F.sum("copies").alias("copies")
    )


def assign_representatives(vectors: DataFrame) -> DataFrame:
    """Return each vector's `scope`, `id` and `delegate`, the id of its representative in `distinct_vectors`."""
    grouped = with_group_totals(
        _with_vector_hash(vectors),
        ["hash", *VECTOR_COLUMNS],
        "id",
        F.min("id").alias("delegate"),
    )
    return grouped.select("scope", "id", "delegate")


def limit_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the `k` lowest ids in each set of identical vectors. Duplicates tie, so the rest cannot rank in the top `k`."""
    return top_per_group(
        _with_vector_hash(vectors), ["hash", *VECTOR_COLUMNS], ["id"], k
    )


def _with_vector_hash(vectors: DataFrame) -> DataFrame:
    """Add a `hash` column. Sorting by it first lets Spark skip nearly all full-array comparisons."""
    return vectors.withColumn("hash", xxhash64(*VECTOR_COLUMNS))


def collect_block(small_df: DataFrame) -> Block:
    """Collect a vector table into one block for broadcasting. The caller must check or limit its row count."""
    table = small_df.select(*COLUMNS).toArrow()
    return Block.from_arrow(
        pa.record_batch({name: table[name].combine_chunks() for name in COLUMNS})
    ).grouped()


def sample_block(vectors: DataFrame, sample_size: int) -> Block:
    return collect_block(
        vectors.orderBy(xxhash64("id", lit(sample_size))).limit(sample_size)
    )


def _typed_array(elements: Iterable[str], element_type: str) -> Column:
    return expr(f"CAST(array({', '.join(elements)}) AS array<{element_type}>)")
