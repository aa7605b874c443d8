"""Join helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from parcelwise.workspace import materialise

MAX_BROADCAST_ROWS = 200_000
ROWS_PER_SALT = 1_000_000
ROWS_PER_BUCKET = 1_000


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialise a narrow table and add a broadcast hint if it has few rows. Otherwise it uses a shuffle join."""
    materialised = materialise(lookup)
    return (
        broadcast(materialised)
        if materialised.count() <= MAX_BROADCAST_ROWS
        else materialised
    )


def flag_members(frame: DataFrame, members: DataFrame, flag: str) -> DataFrame:
    """Add a boolean `flag` marking rows that match `members` on all of its columns. `members` must be distinct."""
    joined = frame.join(members.withColumn(flag, lit(True)), members.columns, "left")
    return joined.select(*frame.columns, col(flag).isNotNull().alias(flag))


def skewed_join(
    frame: DataFrame, summary: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a `summary` that was just aggregated or joined on those keys.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the join itself. The summary
    is already partitioned by the key, so it is first repartitioned by a hash of the key, which is stable on task retry.
    """
    join_keys = [keys] if isinstance(keys, str) else keys
    return frame.join(summary.repartition(xxhash64(*join_keys)), join_keys, how)


def salted_join(
    frame: DataFrame,
    lookup: DataFrame,
    key: str | list[str],
    salt_by: str,
    how: str = "inner",
    narrow: bool = True,
) -> DataFrame:
    """Inner or left join a DataFrame with a potentially skewed `key` to a `lookup` that is cheap to count.

    A small lookup with `narrow` rows is broadcast. Otherwise each hot key is salted by a hash of the `salt_by` column,
    with the number of salts proportional to its row count. Unlike adaptive skew handling, this works regardless of the
    Spark configuration and the downstream operation.
    """
    key = [key] if isinstance(key, str) else key
    if narrow and lookup.count() <= MAX_BROADCAST_ROWS:
        return frame.join(broadcast(lookup), key, how)
    salt_counts = frame.groupBy(key).agg(
        ceil(count("*") / ROWS_PER_SALT).alias("_salts")
    )
    hot_keys = broadcast_if_small(salt_counts.filter("_salts > 1"))
    num_salts = coalesce("_salts", lit(1))
    salted = frame.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64(salt_by), num_salts)
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*key, "_salt"], how)
        .drop("_salt")
    )


def cross_join_labels(frame: DataFrame, labels: DataFrame) -> DataFrame:
    """Cross join with a materialised table of `labels`, for results that require the full Cartesian product.

    A small label table is broadcast. A large one is hashed into buckets, and the rows are shuffled to every bucket.
    """
    label_count = labels.count()
    num_buckets = label_count // ROWS_PER_BUCKET + 1
    bucketed = labels.withColumn(
        "_lot", pmod(F.hash(*labels.columns), lit(num_buckets))
    )
    replicated = frame.withColumn(
        "_lot", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return replicated.join(
        broadcast(bucketed) if label_count <= MAX_BROADCAST_ROWS else bucketed, "_lot"
    ).drop("_lot")


def with_group_totals(
    frame: DataFrame, keys: Sequence[str], salt_by: str, *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function, but without shuffling a huge group to one task.

    Rows are salted 64 ways by the `salt_by` column. Each group records its salts in a bitmask, and its aggregates are
    replicated for those salts only. The keys must not be null, though they may contain nulls inside a struct or array.
    """
    salted = frame.withColumn("_salt", pmod(F.hash(salt_by), lit(64)))
    totals = salted.groupBy(*keys).agg(
        *aggregates, expr("bit_or(shiftleft(1L, _salt)) AS _salts")
    )
    salts = expr("filter(sequence(0, 63), salt -> getbit(_salts, salt) = 1)")
    return salted.join(
        totals.withColumn("_salt", explode(salts)), [*keys, "_salt"]
    ).drop("_salt", "_salts")


def upsert(table: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Replace whole rows by key and insert rows with new keys, setting `state` to `unchanged`, `updated` or `inserted`.

    The key must be unique on both sides. Columns that exist only in `updates` are null in unchanged rows.
    """
    unchanged = table.join(updates.select(key), key, "left_anti").withColumn(
        "state", lit("unchanged")
    )
    changed = flag_members(updates, table.select(key), "state").withColumn(
        "state", when(col("state"), "updated").otherwise("inserted")
    )
    return unchanged.unionByName(changed, allowMissingColumns=True)


def literal_rows(
    spark: SparkSession, column: str, values: Iterable[str | int]
) -> DataFrame:
    """Create one row per value, so that a report can include categories that have no data."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )
