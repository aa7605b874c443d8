"""Partition a corpus into small shards for operators that make several passes over the text.

The texts are shuffled once and every pass reuses that shuffle. Only fingerprints and positions are exchanged between
passes, packed into one row per sender and receiver. Shard assignment depends only on a document's id and text, so a
task retried after an executor failure sees exactly the same shard.

Rows with the same id and text all map to one shard. If they would cause skew, they are collapsed into two rows: one
for the first occurrence, and one whose result is replicated for the remaining duplicates.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from parcelwise.llm.arrays import find_in_sorted, assign_hash_ranges, run_offsets
from parcelwise.llm.tasks import (
    limit_arrow_batch_size,
    get_shuffle_partition_count,
    encode_utf8,
)
from parcelwise.llm.texts import Texts
from parcelwise.operators.joins import broadcast_if_small

SHARD_BYTES = 4 << 20
SHARDS_PER_TASK = 6
# Per-row overhead added to the text size, so that shards of empty texts are also bounded.
ROW_BYTES = 32
COPIES_PER_GROUP = 1_000

PACKED_SCHEMA = "target long, records binary"
_KEY_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<u2")])
MAX_COUNT = np.iinfo(_KEY_COUNT_DTYPE["count"]).max


class Shard(NamedTuple):
    """One shard's documents, sorted by id, with the number of identical input rows that each represents."""

    number: int
    doc_ids: pa.ChunkedArray
    texts: Texts
    copies: pa.ChunkedArray

    def ids_at(self, positions: np.ndarray) -> pa.ChunkedArray:
        """Return the id of the document containing each byte position."""
        return self.doc_ids.take(
            np.searchsorted(self.texts.offsets, positions, side="right") - 1
        )


ShardVisitor = Callable[[Shard, pa.Table], pa.Table]


class ShardedCorpus:
    """The `doc_id` and `text` columns of `docs`, partitioned into `count` shards of about `shard_bytes` each.

    Documents are ordered by id, nulls last, with ties broken by a hash of the text. This matches ordering by
    (doc_id, shard, position in the shard), regardless of the number of shards.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES):
        limit_arrow_batch_size(docs.sparkSession)
        rows = docs.select(
            col("doc_id").cast("long"), coalesce(encode_utf8("text"), lit(b""))
        ).toDF("doc_id", "text")
        rows = rows.withColumns(
            {
                "hash": shiftrightunsigned(xxhash64("doc_id", "text"), 1),
                "copies": lit(1).cast("long"),
            }
        )
        row_size = F.max(octet_length("text")).cast("long") + ROW_BYTES
        row_count = count("*")
        is_skewed = (row_count > 2) & (row_count * row_size > shard_bytes // 4)
        groups = rows.groupBy("hash").agg(
            is_skewed.alias("crowds"),
            (when(is_skewed, 2).otherwise(row_count) * row_size).alias("size"),
        )
        total_bytes, self._crowded = groups.agg(
            F.sum("size"), bool_or("crowds")
        ).first()
        if self._crowded:
            rows = _collapse_frequent_duplicates(
                rows, broadcast_if_small(groups.filter("crowds").select("hash"))
            )
        self.count = (total_bytes or 0) // shard_bytes + 1
        self._tasks = get_shuffle_partition_count(
            docs.sparkSession, self.count, SHARDS_PER_TASK
        )
        self._rows = self.deal(
            rows.withColumn(
                "target", shiftright(shiftright("hash", 32) * self.count, 31)
            )
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Co-partition `df` with the shards by `target`. Passes that reuse the result also reuse its shuffle."""
        return df.repartition(self._tasks, "target")

    def visit(
        self, messages: DataFrame | None, visitor: ShardVisitor, schema: str
    ) -> DataFrame:
        """Apply `visitor` to each shard, cogrouped by `target` with `messages` if provided."""
        shards = self._rows.groupBy("target")
        if messages is None:
            return shards.applyInArrow(
                lambda rows: visitor(_build_shard(rows), None), schema
            )
        cogrouped = shards.cogroup(self.deal(messages).groupBy("target"))
        return cogrouped.applyInArrow(
            lambda rows, msgs: visitor(_build_shard(rows), msgs), schema
        )

    def results(
        self, messages: DataFrame | None, visitor: ShardVisitor, schema: str
    ) -> DataFrame:
        """Return one row per input row. `visitor` must emit one row per document in the shard, with its `doc_id`."""
        if not self._crowded:
            return self.visit(messages, visitor, schema)
        schema = f"{schema}, copies long"
        df = self.visit(
            messages,
            lambda shard, msgs: visitor(shard, msgs).append_column(
                "copies", shard.copies
            ),
            schema,
        )
        groups = df.withColumn(
            "lot", explode(sequence(lit(0), col("copies") - 1, lit(COPIES_PER_GROUP)))
        )
        # Set the partition count explicitly, or AQE would coalesce these few rows before they are exploded.
        partitioned = groups.repartition(
            max(self._tasks, df.sparkSession.sparkContext.defaultParallelism),
            *groups.columns,
        )
        copy_numbers = sequence(
            lit(1), least(col("copies") - col("lot"), lit(COPIES_PER_GROUP))
        )
        return partitioned.withColumn("lot", explode(copy_numbers)).drop(
            "copies", "lot"
        )

    def consult(
        self,
        messages: DataFrame | None,
        mapper: ShardVisitor,
        reducer: Callable[[pa.Table], pa.Table],
    ) -> DataFrame:
        """Map each shard to packed requests for `count` groups, then reduce each group to replies to its `sender`s."""

        def map_with_sender(shard: Shard, msgs: pa.Table) -> pa.Table:
            packed = mapper(shard, msgs)
            return packed.append_column(
                "sender", pa.array(np.full(len(packed), shard.number))
            )

        requests = self.visit(
            messages, map_with_sender, f"{PACKED_SCHEMA}, sender long"
        )
        return (
            self.deal(requests).groupBy("target").applyInArrow(reducer, PACKED_SCHEMA)
        )

    def repeats(
        self,
        messages: DataFrame | None,
        key_func: Callable[[Shard, pa.Table], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Return messages listing each shard's keys that occur more than once in the corpus; see `count_occurrences`.

        `key_func` returns a shard's 64-bit keys and, for each, a routing hash that selects the group it is counted in.
        Counts are pre-aggregated, so even a key that is in every document shuffles at most one record per shard.
        """
        num_groups = self.count

        def count_shard_keys(shard: Shard, msgs: pa.Table) -> pa.Table:
            keys, routing_hashes = key_func(shard, msgs)
            order = np.argsort(keys)
            runs = run_offsets(keys[order])
            distinct = order[runs[:-1]]
            return pack_records(
                assign_hash_ranges(routing_hashes[distinct], num_groups),
                _build_key_counts(keys[distinct], np.diff(runs)),
            )

        return self.consult(messages, count_shard_keys, _report_repeated_keys)


def count_occurrences(repeats: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Return the corpus-wide count of each of a shard's keys, capped at `MAX_COUNT`."""
    key_counts, _ = unpack_records(repeats, _KEY_COUNT_DTYPE)
    order = np.argsort(key_counts["key"])
    found, indices = find_in_sorted(key_counts["key"][order], keys)
    counts = np.ones(len(keys), np.int64)
    counts[found] = key_counts["count"][order[indices]]
    return counts


def pack_records(targets: np.ndarray, records: np.ndarray) -> pa.Table:
    """Serialise records into one binary row per target, preserving their order within each target."""
    order = np.argsort(targets, kind="stable")
    runs = run_offsets(targets[order])
    payloads = Texts(records.take(order).view(np.uint8), runs * records.itemsize)
    return pa.table(
        {"target": targets[order[runs[:-1]]], "records": payloads.to_arrow()}
    )


def unpack_records(rows: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise packed rows, returning the records and the record count of each row."""
    payloads = Texts.of(rows["records"])
    return payloads.data.view(dtype), payloads.sizes // dtype.itemsize


def build_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def _collapse_frequent_duplicates(df: DataFrame, skewed_hashes: DataFrame) -> DataFrame:
    counted = df.join(skewed_hashes, "hash", "left_semi").groupBy(*df.columns).count()
    collapsed = counted.withColumn(
        "copies", explode(array("copies", col("count") - 1))
    ).filter("copies > 0")
    return df.join(skewed_hashes, "hash", "left_anti").unionByName(
        collapsed.drop("count")
    )


def _build_shard(rows: pa.Table) -> Shard:
    rows = rows.sort_by([(name, "ascending") for name in ("doc_id", "hash", "copies")])
    return Shard(
        rows["target"][0].as_py(),
        rows["doc_id"],
        Texts.of(rows["text"]),
        rows["copies"],
    )


def _build_key_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return build_records(_KEY_COUNT_DTYPE, keys, np.minimum(counts, MAX_COUNT))


def _report_repeated_keys(sent: pa.Table) -> pa.Table:
    key_counts, sizes = unpack_records(sent, _KEY_COUNT_DTYPE)
    _, key_indices = np.unique(key_counts["key"], return_inverse=True)
    totals = np.bincount(key_indices, key_counts["count"])[key_indices]
    repeated = totals > 1
    senders = np.repeat(sent["sender"].to_numpy(), sizes)
    return pack_records(
        senders[repeated],
        _build_key_counts(key_counts["key"][repeated], totals[repeated]),
    )
