"""Idempotent streaming sinks. A replayed micro-batch overwrites its earlier output, so restarts add no duplicates."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from parcelwise.operators.ranking import latest_per_key
from parcelwise.sources.outputs import Outputs
from parcelwise.workspace import materialised

FILES_PER_BATCH = 1000
BATCHES_PER_SNAPSHOT = 32


def process_available_batches(
    stream: DataFrame,
    outputs: Outputs,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process all available input, passing each micro-batch's new and updated rows to `write_batch`, then stop.

    Each batch is materialised and read back outside the stream. This updates the state exactly once and lets joins
    with static tables use adaptive query execution and its skew handling, which stateful streams disable.
    """

    def materialise_and_write(batch_df: DataFrame, batch_id: int) -> None:
        with materialised(batch_df, outputs.spark) as materialised_df:
            write_batch(materialised_df, batch_id)

    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(materialise_and_write)
        .option("checkpointLocation", str(outputs.folder / f"_progress/{name}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class AppendTable:
    """A Parquet table with one partition `batch=<number>` per micro-batch."""

    def __init__(self, outputs: Outputs, name: str, schema: StructType):
        self._outputs = outputs
        self._name = name
        self._schema = schema

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        return self._outputs.write_table(
            f"{self._name}/batch={batch_id}", df.select(*self._schema.names)
        )

    def last_batch(self) -> int:
        """Return the highest batch ID written, or -1 if there is none."""
        partitions = self._outputs.members(self._name)
        return max(
            (int(partition.removeprefix("batch=")) for partition in partitions),
            default=-1,
        )

    def read_batches(self, start_batch_id: int = 0) -> DataFrame:
        """Read all batches from `start_batch_id` onwards, including the `batch` column."""
        partitions = [
            name
            for name in self._outputs.members(self._name)
            if int(name.removeprefix("batch=")) >= start_batch_id
        ]
        df = self._outputs.read_group(
            self._name, partitions, "batch", self._schema, format="parquet"
        )
        return df.withColumn("batch", col("batch").cast("long"))

    def read(self) -> DataFrame:
        return self.read_batches().drop("batch")


class UpsertTable:
    """A merge-on-read table with one row per key, where upsert cost scales with batch size rather than table size.

    Each batch is appended to `<name>/changes`, and the table is periodically compacted into a new `<name>/snapshots`
    partition. Reads merge the latest snapshot with subsequent changes. If the schema has a `deleted` column, a row
    where it is true is a tombstone for its key.
    """

    def __init__(
        self,
        outputs: Outputs,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        self._changes = AppendTable(outputs, f"{name}/changes", schema)
        self._snapshots = AppendTable(outputs, f"{name}/snapshots", schema)
        self._keys = keys
        self._batches_per_snapshot = batches_per_snapshot

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch and return its rows as written. Keys must be unique within the batch."""
        written_df = self._changes.write(df, batch_id)
        if batch_id - self._snapshots.last_batch() >= self._batches_per_snapshot:
            self._snapshots.write(self.read(), batch_id)
        return written_df

    def read(self) -> DataFrame:
        snapshot_batch_id = self._snapshots.last_batch()
        versions = self._changes.read_batches(snapshot_batch_id + 1)
        if snapshot_batch_id >= 0:
            versions = versions.unionByName(
                self._snapshots.read_batches(snapshot_batch_id)
            )
        latest_df = latest_per_key(versions, self._keys, ["batch"]).drop("batch")
        return (
            latest_df.filter(~col("deleted"))
            if "deleted" in latest_df.columns
            else latest_df
        )
