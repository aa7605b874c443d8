"""Store intermediate results in a shared directory so they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelwise.sources.storage import HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
ADAPTIVE_BROADCAST_SETTING = "spark.sql.adaptive.autoBroadcastJoinThreshold"

_scratch_folders: ContextVar[list[HadoopPath]] = ContextVar("scratch")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave that to its warehouse folder."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return spark.conf.get(WAREHOUSE_SETTING)


def new_folder(spark: SparkSession, prefix: str) -> HadoopPath:
    """Return a unique path under this application's subdirectory of the shared directory.

    In the warehouse, where leftover files would go unnoticed, the subdirectory is deleted on application exit.
    """
    shared_dir = get_shared_folder(spark)
    app_dir = HadoopPath(
        spark, f"{shared_dir}/parcelwise-{spark.sparkContext.applicationId}"
    )
    if shared_dir == spark.conf.get(WAREHOUSE_SETTING) and not app_dir.exists():
        app_dir.create()
        app_dir.remove_at_exit()
    return app_dir / f"{prefix}-{uuid.uuid4().hex}"


def materialise(
    frame: DataFrame, partition_by: str | None = None, options: Mapping | None = None
) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, computing it once and truncating its lineage.

    Using Parquet rather than a checkpoint allows column pruning downstream and gives Spark accurate size statistics,
    so the table is broadcast only when it is actually small. The files are deleted on application exit.
    """
    return _store(frame, frame.sparkSession, partition_by, options)[0]


def materialise_as(frame: DataFrame, schema: StructType) -> DataFrame:
    """Like `materialise`, but read back with `schema`, which must have the same physical Parquet representation."""
    return frame.sparkSession.read.schema(schema).parquet(
        str(_store(frame, frame.sparkSession)[1])
    )


@contextmanager
def scratch_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the tables that this thread materialised inside the block.

    Yields a variant of `materialise` for results that must outlive the block.
    """
    outer_paths = _scratch_folders.get([])
    scratch_paths = []

    def materialise_in_outer_scope(frame: DataFrame) -> DataFrame:
        materialised_df = materialise(frame)
        outer_paths.append(_scratch_folders.get().pop())
        return materialised_df

    token = _scratch_folders.set(scratch_paths)
    try:
        yield materialise_in_outer_scope
    finally:
        _scratch_folders.reset(token)
        for path in scratch_paths:
            path.remove()


@contextmanager
def materialised(frame: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like `materialise`, but read back in the `spark` session and delete the files when the block exits."""
    materialised_df, path = _store(frame, spark)
    try:
        yield materialised_df
    finally:
        path.remove()


class IterationCheckpoint:
    """Checkpoints a DataFrame on each loop iteration, retaining only the latest `max_versions` versions."""

    def __init__(self, max_versions: int = 1):
        self._versions = max_versions
        self._folders: list[HadoopPath] = []

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialise `frame`, then delete the oldest version if the retention limit is exceeded."""
        materialised_df, path = _store(frame, frame.sparkSession)
        self._folders.append(path)
        if len(self._folders) > self._versions:
            self._folders.pop(0).remove()
        return materialised_df


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query. Use for large steps that materialise their result."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark choose broadcast joins from runtime size statistics rather than file sizes.

    IDs compress so well that a Parquet table under the threshold can take many times its file size in driver memory.
    """
    static_threshold = spark.conf.get(BROADCAST_SETTING)
    adaptive_threshold = spark.conf.get(ADAPTIVE_BROADCAST_SETTING, None)
    spark.conf.set(ADAPTIVE_BROADCAST_SETTING, adaptive_threshold or static_threshold)
    spark.conf.set(BROADCAST_SETTING, -1)
    try:
        yield
    finally:
        spark.conf.set(BROADCAST_SETTING, static_threshold)
        if adaptive_threshold is None:
            spark.conf.unset(ADAPTIVE_BROADCAST_SETTING)


def _store(
    frame: DataFrame,
    spark: SparkSession,
    partition_by: str | None = None,
    options: Mapping | None = None,
) -> tuple[DataFrame, HadoopPath]:
    path = new_folder(spark, "stage")
    frame.write.mode("errorifexists").options(**options or {}).parquet(
        str(path), partitionBy=partition_by
    )
    path.remove_at_exit()
    _scratch_folders.get([]).append(path)
    return spark.read.schema(frame.schema).parquet(str(path)), path
