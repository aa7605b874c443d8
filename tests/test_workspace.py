from __future__ import annotations

from pathlib import Path
from threading import Barrier
from unittest.mock import Mock

import pytest

from parcelwise.stages import run_concurrently, stage
from parcelwise.workspace import (
    CHECKPOINT_SETTING,
    IterationCheckpoint,
    materialise,
    materialised,
    scratch_tables,
    get_shared_folder,
)


def test_materialised_dataframe_is_read_from_configured_shared_folder(spark):
    materialised_df = materialise(spark.range(5))
    assert materialised_df.count() == 5
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialised_df.inputFiles()
    )


def test_materialised_dataframe_is_deleted_on_context_exit(spark):
    with materialised(spark.range(5), spark) as materialised_df:
        file = Path(materialised_df.inputFiles()[0].removeprefix("file:"))
        assert materialised_df.count() == 5 and file.exists()
    assert not file.parent.exists()


@pytest.mark.parametrize("versions", [1, 2])
def test_iteration_checkpoint_retains_only_latest_versions(spark, versions):
    checkpoint = IterationCheckpoint(versions)
    df = spark.range(1)
    files = []
    for _ in range(4):
        df = checkpoint.store(df.selectExpr("id + 1 AS id"))
        files.append(Path(df.inputFiles()[0].removeprefix("file:")))
    assert df.collect() == [(4,)]
    assert [file for file in files if file.exists()] == files[-versions:]


def test_scratch_tables_are_deleted_unless_promoted_to_enclosing_scope(spark):
    def write_and_get_path(write_fn) -> Path:
        return Path(write_fn(spark.range(1)).inputFiles()[0].removeprefix("file:"))

    with scratch_tables() as retain_outer:
        with scratch_tables() as retain_inner:
            files = [write_and_get_path(materialise), write_and_get_path(retain_inner)]
        files.append(write_and_get_path(retain_outer))
        assert [file.exists() for file in files] == [False, True, True]
    assert [file.exists() for file in files] == [False, False, True]


def test_cluster_does_not_fall_back_to_local_folder():
    cluster_session = Mock(conf={})
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_session)
    cluster_session.conf[CHECKPOINT_SETTING] = "hdfs:///scratch"
    assert get_shared_folder(cluster_session) == "hdfs:///scratch"


def test_stage_is_computed_once_across_threads(spark):
    start_barrier, counts = Barrier(3, timeout=60), []

    class Job:
        @stage
        def rows(self) -> int:
            counts.append(spark.range(7).count())
            return counts[-1]

    job = Job()

    def read_after_barrier() -> int:
        start_barrier.wait()
        return job.rows

    assert run_concurrently(spark, *[read_after_barrier] * 3) == [7, 7, 7]
    assert counts == [7]
