"""Tests for manifest-based commits, used on storage that does not support directory renames."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from parcelwise.plans.recommend.campaigns import recommend_by_campaign
from parcelwise.sources.commits import (
    COMMIT_SETTING,
    ManifestCommitter,
    RenameCommitter,
    get_committer,
)
from parcelwise.sources.outputs import Outputs
from parcelwise.sources.storage import HadoopPath
from parcelwise.sources.tables import Tables
from parcelwise.streaming.sinks import UpsertTable
from tests.support import assert_same_table, run_reference_sql, collect_sorted_rows


@pytest.fixture
def outputs(spark, tmp_path, monkeypatch) -> Outputs:
    session = spark.newSession()
    session.conf.set(COMMIT_SETTING, "manifest")
    monkeypatch.setattr(
        HadoopPath, "move_to", Mock(side_effect=AssertionError("nothing may be moved"))
    )
    return Outputs(session, str(tmp_path))


def test_existing_reader_keeps_its_snapshot_and_new_reader_sees_latest(
    spark, outputs, tmp_path
):
    outputs.write_csv("targets.csv", spark.range(2).toDF("id_accs"))
    previous_df = Tables(spark, str(tmp_path)).read("targets")
    outputs.write_csv("targets.csv", spark.range(7, 8).toDF("id_accs"))
    latest_df = Tables(spark, str(tmp_path)).read("targets")
    assert collect_sorted_rows(previous_df) == [(0,), (1,)] and collect_sorted_rows(
        latest_df
    ) == [(7,)]
    manifest_entries = (
        max(tmp_path.glob("_manifests/targets.csv/0*")).read_text().split()
    )
    assert {Path(file) for file in manifest_entries} == {
        Path(file) for file in latest_df.inputFiles()
    }


def test_version_without_manifest_is_not_visible(spark, outputs):
    outputs.write_table("numbers", spark.range(2))
    with patch.object(
        HadoopPath, "write_text", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        outputs.write_table("numbers", spark.range(9))
    assert collect_sorted_rows(outputs.read_table("numbers")) == [(0,), (1,)]


def test_upsert_handles_multiple_batches_and_replay(spark, outputs):
    batches = [
        spark.range(count).selectExpr("id", f"{count} AS value") for count in (3, 2, 1)
    ]
    table = UpsertTable(
        outputs, "state", batches[0].schema, ["id"], batches_per_snapshot=2
    )
    for batch_id in (0, 1, 2, 2):
        table.upsert(batches[batch_id], batch_id)
    assert collect_sorted_rows(table.read()) == [(0, 1), (1, 2), (2, 3)]


def test_directories_from_single_write_are_committed_separately(outputs, awkward_dir):
    for _ in range(2):
        recommendations = recommend_by_campaign(
            outputs.spark, awkward_dir, str(outputs.folder)
        )
        assert_same_table(
            recommendations, run_reference_sql(awkward_dir, "recommend_by_campaign")
        )


def test_preexisting_data_stays_readable_until_overwritten(spark, outputs, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/numbers")
    outputs.write_table(
        "numbers", outputs.read_table("numbers").selectExpr("id + 5 AS id")
    )
    assert collect_sorted_rows(Outputs(spark, str(tmp_path)).read_table("numbers")) == [
        (5,)
    ]


@pytest.mark.parametrize(
    ("uri", "way"),
    [("hdfs://name/out", RenameCommitter), ("s3a://made-up/out", ManifestCommitter)],
)
def test_default_committer_depends_on_file_system(spark, tmp_path, uri, way):
    with patch.object(HadoopPath, "uri", uri):
        assert type(get_committer(spark, HadoopPath(spark, str(tmp_path)))) is way
