"""Commit protocols that publish a fully written output by directory rename or by manifest."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

from parcelwise.sources.storage import HadoopPath

COMMIT_SETTING = "spark.parcelwise.outputs.commit"

# File systems with atomic directory renames. Object stores copy file by file, exposing partial output to readers.
ATOMIC_SCHEMES = ("abfs", "abfss", "file", "hdfs", "viewfs", "webhdfs")


class RenameCommitter:
    """Commit by moving output from `_staging` to `<name>`, archiving the previous version in `_superseded/<name>`."""

    def __init__(self, folder: HadoopPath):
        self._folder = folder

    def new_version(self, name: str = "") -> HadoopPath:
        return self._folder / f"_staging/{uuid.uuid4().hex}"

    def commit(self, name: str, version: HadoopPath) -> HadoopPath:
        output_path = self._folder / name
        if output_path.exists():
            output_path.move_to(self._folder / f"_superseded/{name}/{time.time_ns()}")
        version.move_to(output_path)
        return output_path

    def current(self, name: str) -> HadoopPath | None:
        """Return the latest committed version, even if a run was interrupted between the two renames."""
        output_path = self._folder / name
        if output_path.exists():
            return output_path
        archive_dir = self._folder / f"_superseded/{name}"
        versions = archive_dir.children()
        return archive_dir / versions[-1] if versions else None

    def members(self, group: str) -> list[str]:
        return (self._folder / group).children()


class ManifestCommitter(RenameCommitter):
    """Commit by writing a small manifest file, leaving the output in place under `_versions`.

    The manifest, `_manifests/<name>/<number>-<version>`, lists the version's data files, one path per line. The
    highest sequence number is current. Files are never moved or modified, so active readers keep a consistent snapshot.
    Output previously committed by rename stays current until a manifest supersedes it.
    """

    def new_version(self, name: str = "") -> HadoopPath:
        return self._folder / f"_versions/{uuid.uuid4().hex}/{name.rpartition('/')[2]}"

    def commit(self, name: str, version: HadoopPath) -> HadoopPath:
        manifest_dir = self._folder / f"_manifests/{name}"
        sequence = (
            max(
                (int(entry.partition("-")[0]) for entry in manifest_dir.children()),
                default=0,
            )
            + 1
        )
        version_id = (
            str(version).removeprefix(f"{self._folder}/_versions/").replace("/", "+", 1)
        )
        (manifest_dir / f"{sequence:012}-{version_id}").write_text(
            "".join(f"{file}\n" for file in version.data_files())
        )
        return version

    def current(self, name: str) -> HadoopPath | None:
        if manifests := (self._folder / f"_manifests/{name}").children():
            return (
                self._folder
                / "_versions"
                / manifests[-1].partition("-")[2].replace("+", "/", 1)
            )
        return super().current(name)

    def members(self, group: str) -> list[str]:
        return sorted(
            {
                *(self._folder / f"_manifests/{group}").children(),
                *super().members(group),
            }
        )


def get_committer(spark: SparkSession, folder: HadoopPath) -> RenameCommitter:
    """Select a committer. Existing manifests take precedence, then `COMMIT_SETTING`, then the file system default."""
    committers = {"rename": RenameCommitter, "manifest": ManifestCommitter}
    mode = spark.conf.get(
        COMMIT_SETTING,
        "rename" if folder.uri.partition(":")[0] in ATOMIC_SCHEMES else "manifest",
    )
    if mode not in committers:
        raise ValueError(
            f"{COMMIT_SETTING} must be one of {', '.join(committers)}, not {mode!r}"
        )
    return (
        ManifestCommitter(folder)
        if (folder / "_manifests").exists()
        else committers[mode](folder)
    )
