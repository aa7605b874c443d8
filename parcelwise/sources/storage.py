"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import closing
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path.rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{child}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def sibling(self, prefix: str) -> HadoopPath:
        """Return a unique hidden path in the same parent directory."""
        return (
            HadoopPath(self._spark, self._path.getParent().toString() or ".")
            / f"_{prefix}-{uuid.uuid4().hex}"
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def data_files(self) -> list[str]:
        """List file paths recursively, excluding hidden files and markers such as `_SUCCESS`."""
        file_iterator = self._files.listFiles(self._path, True)
        paths = []
        while file_iterator.hasNext():
            paths.append(file_iterator.next().getPath().toString())
        return sorted(
            path for path in paths if not path.rpartition("/")[2].startswith(("_", "."))
        )

    def write_text(self, text: str) -> None:
        """Write a small text file, which must not already exist."""
        with closing(self._files.create(self._path, False)) as out:
            out.write(text.encode())

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(self._java("commons.io.IOUtils").toByteArray(stream)).decode()

    def joined_with(self, others: Sequence[HadoopPath]) -> HadoopPath:
        """Concatenate this file with `others` in the same directory and return the resulting path.

        The inputs may be modified or removed, so they must have been created by this run and must not be reused.
        HDFS concatenates without copying. On other file systems, the bytes are streamed through a small buffer.
        """
        if self.uri.startswith("hdfs:"):
            source_paths = self._spark.sparkContext._gateway.new_array(
                self._java("hadoop.fs.Path"), 1
            )
            for other in filter(HadoopPath.size, others):
                source_paths[0] = other._path
                self._files.concat(self._path, source_paths)
            return self
        merged_path = self.sibling("joined")
        with closing(self._files.create(merged_path._path, False)) as out:
            for part in (self, *others):
                with closing(self._files.open(part._path)) as stream:
                    self._java("commons.io.IOUtils").copyLarge(stream, out)
        return merged_path

    def move_to(self, destination: HadoopPath) -> None:
        self._files.mkdirs(destination._path.getParent())
        if destination.exists() or not self._files.rename(
            self._path, destination._path
        ):
            raise OSError(f"Could not move {self} to {destination}")

    def remove(self) -> None:
        """Recursively delete the directory now. Use only on directories created by this run."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion on application exit. Use only on directories this run has just created."""
        self._files.deleteOnExit(self._path)

    def _java(self, apache_class: str) -> JavaObject:
        return getattr(self._spark._jvm, f"org.apache.{apache_class}")

    @cached_property
    def _path(self) -> JavaObject:
        return self._java("hadoop.fs.Path")(self._text)

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        )
