"""Publish outputs atomically, so readers see either the previous version or the new one, never a partial write."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract
from pyspark.sql.types import StructType

from parcelwise.sources.commits import RenameCommitter, get_committer
from parcelwise.sources.csv_files import write_csv, write_csv_file
from parcelwise.sources.errors import InputError
from parcelwise.sources.storage import HadoopPath
from parcelwise.workspace import new_folder


class Outputs:
    """Named outputs in a single-writer directory, which defaults to a new directory in the shared workspace.

    Each output is written to its own staging path and committed once complete; see `commits` for the two protocols.
    Superseded versions are not deleted: retention is left to the directory's owner.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = (
            HadoopPath(spark, output_dir) if output_dir else new_folder(spark, "output")
        )

    def write_table(
        self, name: str, df: DataFrame, options: Mapping | None = None
    ) -> DataFrame:
        """Publish a Parquet table and read it back. `df` may read from the version it replaces."""
        staging_path = self.staging_folder(name)
        df.write.options(**options or {}).parquet(str(staging_path))
        return self.spark.read.schema(df.schema).parquet(
            str(self.publish(name, staging_path))
        )

    def write_together(self, name: str, **dfs: DataFrame) -> list[DataFrame]:
        """Publish several Parquet tables atomically as subdirectories of one output, and read them back."""
        staging_path = self.staging_folder(name)
        for table_name, df in dfs.items():
            df.write.parquet(str(staging_path / table_name))
        self.publish(name, staging_path)
        return self.read_together(name, list(dfs))

    def write_csv(self, name: str, df: DataFrame) -> None:
        staging_path = self.staging_folder(name)
        write_csv(df, str(staging_path))
        self.publish(name, staging_path)

    def write_csv_file(
        self, name: str, df: DataFrame, columns: Sequence[str], order: Sequence[str]
    ) -> None:
        """Publish `columns` as a single CSV file sorted by `order`. A single-file rename is safe on any store."""
        committer = RenameCommitter(self.folder)
        write_csv_file(df, columns, order, staging_path := committer.new_version())
        committer.commit(name, staging_path)

    def write_model(self, name: str, model) -> None:
        """Publish a fitted Spark ML model."""
        staging_path = self.staging_folder(name)
        model.save(str(staging_path))
        self.publish(name, staging_path)

    def read_table(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(str(self._required(name)))

    def read_together(self, name: str, table_names: Sequence[str]) -> list[DataFrame]:
        """Read tables published by `write_together`, all from the same version."""
        version_path = self._required(name)
        return [
            self.spark.read.parquet(str(version_path / table_name))
            for table_name in table_names
        ]

    def read_group(
        self,
        group: str,
        partitions: list[str],
        key: str,
        schema: StructType | str,
        **options,
    ) -> DataFrame:
        """Read `partitions` named `<key>=<value>` as one table, with the partition value in string column `key`."""
        if not (
            paths := [
                str(path)
                for partition in partitions
                if (path := self.current(f"{group}/{partition}"))
            ]
        ):
            return self.spark.createDataFrame([], schema).withColumn(
                key, lit(None).cast("string")
            )
        df = self.spark.read.load(paths, schema=schema, **options)
        return df.withColumn(
            key, regexp_extract("_metadata.file_path", "=([^/=]*)/[^/]*$", 1)
        )

    def members(self, group: str) -> list[str]:
        """Return the sorted member names of the outputs published as `<group>/<member>`."""
        return self._commits.members(group)

    def current(self, name: str) -> HadoopPath | None:
        """Return the path of the latest committed version, if any."""
        return self._commits.current(name)

    def staging_folder(self, name: str = "") -> HadoopPath:
        """Return a new staging path for the output `name` or, if omitted, for several outputs as subdirectories."""
        return self._commits.new_version(name)

    def publish(self, name: str, staging_path: HadoopPath) -> HadoopPath:
        return self._commits.commit(name, staging_path)

    def _required(self, name: str) -> HadoopPath:
        if (current_path := self.current(name)) is None:
            raise InputError(f"No table {name} has been published in {self.folder}")
        return current_path

    @cached_property
    def _commits(self) -> RenameCommitter:
        return get_committer(self.spark, self.folder)
