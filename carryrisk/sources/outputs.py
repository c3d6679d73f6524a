"""Versioned output tables for batch jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carryrisk.sources.versions import (
    FULL,
    Version,
    list_live_versions,
    new_version,
    write_version,
)
from carryrisk.workspace import run_concurrently


@dataclass(frozen=True)
class Outputs:
    """Publishes table snapshots under ``folder``; readers always get the last committed version."""

    spark: SparkSession
    folder: str

    def _current(self, name: str) -> Version | None:
        return next(iter(list_live_versions(self.spark, f"{self.folder}/{name}")), None)

    def has(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self._current(name) is not None

    def path(self, name: str) -> str:
        """Return the plain Parquet directory of the table's current version."""
        current = self._current(name)
        if current is None:
            raise FileNotFoundError(f"no finished table {name!r} in {self.folder}")
        return current.path

    def read(self, name: str) -> DataFrame:
        """Read the table's current version."""
        return self.spark.read.parquet(self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish ``df`` as the table's next version and read it back from storage."""
        current = self._current(name)
        version_number = current.number + 1 if current else 1
        version = new_version(f"{self.folder}/{name}", version_number, FULL)
        write_version(df, version, partition_by)
        return self.spark.read.schema(df.schema).parquet(version.path)

    def write_all(
        self,
        source_df: DataFrame,
        tables: Mapping[str, Callable[[DataFrame], DataFrame]],
    ) -> dict[str, DataFrame]:
        """Derive several tables from one source and publish them concurrently."""

        def publish(name: str) -> DataFrame:
            return self.write(name, tables[name](source_df))

        return dict(zip(tables, run_concurrently(self.spark, publish, tables)))

    def read_or_write(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if an earlier run committed it; otherwise compute and publish it."""
        return self.read(name) if self.has(name) else self.write(name, compute())
