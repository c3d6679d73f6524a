"""Immutable, versioned Parquet directories used to publish all output.

Every write goes to a new directory ``<table>/<kind>-<number>-<attempt>`` and is committed only once
Spark has written its ``_SUCCESS`` marker. Partial writes are therefore never visible, and nothing
is overwritten or renamed, so this is also safe on object stores.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

FULL, CHANGES = "full", "changes"
_VERSION_FOLDER_PATTERN = re.compile(
    rf"({FULL}|{CHANGES})-(\d+)-[0-9a-f]+(?:-from(\d+)-in(\d+))?"
)


class Version(NamedTuple):
    """A version directory: a ``full`` snapshot, or the ``changes`` from ``first`` to ``number``."""

    number: int
    kind: str
    path: str
    first: int
    buckets: int


def new_version(
    table_path: str,
    number: int,
    kind: str,
    first_batch: int | None = None,
    num_buckets: int = 1,
) -> Version:
    """Allocate a unique version path. Compacted versions add their first batch and bucket count."""
    path = f"{table_path}/{kind}-{number:06d}-{uuid.uuid4().hex[:12]}"
    if first_batch is None:
        return Version(number, kind, path, number, 1)
    return Version(
        number,
        kind,
        f"{path}-from{first_batch}-in{num_buckets}",
        first_batch,
        num_buckets,
    )


def write_version(
    df: DataFrame, version: Version, partition_by: Sequence[str] = ()
) -> Version:
    """Write ``df`` as Parquet to the version's directory."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.partitionBy(*partition_by).parquet(version.path)
    return version


def _get_file_system(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` for ``path`` and the Hadoop ``Path`` class."""
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return path_cls(path).getFileSystem(hadoop_conf), path_cls


def stored_bytes(spark: SparkSession, version: Version) -> int:
    """Return the total size of the version's files in bytes."""
    fs, path_cls = _get_file_system(spark, version.path)
    return fs.getContentSummary(path_cls(version.path)).getLength()


def list_live_versions(spark: SparkSession, table_path: str) -> list[Version]:
    """Return the latest committed snapshot, followed by the changes committed after it."""
    fs, path_cls = _get_file_system(spark, table_path)
    statuses = (
        fs.listStatus(path_cls(table_path)) if fs.exists(path_cls(table_path)) else ()
    )
    candidates = []
    for status in statuses:
        if match := _VERSION_FOLDER_PATTERN.fullmatch(status.getPath().getName()):
            kind, number, first_batch, num_buckets = match.groups()
            layout = int(first_batch or number), int(num_buckets or 1)
            candidates.append(
                Version(int(number), kind, f"{table_path}/{match[0]}", *layout)
            )
    # Among versions with the same number, the compacted one sorts first: it includes the others.
    candidates.sort(key=lambda v: (-v.number, v.kind != FULL, v.first, -v.buckets))
    live_versions = []
    for version in candidates:
        is_needed = not live_versions or version.number < live_versions[0].first
        if is_needed and fs.exists(path_cls(f"{version.path}/_SUCCESS")):
            live_versions.insert(0, version)
            if version.kind == FULL:
                return live_versions
    return []
