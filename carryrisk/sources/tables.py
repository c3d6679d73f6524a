"""Readers for the input tables at ``<folder>/<name>.parquet``, using explicit schemas."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carryrisk.schemas import SCHEMAS
from carryrisk.sources.outputs import Outputs

FILE_IDENTITY_COLUMNS = ("path", "length", "modificationTime")


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def _resolve_table_path(spark: SparkSession, folder: str, name: str) -> str:
    store = Outputs(spark, folder)
    return store.path(name) if store.has(name) else f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table from a Parquet file or directory.

    ``folder`` may also be the output folder of a job that published a table of that name, so
    loaded loan files can be profiled and modelled directly.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(
        _resolve_table_path(spark, folder, name)
    )


def list_table_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """List the path, length and modification time of a table's files without opening them."""
    listing = spark.read.format("binaryFile").load(
        _resolve_table_path(spark, folder, name)
    )
    return listing.select(*FILE_IDENTITY_COLUMNS)


def read_files(spark: SparkSession, paths: Sequence[str], name: str) -> DataFrame:
    """Read the given files of an input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(*map(_escape_glob, paths))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, regardless of file age."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    return reader.parquet(f"{_escape_glob(folder)}/{{{name}.parquet}}")
