"""Spark literals for small Python values such as scenario grids, model weights and bin ranges."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def typed_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Convert a nested list or dict to a single literal of the given Spark type."""
    return from_json(lit(json.dumps(value)), data_type)


def explode_records(records: Sequence[Mapping], schema: str) -> Column:
    """Explode to one row per record, adding the columns in ``schema`` (``"name type, ..."``)."""
    return inline(typed_literal(list(records), f"array<struct<{schema}>>"))


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from the records without using a Python worker."""
    return spark.sql("SELECT 1").select(explode_records(records, schema))
