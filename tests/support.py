"""Test helpers for building small tables, querying them with DuckDB and comparing results."""

import math
import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carryrisk.schemas import SCHEMAS

# Disable partition coalescing and broadcast joins so small test data is shuffled like large data.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples. Dates, timestamps and decimals may be given as strings."""
    fields = [field.split() for field in re.split(r", ", SCHEMAS.get(schema, schema))]
    columns = {}
    for index, (name, data_type) in enumerate(fields):
        values, arrow_type = [row[index] for row in rows], _ARROW_TYPES[data_type]
        if pa.types.is_temporal(arrow_type) or pa.types.is_decimal(arrow_type):
            strings = [None if value is None else str(value) for value in values]
            columns[name] = pa.array(strings, pa.string()).cast(arrow_type)
        else:
            columns[name] = pa.array(values, arrow_type)
    return pa.table(columns)


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples; ``schema`` is a table name or ``"name type, ..."``."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def add_file(data_dir, name, rows):
    """Append rows to a table's directory as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(conn.sql(sql))


def to_dicts(result):
    """Convert a DataFrame or Arrow table to a list of dicts."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def to_sorted_tuples(df, *sort_cols):
    """Collect a DataFrame as a list of tuples, sorted by ``sort_cols`` (default: all columns)."""
    return [tuple(row) for row in df.orderBy(*(sort_cols or df.columns)).collect()]


def _sort_key(row):
    non_floats = [
        repr(value) for value in row.values() if not isinstance(value, float | None)
    ]
    floats = [
        value
        for value in row.values()
        if isinstance(value, float) and not math.isnan(value)
    ]
    return non_floats, [value is None for value in row.values()], floats


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two lists of dicts match in any order, comparing floats within ``tolerance``."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if actual_row != expected_row:
            assert actual_row == {
                name: (
                    pytest.approx(value, rel=tolerance, abs=tolerance, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for name, value in expected_row.items()
            }


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame has the same columns, types and rows as the reference query."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert_same_rows(to_dicts(actual), to_dicts(expected))


def exact_auc(probabilities, labels):
    """Compute AUC as the share of correctly ranked default/non-default pairs; ties count half."""
    probabilities = np.asarray(probabilities, float)
    labels = np.asarray(labels)
    pairwise_diffs = probabilities[labels == 1][:, None] - probabilities[labels == 0]
    return (np.sign(pairwise_diffs).mean() + 1) / 2 if pairwise_diffs.size else None
