"""Test helpers for synthetic text and small document DataFrames."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import make_df, to_dicts

DOCS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "a b   c",
    "😀 ß İ é \0",
    "x" * 5000,
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(num_words, seed, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Return ``num_words`` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def documents(spark, texts):
    """Build a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return make_df(spark, DOCS_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("mine") for name in names})


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in to_dicts(df)}


def read_input_records(data_dir, table_name):
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def reference_connected_components(nodes, edges):
    """Map each node to its connected component by propagating minimum labels until convergence."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def is_jvm_only_plan(df):
    """Return whether the physical plan runs no Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not re.search("Python|Pandas|InArrow", plan)
