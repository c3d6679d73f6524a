"""Jobs that incrementally upsert a feed into stored tables in batches.

A row replaces the stored one only if it is newer, so merges are idempotent and independent of batch
boundaries. A checkpoint table tracks fully merged files. Later runs and restarts process every file
missing from the checkpoint, regardless of its row timestamps.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from carryrisk.operators.feeds import (
    CURVE_KEY,
    QUOTE_ORDER,
    UPDATE_ORDER,
    build_initial_states,
    priced_quotes,
)
from carryrisk.schemas import LOAN_TYPES
from carryrisk.sources.keyed_table import KeyedTable, upsert_latest
from carryrisk.sources.tables import (
    FILE_IDENTITY_COLUMNS,
    read_files,
    read_table,
    list_table_files,
)
from carryrisk.workspace import materialize

NUM_BATCHES = 2


def split_by_arrival_time(df: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split rows into equal-length ``received_at`` intervals; each row is in exactly one batch."""
    received_at = col("received_at")
    min_ts, max_ts = df.select(F.min(received_at), F.max(received_at)).first()
    boundaries = [
        min_ts + (max_ts - min_ts) * i / batches for i in range(1, batches) if min_ts
    ]
    after_boundary = [
        received_at > lit(ts.isoformat()).cast("timestamp_ntz") for ts in boundaries
    ]
    for after_start, after_end in itertools.pairwise(
        [lit(True), *after_boundary, lit(False)]
    ):
        yield df.filter(after_start & (~after_end | received_at.isNull()))


def _merge_new_files(
    target: KeyedTable,
    input_dir: str,
    feed_name: str,
    transform: Callable[[DataFrame], DataFrame],
    order_by: Sequence[str],
    batches: int,
) -> None:
    """Merge the feed's unprocessed files, checkpointing them only after all batches succeed."""
    if batches < 1:
        raise ValueError("there must be at least one batch")
    checkpoint = KeyedTable(
        target.spark, f"{target.folder}_files", FILE_IDENTITY_COLUMNS
    )
    files = list_table_files(target.spark, input_dir, feed_name)
    if checkpoint.last_batch() is not None:
        files = materialize(files.join(checkpoint.read(), checkpoint.key, "left_anti"))
    if paths := [path for (path,) in files.select("path").collect()]:
        for batch_df in split_by_arrival_time(
            read_files(target.spark, paths, feed_name), batches
        ):
            upsert_latest(target, target.next_batch(), transform(batch_df), order_by)
        checkpoint.upsert(checkpoint.next_batch(), files)


def merge_price_curve(
    spark: SparkSession, input_dir: str, output_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Merge new, corrected, duplicate and late-arriving quotes into the ``curve`` table."""
    curve = KeyedTable(spark, f"{output_dir}/curve", CURVE_KEY)
    _merge_new_files(
        curve, input_dir, "price_quotes", priced_quotes, QUOTE_ORDER, batches
    )
    # An empty feed produces no batches, so make sure the table still exists.
    curve.start_from(
        priced_quotes(read_table(spark, input_dir, "price_quotes")).limit(0)
    )
    return curve.read().drop("published_at")


def open_loan_book(loans: DataFrame, output_dir: str) -> KeyedTable:
    """Open the ``book`` table of current borrower states, initialising it from ``loans`` if new.

    Closed loans remain as tombstones so that a late-arriving older update cannot reopen them.
    """
    book = KeyedTable(loans.sparkSession, f"{output_dir}/book", ["customer_id"])
    book.start_from(build_initial_states(loans))
    return book


def merge_loan_book(
    spark: SparkSession, input_dir: str, output_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Merge new, changed and closed loans into the ``book`` table and return the open loans."""
    book = open_loan_book(read_table(spark, input_dir, "loans"), output_dir)
    _merge_new_files(
        book,
        input_dir,
        "loan_updates",
        lambda df: df.drop("received_at"),
        UPDATE_ORDER,
        batches,
    )
    open_loans = book.read().filter(~col("is_closed"))
    return open_loans.select(*LOAN_TYPES, col("update_id").alias("last_update_id"))
