"""Run streaming queries that write to stored tables with exactly-once semantics.

Spark replays an uncommitted micro-batch with the same ID and rows, and table writes are idempotent
per batch ID. No watermark is used, because data can arrive months late and no row may be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from carryrisk.sizing import set_batch_shuffle_partitions
from carryrisk.sources.keyed_table import INITIAL_BATCH_ID, KeyedTable
from carryrisk.workspace import materialize

# State grows with the input, so keep it on disk in RocksDB and checkpoint only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and rate-limit settings for a streaming query.

    By default the query processes the available files and stops. With an ``interval`` such as
    ``"1 minute"`` it keeps polling for new files. ``files_per_batch`` limits the micro-batch size.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def _with_new_id_markers(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Add a marker row flagged ``_is_new`` to the stream the first time each ID appears.

    State tracks only IDs, not whole rows. ``dropDuplicates`` would send all duplicates of a row to
    one task, whereas partial aggregation combines them before the shuffle. An ID is new while all
    its occurrences share the timestamp of a single micro-batch.
    """
    new_ids = (
        stream_df.select(id_column, current_timestamp().alias("_seen"))
        .groupBy(id_column)
        .agg((F.min("_seen") == F.max("_seen")).alias("_is_new"))
        .filter("_is_new")
    )
    return stream_df.unionByName(new_ids, allowMissingColumns=True)


def _deduplicate_batch(batch_df: DataFrame, id_column: str) -> DataFrame:
    """Return one row per new ID in a micro-batch. Assumes rows with the same ID are identical."""
    agg_exprs = [
        F.max(name).alias(name) for name in batch_df.columns if name != id_column
    ]
    return materialize(
        batch_df.groupBy(id_column).agg(*agg_exprs).filter("_is_new").drop("_is_new")
    )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for unset state store options to queries started inside this context."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    target_table: KeyedTable,
    trigger_config: Pace,
    once_per: str | None = None,
    joined_bytes: Callable[[], int] | None = None,
) -> DataFrame:
    """Call ``apply_batch(df, batch_id)`` for each micro-batch, then read ``target_table``.

    If ``once_per`` names an ID column, rows are deduplicated on it within and across batches.
    If given, ``joined_bytes`` returns the size of the tables a batch is joined to; shuffle
    partitions are sized from that and the batch size. The checkpoint is stored with the target
    table, so the two cannot be mismatched.
    """
    spark = stream_df.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if joined_bytes:
            set_batch_shuffle_partitions(batch_df, joined_bytes())
        input_df = _deduplicate_batch(batch_df, once_per) if once_per else batch_df
        apply_batch(input_df, INITIAL_BATCH_ID + 1 + batch_id)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        (_with_new_id_markers(stream_df, once_per) if once_per else stream_df)
        .writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{target_table.folder}/progress")
        .trigger(**trigger)
    )
    with _state_store_defaults(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if target_table.last_batch() is None:
        # A source with no files triggers no micro-batch, but the table must still be created.
        apply_batch(spark.createDataFrame([], stream_df.schema), INITIAL_BATCH_ID)
    return target_table.read()
