"""A Parquet table maintained through numbered batches of upserts."""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64

from carryrisk.operators.feeds import get_latest_records
from carryrisk.operators.joins import broadcast_if_small, null_safe_join
from carryrisk.sizing import estimate_tasks_for_bytes
from carryrisk.sources.versions import (
    CHANGES,
    FULL,
    Version,
    list_live_versions,
    new_version,
    stored_bytes,
    write_version,
)
from carryrisk.workspace import materialize

INITIAL_BATCH_ID = 0
BUCKET_BYTES_KEY = "spark.carryrisk.bucketBytes"
_REMOVED = "_removed"
_BATCH = "_batch"
_BUCKET = "_bucket"
_MAX_BUCKETS = 1 << 16


def get_bucket_bytes(spark: SparkSession) -> int:
    """Return the size in bytes above which a version is split into buckets."""
    return int(spark.conf.get(BUCKET_BYTES_KEY, str(256 << 20)))


class KeyedTable:
    """A merge-on-read table with one row per ``key``, stored as a full snapshot plus deltas.

    Each batch writes only its changed rows. Once there are more than ``fold_after`` versions, the
    newest are compacted into one; the snapshot is included only when the deltas approach its size.
    Large versions are hash-bucketed on the first key column, so a lookup reads only the buckets
    for its keys. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key: Sequence[str], fold_after: int = 16
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.fold_after = fold_after

    def last_batch(self) -> int | None:
        """Return the last committed batch ID, or None if there is none."""
        versions = list_live_versions(self.spark, self.folder)
        return versions[-1].number if versions else None

    def next_batch(self) -> int:
        """Return the lowest valid ID for a new batch."""
        last_batch_id = self.last_batch()
        return INITIAL_BATCH_ID if last_batch_id is None else last_batch_id + 1

    def holds(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` or a later batch has been committed."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and last_batch_id >= batch_id

    def size(self) -> int:
        """Return the total file size of the live versions, in bytes."""
        return sum(
            stored_bytes(self.spark, v)
            for v in list_live_versions(self.spark, self.folder)
        )

    def start_from(self, rows: DataFrame) -> None:
        """Write ``rows`` as the initial batch, unless the table already exists."""
        if not self.holds(INITIAL_BATCH_ID):
            self.upsert(INITIAL_BATCH_ID, rows)

    def upsert(
        self, batch_id: int, rows: DataFrame, remove: Column | None = None
    ) -> None:
        """Upsert ``rows``, which must have unique keys, deleting those that match ``remove``.

        Batch IDs must not decrease. Replaying the last batch, as a stream does after a restart,
        is a no-op.
        """
        versions = list_live_versions(self.spark, self.folder)
        if versions and batch_id < versions[-1].number:
            raise ValueError(
                f"batch {batch_id} is older than what {self.folder} already holds"
            )
        if versions and batch_id == versions[-1].number:
            return
        flagged_df = rows.withColumn(_REMOVED, lit(False) if remove is None else remove)
        version = new_version(self.folder, batch_id, CHANGES if versions else FULL)
        self._fold_if_due([*versions, self._write(flagged_df, version)])

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in ``matching``."""
        versions = list_live_versions(self.spark, self.folder)
        if not versions:
            raise FileNotFoundError(f"no finished batch in {self.folder}")
        return self._combine(versions, matching).filter(~col(_REMOVED)).drop(_REMOVED)

    def _bucket(self, rows: DataFrame, num_buckets: int) -> Column:
        """Hash the first key column to a bucket ID after casting to its stored type in ``rows``."""
        key_field = rows.schema[self.key[0]]
        key_hash = xxhash64(col(key_field.name).cast(key_field.dataType))
        return pmod(key_hash, lit(num_buckets)).cast("int")

    def _write(
        self, flagged_df: DataFrame, version: Version, num_tasks: int = 1
    ) -> Version:
        """Write a version, spreading any buckets across ``num_tasks`` by a hash of the full key."""
        rows = (
            flagged_df.filter(~col(_REMOVED)).drop(_REMOVED)
            if version.kind == FULL
            else flagged_df
        )
        if version.buckets == 1:
            return write_version(rows, version)
        bucketed_df = rows.withColumn(_BUCKET, self._bucket(rows, version.buckets))
        tasks_per_bucket = math.ceil(num_tasks / version.buckets)
        partition_id = col(_BUCKET) * tasks_per_bucket + pmod(
            F.hash(*self.key), lit(tasks_per_bucket)
        )
        bucketed_df = bucketed_df.repartitionById(
            version.buckets * tasks_per_bucket, partition_id
        )
        return write_version(bucketed_df, version, [_BUCKET])

    def _fold_if_due(self, versions: list[Version]) -> None:
        get_size = functools.cache(functools.partial(stored_bytes, self.spark))
        bucket_bytes = get_bucket_bytes(self.spark)
        start = len(versions)
        if len(versions) > self.fold_after:
            start -= 2
            while start and get_size(versions[start - 1]) <= 2 * sum(
                map(get_size, versions[start:])
            ):
                start -= 1
        oversized_indices = [
            i
            for i, v in enumerate(versions)
            if v.buckets == 1 and get_size(v) > bucket_bytes
        ]
        if not (to_compact := versions[min([start, *oversized_indices]) :]):
            return
        merged_df = self._combine(to_compact)
        total_bytes = sum(map(get_size, to_compact))
        # Bucket counts are powers of two, so a key's bucket ID maps to smaller counts by modulo.
        num_buckets = min(1 << (total_bytes // bucket_bytes).bit_length(), _MAX_BUCKETS)
        if num_buckets > 1 and merged_df.filter(~col(_REMOVED)).isEmpty():
            num_buckets = 1
        oldest = to_compact[0]
        batch_id = to_compact[-1].number
        version = new_version(
            self.folder, batch_id, oldest.kind, oldest.first, num_buckets
        )
        self._write(
            merged_df, version, estimate_tasks_for_bytes(self.spark, total_bytes)
        )

    def _combine(
        self, versions: list[Version], matching: DataFrame | None = None
    ) -> DataFrame:
        """Merge ``versions`` into the latest row per requested key, including tombstones."""
        oldest_df = self.spark.read.parquet(versions[0].path)
        if versions[0].kind == FULL:
            oldest_df = oldest_df.withColumn(_REMOVED, lit(False))
        max_buckets, matched_buckets = (
            max(version.buckets for version in versions),
            None,
        )
        if max_buckets > 1 and matching is not None and self.key[0] in matching.columns:
            matched_buckets = (
                matching.select(self._bucket(oldest_df, max_buckets))
                .distinct()
                .collect()
            )

        def prune_buckets(rows: DataFrame, version: Version) -> DataFrame:
            if matched_buckets is not None and version.buckets > 1:
                rows = rows.filter(
                    col(_BUCKET).isin({b % version.buckets for (b,) in matched_buckets})
                )
            return rows.drop(_BUCKET)

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            if matching is None:
                return rows
            return null_safe_join(rows, matching, matching.columns, "left_semi")

        base_df = filter_by_keys(prune_buckets(oldest_df, versions[0]))
        if len(versions) == 1:
            return base_df
        reader = self.spark.read.schema(base_df.schema)
        delta_dfs = [
            prune_buckets(reader.parquet(v.path), v).withColumn(_BATCH, lit(v.number))
            for v in versions[1:]
        ]
        changes_df = filter_by_keys(functools.reduce(DataFrame.union, delta_dfs))
        unchanged_df = null_safe_join(
            base_df, changes_df.select(*self.key), self.key, "left_anti"
        )
        return unchanged_df.unionByName(
            get_latest_records(changes_df, self.key, [_BATCH]).drop(_BATCH)
        )


def get_newer_records(
    table: KeyedTable, rows: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return each key's latest row if it is new or newer than the stored row (``previous``)."""
    incoming_df = get_latest_records(rows, table.key, order_by)
    row_struct = struct(*rows.columns)
    if table.last_batch() is None:
        return incoming_df.withColumn("previous", when(lit(False), row_struct))
    incoming_df = materialize(incoming_df)
    stored_df = table.read(matching=broadcast_if_small(incoming_df.select(*table.key)))
    previous = col("previous")
    is_newer = struct(*order_by) > struct(
        *[previous[name].alias(name) for name in order_by]
    )
    joined_df = null_safe_join(
        incoming_df,
        stored_df.select(*table.key, row_struct.alias("previous")),
        table.key,
    )
    return joined_df.filter(previous.isNull() | is_newer)


def upsert_latest(
    table: KeyedTable, batch_id: int, rows: DataFrame, order_by: Sequence[str]
) -> None:
    """Upsert the ``rows`` that are newer than the stored ones, skipping committed batches."""
    if not table.holds(batch_id):
        table.upsert(
            batch_id, get_newer_records(table, rows, order_by).drop("previous")
        )
