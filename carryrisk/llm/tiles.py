"""Tiled pairwise comparison: split groups of any size into bounded sets of rows to compare."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, greatest, least, lit, sequence, xxhash64
from pyspark.sql.types import StructType

_TILE_COLUMN = "_tile"
_OUTPUT_BATCH_ROWS = 4096


def with_tiles(df: DataFrame, num_blocks: Column) -> DataFrame:
    """Replicate each row to pair its ``block`` with every block from 0 to ``num_blocks - 1``.

    Each pair of blocks forms the tile ``(low, high)``. A tile with ``low == high`` holds one block.
    """
    return (
        df.withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partner")
    )


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split sorted batches at tile boundaries, merging tiles that span multiple batches."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            tile_ids = batch[_TILE_COLUMN].to_numpy()
            rows = batch.drop_columns(_TILE_COLUMN)
            boundaries = np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1
            for start, end in itertools.pairwise([0, *boundaries.tolist(), len(batch)]):
                yield tile_ids[start], rows.slice(start, end - start)

    for _, tile_slices in itertools.groupby(iter_slices(), key=lambda item: item[0]):
        yield pa.Table.from_batches([rows for _, rows in tile_slices])


def map_tiles(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    compare_fn: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``compare_fn`` to each ``key_cols`` group of two or more rows, sorted by ``order_by``.

    Unlike a grouped map, this transfers many small tiles to and from Python in one batch.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for tile in _iter_tiles(batches):
            if len(tile) > 1 and len(result := compare_fn(tile)):
                buffer += result.to_batches()
                buffered_rows += len(result)
            if buffered_rows >= _OUTPUT_BATCH_ROWS:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    partitioned_df = df.repartition(*key_cols).sortWithinPartitions(
        *key_cols, *order_by
    )
    return partitioned_df.withColumn(_TILE_COLUMN, xxhash64(*key_cols)).mapInArrow(
        process_partition, schema
    )
