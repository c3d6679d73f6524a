"""Exact ranks and running sums over groups of any size.

A window function processes each group in a single task. This module instead splits the rows into
evenly sized range partitions (*slices*), so a large group spans many tasks. Each slice is processed
independently, then adjusted using aggregates of the preceding slices. The rows are shuffled once.

The rows are checkpointed and the boundaries are literals in the query plan, so the aggregates and
the rows use the same slices even if an executor is lost in between.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    count_if,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from carryrisk.functions.literals import typed_literal
from carryrisk.functions.numbers import as_column, integer_divide
from carryrisk.operators.joins import broadcast_if_small, null_safe_join
from carryrisk.workspace import materialize

Order = Sequence[Column | str]

_SLICE, _ROW = "_slice", "_row"
# The low 33 bits of a monotonically increasing ID hold the row index within its partition.
_ROW_BITS = 2**33 - 1
_SAMPLES_PER_SLICE = 64


@dataclass(frozen=True)
class SortedGroups:
    """Rows ordered within the ``by`` groups and split into slices. Built by :func:`sort_groups`.

    Only groups that span a slice boundary need adjusting, and a slice has at most two of them.
    The adjustments therefore take at most two rows per slice, and are broadcast.
    """

    sliced: DataFrame
    by: tuple[str, ...]
    order: tuple[Column, ...]
    slices: int
    at_boundary: Column
    is_dealt: bool = False

    def rows(self) -> DataFrame:
        """Return the rows with all added columns, without the internal slice ID."""
        return self.sliced.drop(_SLICE)

    def _within_piece(self) -> WindowSpec:
        return Window.partitionBy(_SLICE, *self.by).orderBy(*self.order)

    def _across_pieces(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(_SLICE)

    def _with_carry(
        self, aggs: Sequence[Column], carry_cols: Sequence[Column]
    ) -> DataFrame:
        """Aggregate each slice's boundary groups and join ``carry_cols`` as struct ``_carry``."""
        join_keys = [_SLICE, *self.by]
        partitioned = self.sliced
        flagged = self.sliced.withColumn("_crosses", self.at_boundary)
        if not self.is_dealt:
            # Hash partitioning would put several slices in one task and leave other tasks idle.
            partitioned = partitioned.repartitionById(self.slices, _SLICE)
            boundary_keys = {
                name: when(F.col("_crosses"), F.col(name)) for name in self.by
            }
            flagged = flagged.withColumns(boundary_keys)
        # A filter on the flag itself would be pushed below the shuffle and repeat the slice search.
        boundary_groups = (
            flagged.groupBy(*join_keys, "_crosses")
            .agg(*aggs, count_if("_crosses").alias("_crossing"))
            .filter(F.col("_crossing") > 0)
        )
        adjustments = boundary_groups.select(
            *join_keys, struct(*carry_cols).alias("_carry")
        )
        return null_safe_join(partitioned, broadcast(adjustments), join_keys)

    def with_running_sums(self, values: Mapping[str, Column | str]) -> SortedGroups:
        """Add ``running_<name>``, including the current row, and the group's ``total_<name>``."""
        across_slices = self._across_pieces()
        within_slice = self._within_piece()
        preceding_slices = across_slices.rowsBetween(Window.unboundedPreceding, -1)
        running_window = within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        aggs, carry_cols, output_cols = [], [], {}
        for name, value in values.items():
            aggs.append(F.sum(value).alias(name))
            carry_cols.append(
                F.sum(name).over(preceding_slices).alias(f"before_{name}")
            )
            carry_cols.append(
                F.sum(name)
                .over(_unbounded_window(across_slices))
                .alias(f"total_{name}")
            )
            offset = coalesce(f"_carry.before_{name}", lit(0))
            output_cols[f"running_{name}"] = offset + F.sum(value).over(running_window)
            output_cols[f"total_{name}"] = coalesce(
                f"_carry.total_{name}",
                F.sum(value).over(_unbounded_window(within_slice)),
            )
        rows = self._with_carry(aggs, carry_cols).withColumns(output_cols)
        return replace(self, sliced=rows.drop("_carry"), is_dealt=True)

    def with_neighbours(self, name: str, value: Column | str) -> SortedGroups:
        """Add ``previous_<name>`` (lag) and ``next_<name>`` (lead). ``value`` must not be null."""
        across_slices = self._across_pieces()
        within_slice = self._within_piece()
        sort_key = struct(*self.order)
        rows = self._with_carry(
            [
                min_by(value, sort_key).alias("first"),
                max_by(value, sort_key).alias("last"),
            ],
            [
                lag("last").over(across_slices).alias("previous"),
                lead("first").over(across_slices).alias("next"),
            ],
        ).withColumns(
            {
                f"previous_{name}": coalesce(
                    lag(value).over(within_slice), "_carry.previous"
                ),
                f"next_{name}": coalesce(lead(value).over(within_slice), "_carry.next"),
            }
        )
        return replace(self, sliced=rows.drop("_carry"), is_dealt=True)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _compute_range_boundaries(keys: DataFrame) -> tuple[Column, int]:
    """Sample boundaries that split the keys evenly; return a sorted constant array and its size."""
    num_slices = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = num_slices * _SAMPLES_PER_SLICE
    sample = keys.sample(min(1.0, sample_size / max(keys.count(), 1)), seed=0)
    sorted_sample = sample.sort("key").limit(2 * sample_size).select(to_json("key"))
    sampled_keys = [key for (key,) in sorted_sample.collect()]
    step = max(1, math.ceil(len(sampled_keys) / num_slices))
    bounds = sampled_keys[step::step]
    key_type = keys.schema["key"].dataType
    return from_json(lit(f"[{','.join(bounds)}]"), ArrayType(key_type)), len(bounds)


def sort_groups(rows: DataFrame, order: Order, by: Sequence[str] = ()) -> SortedGroups:
    """Assign rows to slices by group and ascending ``order``; negate a number to sort descending.

    ``order`` should be unique within a group, as ties cannot be split across slices.
    """
    materialized, order = materialize(rows), tuple(map(as_column, order))
    group = struct(lit(0), *by)
    key = struct(
        group.alias("group"), *[col.alias(f"_{i}") for i, col in enumerate(order)]
    )
    bounds, num_bounds = _compute_range_boundaries(
        materialized.select(key.alias("key"))
    )

    # Binary search with one projection per step, since Spark has no codegen for lambdas.
    sliced = materialized.withColumn(_SLICE, lit(0))
    for bit in reversed(range(num_bounds.bit_length())):
        at_or_above_bound = key >= get(bounds, F.col(_SLICE) + (1 << bit) - 1)
        sliced = sliced.withColumn(
            _SLICE, F.col(_SLICE) + when(at_or_above_bound, 1 << bit).otherwise(0)
        )
    lower, upper = (get(bounds, F.col(_SLICE) + offset)["group"] for offset in (-1, 0))
    return SortedGroups(
        sliced, tuple(by), order, num_bounds + 1, (lower == group) | (upper == group)
    )


def with_running_sums(
    rows: DataFrame,
    order: Order,
    values: Mapping[str, Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each value within the ``by`` groups."""
    return sort_groups(rows, order, by).with_running_sums(values).rows()


def with_row_number(rows: DataFrame, order: Order, name: str) -> DataFrame:
    """Add a global 1-based row number in the given order, using a single shuffle."""
    sliced = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(_SLICE, spark_partition_id())
        .withColumn(_ROW, monotonically_increasing_id().bitwiseAND(_ROW_BITS))
    )
    slice_sizes = dict(sliced.groupBy(_SLICE).count().collect())
    counts = (slice_sizes.get(index, 0) for index in range(max(slice_sizes, default=0)))
    offsets = typed_literal(
        list(itertools.accumulate(counts, initial=1)), "array<bigint>"
    )
    return sliced.withColumn(name, offsets[F.col(_SLICE)] + F.col(_ROW)).drop(
        _SLICE, _ROW
    )


def with_tile(
    rows: DataFrame, order: Order, num_tiles: int, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Assign row i (0-based) of each n-row group to tile ``1 + num_tiles * i // n``."""
    numbered = with_row_number(rows, [*by, *order], "_position")
    if by:
        group_ranges = numbered.groupBy(*by).agg(
            F.min("_position").alias("_first"), count("*").alias("_size")
        )
        numbered = null_safe_join(
            numbered, broadcast_if_small(materialize(group_ranges)), by
        )
    else:
        numbered = numbered.withColumns(
            {"_first": lit(1), "_size": lit(numbered.count())}
        )
    tile = 1 + integer_divide(
        num_tiles * (F.col("_position") - F.col("_first")), "_size"
    )
    return numbered.withColumn(name, tile.cast("int")).drop(
        "_position", "_first", "_size"
    )


def with_rank(
    rows: DataFrame, value: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Rank each group by descending value. As in SQL ``RANK``, ties share a rank and leave gaps."""
    rows = materialize(rows)
    tie_counts = rows.groupBy(*by, value).agg(count("*").alias("ties"))
    cumulative = with_running_sums(tie_counts, [-F.col(value)], {"ties": "ties"}, by)
    ranks = cumulative.select(
        *by, value, (F.col("running_ties") - F.col("ties") + 1).alias(name)
    )
    return null_safe_join(rows, ranks, [*by, value])
