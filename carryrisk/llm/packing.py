"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

A document is split only if it exceeds the sequence capacity. Pieces are hash-partitioned into
shards of bounded size, so a large source or cluster is spread across all shards, and each shard
is packed in decreasing length order. Pieces in underfilled bins are then repartitioned by source
and repacked, so they can be combined with pieces from other shards.
"""

from __future__ import annotations

import functools
import math
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from carryrisk.functions.numbers import integer_divide
from carryrisk.llm.columns import bind, word_count, words
from carryrisk.llm.rows import deduplicate_by_id
from carryrisk.operators.joins import null_safe_join
from carryrisk.workspace import materialize

CAPACITY = 2048
_TIE_BREAK_COLUMNS = ("cluster", "doc_id", "source", "copy", "start")
_PIECE_COLUMNS = ("doc_id", "source", "cluster", "copy", "start", "length")
# A bin is underfilled if it uses less than this fraction of its capacity.
_MIN_FILL_RATIO = 0.99
# Large sources are salted into groups, about this many per shard, to avoid skew.
_GROUPS_PER_SHARD = 8


class _Bin(NamedTuple):
    """An open sequence, ordered by remaining capacity. ``sources`` and ``clusters`` are bitmaps."""

    room: int
    number: int = 0
    sources: int = 0
    clusters: int = 0


def best_fit(
    pieces: Iterable[tuple[int, object, object]], capacity: int, max_sources: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin id and offset for each ``(length, source, cluster)``, in input order.

    Each piece goes into the fullest bin that can fit it, does not already contain its cluster and
    would not exceed ``max_sources``. If there is no such bin, a new one is opened.
    """
    open_bins, n_bins = [], 0
    source_bits, cluster_bits = {}, {None: 0}
    for length, source, cluster in pieces:
        source_bit = source_bits.setdefault(source, 1 << len(source_bits))
        cluster_bit = cluster_bits.setdefault(cluster, 1 << len(cluster_bits))
        for idx in range(bisect_left(open_bins, _Bin(length)), len(open_bins)):
            remaining, bin_id, sources, clusters = open_bins[idx]
            if (
                not clusters & cluster_bit
                and (sources | source_bit).bit_count() <= max_sources
            ):
                del open_bins[idx]
                break
        else:
            remaining, bin_id, sources, clusters = _Bin(capacity, n_bins)
            n_bins += 1
        yield bin_id, capacity - remaining
        if remaining > length:
            updated_bin = _Bin(
                remaining - length, bin_id, sources | source_bit, clusters | cluster_bit
            )
            insort(open_bins, updated_bin)


def _split_into_pieces(items: DataFrame, capacity: int, batch_size: int) -> DataFrame:
    """Explode items into numbered copies, ``batch_size`` at a time, and split at ``capacity``."""
    last_copy = col("copies") - 1
    size = col("size")
    copy_ids = sequence("first", least(col("first") + batch_size - 1, last_copy))
    starts = sequence(lit(0), greatest(size - 1, lit(0)), lit(capacity))
    return (
        items.withColumn("first", explode(sequence(lit(0), last_copy, lit(batch_size))))
        .repartition("doc_id", "cluster", "first")
        .withColumn("copy", explode(copy_ids))
        .withColumn("start", explode(starts))
        .withColumn("length", least(size - col("start"), lit(capacity)))
        .select(*_PIECE_COLUMNS)
    )


def _pack_shards(pieces: DataFrame, capacity: int, max_sources: int) -> DataFrame:
    """Pack each ``shard`` independently, flagging pieces in underfilled bins as ``loose``."""

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            *((name, "ascending") for name in _TIE_BREAK_COLUMNS),
        ]
        shard = shard.drop_columns("shard").sort_by(sort_keys)
        rows = list(
            zip(*(shard[name].to_pylist() for name in ("length", "source", "cluster")))
        )
        assignments = list(
            best_fit((piece for piece in rows if piece[0]), capacity, max_sources)
        )
        bin_sizes = {
            bin_id: offset + piece[0]
            for (bin_id, offset), piece in zip(assignments, rows)
        }
        base_bin_id = key[0].as_py() << 32
        null_padding = [None] * (len(shard) - len(assignments))
        bin_ids = pa.array(
            [base_bin_id + bin_id for bin_id, _ in assignments] + null_padding,
            pa.int64(),
        )
        offsets = pa.array(
            [offset for _, offset in assignments] + null_padding, pa.int64()
        )
        is_underfilled = [
            bin_sizes[bin_id] < _MIN_FILL_RATIO * capacity for bin_id, _ in assignments
        ] + null_padding
        shard = shard.append_column("bin_id", bin_ids).append_column(
            "bin_offset", offsets
        )
        return shard.append_column(
            "loose", pa.array(is_underfilled, pa.bool_()).fill_null(False)
        )

    output_schema = StructType([pieces.schema[name] for name in _PIECE_COLUMNS])
    output_schema.add("bin_id", "long").add("bin_offset", "long").add(
        "loose", "boolean"
    )
    return (
        pieces.select(*_PIECE_COLUMNS, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, output_schema)
    )


def _shard_by_source(
    pieces: DataFrame, shard_ids: range, shard_pieces: int
) -> DataFrame:
    """Assign each piece a ``shard``, colocating small sources and salting large ones."""
    n_groups = ceil(count("*") * _GROUPS_PER_SHARD / shard_pieces).alias("groups")
    salt = pmod(xxhash64(*_PIECE_COLUMNS), col("groups"))
    shard_id = shard_ids.start + pmod(xxhash64("source", salt), lit(len(shard_ids)))
    group_counts = pieces.groupBy("source").agg(n_groups)
    return null_safe_join(pieces, group_counts, ["source"]).withColumn(
        "shard", shard_id
    )


def _repack(
    packed: DataFrame,
    pack_fn: Callable[[DataFrame], DataFrame],
    shard_ids: range,
    shard_pieces: int,
) -> DataFrame:
    """Repack underfilled bins across shards, repeating while their piece count at least halves.

    A pass is kept only if it reduces the bin count. Each pass uses new shard ids to keep bin ids
    unique.
    """
    finalized = []
    prev_n_pieces = math.inf
    bin_count_expr = count_if(col("bin_offset") == 0)
    packed = materialize(packed)
    while len(shard_ids) > 1:
        underfilled = packed.filter("loose")
        n_pieces, n_bins = underfilled.agg(count("*"), bin_count_expr).first()
        if n_bins < 2 or 2 * n_pieces > prev_n_pieces:
            break
        shard_ids = range(shard_ids.stop, shard_ids.stop + n_pieces // shard_pieces + 1)
        repacked = materialize(
            pack_fn(_shard_by_source(underfilled, shard_ids, shard_pieces))
        )
        if repacked.agg(bin_count_expr).first()[0] >= n_bins:
            break
        finalized.append(packed.filter(~col("loose")))
        packed, prev_n_pieces = repacked, n_pieces
    return functools.reduce(DataFrame.union, finalized, packed)


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    max_sources: int = 4,
    size: Column | None = None,
    cluster: Column | None = None,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``source``, ``text``) so every word is in exactly one sequence.

    Returns one row per piece: ``doc_id``, ``source``, ``cluster``, ``copy``, its ``start`` and
    ``length`` in the document, and its ``bin_id`` and ``bin_offset``. A bin holds at most
    ``capacity`` words, ``max_sources`` sources and one piece per duplicate cluster. Pass ``size``
    to use token counts instead of word counts, and ``cluster`` to use near-duplicate components
    instead of exact duplicates. Each task packs about ``shard_pieces`` pieces at a time.

    Null or empty text produces one zero-length piece with no bin. Null is treated as a separate
    source, null clusters never conflict, and null ids are packed normally. Duplicate rows are all
    packed and numbered by ``copy``. Ties are broken by cluster and id, so the result is
    independent of partitioning. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if min(capacity, max_sources, shard_pieces) < 1:
        raise ValueError("capacity, max_sources and shard_pieces must be positive")
    size = greatest(word_count("text") if size is None else size, lit(0)).cast("long")
    cluster = xxhash64("text") if cluster is None else cluster
    items = materialize(
        docs.groupBy(
            "doc_id", "source", cluster.alias("cluster"), size.alias("size")
        ).agg(count("*").alias("copies"))
    )
    estimated_pieces = items.agg(
        F.sum(col("copies") * (integer_divide("size", lit(capacity)) + 1))
    ).first()[0]
    n_shards = (estimated_pieces or 0) // shard_pieces + 1
    shard_id = pmod(xxhash64(*_TIE_BREAK_COLUMNS), lit(n_shards))
    pack_fn = functools.partial(
        _pack_shards, capacity=capacity, max_sources=max_sources
    )
    packed = pack_fn(
        _split_into_pieces(items, capacity, shard_pieces).withColumn("shard", shard_id)
    )
    if n_shards > 1:
        packed = _repack(packed, pack_fn, range(n_shards), shard_pieces)
    return packed.drop("loose")


def build_sequence_texts(
    docs: DataFrame,
    pieces: DataFrame,
    capacity: int = CAPACITY,
    separator: str = "\n\n",
) -> DataFrame:
    """Build each sequence's text, returning ``bin_id``, ``doc_ids``, ``n_words`` and ``text``.

    ``pieces`` must have been packed by word count with the same ``capacity``. Words are joined
    with single spaces. Documents are deduplicated by id, keeping the text that sorts last. Pieces
    with a null id contribute no text.
    """

    def split_tokens(tokens: Column) -> Column:
        def build_piece(start: Column) -> Column:
            piece_text = array_join(F.slice(tokens, start + 1, capacity), " ")
            return struct(start.alias("start"), piece_text.alias("part"))

        return transform(sequence(lit(0), F.size(tokens), lit(capacity)), build_piece)

    texts = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text").dropna(
        subset="doc_id"
    )
    piece_texts = texts.select("doc_id", inline(bind(words("text"), split_tokens)))
    sorted_pieces = sort_array(collect_list(struct("bin_offset", "doc_id", "part")))
    return (
        null_safe_join(
            pieces.filter(col("bin_id").isNotNull()), piece_texts, ["doc_id", "start"]
        )
        .groupBy("bin_id")
        .agg(
            sorted_pieces["doc_id"].alias("doc_ids"),
            F.sum("length").alias("n_words"),
            array_join(sorted_pieces["part"], separator).alias("text"),
        )
    )
