"""Detect near-duplicate texts with an inverted-index join on MinHash signature coordinates.

1. Texts with identical shingle sets are deduplicated to one representative.
2. Each representative is indexed by all its coordinate-value pairs. Two signatures that agree on
   enough coordinates must share one of their rarest pairs, so only that prefix of postings is
   kept (prefix filtering).
3. Posting lists with the same head (highest-ranked text) are grouped into a cell, so a text is
   shuffled once per cell rather than once per list or candidate pair. Within a cell, collisions
   are counted and candidates are verified against the full shingle sets.
4. Large cells are split into blocks that each include the head, which links most large duplicate
   clusters in linear time. Texts left outside the cell's largest component are then compared
   with all the others, tile by tile. Posting lists are never truncated, and only a spanning
   forest is written instead of all matching pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from carryrisk.llm.graph import connected_components
from carryrisk.llm.hashing import iter_chunks
from carryrisk.llm.minhash_block import COORDINATE_MASK, BlockIndex, SimilarityConfig
from carryrisk.llm.rows import limit_arrow_batches, deduplicate_by_id
from carryrisk.llm.tiles import map_tiles, with_tiles
from carryrisk.operators.joins import broadcast_if_small, null_safe_join
from carryrisk.workspace import materialize

# Block size in slots. Each text uses one slot per BYTES_PER_SLOT bytes, rounded up.
BLOCK_SLOTS = 128
BYTES_PER_SLOT = 16_384


def _compute_sketch(text: Column, similarity: SimilarityConfig) -> Column:
    @arrow_udf("n_shingles long, fingerprint binary, signature array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, fingerprints, signatures = [], [], []
        for chunk in iter_chunks(texts):
            shingle_sets = similarity.shingle_sets(chunk.to_pylist())
            sizes.append(shingle_sets.sizes())
            fingerprints += [
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets.lists()
            ]
            signatures += list(similarity.signatures(shingle_sets))
        return pa.StructArray.from_arrays(
            [
                np.concatenate(sizes),
                fingerprints,
                pa.array(signatures, pa.list_(pa.int64())),
            ],
            ["n_shingles", "fingerprint", "signature"],
        )

    return sketch(text)


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return ``(doc_id, original)`` for texts whose shingle set also occurs under a smaller id."""
    duplicate_groups = (
        sketches.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("original"), count("*").alias("texts"))
        .filter(col("texts") > 1)
    )
    duplicates = null_safe_join(
        sketches.select("doc_id", "fingerprint"),
        duplicate_groups,
        ["fingerprint"],
        "inner",
    )
    return duplicates.filter(col("doc_id") != col("original")).select(
        "doc_id", "original"
    )


def _build_prefixes(sketches: DataFrame, min_collisions: int) -> DataFrame:
    """Return each text's shared posting keys, excluding the ``min_collisions - 1`` most frequent.

    ``rank`` is highest for the text with the fewest unique keys, which is the likely source of
    its near-duplicates.
    """
    postings = sketches.select("doc_id", explode("signature").alias("key"))
    shared_keys = postings.groupBy("key").count().filter(col("count") > 1)
    key_counts = col("lists")
    return (
        null_safe_join(postings, shared_keys, ["key"], "inner")
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("count", "key"))).alias("lists"))
        .filter(size(key_counts) >= min_collisions)
        .select(
            "doc_id",
            struct(size(key_counts), key_counts[0]["count"], "doc_id").alias("rank"),
            F.slice(key_counts["key"], 1, size(key_counts) - min_collisions + 1).alias(
                "prefix"
            ),
        )
    )


def _assign_cells(prefixes: DataFrame) -> DataFrame:
    """Return ``(cell, doc_id, prefix)``: head id, member id and its coordinates in that cell."""
    postings = prefixes.select("doc_id", "rank", explode("prefix").alias("key"))
    heads = (
        postings.groupBy("key")
        .agg(F.max("rank")["doc_id"].alias("cell"), count("*").alias("texts"))
        .filter(col("texts") > 1)
    )
    coordinate = col("key").bitwiseAND(COORDINATE_MASK).cast("short")
    return (
        null_safe_join(postings.drop("rank"), heads, ["key"], "inner")
        .groupBy("cell", "doc_id")
        .agg(collect_list(coordinate).alias("prefix"))
    )


def _search_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(node, other)`` edges between the labels of near-duplicate texts in each tile."""
    min_collisions = similarity.min_collisions()

    def find_edges(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        blocks = tile["block"].to_numpy()
        merged = BlockIndex(tile["text"].to_pylist(), similarity, min_collisions).merge(
            labels,
            tile["prefix"].to_pylist(),
            second=int(np.searchsorted(blocks, blocks[-1])),
        )
        return pa.table(
            {"node": labels[merged != labels], "other": merged[merged != labels]}
        )

    tile_key = ["cell", "low", "high"]
    head_first = col("doc_id") != col("cell")
    rows = tiles.select(*tile_key, "block", "doc_id", "label", "prefix", "text")
    return map_tiles(
        rows,
        tile_key,
        ["block", head_first, "doc_id"],
        find_edges,
        "node long, other long",
    )


def _hash_to_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("cell", "doc_id"), n_blocks)


def _assign_blocks(members: DataFrame, split_cells: DataFrame) -> DataFrame:
    """Assign each member to one block of its cell and replicate the head to every block."""
    n_blocks = coalesce("blocks", lit(1))
    block_ids = when(
        col("doc_id") == col("cell"), sequence(lit(0), n_blocks - 1)
    ).otherwise(array(_hash_to_block(n_blocks)))
    return (
        null_safe_join(members, split_cells, ["cell"])
        .withColumn("block", explode(block_ids))
        .withColumns(
            {"low": col("block"), "high": col("block"), "label": col("doc_id")}
        )
    )


def _build_candidate_tiles(
    members: DataFrame, components: DataFrame, block_slots: int
) -> DataFrame:
    """Build tiles that pair texts outside a cell's largest component with all other members."""
    labelled = materialize(
        null_safe_join(
            members, components.toDF("doc_id", "root"), ["doc_id"]
        ).withColumn("label", coalesce("root", "doc_id"))
    )
    layouts = (
        labelled.groupBy("cell", "label")
        .agg(F.sum("slots").alias("slots"))
        .groupBy("cell")
        .agg(
            F.max(struct("slots", "label"))["label"].alias("main"),
            ceil(F.max("slots") / block_slots).alias("main_blocks"),
            ceil((F.sum("slots") - F.max("slots")) / block_slots).alias("stray_blocks"),
        )
        .filter(col("stray_blocks") > 0)
    )
    main_blocks = col("main_blocks")
    other_blocks = col("stray_blocks")
    outside_main = col("label") != col("main")
    block = when(outside_main, _hash_to_block(other_blocks)).otherwise(
        other_blocks + _hash_to_block(main_blocks)
    )
    assigned = null_safe_join(labelled, layouts, ["cell"], "inner").withColumn(
        "block", block
    )
    return with_tiles(
        assigned, when(outside_main, other_blocks + main_blocks).otherwise(other_blocks)
    )


def _find_cell_components(
    members: DataFrame, similarity: SimilarityConfig, block_slots: int
) -> DataFrame:
    """Return connected components ``(node, root)`` over all edges in the materialized cells."""
    block_counts = members.groupBy("cell").agg(
        ceil(F.sum("slots") / block_slots).alias("blocks")
    )
    split_cells = materialize(block_counts.filter(col("blocks") > 1))
    lookup = broadcast_if_small(split_cells)
    components = connected_components(
        _search_tiles(_assign_blocks(members, lookup), similarity)
    )
    if not split_cells.count():
        return components
    tiles = _build_candidate_tiles(
        null_safe_join(members, lookup, ["cell"], "inner"), components, block_slots
    )
    cross_block_edges = materialize(_search_tiles(tiles, similarity))
    if not cross_block_edges.count():
        return components
    return connected_components(cross_block_edges.union(components))


def _cluster_texts(
    docs: DataFrame, similarity: SimilarityConfig, block_slots: int
) -> DataFrame:
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    sketched = texts.select(
        "doc_id", _compute_sketch(col("text"), similarity).alias("sketch")
    )
    sketches = materialize(sketched.select("doc_id", "sketch.*"))
    valid_sketches = sketches.filter(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )
    exact_duplicates = broadcast_if_small(
        materialize(_find_exact_duplicates(valid_sketches))
    )
    unique_sketches = valid_sketches.join(exact_duplicates, "doc_id", "left_anti")

    cells = materialize(
        _assign_cells(
            materialize(_build_prefixes(unique_sketches, similarity.min_collisions()))
        )
    )
    members = texts.join(broadcast_if_small(cells), "doc_id").withColumn(
        "slots", ceil(octet_length("text") / BYTES_PER_SLOT)
    )
    components = _find_cell_components(materialize(members), similarity, block_slots)

    nodes = null_safe_join(
        sketches.select("doc_id", "n_shingles"), exact_duplicates, ["doc_id"]
    ).withColumn("node", coalesce("original", "doc_id"))
    component_id = coalesce("root", "node")
    return null_safe_join(nodes, components, ["node"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_slots: int = BLOCK_SLOTS,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest integer id in the connected component, and that document is
    marked as kept. ``block_slots`` limits the work per task and does not affect the result.

    Texts are compared in full, regardless of length. A text shorter than the shingle width counts
    as one shingle. Rows with a null id, null text or no words are never matched and always kept.
    Rows are deduplicated by id, keeping the text that sorts last. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    return _cluster_texts(texts, similarity, block_slots)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all columns, for each document :func:`find_near_duplicates` keeps."""
    unique_docs = deduplicate_by_id(docs, "doc_id", "text")
    clusters = _cluster_texts(unique_docs, similarity, BLOCK_SLOTS)
    duplicate_ids = materialize(clusters.filter(~col("kept")).select("doc_id"))
    return unique_docs.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    ).select(unique_docs["*"])
