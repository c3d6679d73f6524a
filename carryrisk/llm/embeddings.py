"""Near-duplicate embedding detection using multi-index hashing over learned binary codes.

Identical vectors are deduplicated to one representative. The hash tables store only codes; a
vector is joined back to a bucket only if it has a candidate there within the Hamming radius.
Candidates are reranked by the cosine similarity of the original vectors. A pair is counted only in
the first table where it collides, so edges are counted without being materialised. Oversized
buckets are searched exhaustively in tiles, each a pair of blocks.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    expr,
    forall,
    lit,
    pmod,
    posexplode,
    size,
    xxhash64,
    zeroifnull,
)

from carryrisk.functions.literals import typed_literal
from carryrisk.llm.binary_codes import (
    BinaryEncoder,
    HammingTables,
    fit_binary_encoder,
    plan_hamming_tables,
    normalize_rows,
)
from carryrisk.llm.graph import connected_components
from carryrisk.llm.rows import deduplicate_by_id
from carryrisk.llm.sampling import sample_by_hash
from carryrisk.llm.tiles import map_tiles, with_tiles
from carryrisk.operators.joins import broadcast_if_small, null_safe_join
from carryrisk.workspace import materialize

_BUCKET_KEY = ["label", "dimensions", "table", "key"]
_TILE_KEY = [*_BUCKET_KEY, "low", "high"]
_MIN_BITS = 4


@dataclass(frozen=True)
class SearchConfig:
    """Similarity search settings.

    ``cosine`` is the similarity threshold, and ``recall`` is the target recall for pairs exactly
    at it. The encoder is fitted on at most ``sample_size`` vectors. Substrings are sized to give
    about ``bucket_size`` vectors per bucket for the largest label. Each task compares two blocks
    of about ``block_size`` vectors.
    """

    cosine: float = 0.93
    recall: float = 0.995
    sample_size: int = 4096
    bucket_size: int = 128
    block_size: int = 256
    seed: int = 0


def _units(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert Arrow lists to a matrix of unit vectors, zero-padded to ``dimensions``."""
    matrix = np.zeros((len(vectors), dimensions))
    has_value = (
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return normalize_rows(matrix)


def _label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node reachable through the edges ``(left, right)``."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _candidates(tile: pa.Table, tables: HammingTables) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each candidate pair. The tile must be sorted by block."""
    blocks = tile["block"].to_numpy()
    low_rows, high_rows = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    codes = (
        pc.list_flatten(tile["code"]).to_numpy().view(np.uint64).reshape(len(tile), -1)
    )
    return tables.candidates(codes, low_rows, high_rows, tile["table"][0].as_py())


def _filter_candidates(tile: pa.Table, tables: HammingTables) -> pa.Table:
    """Filter a tile of codes to the rows that belong to a candidate pair."""
    left, right = _candidates(tile, tables)
    return tile.filter(
        np.bincount(np.concatenate((left, right)), minlength=len(tile)) > 0
    )


def _rerank(tile: pa.Table, tables: HammingTables, cosine: float) -> pa.Table:
    """Verify candidates by exact cosine and return each match's root and degree within the tile."""
    left, right = _candidates(tile, tables)
    unit_vectors = _units(tile["embedding"], tile["dimensions"][0].as_py())
    is_match = (unit_vectors @ unit_vectors.T)[left, right] >= cosine
    left, right = left[is_match], right[is_match]

    ids = tile["vec_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.zeros(len(ids), np.int64)
    np.add.at(degrees, left, copies[right])
    np.add.at(degrees, right, copies[left])
    roots = ids[_label_components(len(ids), left, right)]
    return pa.table({"node": ids, "other": roots, "links": degrees}).filter(degrees > 0)


def _build_code_tiles(
    unique_vectors: DataFrame,
    encoder: BinaryEncoder,
    tables: HammingTables,
    block_size: int,
) -> DataFrame:
    """Bucket each vector's code in every table and replicate it to each tile of its block."""

    @arrow_udf("array<long>")
    def encode(vectors: pa.Array) -> pa.Array:
        codes = encoder.encode(_units(vectors, len(encoder.centre)))
        return pa.array(list(codes.view(np.int64)), pa.list_(pa.int64()))

    encoded = unique_vectors.select(
        "vec_id", "label", "dimensions", encode("embedding").alias("code")
    )
    masks = typed_literal(tables.masks.view(np.int64).tolist(), "array<array<long>>")
    word_indices = range(tables.masks.shape[1])
    postings = (
        materialize(encoded)
        .select("*", posexplode(masks).alias("table", "mask"))
        .withColumn(
            "key", xxhash64(*(expr(f"code[{n}] & mask[{n}]") for n in word_indices))
        )
        .drop("mask")
    )
    block_counts = postings.groupBy(_BUCKET_KEY).agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    oversized_buckets = broadcast_if_small(
        materialize(block_counts.filter(col("blocks") > 1))
    )
    n_blocks = coalesce("blocks", lit(1))
    joined = null_safe_join(postings, oversized_buckets, _BUCKET_KEY)
    tiles = with_tiles(
        joined.withColumn("block", pmod(xxhash64("vec_id"), n_blocks)), n_blocks
    )
    return tiles.select(*_TILE_KEY, "block", "vec_id", "code")


def _find_similarity_edges(
    unique_vectors: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return ``(node, other, links)``: each matched vector with its per-tile root and degree."""
    group_sizes = unique_vectors.groupBy("label", "dimensions").count()
    max_group_size, dimensions = group_sizes.agg(
        F.max("count"), F.max("dimensions")
    ).first()
    if max_group_size is None:
        return unique_vectors.select("vec_id", "vec_id", "copies").toDF(
            "node", "other", "links"
        )
    sample_df = sample_by_hash(
        unique_vectors, "vec_id", config.sample_size, config.seed
    )
    sample = _units(sample_df.select("embedding").toArrow()["embedding"], dimensions)
    encoder = fit_binary_encoder(sample, config.seed)
    bits = max(_MIN_BITS, math.ceil(math.log2(max_group_size / config.bucket_size)))
    tables = plan_hamming_tables(
        encoder, sample, config.cosine, bits, config.recall, config.seed
    )

    tiles = _build_code_tiles(unique_vectors, encoder, tables, config.block_size)
    sort_keys = ["block", "vec_id"]
    filter_tile = functools.partial(_filter_candidates, tables=tables)
    candidates = materialize(
        map_tiles(tiles, _TILE_KEY, sort_keys, filter_tile, tiles.schema)
    )
    vectors = unique_vectors.select("vec_id", "embedding", "copies")
    with_vectors = vectors.join(broadcast_if_small(candidates), "vec_id")
    rerank = functools.partial(_rerank, tables=tables, cosine=config.cosine)
    return map_tiles(
        with_vectors, _TILE_KEY, sort_keys, rerank, "node long, other long, links long"
    )


def find_embedding_duplicates(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``vectors`` has an integer ``vec_id``, an ``embedding`` and a ``label``. Vectors with the same
    label and length are linked if they are a candidate pair and their float64 cosine similarity
    meets the threshold. ``component_id`` is the smallest id in the connected component; that
    vector is kept.

    A vector has no links and is kept if it is null, empty or zero, contains a null or non-finite
    value, or has a null label or id. Identical vectors are linked. Rows that share an id are
    deduplicated to the greatest vector. Other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    if not 0 < config.cosine <= 1 or not 0 < config.recall <= 1:
        raise ValueError("cosine and recall must be above 0 and at most 1")
    vectors = vectors.select(col("vec_id").cast("long"), "embedding", "label")
    vectors = deduplicate_by_id(vectors, "vec_id", "embedding")
    valid_vectors = vectors.dropna().filter(
        forall("embedding", lambda x: F.abs(x) < math.inf)
        & exists("embedding", lambda x: x != 0)
    )
    unique_vectors = materialize(
        valid_vectors.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
        .withColumn("dimensions", size("embedding"))
    )
    edges = materialize(_find_similarity_edges(unique_vectors, config))
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))

    duplicate_groups = unique_vectors.filter(col("copies") > 1).withColumnRenamed(
        "vec_id", "original"
    )
    exact_duplicates = null_safe_join(
        valid_vectors, duplicate_groups, ["label", "embedding"], "inner"
    )
    nodes = null_safe_join(
        vectors.select("vec_id"),
        exact_duplicates.select("vec_id", "original", "copies"),
        ["vec_id"],
    ).withColumn("node", coalesce("original", "vec_id"))
    nodes = null_safe_join(
        null_safe_join(nodes, degrees, ["node"]), connected_components(edges), ["node"]
    )
    component_id = coalesce("root", "node")
    return nodes.select(
        "vec_id",
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
