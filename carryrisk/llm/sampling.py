"""Bounded, deterministic sampling for fitting the small models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from carryrisk.functions.literals import create_literal_df
from carryrisk.operators.joins import broadcast_if_small, null_safe_join
from carryrisk.workspace import materialize

NUM_FOLDS = 5
_HASH_RANGE = 2**52


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% hold-out set, which no model is trained on."""
    return crc32(col(id_col).cast("string")) % NUM_FOLDS == 0


def uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return pmod(hash_value, lit(_HASH_RANGE)) / _HASH_RANGE


def sample_by_hash(df: DataFrame, key_col: str, limit: int, seed: int = 0) -> DataFrame:
    """Sample up to ``limit`` rows, taking those with the lowest hash of ``key_col``.

    Rows are pre-filtered so the total sent to the top-k sort stays on the order of ``limit``.
    """
    sort_key = uniform(xxhash64(lit(seed), key_col))
    return (
        df.filter(sort_key * df.count() < 2 * limit + 100)
        .orderBy(sort_key, key_col)
        .limit(limit)
    )


@dataclass(frozen=True)
class TextSampleLimits:
    """Limits on the count and total byte size of a training sample of untruncated texts."""

    max_texts: int = 4000
    max_bytes: int = 32 << 20
    seed: int = 0

    def collect(
        self, examples: DataFrame, balanced: bool = False
    ) -> tuple[list[str], list]:
        """Collect the texts and labels of a seeded sample of distinct ``(text, label)`` rows.

        Null texts and labels are dropped, and texts that exceed the remaining byte budget are
        skipped. If ``balanced``, labels are sampled equally, up to the texts available for each.
        """
        examples = examples.dropna(subset=["text", "label"]).select(
            xxhash64(lit(self.seed), "text", "label").alias("draw"), "text", "label"
        )
        candidates = materialize(
            examples.select(
                "draw", "label", octet_length("text").alias("bytes")
            ).distinct()
        )
        if balanced:
            label_counts = materialize(candidates.groupBy("label").count())
            candidates = null_safe_join(
                candidates, broadcast_if_small(label_counts), ["label"]
            )
        approx_rank = uniform(col("draw")) * (
            col("count") if balanced else candidates.count()
        )
        top_candidates = candidates.filter(
            approx_rank < 2 * self.max_texts + 100
        ).orderBy(approx_rank, "draw")

        selected, remaining_bytes = [], self.max_bytes
        for row_hash, size in (
            top_candidates.limit(self.max_texts).select("draw", "bytes").collect()
        ):
            if size <= remaining_bytes:
                selected.append({"draw": row_hash})
                remaining_bytes -= size
        selected_df = broadcast(
            create_literal_df(examples.sparkSession, selected, "draw long")
        )
        sample = (
            examples.join(selected_df, "draw", "left_semi")
            .distinct()
            .toArrow()
            .sort_by("draw")
        )
        return sample["text"].to_pylist(), sample["label"].to_pylist()
