"""Resample sources to target weights using capped water-filling.

The word budget is allocated in proportion to source weights, with each source capped at
``max_epochs`` epochs. Each target is met with full epochs plus a seeded sample of the source.
Only ids and sizes are shuffled: each document's copy count is derived from its source's quota.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from carryrisk.functions.literals import typed_literal
from carryrisk.llm.columns import word_count
from carryrisk.llm.rows import unique_column_name
from carryrisk.operators.joins import broadcast_if_small, null_safe_join
from carryrisk.operators.ordering import with_row_number, with_running_sums
from carryrisk.workspace import materialize


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = with_row_number(sources, [col("source").asc_nulls_last()], "place")
    weight_idx = ((col("place") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        typed_literal(list(weights), "array<double>")[weight_idx].alias("weight"),
    )


def allocate_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column to a materialized DataFrame with ``source_size`` and ``weight``.

    The budget is ``share`` times the total size. Sources that reach ``max_epochs`` are capped and
    the remainder is redistributed by weight until no more sources hit their cap. Any budget above
    the sum of all caps is left unallocated.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        total_size, capped_size, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = max(scale, (share * total_size - capped_size) / uncapped_weight)
        prev_n_capped = n_capped


def _aggregate_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    return null_safe_join(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        valid_weights.groupBy("source").agg(F.max(weight).alias("weight")),
        ["source"],
    ).fillna(0.0, ["weight"])


def _compute_quotas(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's full ``epochs`` and ``last_draw``, the inclusive partial-epoch cutoff.

    Documents are sampled in ``draw`` (hash) order while each brings the total closer to the target.
    """
    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    quotas = targets.withColumn("epochs", epochs)
    remainder = col("target") - col("epochs") * col("source_size")
    partial_epochs = quotas.select("source", remainder.alias("missing")).filter(
        col("missing") > 0
    )
    candidates = null_safe_join(
        doc_sizes, broadcast_if_small(partial_epochs), ["source"], "inner"
    )
    cutoffs = (
        with_running_sums(candidates, ["draw"], {"size": "size"}, by=["source"])
        .filter(col("running_size") - col("size") / 2 < col("missing"))
        .groupBy("source")
        .agg(F.max("draw").alias("last_draw"))
    )
    return null_safe_join(quotas, cutoffs, ["source"])


@dataclass(frozen=True)
class MixturePlan:
    """Documents and their materialized per-source quotas. Create with :func:`plan_mixture`."""

    docs: DataFrame
    quotas: DataFrame
    size: Column
    draw: Column

    def _with_quota(self, quota_col: str) -> tuple[DataFrame, Column]:
        """Return the documents with their quota in struct ``quota_col``, and a copy count column."""
        quota = col(quota_col)
        quotas = broadcast_if_small(self.quotas.select(struct("*").alias(quota_col)))
        joined = self.docs.join(quotas, col("source").eqNullSafe(quota["source"]))
        return joined, quota["epochs"] + when(
            self.draw <= quota["last_draw"], 1
        ).otherwise(0)

    def decisions(self) -> DataFrame:
        """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` to every document."""
        quota_col = unique_column_name(self.docs, "quota")
        joined, copies = self._with_quota(quota_col)
        quota_fields = {
            field: col(quota_col)[field] for field in ("source_size", "target")
        }
        return (
            joined.withColumns({"size": self.size, **quota_fields, "copies": copies})
            .withColumn("taken", col("copies") * col("size"))
            .drop(quota_col)
        )

    def documents(self) -> DataFrame:
        """Return the resampled dataset, with each row emitted unchanged once per planned copy."""
        quota_col = unique_column_name(self.docs, "quota")
        joined, copies = self._with_quota(quota_col)
        repeats = explode(array_repeat(lit(0), copies.cast("int")))
        return joined.withColumn(quota_col, repeats).drop(quota_col)


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
) -> MixturePlan:
    """Plan each document's copy count for a mixture of ``share`` times the corpus size.

    ``docs`` requires ``doc_id`` and ``source``; ``size`` defaults to the word count of ``text``.
    ``weights`` requires ``source`` and ``weight``. Each source's sample is within half a document
    of its target, deterministic for a given seed and independent of partitioning.

    Null is treated as a separate source. Sources with no positive finite weight or no words get
    no copies. If a source has several weights, the maximum is used. Null or negative sizes count
    as 0. Rows with the same id, including null, all count towards the size and are sampled
    together. Other columns are preserved unless an added column replaces them. Empty input
    produces empty output.
    """
    if share < 0 or max_epochs < 0:
        raise ValueError("share and max_epochs must not be negative")
    size = greatest(word_count("text") if size is None else size, lit(0)).cast("long")
    sample_key = xxhash64(lit(seed), "doc_id")
    doc_sizes = materialize(
        docs.groupBy("source", sample_key.alias("draw")).agg(F.sum(size).alias("size"))
    )
    targets = allocate_targets(
        materialize(_aggregate_sources(doc_sizes, weights)), share, max_epochs
    )
    return MixturePlan(
        docs, materialize(_compute_quotas(doc_sizes, targets)), size, sample_key
    )
