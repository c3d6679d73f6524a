"""Named ``(spark, data_dir)`` queries that run the corpus operators with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_min,
    col,
    concat_ws,
    sha2,
    size,
    sort_array,
    transform,
    xxhash64,
)

from carryrisk.llm import (
    embeddings,
    language,
    licenses,
    minhash,
    mixing,
    packing,
    quality_model,
    quality_rules,
    secret_model,
    secret_scan,
)
from carryrisk.llm.columns import word_count
from carryrisk.llm.license_templates import RESTRICTED
from carryrisk.llm.minhash_block import SimilarityConfig
from carryrisk.llm.sampling import is_held_out
from carryrisk.operators.joins import null_safe_join
from carryrisk.workspace import materialize

MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_MAX_EPOCHS = 2
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
MIN_QUALITY_SCORE = 0.3
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(width=3, percent=85)


def _read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document adds to a mixture of 150% of the corpus (max two epochs)."""
    docs = _read_table(spark, data_dir)
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    weights = mixing.assign_round_robin_weights(doc_sizes, MIX_WEIGHTS)
    mixture = mixing.plan_mixture(
        doc_sizes, weights, MIX_SHARE, MIX_MAX_EPOCHS, size=col("size")
    )
    return mixture.decisions().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document chunks to positions in 2,048-word sequences, separating near-duplicates."""
    # Key on both id and text so rows with a null or duplicate id still join to their cluster.
    docs = _read_table(spark, data_dir)
    join_key = xxhash64("doc_id", "text")
    components = minhash.find_near_duplicates(
        docs.select(join_key.alias("doc_id"), "text"), NEAR_DUPLICATE_SIMILARITY
    )
    clusters = components.select(col("doc_id").alias("key"), "component_id")
    doc_sizes = docs.select(
        "doc_id", "source", join_key.alias("key"), word_count("text").alias("size")
    )
    return packing.pack_documents(
        null_safe_join(doc_sizes, clusters, ["key"]),
        size=col("size"),
        cluster=col("component_id"),
    )


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with the quality rules; very short or repetitive documents always fail."""
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return quality_rules.score_quality(_read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & col("is_good")).alias("kept"),
        "quality_probability",
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of their three-word shingles."""
    return minhash.find_near_duplicates(
        _read_table(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    )


def learned_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training on non-held-out labels."""
    docs = _read_table(spark, data_dir)
    labels = _read_table(spark, data_dir, "labels")
    model = quality_model.fit_quality_model(docs, labels.filter(~is_held_out()))
    return model.score(docs).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def _filter_spans_by_kind(spans: str, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column | str, label_field: str) -> Column:
    """Format spans as a comma-separated list of ``label:start:end``."""
    return array_join(
        transform(
            spans,
            lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
        ),
        ",",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, plus counts and a digest of the pattern matches."""
    docs = _read_table(spark, data_dir)
    model = secret_model.fit_secret_model(secret_model.build_training_samples(docs))
    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.scan_secrets(docs, model).select(
        "doc_id",
        *(
            size(_filter_spans_by_kind("secrets", kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(
            _format_spans(_filter_spans_by_kind("secrets", *kinds), "kind"), 256
        ).alias("base_sha256"),
        _format_spans("secrets", "kind").alias("spans"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license notices, their offsets, and whether any restricts use."""
    notices = col("licenses")
    return licenses.scan_licenses(_read_table(spark, data_dir)).select(
        "doc_id",
        size(notices).cast("long").alias("n_notices"),
        array_join(sort_array(array_distinct(notices["license"])), ",").alias(
            "license_ids"
        ),
        array_contains(notices["terms"], RESTRICTED).alias("restricted"),
        array_min(notices["containment"]).alias("min_containment"),
        _format_spans(notices, "license").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's closest language, training on non-held-out documents."""
    docs = _read_table(spark, data_dir)
    predictions = language.fit_language_model(docs.filter(~is_held_out())).identify(
        docs
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster embeddings within each label at a cosine similarity threshold of 0.93."""
    return embeddings.find_embedding_duplicates(
        _read_table(spark, data_dir, "embeddings")
    )
