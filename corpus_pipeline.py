"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the columns of ``documents``.
"""

from __future__ import annotations

import argparse
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from carryrisk.llm import language, minhash, mixing, packing, secret_model, secret_scan
from carryrisk.llm.queries import MIX_MAX_EPOCHS, MIX_SHARE, MIX_WEIGHTS
from carryrisk.session import build_session
from carryrisk.sources.outputs import Outputs
from carryrisk.workspace import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages."""
    return language.fit_language_model(docs).drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle overlap)."""
    return minhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for redacted documents."""
    model = secret_model.fit_secret_model(secret_model.build_training_samples(docs))
    redacted = secret_scan.redact_secrets(docs, model)
    is_redacted = col("text").contains(secret_scan.PLACEHOLDER)
    n_chars = when(is_redacted, length("text")).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their ID."""
    weights = mixing.assign_round_robin_weights(docs, MIX_WEIGHTS)
    return mixing.plan_mixture(docs, weights, MIX_SHARE, MIX_MAX_EPOCHS).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all words into sequences, keeping copies of a document in separate sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final result.

    Each result is published to ``output_dir`` as a Parquet table named after its stage, and read
    back for the next stage. An interrupted run resumes after its last completed stage.
    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    store = Outputs(spark, output_dir or new_scratch_path(spark, "corpus"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store.read_or_write(name, functools.partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and show the first rows of its result."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument("--input", required=True, help="folder with documents.parquet")
    parser.add_argument("--output", required=True, help="folder for the stages' tables")
    args = parser.parse_args()
    run(build_session(args.master), args.input, args.output).show()


if __name__ == "__main__":
    main()
