"""Shared storage for intermediate data that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_MAX_CONCURRENT_STEPS = 4


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir`` and make sure checkpoints can use it.

    A local session without the setting gets a temporary folder. On a cluster that would be
    invisible to the executors, so the setting is required there.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="carryrisk-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory, for jobs with no output location."""
    return f"{ensure_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so later reads survive executor loss."""
    ensure_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but as Parquet, allowing predicate pushdown and column pruning."""
    staging_path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_path)


def run_concurrently(
    spark: SparkSession,
    func: Callable,
    items: Iterable,
    max_workers: int = _MAX_CONCURRENT_STEPS,
) -> list:
    """Call ``func`` on each item with up to ``max_workers`` threads and return results in order.

    Useful for jobs made of small stages, each of which would leave the cluster nearly idle.
    """
    ensure_shared_folder(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        # Each wrapper gets its own copy of Spark's local properties, which threads must not share.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
