"""Task count estimates based on data size.

Adaptive query execution (AQE) sizes tasks by compressed shuffle bytes. A step that repeatedly
sorts narrow rows, or explodes them, needs many times that in memory, so it sets its own task count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

TASK_BYTES_KEY = "spark.carryrisk.taskBytes"
_UNKNOWN_SIZE = 2**63 - 1


def cache_bytes(spark: SparkSession) -> int:
    """Return a lower bound on total executor storage memory, in bytes.

    On a cluster, Spark lists the driver among the executors without identifying it, so the
    largest entry is excluded. In local mode the driver is the only executor.
    """
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    sizes = sorted(executor.totalOnHeapStorageMemory() for executor in executors)
    return sum(sizes[:-1] or sizes)


def estimate_tasks_for_bytes(spark: SparkSession, stored_bytes: int) -> int:
    """Return a task count that uses every core and respects the per-task Parquet byte limit."""
    bytes_per_task = int(spark.conf.get(TASK_BYTES_KEY, str(8 << 20)))
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(stored_bytes / bytes_per_task)
    )


def estimate_tasks_for_tables(*tables: DataFrame) -> int:
    """Estimate a task count from the tables' source file sizes without scanning the files.

    If any source is not file-based, the result is at least ``spark.sql.shuffle.partitions``.
    """
    spark = tables[0].sparkSession
    total_bytes = 0
    min_tasks = 1
    for table in tables:
        leaves = table._jdf.queryExecution().analyzed().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            relation = leaf.relation() if leaf.nodeName() == "LogicalRelation" else leaf
            if relation.getClass().getSimpleName() == "HadoopFsRelation":
                total_bytes += relation.sizeInBytes()
            else:
                min_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(min_tasks, estimate_tasks_for_bytes(spark, total_bytes))


def set_batch_shuffle_partitions(batch_df: DataFrame, joined_bytes: int) -> None:
    """Set the initial shuffle partition count from the size of a micro-batch and its joined tables.

    AQE coalesces small partitions but adds none if all are large. Unlike a repartition, a config
    setting preserves map-side partial aggregation. It is applied to the stream's cloned session,
    so the caller's other queries are unaffected.
    """
    spark = batch_df.sparkSession
    batch_bytes = batch_df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    num_tasks = estimate_tasks_for_bytes(
        spark, joined_bytes + (batch_bytes if batch_bytes < _UNKNOWN_SIZE else 0)
    )
    min_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        max(min_tasks, num_tasks),
    )
