"""Parallelism helpers for running independent jobs concurrently and choosing partition counts."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# A task can sort or group this many rows of a few hundred bytes without spilling.
ROWS_PER_TASK = 500_000


def run_concurrently(
    spark: SparkSession, *steps: Callable, max_workers: int = 16
) -> list:
    """Run the steps concurrently and return their results in order.

    A sequence of short stages leaves most of a cluster idle, so independent jobs should overlap. The
    steps inherit the caller's job group and scheduler pool, and can be cancelled with the group. If
    one fails, those that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def ensure_min_partitions(df: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition a checkpointed DataFrame by the keys if it has fewer partitions than cores.

    Adaptive query execution sizes partitions by bytes. That gives too little parallelism to a step
    in which each small row expands into a full list or requires model inference.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores, *keys) if df.rdd.getNumPartitions() < n_cores else df


def tasks_for(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for about `n_rows` output rows, with at least one per core."""
    n_tasks = math.ceil(n_rows / ROWS_PER_TASK)
    n_cores = spark.sparkContext.defaultParallelism
    if n_tasks <= n_cores:
        return n_cores
    # A join would reshuffle an input with fewer partitions than `spark.sql.shuffle.partitions`.
    return max(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
