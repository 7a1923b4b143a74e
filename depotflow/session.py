"""Spark session setup, partition sizing, and concurrent execution of independent actions."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Daily rows compress to a few bytes each, so Spark's defaults would put many millions in a task.
TASK_INPUT_LIMITS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def build_session(app_name: str = "depotflow") -> SparkSession:
    """Return a session for command-line runs; master and resources come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def limit_task_input(spark: SparkSession) -> None:
    """Apply ``TASK_INPUT_LIMITS`` without overriding options already set on the session."""
    for option, limit in TASK_INPUT_LIMITS.items():
        if spark.conf.get(option, None) is None:
            spark.conf.set(option, limit)


def get_default_partition_count(spark: SparkSession) -> int:
    """Return the partition count for expensive work on an input of unknown size.

    Uses the larger of the default parallelism and any explicitly configured shuffle partitions.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None) or 0
    return max(int(shuffle_partitions), spark.sparkContext.defaultParallelism)


def get_partition_count_for_rows(
    spark: SparkSession, row_count: int, rows_per_task: tuple[int, int]
) -> int:
    """Return a partition count that uses all cores, subject to the (min, max) ``rows_per_task``."""
    min_rows, max_rows = rows_per_task
    cores = spark.sparkContext.defaultParallelism
    return max(min(row_count // min_rows, cores), math.ceil(row_count / max_rows), 1)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so small jobs use cores left idle by large ones.

    Results are returned in the order of ``actions``. A failure is raised once all have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
