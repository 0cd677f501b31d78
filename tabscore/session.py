"""Spark session setup and helpers for parallelism and partitioning."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

_TARGET_SHARD_COUNT = 64

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join keys across tasks, even at the cost of an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run on any caller-provided session."""
    builder = SparkSession.builder.appName("tabscore").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in separate threads so that their Spark jobs overlap and use idle cores."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def spread(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row work. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > parallelism:
        return df
    return df.repartition(parallelism, *key_cols)


def task_count(
    spark: SparkSession, size: int, min_per_task: int, max_per_task: int
) -> int:
    """Return the number of tasks for ``size`` rows or bytes: one per core, subject to the per-task limits."""
    preferred_count = min(size // min_per_task, spark.sparkContext.defaultParallelism)
    return max(preferred_count, -(-size // max_per_task), 1)


def shard_count(size: int, min_per_shard: int, max_per_shard: int) -> int:
    """Like ``task_count``, but independent of the core count, for seeded work that is sensitive to partitioning."""
    return max(
        min(size // min_per_shard, _TARGET_SHARD_COUNT), -(-size // max_per_shard), 1
    )


def repartition_deterministically(
    df: DataFrame, shards: int, *key_cols: str
) -> DataFrame:
    """Hash-partition and sort rows so that partitions do not depend on input order. The key defaults to all columns."""
    key_cols = key_cols or df.columns
    return df.repartition(shards, xxhash64(*key_cols)).sortWithinPartitions(
        *dict.fromkeys([*key_cols, *df.columns])
    )
