"""Helpers for storing intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
MAX_PARTIAL_STATES = 8_192

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster does not, because its
    executors could not see one another's files there.
    """
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir() or ""
    if configured_dir and not (
        active_dir and urlsplit(configured_dir).path.strip("/") in active_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif not active_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wakeline-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a reliable checkpoint that survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Ensure a materialized table has at least one partition per core before heavy per-row work."""
    min_partitions = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() >= min_partitions:
        return rows
    return rows.repartition(min_partitions)


def limit_partitions(rows: DataFrame) -> DataFrame:
    """Cap the partition count before an aggregation with large state, such as a sketch.

    Each partition sends its partial aggregate to the single task that merges the group, so that
    task's load would otherwise grow with the table size.
    """
    return rows.coalesce(MAX_PARTIAL_STATES)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
