"""Helpers for concurrent Spark actions and partitioning."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from threading import BoundedSemaphore
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.support.storage import checkpoint

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# Rows per partition for an iterative fit: fewer do not justify the task overhead, and more strain the executor cache.
FEWEST_ROWS, MOST_ROWS = 8_000, 400_000
# Partition count for a fit within those bounds. It is fixed so that results do not depend on the cluster.
FIT_PARTITIONS = 8
# Above this many rows per partition, one fit saturates its cores and sharing them with other fits gains nothing.
BUSY_ROWS = 100_000


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def repartition_if_small(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. A large scan is not shuffled."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= cores
        else rows.repartition(cores, unique_key)
    )


class CachedRows(NamedTuple):
    rows: DataFrame
    size: int
    partitions: int


@contextmanager
def cached_in_fixed_order(
    rows: DataFrame, unique_keys: Sequence[str], size: int | None = None
) -> Iterator[CachedRows]:
    """Cache rows for an iterative fit, in a pseudorandom order that depends only on their keys.

    Seeded algorithms draw random numbers row by row within a partition, so a deterministic order makes their results
    reproducible on any cluster. The checkpoint allows partitions to be recovered after executor loss, and truncates
    the lineage so that the upstream plan is not shipped with each of the fit's many tasks.
    """
    size = rows.count() if size is None else size
    partitions = max(
        2,
        min(FIT_PARTITIONS, math.ceil(size / FEWEST_ROWS)),
        math.ceil(size / MOST_ROWS),
    )
    ordered_df = rows.repartition(partitions, *unique_keys).sortWithinPartitions(
        F.xxhash64(*unique_keys), *unique_keys
    )
    cached_df = checkpoint(ordered_df).persist()
    try:
        yield CachedRows(cached_df, size, partitions)
    finally:
        cached_df.unpersist()


class FitSemaphores(NamedTuple):
    """Semaphores limiting concurrent fits. A fit acquires `long` if its tasks each take seconds, otherwise `short`."""

    long: AbstractContextManager
    short: AbstractContextManager


def get_fit_semaphores(size: int, partitions: int, cores: int) -> FitSemaphores:
    """Limit concurrency on large tables to as many long-task fits as the cores can run, and double for short-task fits.

    More fits would evict each other's cached partitions. Their tasks would also queue, and after a locality wait of a
    few seconds Spark schedules a task on another executor, which must first fetch the whole partition.
    """
    if size <= BUSY_ROWS * partitions:
        return FitSemaphores(nullcontext(), nullcontext())
    max_long_fits = max(1, cores // partitions)
    return FitSemaphores(
        BoundedSemaphore(max_long_fits), BoundedSemaphore(2 * max_long_fits)
    )
