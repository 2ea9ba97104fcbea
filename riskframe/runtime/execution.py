"""Helpers for avoiding recomputation and running independent jobs concurrently."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

PARALLEL_JOBS = 8

T = TypeVar("T")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` to executor memory and disk for the duration of a block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def cache_capacity(spark: SparkSession) -> int:
    """Return a conservative estimate of total storage memory across the current executors, in bytes."""
    memory_statuses = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toList()
    )
    capacities = sorted(
        memory_statuses.apply(i)._1() for i in range(memory_statuses.size())
    )
    # On a cluster, one entry is the driver, which caches no partitions. Drop the largest in case it is the driver.
    return sum(capacities[:-1] or capacities)


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown through expensive column expressions, leaving the rows unchanged.

    Spark pushes a filter below a projection by inlining the projected expressions. That evaluates them
    repeatedly and can make the generated method too large for the JVM to compile. Filters on a generator's
    output are not pushed down, so each row is passed through one. No data is materialized or shuffled.
    """
    return df.selectExpr("inline(array(struct(*)))")


def in_parallel(
    spark: SparkSession,
    jobs: Sequence[Callable[[], T]],
    parallelism: int = PARALLEL_JOBS,
) -> list[T]:
    """Run independent jobs concurrently to overlap planning with execution, and return their results in order."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
