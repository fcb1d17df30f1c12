"""Concurrency and repartitioning helpers for steps that would otherwise underutilize the cluster."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item concurrently and return the results in input order.

    Worker threads inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def map_with_dependencies(
    spark: SparkSession,
    func: Callable[[Item], Result],
    dependencies: Mapping[Item, Iterable[Item]],
) -> dict[Item, Result]:
    """Apply ``func`` to each key of ``dependencies`` concurrently and return the results by key.

    Like ``map_concurrently``, but each item first waits for its dependencies. Dependencies that are not
    earlier keys in the mapping are ignored.
    """

    def run_when_ready(upstream_futures: list[Future], item: Item) -> Result:
        for future in upstream_futures:
            future.result()
        return func(item)

    futures: dict[Item, Future] = {}
    with ThreadPoolExecutor(len(dependencies) or 1) as pool:
        for item, upstream_keys in dependencies.items():
            upstream_futures = [futures[key] for key in upstream_keys if key in futures]
            futures[item] = pool.submit(
                inheritable_thread_target(spark)(run_when_ready), upstream_futures, item
            )
        return {item: future.result() for item, future in futures.items()}


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition aggregated data to the default parallelism before a compute-heavy step.

    Spark sizes partitions by bytes, which would otherwise leave cores idle.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
