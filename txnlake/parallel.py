"""Run independent Spark jobs concurrently so that small stages do not leave the cluster idle."""

import operator
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 4


def parallel_map[T](
    spark: SparkSession, job: Callable[..., T], *iterables: Iterable
) -> list[T]:
    """Like ``map``, but run each call in a thread that inherits the caller's job group and tags."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), *args)
            for args in zip(*iterables)
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run the jobs concurrently and return their results in input order."""
    return parallel_map(spark, operator.call, jobs)
