"""Run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Jobs, especially model fits, leave cores idle between stages, so running a few at once improves cluster utilization.
MAX_CONCURRENT_JOBS = 4


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item and return results in input order. Jobs inherit the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
