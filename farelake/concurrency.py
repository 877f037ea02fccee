"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` on each item concurrently and return the results in input order.

    Small jobs share the cluster instead of queueing. All actions finish before this returns or
    raises. They inherit the caller's job group, so cancelling the group cancels their jobs.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        # Wrapping once per item gives each thread its own copy of the job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
