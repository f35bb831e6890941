"""Submit independent Spark jobs concurrently, so one month's straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Enough to process every month of a year at once.
MAX_CONCURRENT_JOBS = 12


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Call `action` on each item in a thread pool, starting calls and returning results in input order.

    On failure, running calls finish, pending calls are cancelled, and the error is re-raised.
    All items before the failed one are therefore complete.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        # Wrap per item so each thread gets its own copy of the job group and scheduler pool properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
