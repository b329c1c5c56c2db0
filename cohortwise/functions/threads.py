"""Run independent Spark jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession,
    first_job: Callable[[], object],
    *other_jobs: Callable[[], object]
) -> list:
    """Run the jobs concurrently to make use of idle cores, and return their results in order.

    All jobs inherit the caller's job group and tags. If one fails, its exception is raised after all have finished.
    """
    with ThreadPoolExecutor(max(len(other_jobs), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job)) for job in other_jobs
        ]
        return [first_job(), *(future.result() for future in futures)]
