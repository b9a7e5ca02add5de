"""Concurrent submission of independent Spark jobs, so stragglers do not leave executors idle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_TASKS = 8

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, tasks: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run the tasks concurrently in the caller's job group and wait for all of them to finish.

    Return the results in task order, or raise the first failure in that order.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_TASKS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
