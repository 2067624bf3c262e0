"""Concurrent submission of independent Spark jobs from a thread pool, to make use of otherwise idle cores."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from docktide.config import get_setting


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], object]]
) -> list:
    """Run ``steps`` concurrently and return results in order. Each inherits the caller's job group and scratch scope."""
    with ThreadPoolExecutor(get_setting(spark, "concurrentSteps", 5)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
