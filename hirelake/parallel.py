"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run all actions concurrently and return their results in submission order.

    A failing action does not cancel the others. Its exception is raised once all have finished;
    multiple exceptions are raised as an `ExceptionGroup`.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    errors = [future.exception() for future in futures if future.exception()]
    if len(errors) > 1:
        raise ExceptionGroup(f"{len(errors)} of {len(actions)} steps failed", errors)
    return [future.result() for future in futures]
