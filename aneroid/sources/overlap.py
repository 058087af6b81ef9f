"""Run independent Spark actions concurrently so they do not block each other."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, first: Callable, *others: Callable) -> list:
    """Run the actions concurrently and return their results in order.

    If an action fails, its exception is raised after all have finished. The actions inherit the
    caller's job group, so stopping a streaming query cancels them too.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in others
        ]
        return [first(), *[future.result() for future in futures]]
