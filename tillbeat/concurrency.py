"""Run independent Spark actions concurrently to use otherwise idle cores."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run ``actions`` concurrently and return their results in order. All finish before the first failure is raised.

    The actions inherit the caller's job group, so cancelling the group cancels them too.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
