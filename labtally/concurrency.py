"""Submit independent Spark actions concurrently, so that small jobs do not leave executors idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def together(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run the actions concurrently and return their results. Errors are raised after all finish.

    Each action gets its own copy of the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(spark: SparkSession, func: Callable, *iterables: Iterable) -> list:
    """Like `map`, but run all calls concurrently. Intended for a small number of calls."""
    return together(
        spark, *(partial(func, *args) for args in zip(*iterables, strict=True))
    )
