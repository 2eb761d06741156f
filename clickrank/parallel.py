"""Run independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT = 4


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call `func` on each item in a thread pool and return the results in input order.

    The calls share the cluster. A model fit is a long sequence of short Spark jobs, so concurrent
    fits can use the idle time between them.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT) as pool:
        # Copy the caller's context so that each thread inherits its scratch scope.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
