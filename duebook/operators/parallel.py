"""Concurrent submission of independent Spark jobs, so that small jobs don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_THREADS = 10


@contextmanager
def submit_concurrently(
    *actions: Callable[[], T], at_once: int = MAX_THREADS
) -> Iterator[list[Future[T]]]:
    """Submit the actions to threads that inherit the caller's job group, and wait for all of them on exit."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(at_once) as pool:
        yield [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]


def run_in_parallel(*actions: Callable[[], T], at_once: int = MAX_THREADS) -> list[T]:
    """Run the actions concurrently and return their results in submission order."""
    with submit_concurrently(*actions, at_once=at_once) as futures:
        return [future.result() for future in futures]
