"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> Iterator[tuple[str, T]]:
    """Yield ``(name, result)`` as each action succeeds; raise the first failure once all finish.

    Overlapping one action's small final stages with another's scan keeps the cluster busy.
    The actions inherit the caller's job group, so cancelling the group cancels them too.
    """
    with ThreadPoolExecutor() as pool:
        # Each wrapper holds one copy of Spark's local properties, which threads must not share.
        future_to_name = {
            pool.submit(inheritable_thread_target(spark)(action)): name
            for name, action in actions.items()
        }
        for future in as_completed(future_to_name):
            if not future.exception():
                yield future_to_name[future], future.result()
    for future in future_to_name:
        future.result()
