"""Submit independent Spark jobs concurrently so that none waits on another's straggler tasks."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession,
    first_action: Callable[[], Any],
    *other_actions: Callable[[], Any],
) -> list:
    """Run the actions concurrently and return their results. Exceptions propagate once all have finished.

    Every action inherits the caller's job group, so stopping a stream cancels the jobs its micro-batch submitted.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in other_actions
        ]
        return [first_action(), *(future.result() for future in futures)]
