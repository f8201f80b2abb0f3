"""Built-in jobs.

A job is a function that takes a SparkSession and a data directory and returns a DataFrame. Jobs that write tables,
topics or reports also take a ``work_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from cabpulse.plans import (
    anomalies,
    backfills,
    feed_checks,
    ingestion,
    learning,
    live_views,
    monitoring,
    traffic,
    zones,
)

JOB_MODULES = (
    monitoring,
    ingestion,
    backfills,
    anomalies,
    feed_checks,
    live_views,
    traffic,
    zones,
    learning,
)


def all_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
