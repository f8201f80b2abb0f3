"""Buffer daily records so each arrival interval is processed as a whole, regardless of micro-batch boundaries."""

from __future__ import annotations

from collections.abc import Callable
from threading import RLock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.operators.messages import ARRIVING_DAYS_SCHEMA
from cabpulse.sources.folders import Folder
from cabpulse.sources.stores import AppendTable


class IntervalBufferingSink:
    """Wraps a sink and forwards the daily records for a ``batch_start`` only once that interval is complete.

    The latest interval is buffered until a later one arrives or ``release`` is called. Both ready and buffered rows
    are persisted first, so crash recovery forwards the same rows under the same label. ``open_interval`` is the start
    of the buffered interval in epoch seconds.
    """

    def __init__(self, sink: Callable[[DataFrame, str], object], folder: Folder):
        self.open_interval: int | None = None
        self._sink = sink
        self._table = AppendTable(folder, f"{ARRIVING_DAYS_SCHEMA}, waits boolean")
        self._passed_on: str | None = None
        self._lock = RLock()

    def __call__(self, days: DataFrame, label: str) -> None:
        with self._lock:
            self.resume()
            days = self._waiting().unionByName(days)
            is_buffered = (
                F.col("batch_start") == days.agg(F.max("batch_start")).scalar()
            )
            self._table.append(days.withColumn("waits", is_buffered), label)
            self.resume()

    def release(self, up_to: int | None = None) -> None:
        """Mark the open interval as complete and flush it, unless it started after ``up_to``."""
        with self._lock:
            self.resume()
            if self.open_interval is not None and (
                up_to is None or self.open_interval <= up_to
            ):
                self._table.append(
                    self._waiting().withColumn("waits", F.lit(False)),
                    f"{self._passed_on}-rest",
                )
                self.resume()

    def resume(self) -> None:
        """Forward the complete intervals in the latest persisted part, unless they were already forwarded."""
        with self._lock:
            label = self._table.parts.newest_label()
            if label != self._passed_on:
                days = self._table.newest_part()
                is_buffered = F.col("waits")
                open_interval_start = F.max(
                    F.when(is_buffered, clock.epoch_seconds("batch_start"))
                )
                any_complete, self.open_interval = days.agg(
                    F.bool_or(~is_buffered), open_interval_start
                ).first()
                if any_complete:
                    self._sink(days.filter(~is_buffered).drop("waits"), label)
                self._passed_on = label

    def _waiting(self) -> DataFrame:
        return self._table.newest_part().filter("waits").drop("waits")
