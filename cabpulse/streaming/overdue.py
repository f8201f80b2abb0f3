"""Alerts for trips that have no end event within the maximum trip duration.

A stream-stream outer join would require a watermark, which would drop end events arriving more than a few
seconds late and falsely report those trips as overdue. To avoid dropping late data, a stateful aggregation tracks
each trip's end events, and each batch updates a small table of pending starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.operators.counts import TRIP_LATENESS
from cabpulse.operators.messages import decode_trip_messages, filter_not_null
from cabpulse.operators.trips import DROPOFF, MAX_TRIP_SECONDS, PICKUP
from cabpulse.sources.folders import Folder
from cabpulse.sources.scratch import cached
from cabpulse.sources.stores import AppendTable, TimePartitionedTable
from cabpulse.streaming.runtime import (
    EXPIRY_COLUMN,
    StateGranularity,
    Stream,
    with_state_expiry,
)

_KEYS = ["trip_id", "span"]
_ALERTS_SCHEMA = "trip_id bigint, start_time timestamp_ntz, deadline timestamp_ntz"


def starts_and_known_ends(
    starts: DataFrame, ends: DataFrame, max_duration: int, horizon: int | None
) -> DataFrame:
    """Return each new ``start`` plus the known ends for every trip and ``span`` in the batch. Requires update mode.

    A span is a time bucket of ``max_duration`` seconds. A start is matched if ``last_end`` in its bucket is at or
    after it, or if ``next_end``, the first end in the next bucket, is within its deadline. State therefore needs
    only two values per bucket, and a start is never joined to every end of a reused trip ID.
    """
    event_time = F.col("event_time")
    event_bucket = clock.floor_to_period(event_time, max_duration)
    starts = starts.select(
        "trip_id", event_bucket.alias("span"), event_time.alias("start")
    )
    ends = ends.select(
        "trip_id",
        F.explode(F.array(event_bucket, event_bucket - max_duration)).alias("span"),
        event_time,
    )
    # Starts do not affect the aggregates, but including their keys makes Spark emit the ends held in state.
    ends_and_start_keys = ends.unionByName(
        starts.select(*_KEYS), allowMissingColumns=True
    )
    known_ends = (
        with_state_expiry(
            ends_and_start_keys,
            "span",
            None if horizon is None else horizon + 2 * max_duration,
        )
        .groupBy(*_KEYS, EXPIRY_COLUMN)
        .agg(
            F.max(F.when(F.col("span") == event_bucket, event_time)).alias("last_end"),
            F.min(F.when(F.col("span") < event_bucket, event_time)).alias("next_end"),
        )
        .drop(EXPIRY_COLUMN)
    )
    return starts.unionByName(known_ends, allowMissingColumns=True)


class OverdueTrips:
    """Emits one alert per overdue trip, once event time on both topics is ``lateness`` seconds past its deadline.

    If ``horizon`` is set, events more than that many seconds late may be dropped and old ends are evicted from state.
    """

    def __init__(
        self,
        work: Folder,
        max_duration: int = MAX_TRIP_SECONDS,
        lateness: int = TRIP_LATENESS,
        horizon: int | None = None,
    ):
        self._work = work
        self._longest = max_duration
        self._lateness = lateness
        self._horizon = horizon
        self._progress = AppendTable(
            work / "tables/feed_progress", "start bigint, last_end bigint"
        )
        self._waiting = AppendTable(
            work / "tables/waiting_starts", "trip_id bigint, span bigint, start bigint"
        )
        self._alerts = TimePartitionedTable(
            work / "tables/overdue_trips",
            _ALERTS_SCHEMA,
            F.col("start_time").cast("date"),
        )

    def stream(self, start_messages: DataFrame, end_messages: DataFrame) -> Stream:
        starts, ends = (
            filter_not_null(
                decode_trip_messages(messages, kind), "trip_id", "event_time"
            )
            for messages, kind in ((start_messages, PICKUP), (end_messages, DROPOFF))
        )
        updates = starts_and_known_ends(starts, ends, self._longest, self._horizon)
        return Stream(
            "overdue",
            updates,
            self._update,
            self._work,
            "update",
            StateGranularity.PER_TRIP,
        )

    def alerts(self) -> DataFrame:
        return self._alerts.read()

    def _is_due(self, progress: DataFrame) -> Column:
        """Check whether both topics, as of ``progress``, are past a start's deadline plus the allowed lateness."""
        max_event_times = progress.first() or (None,)
        if None in tuple(max_event_times):
            return F.lit(False)
        return F.col("start") + self._longest < min(max_event_times) - self._lateness

    def _unended_starts(self, updates: DataFrame, label: str) -> DataFrame:
        start = F.col("start")
        pending_starts = self._waiting.newest_part(before=label)
        new_starts = updates.filter(start.isNotNull()).select(
            *pending_starts.columns, F.lit(False).alias("waited")
        )
        starts = new_starts.union(pending_starts.withColumn("waited", F.lit(True)))
        starts = starts.groupBy(*pending_starts.columns).agg(
            F.bool_or("waited").alias("waited")
        )
        known_ends = (
            updates.filter(start.isNull())
            .drop("start")
            .withColumn("remembered", F.lit(True))
        )
        has_ended = (F.col("last_end") >= start) | (
            F.col("next_end") <= start + self._longest
        )
        # A new start older than the horizon cannot be evaluated because its end may have been evicted from state.
        can_evaluate = F.col("waited") | F.col("remembered")
        return starts.join(known_ends, _KEYS, "left").filter(
            can_evaluate & ~has_ended.eqNullSafe(True)
        )

    def _update(self, updates: DataFrame, label: str) -> None:
        prev_progress = self._progress.newest_part(before=label)
        max_exprs = [F.max(name).alias(name) for name in prev_progress.columns]
        is_due = self._is_due(
            self._progress.append(
                updates.select(*prev_progress.columns)
                .union(prev_progress)
                .agg(*max_exprs),
                label,
            )
        )
        time_cols = {
            "start_time": clock.from_epoch("start"),
            "deadline": clock.from_epoch(F.col("start") + self._longest),
        }
        with cached(
            self._unended_starts(updates, label).withColumns(time_cols)
        ) as unmatched:
            # Only a start that was already overdue on arrival can be a redelivery of one that has an alert.
            existing_alerts = self._alerts.read(
                touched_by=unmatched.filter(self._is_due(prev_progress))
            )
            self._alerts.append(
                unmatched.filter(is_due).join(
                    existing_alerts, ["trip_id", "start_time"], "left_anti"
                ),
                label,
            )
            self._waiting.append(unmatched.filter(~is_due), label)
