"""Producer that ingests trip files and publishes pickup and drop-off messages."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabpulse.concurrency import run_concurrently
from cabpulse.functions import clock
from cabpulse.operators.messages import encode_trip_events
from cabpulse.operators.trips import (
    EVENT_KINDS,
    EventKind,
    events_of_kind,
    slim_trips,
    trip_events,
)
from cabpulse.sources.folders import Folder
from cabpulse.sources.scratch import scratch_scope, scratch_table
from cabpulse.sources.stores import AppendTable, Reports
from cabpulse.sources.topics import Broker

# Maximum number of events sent by a single task.
EVENTS_PER_SEND = 1_000_000

_TRIPS_SCHEMA = "trip_id bigint, pickup_time bigint, dropoff_time bigint, pulocationid int, dolocationid int"
# Including the trip ID in the sort key avoids skew when many events share a timestamp.
_SEND_ORDER = ("event_time", "trip_id")


def ingest(trips: DataFrame, work: Folder, name: str = "trips") -> DataFrame:
    """Append a dataset's required columns to the trip table, assigning stable trip IDs above all existing ones."""
    return AppendTable(work / "tables/trips", _TRIPS_SCHEMA).append_numbered(
        slim_trips(trips), "trip_id", name
    )


def _coalesce_steps(
    step_counts: Iterable[tuple[int | None, int]], max_events: int
) -> Iterator[tuple[int | None, int | None, int]]:
    """Merge consecutive steps into ``(since, until, size)`` ranges of up to ``max_events``. Larger steps stay separate."""
    since, size = None, 0
    for step_start, event_count in step_counts:
        if size and size + event_count > max_events:
            yield since, step_start, size
            since, size = step_start, 0
        size += event_count
    if size:
        yield since, None, size


def _in_time_range(since: int | None, until: int | None) -> Column:
    """Check whether event time is in ``[since, until)``. Null times match only a range with no lower bound."""
    event_time = F.col("event_time")
    meets_lower_bound = F.lit(True) if since is None else event_time >= since
    return (
        meets_lower_bound
        if until is None
        else meets_lower_bound & (event_time.isNull() | (event_time < until))
    )


class TripProducer:
    """Publishes trip events to each topic in event-time order, with nulls first.

    ``name`` identifies the dataset in the ``work`` folder, so a rerun sends only what has not been published yet.
    """

    def __init__(
        self, trips: DataFrame, broker: Broker, work: Folder, name: str = "trips"
    ):
        self._trips = ingest(trips, work, name)
        self._name = name
        self._broker = broker
        self._work = work
        self._log = Reports(work).check
        summary = trip_events(self._trips).agg(F.count("*"), F.min("event_time"))
        self.total_events, self.first_event_time = summary.first()
        lines = [f"PRODUCER: Total events in dataset: {self.total_events}"]
        if self.first_event_time is not None:
            lines.append(
                f"PRODUCER: First event in epoch seconds: {self.first_event_time}"
            )
        self._log.note(lines, f"{name}-dataset")

    def _send(
        self, events: DataFrame, kind: EventKind, label: str, one_sender: bool = False
    ) -> None:
        """Sort, serialize and publish events. Sorting first means only three numeric columns are shuffled."""
        sorted_events = (
            events.coalesce(1).sortWithinPartitions(*_SEND_ORDER)
            if one_sender
            else events.orderBy(*_SEND_ORDER)
        )
        self._broker(kind.topic).publish(
            encode_trip_events(sorted_events, kind), label, strict_order=one_sender
        )

    def _log_sent(self, sent_count: int, label: str) -> int:
        self._log.note([f"PRODUCER: Total events sent: {sent_count}"], label)
        return sent_count

    def publish(
        self,
        kinds: Sequence[EventKind] = EVENT_KINDS,
        since: int | None = None,
        until: int | None = None,
    ) -> int:
        """Publish the events in ``[since, until)``, given in epoch seconds, and return the event count.

        Each topic is written by a single job whose tasks send in parallel.
        """
        in_range = _in_time_range(since, until)
        label = f"{self._name}-{since}-{until}"
        send_jobs = [
            partial(
                self._send,
                events_of_kind(self._trips, kind).filter(in_range),
                kind,
                label,
            )
            for kind in kinds
        ]
        count_job = trip_events(self._trips, kinds).filter(in_range).count
        sent_count = (
            run_concurrently(self._work.spark, count_job, *send_jobs)[0]
            if self.total_events
            else 0
        )
        return self._log_sent(
            sent_count, "-".join([label, *(kind.name for kind in kinds)])
        )

    def publish_in_steps(
        self, step_seconds: int = clock.HOUR, events_per_send: int = EVENTS_PER_SEND
    ) -> int:
        """Publish all events, preserving order across time steps of ``step_seconds``, and return the event count.

        Intended for brokers that expose each message as soon as it is sent, where a task with later events could run
        ahead and make a running monitor close hourly windows prematurely. Low-volume steps are batched and sent in
        order by one task per topic, while a step with more than ``events_per_send`` events is sent in parallel. The
        number of jobs scales with the number of events rather than the number of steps.

        If all topics publish atomically, steps are unnecessary and this delegates to ``publish``.
        """
        if all(self._broker(kind.topic).atomic for kind in EVENT_KINDS):
            return self.publish()
        name = f"{self._name}_by_{step_seconds}_{events_per_send}"
        with scratch_scope():
            # Sort so that time-range filters can skip unrelated row groups.
            events = scratch_table(trip_events(self._trips).orderBy(*_SEND_ORDER))
            step_counts = (
                events.groupBy(
                    clock.floor_to_period("event_time", step_seconds).alias("step")
                )
                .count()
                .orderBy("step")
            )
            for since, until, size in _coalesce_steps(
                step_counts.toLocalIterator(), events_per_send
            ):
                range_events = events.filter(_in_time_range(since, until))
                send = partial(
                    self._send,
                    label=f"{name}-{since}",
                    one_sender=size <= events_per_send,
                )
                send_jobs = [
                    partial(
                        send,
                        range_events.filter(F.col("event_type") == kind.name),
                        kind,
                    )
                    for kind in EVENT_KINDS
                ]
                run_concurrently(self._work.spark, *send_jobs)
        return self._log_sent(self.total_events, name)
