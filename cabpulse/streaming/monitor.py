"""The traffic monitoring pipeline: trip starts -> hourly counts -> daily counts -> daily anomalies.

The three stages are separate queries connected only by topics, so each can run, fail and recover independently.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cabpulse.concurrency import run_concurrently
from cabpulse.functions.baseline import DEFAULT_RULE, AnomalyRule
from cabpulse.operators.counts import HOUR_LATENESS, TRIP_LATENESS
from cabpulse.operators.messages import SCORING_INTERVAL_SECONDS, arriving_days
from cabpulse.operators.weekdays import Spread
from cabpulse.sources import topics
from cabpulse.sources.folders import Folder
from cabpulse.streaming.intervals import IntervalBufferingSink
from cabpulse.streaming.runtime import (
    IMMEDIATE_TRIGGER,
    Stream,
    drain,
    run_together,
    running,
    watch,
)
from cabpulse.streaming.stages import DAILY, HOURLY, AnomalyStage, CountStage
from cabpulse.streaming.windows import windowed_daily_counts, windowed_hourly_counts

# Trigger intervals for the hourly, daily and anomaly stages on a live feed.
LIVE_TRIGGERS = ("1 second", "5 seconds", "10 seconds")
IMMEDIATE_TRIGGERS = (IMMEDIATE_TRIGGER,) * 3
# Number of batches retained by a live monitor's folder-backed count topics: about six weeks of hourly batches. The
# stages stop together, so none can lag that far behind.
LIVE_RETENTION = 1000


@dataclass(frozen=True)
class MonitorSettings:
    """Traffic monitor configuration. All durations are in seconds.

    Daily counts appended within one ``scoring_interval`` are added to the weekday statistics together, so a backfill
    raises the same alerts as live processing. Without an interval they are added one at a time. Trip timestamps are
    treated as invalid if they precede ``earliest`` (a midnight in epoch seconds) or are more than ``max_lead`` ahead
    of their arrival time. If ``stamped`` is set, each line of the count reports is prefixed with the write timestamp.
    """

    trip_lateness: int = TRIP_LATENESS
    hour_lateness: int = HOUR_LATENESS
    rule: AnomalyRule = DEFAULT_RULE
    spread: Spread = Spread.EXACT
    scoring_interval: int | None = SCORING_INTERVAL_SECONDS
    earliest: int = 0
    max_lead: int | None = None
    stamped: bool = False


class TrafficMonitor:
    """Runs the pipeline. ``work`` stores tables, reports and checkpoints, plus the topics if no ``broker`` is given."""

    def __init__(
        self,
        work: Folder,
        broker: topics.Broker | None = None,
        settings: MonitorSettings | None = None,
    ):
        self.work = work
        self.broker = broker or topics.folder_broker(work)
        self.settings = settings or MonitorSettings()
        self.hourly = CountStage(HOURLY, self.broker, work, self.settings.stamped)
        self.daily = CountStage(DAILY, self.broker, work, self.settings.stamped)
        self.scoring = AnomalyStage(self.settings.rule, self.settings.spread, work)
        self.arrivals = IntervalBufferingSink(
            self.scoring, work / "tables/arriving_days"
        )

    def hourly_stream(self, start_messages: DataFrame) -> Stream:
        settings = self.settings
        hourly_counts = windowed_hourly_counts(
            start_messages, settings.trip_lateness, settings.earliest, settings.max_lead
        )
        return Stream("hourly", hourly_counts, self.hourly, self.work)

    def daily_stream(
        self, hourly_messages: DataFrame, repeats_once: bool = False
    ) -> Stream:
        daily_counts = windowed_daily_counts(
            hourly_messages,
            self.settings.hour_lateness,
            self.settings.earliest,
            repeats_once,
        )
        return Stream("daily", daily_counts, self.daily, self.work)

    def anomaly_stream(
        self, daily_messages: DataFrame, repeats_once: bool = False
    ) -> Stream:
        """Build the anomaly stage. ``arrivals`` buffers the latest interval until a later one arrives or it is flushed."""
        interval = self.settings.scoring_interval
        daily_counts = arriving_days(daily_messages, interval)
        if repeats_once:
            daily_counts = daily_counts.dropDuplicates(
                ["day_start", "daily_trip_count", "hours_with_data"]
            )
        return Stream(
            "anomalies",
            daily_counts,
            self.scoring if interval is None else self.arrivals,
            self.work,
        )

    def streams(
        self, start_messages: DataFrame | None = None, only_new: bool = False
    ) -> Iterator[Stream]:
        """Yield the three stages, each reading its topic from the earliest offset, or the latest with ``only_new``.

        If given, ``start_messages`` replaces the broker's trip-start topic.
        """
        starts = (
            self._subscribe(topics.TRIP_START, only_new)
            if start_messages is None
            else start_messages
        )
        yield self.hourly_stream(starts)
        yield from self.later_streams(only_new)

    def later_streams(self, only_new: bool = False) -> Iterator[Stream]:
        """Yield the daily and anomaly stages. Both deduplicate their input because a failed send may be retried."""
        yield self.daily_stream(
            self._subscribe(topics.HOURLY_COUNTS, only_new), repeats_once=True
        )
        yield self.anomaly_stream(
            self._subscribe(topics.DAILY_COUNTS, only_new), repeats_once=True
        )

    def _subscribe(self, name: str, only_new: bool) -> DataFrame:
        topic = self.broker(name)
        return (
            topic.subscribe_to_new(self.work / f"subscriptions/{name}")
            if only_new
            else topic.subscribe()
        )

    def catch_up(self, start_messages: DataFrame | None = None) -> None:
        """Run the stages concurrently until all available data is processed."""
        run_together(self.streams(start_messages))
        self.arrivals.release()

    def follow(self, publish: Callable[[], object], scoring: bool = True) -> None:
        """Call ``publish`` and process its messages. If ``scoring`` is false, run only the two count stages.

        The queries are built while ``publish`` runs and started after it returns.
        """
        streams = islice(self.streams(), None if scoring else 2)
        _, prepared_streams = run_concurrently(
            self.work.spark, publish, lambda: list(streams)
        )
        run_together(prepared_streams)
        self.arrivals.release()

    def live(
        self, only_new: bool = True, triggers: Sequence[str] = LIVE_TRIGGERS
    ) -> AbstractContextManager[list[StreamingQuery]]:
        """Run all stages on their triggers within a ``with`` block, which should call ``drain`` or ``watch``."""
        # Subscribe all stages before starting any, or a downstream stage would miss early upstream output.
        streams = list(self.streams(only_new=only_new))
        return running(
            stream.start(trigger)
            for stream, trigger in zip(streams, triggers, strict=True)
        )

    def drain(self, queries: Sequence[StreamingQuery]) -> None:
        """Block until the running stages have processed and scored all available data."""
        drain(queries)
        self.arrivals.release()

    def watch(self, queries: Sequence[StreamingQuery]) -> None:
        """Block until any stage terminates, and raise its exception if it failed.

        Daily windows close a day apart, which is too long to wait for the next interval. Buffered counts are instead
        scored once their interval has elapsed and the last stage has caught up with its topic.
        """

        def flush_elapsed_interval() -> None:
            interval_start = self.arrivals.open_interval
            if (
                interval_start is not None
                and interval_start + self.settings.scoring_interval < time.time()
            ):
                drain(queries[-1:])
                self.arrivals.release(up_to=interval_start)

        self.arrivals.resume()
        watch(queries, flush_elapsed_interval)
