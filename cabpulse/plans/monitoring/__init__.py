"""Traffic monitor jobs: the producer, the individual stages and the end-to-end pipeline."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.operators import counts, messages, quality, trips, weekdays
from cabpulse.operators.weekdays import Spread
from cabpulse.plans.backfills import daily_trip_counts
from cabpulse.sources import topics
from cabpulse.sources.folders import Folder
from cabpulse.sources.scratch import materialize, work_folder
from cabpulse.sources.stores import Reports
from cabpulse.sources.tables import (
    DAILY_COUNT_MESSAGES,
    HOURLY_COUNT_MESSAGES,
    TRIP_START_MESSAGES,
    TRIPS,
)
from cabpulse.streaming.monitor import (
    LIVE_RETENTION,
    IMMEDIATE_TRIGGERS,
    MonitorSettings,
    TrafficMonitor,
)
from cabpulse.streaming.producer import TripProducer
from cabpulse.streaming.replay import by_arrival_week, by_equal_size_batches, replay
from cabpulse.streaming.runtime import IMMEDIATE_TRIGGER, running
from cabpulse.streaming.stages import DAILY, HOURLY

_SCORED_DAY_COLUMNS = (
    "day_start",
    "day_of_week",
    "daily_trip_count",
    "hours_with_data",
    "history",
    "expected",
    "stddev",
    "z_score",
    "anomaly_type",
)


def _create_producer(spark: SparkSession, data_dir: str, work: Folder) -> TripProducer:
    return TripProducer(TRIPS.read(spark, data_dir), topics.folder_broker(work), work)


def _create_monitor(producer: TripProducer, work: Folder) -> TrafficMonitor:
    """Create a monitor that accepts every event time in the producer's files, including those before 1970."""
    min_event_time = min(0, (producer.first_event_time or 0) // clock.DAY * clock.DAY)
    return TrafficMonitor(work, settings=MonitorSettings(earliest=min_event_time))


def publish_trip_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish every trip record as a pickup and a drop-off message, in event-time order within each topic.

    No records are filtered out. Returns the messages read back from both topics.
    """
    work = work_folder(spark, work_dir)
    _create_producer(spark, data_dir, work).publish()
    starts_df, ends_df = (
        messages.decode(
            topics.folder_broker(work)(kind.topic).read(), messages.trip_fields(kind)
        ).select(
            F.lit(kind.topic).alias("topic"),
            "trip_id",
            "event_time",
            "location_id",
            "msg_key",
            "msg_value",
        )
        for kind in trips.EVENT_KINDS
    )
    return starts_df.unionByName(ends_df)


def hourly_counts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count trip-start messages in hourly windows, reporting and publishing each window when it closes.

    A window closes once a trip start has an event time 10 seconds past its end. Returns the closed windows.
    """
    monitor = TrafficMonitor(work_folder(spark, work_dir))
    monitor.hourly_stream(TRIP_START_MESSAGES.stream(spark, data_dir)).catch_up()
    return monitor.hourly.counts()


def daily_counts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Roll the hourly-counts topic up to days; report and publish each day once it has closed.

    A day closes when an hour begins one hour past its end. Returns the closed days.
    """
    monitor = TrafficMonitor(
        work_folder(spark, work_dir),
        settings=MonitorSettings(earliest=clock.MIN_EPOCH_SECONDS),
    )
    monitor.daily_stream(HOURLY_COUNT_MESSAGES.stream(spark, data_dir)).catch_up()
    return monitor.daily.counts()


def weekday_anomalies_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    spread: Spread = Spread.BATCHED,
    deliveries: int = 2,
) -> DataFrame:
    """Replay the daily-counts topic and report the days that were abnormal for their weekday on arrival.

    Messages appended within the same 10 seconds first update the weekday statistics and are then tested.
    The result does not depend on the number of ``deliveries`` in which the recording is replayed.
    """
    monitor = TrafficMonitor(
        work_folder(spark, work_dir), settings=MonitorSettings(spread=spread)
    )
    recorded_df = DAILY_COUNT_MESSAGES.read(spark, data_dir)
    batch_key = by_equal_size_batches(
        recorded_df,
        messages.arrival_interval(monitor.settings.scoring_interval),
        deliveries,
    )
    replay(recorded_df, batch_key, monitor.anomaly_stream, monitor.work)
    monitor.arrivals.release()
    return monitor.scoring.anomalies()


def chained_daily_counts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the hourly, daily and anomaly stages on the trip-start topic and return the closed daily windows."""
    monitor = TrafficMonitor(work_folder(spark, work_dir))
    monitor.catch_up(TRIP_START_MESSAGES.stream(spark, data_dir))
    return monitor.daily.counts()


def traffic_monitor_end_to_end(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the trip files: publish messages, aggregate by hour and day, and score each day.

    Returns every day that reached the final stage, scored against all such days with the same weekday.
    """
    work = work_folder(spark, work_dir)
    producer = _create_producer(spark, data_dir, work)
    monitor = _create_monitor(producer, work)
    monitor.follow(producer.publish)
    daily_df = monitor.scoring.scores().select(
        "day_start", "daily_trip_count", "hours_with_data"
    )
    return weekdays.score_days(daily_df, monitor.settings.rule).select(
        *_SCORED_DAY_COLUMNS
    )


def traffic_monitor_in_steps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the trip files incrementally to a running monitor and report the dropped trips for each closed day.

    An out-of-order trip start can arrive after its hourly window has closed. ``lost_trips`` is the day's count in
    the source files minus the count emitted by the monitor.
    """
    work = work_folder(spark, work_dir)
    producer = _create_producer(spark, data_dir, work)
    monitor = _create_monitor(producer, work)
    with monitor.live(only_new=False, triggers=IMMEDIATE_TRIGGERS) as queries:
        producer.publish_in_steps()
        monitor.drain(queries)
    expected_df = daily_trip_counts(spark, data_dir).select(
        "day_start", F.col("daily_trip_count").alias("in_files")
    )
    return (
        monitor.daily.with_totals()
        .join(expected_df, "day_start")
        .select(
            "day_start",
            "daily_trip_count",
            "hours_with_data",
            F.col("running_total").cast("bigint").alias("running_total"),
            (F.col("in_files") - F.col("daily_trip_count")).alias("lost_trips"),
        )
    )


def monitor_reports_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay trip starts through all three stages in weekly batches and return the hourly and daily reports.

    Each line is prefixed with its write time in UTC; ``message`` is the line without that prefix. Use
    ``python -m cabpulse report`` to print the full text of any of the three reports.
    """
    monitor = TrafficMonitor(
        work_folder(spark, work_dir), settings=MonitorSettings(stamped=True)
    )
    with running(
        stream.start(IMMEDIATE_TRIGGER) for stream in monitor.later_streams()
    ) as queries:
        replay(
            TRIP_START_MESSAGES.read(spark, data_dir),
            by_arrival_week(),
            monitor.hourly_stream,
            monitor.work,
        )
        monitor.drain(queries)
    message = F.regexp_replace("line", r"^\[\S+\] ", "").alias("message")
    hourly_df, daily_df = (
        level.report(monitor.work)
        .read()
        .select(F.lit(level.name).alias("report"), "line_number", message, "line")
        for level in (HOURLY, DAILY)
    )
    return hourly_df.unionByName(daily_df)


def warm_start_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    handover: datetime = datetime(2023, 10, 1),
) -> DataFrame:
    """Seed the weekday statistics from the trip files so the live stream can raise alerts from its first day.

    The files are used before ``handover``, which must be at midnight, and the topic from then on. Returns each closed
    live day, scored against the days with the same weekday from both sources, up to and including itself.
    """
    handover_epoch = clock.datetime_to_epoch(handover)
    if handover_epoch % clock.DAY:
        raise ValueError("the handover must be at midnight")
    settings = MonitorSettings(scoring_interval=None, earliest=handover_epoch)
    monitor = TrafficMonitor(work_folder(spark, work_dir), settings=settings)
    monitor.scoring.seed(
        daily_trip_counts(spark, data_dir).filter(
            F.col("day_start") < clock.timestamp_literal(handover)
        )
    )
    monitor.catch_up(TRIP_START_MESSAGES.stream(spark, data_dir))
    return (
        monitor.scoring.scores()
        .select(*_SCORED_DAY_COLUMNS)
        .drop("day_of_week", "hours_with_data")
    )


def traffic_monitor_restart(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    stop_at: datetime = datetime(2023, 8, 1, 12, 30),
) -> DataFrame:
    """Simulate a restart: stop the aggregation stages at event time ``stop_at``, then resume them.

    Returns the hourly and daily counts published across both runs, with running totals. The output matches that of
    an uninterrupted run.
    """
    work = work_folder(spark, work_dir)
    producer = _create_producer(spark, data_dir, work)
    stop_epoch = clock.datetime_to_epoch(stop_at)
    for since, until in ((None, stop_epoch), (stop_epoch, None)):
        monitor = _create_monitor(producer, work)
        monitor.follow(
            partial(producer.publish, [trips.PICKUP], since, until), scoring=False
        )
    hourly_df, daily_df = (
        stage.with_totals().select(
            F.lit(level).alias("level"),
            F.col(stage.level.period).alias("period_start"),
            F.col(stage.level.count).alias("trip_count"),
            F.col("running_total").cast("bigint").alias("running_total"),
        )
        for level, stage in (("hour", monitor.hourly), ("day", monitor.daily))
    )
    return hourly_df.unionByName(daily_df)


def traffic_monitor_live(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run one live session from the latest topic offsets, with trigger intervals of 1, 5 and 10 seconds.

    The count topics are preloaded with messages from earlier runs, which the stages must skip. The recorded
    trip starts are then published, and the session ends once the final stage has processed their days. Returns those
    days as scored on arrival. ``python -m cabpulse live`` runs the same stages indefinitely.
    """
    work = work_folder(spark, work_dir)
    monitor = TrafficMonitor(
        work, topics.folder_broker(work, LIVE_RETENTION), MonitorSettings(stamped=True)
    )
    monitor.broker(topics.HOURLY_COUNTS).publish(
        HOURLY_COUNT_MESSAGES.read(spark, data_dir), "recording"
    )
    monitor.broker(topics.DAILY_COUNTS).publish(
        DAILY_COUNT_MESSAGES.read(spark, data_dir), "recording"
    )
    with monitor.live() as queries:
        monitor.broker(topics.TRIP_START).publish(
            TRIP_START_MESSAGES.read(spark, data_dir), "recording"
        )
        monitor.drain(queries)
    return monitor.scoring.scores().select(*_SCORED_DAY_COLUMNS)


def trip_count_check(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    monitor_dir: str | None = None,
) -> DataFrame:
    """Reconcile trip counts across the files, the timeline and the closed hourly and daily windows, in one row.

    The windows are those emitted by the monitor in ``monitor_dir``. If it is omitted, both aggregation stages
    run in batch mode to give the totals a monitor should reach. The totals are also written to the check log.
    """
    trips_df = TRIPS.read(spark, data_dir)
    hourly_df = materialize(
        counts.hourly_counts(trips.pickups(trips_df), "pickup_time")
    )
    if monitor_dir:
        monitor = TrafficMonitor(Folder(spark, monitor_dir))
        closed_hours_df = monitor.hourly.counts()
        closed_days_df = monitor.daily.counts()
    else:
        closed_hours_df = counts.closed_hours(hourly_df)
        closed_days_df = counts.closed_days(closed_hours_df)
    totals_df = materialize(
        quality.reconcile_trip_counts(
            trips_df, closed_hours_df, counts.open_hours(hourly_df), closed_days_df
        )
    )
    Reports(work_folder(spark, work_dir)).check.note(
        [f"CHECK: {k}: {v}" for k, v in totals_df.first().asDict().items()]
    )
    return totals_df
