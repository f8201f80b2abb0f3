"""Streaming jobs that complement the monitoring pipeline.

Each job consumes a recorded topic and returns its output table. Rerunning with the same ``work_dir`` resumes
from the checkpoint. Jobs with per-trip state retain it indefinitely, or for ``horizon`` seconds if set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabpulse.operators import feed_health, weekdays
from cabpulse.operators.trips import DROPOFF, PICKUP
from cabpulse.plans.backfills import hourly_trip_counts
from cabpulse.sources.scratch import materialize, work_folder
from cabpulse.sources.tables import (
    DAILY_COUNT_MESSAGES,
    HOURLY_COUNT_MESSAGES,
    TRIP_END_MESSAGES,
    TRIP_START_MESSAGES,
    UNSYNCED_START_MESSAGES,
)
from cabpulse.streaming import current_state, trip_feed, windows
from cabpulse.streaming.completed import CompletedTrips
from cabpulse.streaming.first_starts import TripStartDeduplicator
from cabpulse.streaming.overdue import OverdueTrips
from cabpulse.streaming.replay import by_arrival_week, by_equal_size_batches, replay
from cabpulse.streaming.revisions import AlertRevisions
from cabpulse.streaming.runtime import StateGranularity, Stream, to_table

# Per-trip jobs process a backlog in batches of this size, so that a failure reprocesses only one batch.
BATCH_BYTES = 64 << 30


def _stream_trip_topics(
    spark: SparkSession, data_dir: str, batch_bytes: int | None = None
) -> list[DataFrame]:
    return [
        topic.stream(spark, data_dir, batch_bytes)
        for topic in (TRIP_START_MESSAGES, TRIP_END_MESSAGES)
    ]


def _run_stream_to_table(
    name: str,
    rows: DataFrame,
    work_dir: str | None,
    state: StateGranularity = StateGranularity.PER_PERIOD_OR_ZONE,
) -> DataFrame:
    stream = to_table(name, rows, work_folder(rows.sparkSession, work_dir), state)
    stream.catch_up()
    return stream.written()


def decode_trip_starts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode the trip-start topic into one typed row per message, with nulls for malformed fields."""
    starts = trip_feed.decode_typed_events(
        TRIP_START_MESSAGES.stream(spark, data_dir), PICKUP
    )
    return _run_stream_to_table("trip_starts", starts, work_dir, StateGranularity.NONE)


def decode_trip_ends_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode the trip-end topic into one typed row per message, with nulls for malformed fields."""
    ends = trip_feed.decode_typed_events(
        TRIP_END_MESSAGES.stream(spark, data_dir), DROPOFF
    )
    return _run_stream_to_table("trip_ends", ends, work_dir, StateGranularity.NONE)


def dedupe_trip_starts_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    horizon: int | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Deduplicate start messages by trip ID, however late a duplicate arrives (within ``horizon``, if set).

    Keeps the lowest-offset message that has an ID and an event time, even if later messages differ from it.
    """
    deduplicator = TripStartDeduplicator(work_folder(spark, work_dir), horizon)
    deduplicator.stream(
        TRIP_START_MESSAGES.stream(spark, data_dir, batch_bytes)
    ).catch_up()
    return deduplicator.read()


def archive_trip_events_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive both trip topics by event date, beyond the broker's retention period, and summarize each date.

    Archives every message with an event time, including duplicates. Returns one row per date and event type,
    read from the archive.
    """
    stream = trip_feed.archive_trip_events(
        *_stream_trip_topics(spark, data_dir), work_folder(spark, work_dir)
    )
    stream.catch_up()
    return feed_health.events_per_date(stream.written())


def completed_trips_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    horizon: int | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Join start and end events into trips of up to six hours, in a table partitioned by start date.

    Identical messages are deduplicated, but a trip resent with a different time or zone can produce multiple rows.
    """
    completed = CompletedTrips(work_folder(spark, work_dir), horizon=horizon)
    completed.stream(*_stream_trip_topics(spark, data_dir, batch_bytes)).catch_up()
    return completed.read()


def overdue_trips_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    horizon: int | None = None,
) -> DataFrame:
    """Raise one alert for each start event with no end event within six hours, once both topics pass that deadline.

    End events that precede the start are ignored. Starts that are not yet due stay pending in the work directory.
    """
    overdue = OverdueTrips(work_folder(spark, work_dir), horizon=horizon)
    overdue.stream(*_stream_trip_topics(spark, data_dir)).catch_up()
    return overdue.alerts()


def late_data_hourly_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count trips per hour while replaying the topic in weekly batches, dropping events whose window has closed.

    Each week of arrivals is fully processed before the next. Returns the closed hourly windows as emitted.
    """
    work_root = work_folder(spark, work_dir)

    def build_stream(messages: DataFrame) -> Stream:
        return to_table(
            "punctual_hourly_counts",
            windows.windowed_hourly_counts(messages),
            work_root,
        )

    return replay(
        TRIP_START_MESSAGES.read(spark, data_dir),
        by_arrival_week(),
        build_stream,
        work_root,
    ).written()


def early_start_guard_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_lead: int = 600
) -> DataFrame:
    """Count trips per hour, dropping future-dated events so that meter clock skew cannot close windows early.

    Events dated more than ``max_lead`` seconds after arrival are not counted and do not advance the watermark.
    Otherwise matches ``late_data_hourly_stream``: weekly batches, with each hour emitted once when it closes.
    """
    work_root = work_folder(spark, work_dir)

    def build_stream(messages: DataFrame) -> Stream:
        return to_table(
            "guarded_hourly_counts",
            windows.windowed_hourly_counts(messages, max_lead=max_lead),
            work_root,
        )

    return replay(
        UNSYNCED_START_MESSAGES.read(spark, data_dir),
        by_arrival_week(),
        build_stream,
        work_root,
    ).written()


def alert_revisions_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update daily anomalies as counts arrive or are corrected, and log each alert raised or retracted.

    After every 10 seconds of the daily-counts topic, all days are rescored using their latest counts. Returns the
    changelog: one row per status change, even for days with no new message. ``tables/alerts`` holds active alerts.
    """
    revisions = AlertRevisions(work_folder(spark, work_dir))
    revisions.catch_up(DAILY_COUNT_MESSAGES.stream(spark, data_dir))
    return revisions.log()


def corrected_zone_counts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Maintain trip counts per hour and zone across multiple batches; late messages update earlier hours.

    Windows never close, so the latest hour is included and the result does not depend on ``deliveries``.
    """
    work_root = work_folder(spark, work_dir)
    table = current_state.ZONE_HOUR_COUNTS
    recorded_messages = TRIP_START_MESSAGES.read(spark, data_dir)
    batch_key = by_equal_size_batches(
        recorded_messages, F.col("msg_offset"), deliveries
    )
    replay(
        recorded_messages,
        batch_key,
        lambda messages: table.stream(work_root, messages),
        work_root,
    )
    return table.read(work_root)


def upsert_hourly_counts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the latest published count for each hour, so that a rerun overwrites it instead of double counting.

    Returns one row per hour, taken entirely from its latest message with a count. ``versions`` counts such messages.
    """
    messages = HOURLY_COUNT_MESSAGES.stream(spark, data_dir)
    return current_state.LATEST_HOURLY_COUNTS.catch_up(
        work_folder(spark, work_dir), messages
    )


def weekday_stats_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Keep the true weekday statistics of the daily-counts topic, whatever the batches and restarts.

    Every message with a day and a count takes part, so a day that was published twice counts twice.
    """
    messages = DAILY_COUNT_MESSAGES.stream(spark, data_dir)
    return current_state.WEEKDAY_STATISTICS.catch_up(
        work_folder(spark, work_dir), messages
    )


def zone_status_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a status table with each zone's pickups, drop-offs and latest event.

    The latest event is determined by event time, not arrival time.
    """
    return current_state.ZONE_STATUS.catch_up(
        work_folder(spark, work_dir), *_stream_trip_topics(spark, data_dir)
    )


def direct_daily_counts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count daily trips directly from the trip-start topic, closing each day two hours before the chained stages."""
    daily_df = windows.windowed_daily_counts_from_starts(
        TRIP_START_MESSAGES.stream(spark, data_dir)
    )
    return _run_stream_to_table("direct_daily_counts", daily_df, work_dir)


def hourly_trip_balance_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare trips started and ended in each hour to detect traffic buildup or message loss on a topic."""
    return _run_stream_to_table(
        "hourly_balance",
        windows.hourly_balance(*_stream_trip_topics(spark, data_dir)),
        work_dir,
    )


def sliding_zone_demand_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count each zone's pickups over a one-hour window that slides every 15 minutes.

    Emits one row per zone and non-empty window once event time is 10 seconds past the window's end.
    """
    demand = windows.sliding_demand(TRIP_START_MESSAGES.stream(spark, data_dir))
    return _run_stream_to_table(
        "zone_demand", demand, work_dir, StateGranularity.PER_PERIOD_AND_ZONE
    )


def zone_busy_spells_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each zone's pickups with a maximum gap of 15 minutes, emitting each session when it closes.

    A single pickup also forms a session. A session closes once event time is 910 seconds past its last pickup.
    """
    sessions = windows.sessionize_pickups(TRIP_START_MESSAGES.stream(spark, data_dir))
    return _run_stream_to_table(
        "busy_spells", sessions, work_dir, StateGranularity.PER_PERIOD_AND_ZONE
    )


def live_hour_scores_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score each hourly window, as it closes, against the hour-of-week baseline from the trip files.

    The baseline counts empty hours on days with pickups as 0. Hours without a baseline are not scored.
    """
    baselines = materialize(
        weekdays.hour_of_week_baselines(hourly_trip_counts(spark, data_dir))
    )
    hourly_df = windows.windowed_hourly_counts(
        TRIP_START_MESSAGES.stream(spark, data_dir)
    )
    return _run_stream_to_table(
        "hour_scores", weekdays.score_hours(hourly_df, baselines), work_dir
    )
