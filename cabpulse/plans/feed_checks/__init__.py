"""Jobs that audit the recorded topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.operators import feed_health, messages, quality, weekdays
from cabpulse.operators.trips import PICKUP
from cabpulse.sources.scratch import work_folder
from cabpulse.sources.tables import (
    DAILY_COUNT_MESSAGES,
    HOURLY_COUNT_MESSAGES,
    TRIP_END_MESSAGES,
    TRIP_START_MESSAGES,
)


def _trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    starts = TRIP_START_MESSAGES.read(spark, data_dir)
    ends = TRIP_END_MESSAGES.read(spark, data_dir)
    return messages.decode_trip_topics(starts, ends)


def quarantine_trip_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate both trip topics against their schemas and return the rejected messages with the reason.

    A single pass writes both partitions of ``tables/trip_messages``: typed rows under ``verdict=accepted``, and
    the rejection reason and raw payload under ``verdict=quarantined``.
    """
    is_rejected = F.col("reason").isNotNull()
    validated = quality.with_message_rejection_reason(
        _trip_messages(spark, data_dir)
    ).select(
        "topic",
        "msg_offset",
        "trip_id",
        clock.from_epoch("event_time").alias("event_time"),
        "location_id",
        "reason",
        F.when(is_rejected, F.col("msg_value")).alias("msg_value"),
        F.when(is_rejected, "quarantined").otherwise("accepted").alias("verdict"),
    )
    stored = (work_folder(spark, work_dir) / "tables/trip_messages").store(
        validated, "verdict"
    )
    return stored.filter(F.col("verdict") == "quarantined").select(
        "topic", "msg_offset", "reason", "msg_value"
    )


def trip_pairing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose start and end messages are missing, conflicting or in the wrong order.

    Returns one row per trip ID, with the first ``problem`` that applies: ``no_start``, ``no_end``,
    ``conflicting_times`` or ``end_before_start``. Duplicate messages with the same event time are not flagged.
    """
    return quality.find_pairing_errors(_trip_messages(spark, data_dir))


def feed_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure volume, unreadable messages and event-time lag for each trip topic by arrival hour.

    A message is unreadable if it has no valid event time, and ``delayed`` if it arrived more than 10 seconds after
    its event time. Early messages have negative lag.
    """
    return feed_health.lag_by_arrival_hour(_trip_messages(spark, data_dir))


def lateness_allowance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the start events that watermark delays from zero to a day would drop, to tune the 10-second delay.

    An event is late if it trails the maximum event time seen so far by more than the delay, and dropped if its
    hourly window had already closed. Returns one row per delay.
    """
    return feed_health.lateness_sweep(
        messages.trip_starts(TRIP_START_MESSAGES.read(spark, data_dir))
    )


def feed_silences(
    spark: SparkSession, data_dir: str, min_minutes: int = 60
) -> DataFrame:
    """Find gaps in trip-start arrivals and distinguish feed outages from periods with no traffic.

    Returns one row per gap, measured in whole minutes. ``held_back`` counts starts whose event time is in the gap.
    """
    starts = messages.decode_trip_messages(
        TRIP_START_MESSAGES.read(spark, data_dir), PICKUP
    )
    return feed_health.find_feed_outages(starts, min_minutes)


def missing_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stretches of hours that never reached the hourly-counts topic, as after an outage.

    A gap runs from its first absent hour to the start of the next hour that was published with a count.
    """
    return feed_health.find_hour_gaps(
        messages.published_hours(HOURLY_COUNT_MESSAGES.read(spark, data_dir))
    )


def republished_day_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days that were published with conflicting counts and report the difference in trips.

    Days are matched by instant, regardless of UTC offset. ``latest_count`` is the most recently published count.
    """
    return feed_health.find_conflicting_days(
        messages.published_days(DAILY_COUNT_MESSAGES.read(spark, data_dir))
    )


def batched_alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recheck each alert that the batched spread raises on the daily-counts topic against the true spread.

    One row per alert, with both scores. It is ``confirmed`` if the true spread of the same days flags it too.
    """
    return weekdays.compare_alerts_by_stddev(
        messages.arriving_days(DAILY_COUNT_MESSAGES.read(spark, data_dir))
    )


def period_close_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay from the end of each hour and day until it can be published: the minimum alert latency.

    Messages are evaluated one at a time. Each published period includes the offset and arrival time of the start
    event that closed it. The delay can be negative if that event was future-dated.
    """
    return feed_health.close_delays(
        messages.trip_starts(TRIP_START_MESSAGES.read(spark, data_dir))
    )


def estimate_incomplete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the full count of each day that lacks hours on the hourly-counts topic, to tell a gap from a lull.

    What was observed is scaled up by the share of that weekday's usual traffic that the present hours carry.
    """
    return feed_health.find_incomplete_days(
        messages.published_hours(HOURLY_COUNT_MESSAGES.read(spark, data_dir))
    )
