"""Event-time window aggregations over the topics. Each window is emitted once, after the watermark passes its end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.operators.counts import (
    HOUR_LATENESS,
    TRIP_LATENESS,
    daily_counts,
    daily_counts_of_distinct_hours,
    hour_windows,
    hourly_counts,
)
from cabpulse.operators.messages import (
    HOURLY_COUNT_FIELDS,
    decode,
    decode_trip_messages,
    filter_not_null,
    trip_starts,
)
from cabpulse.operators.trips import DROPOFF, PICKUP
from cabpulse.streaming.runtime import as_wall_clock, with_watermark


def windowed_hourly_counts(
    start_messages: DataFrame,
    lateness: int = TRIP_LATENESS,
    min_event_time: int = 0,
    max_lead: int | None = None,
) -> DataFrame:
    """Count trips per hour from the trip-start topic. ``min_event_time`` is the midnight from which times are valid.

    A single future-dated event advances the watermark, closing all earlier windows and making valid events late.
    If ``max_lead`` is set, events dated more than that many seconds after their arrival are dropped.
    """
    starts_df = trip_starts(start_messages, min_event_time)
    if max_lead is not None:
        starts_df = starts_df.filter(
            F.col("event_time") <= clock.epoch_seconds("appended_at") + max_lead
        )
    starts_df = with_watermark(starts_df, "event_time", lateness, min_event_time)
    return as_wall_clock(hourly_counts(starts_df, "event_time"), min_event_time)


def windowed_daily_counts(
    hourly_messages: DataFrame,
    lateness: int = HOUR_LATENESS,
    min_event_time: int = 0,
    deduplicate: bool = False,
) -> DataFrame:
    """Trips per day from the hourly-counts topic. An hour sent again is added again, unless ``repeats_once``."""
    hourly_df = filter_not_null(
        decode(hourly_messages, HOURLY_COUNT_FIELDS), "hour_start"
    )
    hourly_df = hourly_df.withColumn("hour_start", clock.epoch_seconds("hour_start"))
    aggregate_daily = daily_counts_of_distinct_hours if deduplicate else daily_counts
    return as_wall_clock(
        aggregate_daily(
            with_watermark(hourly_df, "hour_start", lateness, min_event_time)
        ),
        min_event_time,
    )


def windowed_daily_counts_from_starts(
    start_messages: DataFrame, lateness: int = TRIP_LATENESS
) -> DataFrame:
    """Count trips per day from the trip-start topic, using two chained aggregations that share one watermark."""
    hourly_df = hour_windows(
        with_watermark(trip_starts(start_messages), "event_time", lateness),
        "event_time",
    )
    return as_wall_clock(daily_counts(hourly_df, "window"))


def hourly_balance(
    start_messages: DataFrame, end_messages: DataFrame, lateness: int = TRIP_LATENESS
) -> DataFrame:
    """Count trips started and ended per hour. Each topic has its own watermark, and the slower one closes the window."""
    starts_df, ends_df = (
        with_watermark(
            filter_not_null(decode_trip_messages(messages, kind), "event_time"),
            "event_time",
            lateness,
        )
        for messages, kind in ((start_messages, PICKUP), (end_messages, DROPOFF))
    )
    start_count, end_count = (
        F.count_if(F.col("event_type") == kind.name) for kind in (PICKUP, DROPOFF)
    )
    hourly = starts_df.unionByName(ends_df).groupBy(F.window("event_time", "1 hour"))
    hourly = hourly.agg(
        start_count.alias("started"),
        end_count.alias("ended"),
        (start_count - end_count).alias("change_under_way"),
    )
    return as_wall_clock(
        hourly.select(F.col("window.start").alias("hour_start"), "*").drop("window")
    )


def _zone_starts(start_messages: DataFrame, lateness: int) -> DataFrame:
    return with_watermark(
        filter_not_null(trip_starts(start_messages), "location_id"),
        "event_time",
        lateness,
    )


def sliding_demand(
    start_messages: DataFrame,
    window_seconds: int = clock.HOUR,
    slide_seconds: int = 900,
    lateness: int = TRIP_LATENESS,
) -> DataFrame:
    """Count pickups per zone in sliding windows of ``window_seconds`` that advance by ``slide_seconds``."""
    window = F.window(
        "event_time", f"{window_seconds} seconds", f"{slide_seconds} seconds"
    )
    counts_df = (
        _zone_starts(start_messages, lateness)
        .groupBy(window, "location_id")
        .agg(F.count("*").alias("trip_count"))
    )
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return as_wall_clock(counts_df.select(*bounds, "location_id", "trip_count"))


def sessionize_pickups(
    start_messages: DataFrame, gap_seconds: int = 900, lateness: int = TRIP_LATENESS
) -> DataFrame:
    """Group each zone's pickups into session windows with an inactivity gap of ``gap_seconds``.

    ``Stream`` configures Spark to merge sessions within each input partition, so a high-volume zone shuffles
    pre-aggregated sessions rather than individual pickups.
    """
    sessions_df = (
        _zone_starts(start_messages, lateness)
        .groupBy(
            "location_id", F.session_window("event_time", f"{gap_seconds} seconds")
        )
        .agg(
            F.min("event_time").alias("first_trip_time"),
            F.max("event_time").alias("last_trip_time"),
            F.count("*").alias("trip_count"),
        )
    )
    return as_wall_clock(sessions_df.drop("session_window"))
