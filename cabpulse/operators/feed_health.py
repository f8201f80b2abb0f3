"""Completeness, consistency and latency checks for the topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.operators.counts import HOUR_LATENESS, TRIP_LATENESS
from cabpulse.operators.messages import arrival_interval
from cabpulse.operators.ordering import (
    CALENDAR_BLOCK_BITS,
    with_preceding_max,
    with_following_min,
)
from cabpulse.sources.scratch import materialize, scratch_table

SWEEP_ALLOWANCES = (0, 10, 60, 600, 3600, 86400)


def find_hour_gaps(hours: DataFrame) -> DataFrame:
    """Find runs of missing clock hours between the first and last ``hour_start``."""
    hour = F.col("hour")
    previous_hour = F.col("previous")
    observed_hours = hours.select(
        clock.floor_to_period(clock.epoch_seconds("hour_start"), clock.HOUR).alias(
            "hour"
        )
    ).distinct()
    return (
        with_preceding_max(
            materialize(observed_hours), hour, hour, "previous", CALENDAR_BLOCK_BITS
        )
        .filter(hour - previous_hour > clock.HOUR)
        .select(
            clock.from_epoch(previous_hour + clock.HOUR).alias("gap_start"),
            clock.from_epoch(hour).alias("gap_end"),
            ((hour - previous_hour) / clock.HOUR - 1)
            .cast("bigint")
            .alias("missing_hours"),
        )
    )


def find_feed_outages(decoded: DataFrame, min_minutes: int = 60) -> DataFrame:
    """Find runs of at least ``min_minutes`` clock minutes in which a trip topic received no messages.

    ``held_back`` counts events that occurred during an outage but arrived outside it. Zero means there was
    no traffic; a high count means the feed had stalled.
    """
    minute = F.col("minute")
    has_arrival = F.col("heard")
    last_arrival = F.col("last_heard")
    arrival = F.struct(
        arrival_interval(clock.MINUTE).alias("minute"), F.lit(True).alias("heard")
    )
    event = F.struct(
        clock.floor_to_period("event_time", clock.MINUTE).alias("minute"),
        F.lit(False).alias("heard"),
    )
    minutes = materialize(
        decoded.select(F.inline(F.array(arrival, event)))
        .dropna()
        .groupBy(minute)
        .agg(
            F.count_if(~has_arrival).alias("events"),
            F.bool_or(has_arrival).alias("heard"),
        )
    )
    return (
        with_preceding_max(
            minutes,
            minute,
            F.when(has_arrival, minute),
            "last_heard",
            CALENDAR_BLOCK_BITS,
        )
        .groupBy(last_arrival)
        .agg(
            F.max(F.when(has_arrival, minute)).alias("next_heard"),
            F.sum(F.when(has_arrival, 0).otherwise(F.col("events"))).alias("held_back"),
        )
        .select(
            clock.from_epoch(last_arrival + clock.MINUTE).alias("silence_start"),
            clock.from_epoch("next_heard").alias("silence_end"),
            ((F.col("next_heard") - last_arrival) / clock.MINUTE - 1)
            .cast("bigint")
            .alias("minutes"),
            "held_back",
        )
        .filter(F.col("minutes") >= min_minutes)
    )


def find_conflicting_days(days: DataFrame) -> DataFrame:
    """Find days that were published with conflicting counts."""
    count = F.col("daily_trip_count")
    day_stats = days.groupBy("day_start").agg(
        F.count("*").alias("messages"),
        F.min(count).alias("min_count"),
        F.max(count).alias("max_count"),
        F.try_subtract(F.max(count), F.min(count)).alias("disputed_trips"),
        F.max_by(count, "msg_offset").alias("latest_count"),
    )
    return day_stats.filter(F.col("min_count") < F.col("max_count"))


def lag_by_arrival_hour(decoded: DataFrame, lateness: int = TRIP_LATENESS) -> DataFrame:
    """Summarize message volume, unparseable messages and event-time lag in seconds per topic and arrival hour."""
    lag = clock.epoch_seconds("appended_at") - F.col("event_time")
    arrival_hour = clock.period_start("appended_at", clock.HOUR)
    return (
        decoded.select("topic", arrival_hour.alias("arrival_hour"), lag.alias("lag"))
        .groupBy("topic", "arrival_hour")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.isnull("lag")).alias("unreadable"),
            F.count_if(F.col("lag") > lateness).alias("delayed"),
            F.avg("lag").alias("mean_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def lateness_sweep(
    starts: DataFrame, lateness_values: Sequence[int] = SWEEP_ALLOWANCES
) -> DataFrame:
    """For each allowed lateness, count the late start events and those whose hourly window would already be closed.

    Assumes the worst case, in which the watermark advances after every message.
    """
    event_time = F.col("event_time")
    max_event_time = F.col("newest_before")
    arrivals = scratch_table(starts.select("msg_offset", event_time))
    arrivals = with_preceding_max(
        arrivals, F.col("msg_offset"), event_time, "newest_before"
    )
    hour_end = clock.floor_to_period(event_time, clock.HOUR) + clock.HOUR
    rows = [
        F.struct(
            F.lit(lateness).alias("allowance_seconds"),
            F.count("*").alias("starts"),
            F.count_if(event_time < max_event_time - lateness).alias("late_starts"),
            F.count_if(hour_end <= max_event_time - lateness).alias("lost_starts"),
        )
        for lateness in lateness_values
    ]
    return arrivals.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def close_delays(
    starts: DataFrame,
    trip_lateness: int = TRIP_LATENESS,
    hour_lateness: int = HOUR_LATENESS,
) -> DataFrame:
    """Find the start event that closes each hour and day, and how many seconds after the period's end it arrived.

    An hour is closed by the first event at least ``trip_lateness`` past its end, and is published if one of its own
    events arrived earlier. A day is published with the first published hour that starts at least ``hour_lateness``
    past its end. Events are aggregated to two offsets per hour in a single pass, without a sort.
    """
    hour = F.col("hour")
    event_time = F.col("event_time")
    closing_event = F.col("closer")
    hour_assignments = [
        F.struct(
            clock.floor_to_period(event_time - delay, clock.HOUR).alias("hour"),
            F.lit(is_closing).alias("closes"),
        )
        for delay, is_closing in ((0, False), (trip_lateness, True))
    ]
    closing_offset = F.when(F.col("closes"), F.col("msg_offset"))
    first_closing_event = F.struct(
        F.min(closing_offset).alias("offset"),
        F.min_by("arrival", closing_offset).alias("arrival"),
    )
    hours = materialize(
        starts.select(
            "msg_offset",
            clock.epoch_seconds("appended_at").alias("arrival"),
            F.inline(F.array(*hour_assignments)),
        )
        .groupBy(hour)
        .agg(
            F.min(F.when(~F.col("closes"), F.col("msg_offset"))).alias("first_own"),
            F.when(F.bool_or("closes"), first_closing_event).alias(
                "closes_earlier_hours"
            ),
        )
    )
    hours = with_following_min(
        hours, hour, F.col("closes_earlier_hours"), "closer", CALENDAR_BLOCK_BITS
    )
    hours = materialize(
        hours.filter(F.col("first_own") < closing_event["offset"]).select(
            hour, closing_event
        )
    )
    # Order each day immediately before the first hour that can close it.
    days = hours.select(clock.floor_to_period(hour, clock.DAY).alias("day")).distinct()
    days = days.withColumn("hour", F.col("day") + clock.DAY + hour_lateness)
    hours_and_days = hours.unionByName(days, allowMissingColumns=True)
    sort_key = 2 * hour - F.isnotnull("day").cast("bigint")
    days = with_following_min(
        hours_and_days, sort_key, closing_event, "day_closer", CALENDAR_BLOCK_BITS
    ).dropna(subset=["day", "day_closer"])
    periods = hours.select(
        F.lit("hour").alias("level"),
        hour.alias("start"),
        F.lit(clock.HOUR).alias("length"),
        closing_event,
    )
    return periods.union(
        days.select(F.lit("day"), "day", F.lit(clock.DAY), "day_closer")
    ).select(
        "level",
        clock.from_epoch("start").alias("period_start"),
        closing_event["offset"].alias("closing_offset"),
        clock.from_epoch(closing_event["arrival"]).alias("closed_at"),
        (closing_event["arrival"] - F.col("start") - F.col("length")).alias(
            "delay_seconds"
        ),
    )


def find_incomplete_days(hours: DataFrame) -> DataFrame:
    """Find days with missing hours between the first and last published hour, and estimate their full counts.

    Each hour uses its latest published count, and its baseline is the mean for that hour of the week. If a day's
    observed hours have a baseline of zero, the estimate falls back to the baseline total for that weekday.
    """
    count = F.col("trip_count")
    slot = clock.hour_of_week("hour").alias("slot")
    day = F.col("day")
    published = hours.select(
        clock.period_start("hour_start", clock.HOUR).alias("hour"), count, "msg_offset"
    )
    latest_counts = materialize(
        published.groupBy("hour").agg(F.max_by(count, "msg_offset").alias("trip_count"))
    )
    # Small enough to broadcast: at most 168 hourly and 7 weekday rows.
    hourly_baseline = latest_counts.groupBy(slot).agg(F.avg(count).alias("usual"))
    weekday_baseline = hourly_baseline.groupBy(
        (F.floor(F.col("slot") / 24) + 1).alias("weekday")
    ).agg(F.sum("usual").alias("whole"))
    observed = (
        latest_counts.select(F.col("hour").cast("date").alias("day"), slot, count)
        .join(F.broadcast(hourly_baseline), "slot")
        .groupBy(day)
        .agg(
            F.count("*").alias("hours"),
            F.try_sum(count).alias("trips"),
            F.sum("usual").alias("covered"),
        )
    )
    calendar = latest_counts.agg(
        F.sequence(F.min("hour").cast("date"), F.max("hour").cast("date")).alias("days")
    )
    trips = F.when(F.isnull("hours"), 0).otherwise(F.col("trips"))
    baseline_total = F.coalesce("whole", F.lit(0.0))
    return (
        calendar.select(F.explode("days").alias("day"))
        .join(observed, "day", "left")
        .filter(F.zeroifnull("hours") < 24)
        .join(
            F.broadcast(weekday_baseline),
            clock.weekday_number(day) == F.col("weekday"),
            "left",
        )
        .select(
            clock.day_start(day).alias("day_start"),
            F.zeroifnull("hours").alias("hours_with_data"),
            trips.alias("observed_trips"),
            baseline_total.alias("usual_trips"),
            F.when(F.col("covered") != 0, trips * baseline_total / F.col("covered"))
            .otherwise(baseline_total)
            .alias("estimated_trips"),
        )
    )


def events_per_date(archive: DataFrame) -> DataFrame:
    """Summarize an event archive by date and event type."""
    return archive.groupBy("event_date", "event_type").agg(
        F.count("*").alias("events"),
        F.count_distinct("trip_id").alias("distinct_trips"),
        F.count("location_id").alias("events_with_zone"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
