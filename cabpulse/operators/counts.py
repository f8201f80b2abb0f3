"""Trip counts per hour, day and zone.

``hourly_counts`` and ``daily_counts`` are shared by the streaming stages and the backfills. All counts use
map-side partial aggregation, so a hot hour or zone shuffles only one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.functions.baseline import EXACT
from cabpulse.operators.ordering import CALENDAR_BLOCK_BITS, with_preceding_sum
from cabpulse.sources.scratch import materialize

# Allowed lateness in seconds: for trips in hourly windows, and for hourly counts in daily windows.
TRIP_LATENESS = 10
HOUR_LATENESS = clock.HOUR


def _trip_count_aggregates(time_col: str) -> list[Column]:
    return [
        F.count("*").alias("trip_count"),
        F.min(time_col).alias("first_trip_time"),
        F.max(time_col).alias("last_trip_time"),
    ]


def hour_windows(starts: DataFrame, time_col: str, *keys: str) -> DataFrame:
    """Like ``hourly_counts``, but keyed by the ``window`` column so that a watermark can finalize the counts."""
    return starts.groupBy(F.window(time_col, "1 hour"), *keys).agg(
        *_trip_count_aggregates(time_col)
    )


def hourly_counts(starts: DataFrame, time_col: str, *keys: str) -> DataFrame:
    """Count trips per clock hour of the timestamp ``time_col``, with the first and last trip times."""
    if starts.isStreaming:
        return (
            hour_windows(starts, time_col, *keys)
            .select(F.col("window.start").alias("hour_start"), "*")
            .drop("window")
        )
    # A primitive grouping key, unlike a window struct, can use Spark's fast hash map.
    starts_with_hour = starts.withColumn(
        "hour_start", clock.period_start(time_col, clock.HOUR)
    )
    return starts_with_hour.groupBy("hour_start", *keys).agg(
        *_trip_count_aggregates(time_col)
    )


def daily_counts(hours: DataFrame, hour: str = "hour_start") -> DataFrame:
    """Roll up hourly counts to days. A sum that overflows 64 bits returns null instead of failing the job."""
    days = hours.groupBy(F.window(hour, "1 day")).agg(
        F.try_sum("trip_count").alias("daily_trip_count"),
        F.count("*").alias("hours_with_data"),
        F.min("first_trip_time").alias("first_trip_of_day"),
        F.max("last_trip_time").alias("last_trip_of_day"),
    )
    return days.select(F.col("window.start").alias("day_start"), "*").drop("window")


def daily_counts_of_distinct_hours(hours: DataFrame) -> DataFrame:
    """Like ``daily_counts``, but deduplicates rows. With 24 hours per day, no second stateful operator is needed."""
    distinct_hours = F.collect_set(
        F.struct("hour_start", "trip_count", "first_trip_time", "last_trip_time")
    )
    days = hours.groupBy(F.window("hour_start", "1 day")).agg(
        distinct_hours.alias("hours")
    )
    counts = F.array_compact("hours.trip_count")
    return days.select(
        F.col("window.start").alias("day_start"),
        F.when(
            F.size(counts) > 0, F.aggregate(counts, F.lit(0).cast("bigint"), F.try_add)
        ).alias("daily_trip_count"),
        F.size("hours").cast("bigint").alias("hours_with_data"),
        F.array_min("hours.first_trip_time").alias("first_trip_of_day"),
        F.array_max("hours.last_trip_time").alias("last_trip_of_day"),
    )


def zone_counts(pickups: DataFrame, period_seconds: int, period_col: str) -> DataFrame:
    """Compute ``trip_count`` per zone and period of ``period_seconds``, with the period start in ``period_col``."""
    start = clock.period_start("pickup_time", period_seconds).alias(period_col)
    return (
        pickups.select("location_id", start)
        .groupBy("location_id", period_col)
        .agg(F.count("*").alias("trip_count"))
    )


def zone_hours(pickups: DataFrame) -> DataFrame:
    return zone_counts(pickups, clock.HOUR, "hour_start")


def zone_days(pickups: DataFrame) -> DataFrame:
    return zone_counts(pickups, clock.DAY, "day_start")


def with_weekday(days: DataFrame) -> DataFrame:
    return days.withColumns(
        {
            "day_of_week": clock.weekday_name("day_start"),
            "day_of_week_num": clock.weekday_number("day_start"),
        }
    )


def fill_missing_hours(hours: DataFrame) -> DataFrame:
    """Return all 24 hours of each day with data, filling missing hours with a ``trip_count`` of 0."""
    counts_by_hour = F.map_from_entries(
        F.collect_list(F.struct(F.hour("hour_start"), "trip_count"))
    )
    days = hours.groupBy(clock.day_start("hour_start").alias("day_start")).agg(
        counts_by_hour.alias("by_hour")
    )
    return days.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    ).select(
        clock.add_seconds("day_start", F.col("hour") * clock.HOUR).alias("hour_start"),
        F.coalesce(F.try_element_at("by_hour", "hour"), F.lit(0)).alias("trip_count"),
    )


def with_running_total(
    periods: DataFrame, period_col: str, count_col: str, initial_total: int = 0
) -> DataFrame:
    """Add ``running_total``: ``initial_total`` plus the inclusive cumulative sum of the counts, as an exact decimal."""
    value = F.coalesce(F.col(count_col), F.lit(0)).cast(EXACT)
    prefix_sums = with_preceding_sum(
        periods,
        clock.epoch_seconds(period_col),
        value,
        "running_total",
        CALENDAR_BLOCK_BITS,
    )
    return prefix_sums.withColumn(
        "running_total",
        F.col("running_total") + value + F.lit(str(initial_total)).cast(EXACT),
    )


def running_totals(hours: DataFrame) -> DataFrame:
    """Return each hour's trip count with its daily and overall running totals."""
    hours = with_running_total(
        materialize(hours.select("hour_start", "trip_count")),
        "hour_start",
        "trip_count",
    )
    day_window = Window.partitionBy(clock.day_start("hour_start")).orderBy("hour_start")
    return hours.select(
        "hour_start",
        "trip_count",
        F.sum("trip_count").over(day_window).alias("day_running_total"),
        F.col("running_total").cast("bigint").alias("running_total"),
    )


def _is_closed(hours: DataFrame, lateness: int) -> Column:
    return (
        clock.add_seconds("hour_start", clock.HOUR + lateness)
        <= hours.agg(F.max("last_trip_time")).scalar()
    )


def closed_hours(hours: DataFrame, lateness: int = TRIP_LATENESS) -> DataFrame:
    """Return the hourly counts that the hourly stage would have emitted."""
    return hours.filter(_is_closed(hours, lateness))


def open_hours(hours: DataFrame, lateness: int = TRIP_LATENESS) -> DataFrame:
    """Return the hourly counts that the hourly stage would still hold in state."""
    return hours.filter(~_is_closed(hours, lateness))


def closed_days(emitted_hours: DataFrame, lateness: int = HOUR_LATENESS) -> DataFrame:
    """Return the daily counts that the daily stage would have emitted, given ``emitted_hours``."""
    latest_hour = emitted_hours.agg(F.max("hour_start")).scalar()
    return daily_counts(emitted_hours).filter(
        clock.add_seconds("day_start", clock.DAY + lateness) <= latest_hour
    )


def local_daily_counts(starts: DataFrame, time_zone: str) -> DataFrame:
    """Count trips per calendar day in ``time_zone``, from start events with ``event_time`` in epoch seconds."""
    utc_tz, local_tz = F.lit("UTC"), F.lit(time_zone)
    local_date = F.convert_timezone(
        utc_tz, local_tz, clock.from_epoch("event_time")
    ).cast("date")
    hours = starts.groupBy(
        local_date.alias("local_date"), clock.floor_to_period("event_time", clock.HOUR)
    ).count()
    days = hours.groupBy("local_date").agg(
        F.sum("count").alias("daily_trip_count"), F.count("*").alias("hours_with_data")
    )
    start_utc, end_utc = (
        F.convert_timezone(
            local_tz, utc_tz, F.date_add("local_date", n).cast("timestamp_ntz")
        )
        for n in (0, 1)
    )
    return days.select(
        "local_date",
        clock.weekday_name("local_date").alias("day_of_week"),
        start_utc.alias("day_start_utc"),
        ((clock.epoch_seconds(end_utc) - clock.epoch_seconds(start_utc)) / clock.HOUR)
        .cast("int")
        .alias("day_hours"),
        "daily_trip_count",
        "hours_with_data",
    )
