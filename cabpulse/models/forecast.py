"""Seasonal forecast of pickups per zone and hour.

Each zone's baseline is the citywide weekly pattern, scaled to the zone's volume. It is then adjusted by three
zone-specific factors: daily shape, hour of week and recent level. Each factor is a ratio of observed to
expected trips under a gamma-Poisson prior, so low-volume zones shrink towards the citywide pattern and
high-volume zones follow their own history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.operators.counts import zone_hours
from cabpulse.sources.scratch import materialize

# Prior strengths: the trip count at which the observed ratio and the prior have equal weight.
_SHAPE_PRIOR = 2.0
_HOUR_PRIOR = 200.0
_LEVEL_PRIOR = 20.0

# The level is the median over this many weeks, which makes it robust to a single outlier week.
_RECENT_WEEKS = 3


def _effective_history_days(
    history: DataFrame, weeks_ago: Column
) -> tuple[list[float], list[int]]:
    """Return the effective number of days of history per weekday, and the number of days with data per recent week.

    Each day is weighted by its trip count relative to the weekday's median. A spurious date from a meter reset thus
    has near-zero weight and a festival has a weight above one, so neither biases the forecast volume.
    """
    daily_counts = history.groupBy(
        clock.day_start("hour_start").alias("day_start")
    ).agg(F.sum("trip_count").alias("trips"))
    trips_by_weekday = [
        F.when(clock.weekday_number("day_start") == weekday, F.col("trips"))
        for weekday in range(1, 8)
    ]
    return daily_counts.agg(
        F.array(
            *(
                F.zeroifnull(F.sum(trips) / F.median(trips))
                for trips in trips_by_weekday
            )
        ),
        F.array(*(F.count_if(weeks_ago == week) for week in range(_RECENT_WEEKS))),
    ).first()


def _smoothed_ratio(observed: Column, expected: Column, prior: float) -> Column:
    return (observed + prior) / (expected + prior)


def fit_weekly_rates(history: DataFrame, history_end: datetime) -> DataFrame:
    """Estimate ``predicted_trips`` per zone and ``hour_of_week`` from zone-hour counts ending at ``history_end``."""
    weeks_ago = F.floor(
        (F.date_diff(F.lit(history_end.date()), F.col("day_start").cast("date")) - 1)
        / 7
    )
    effective_days, recent_days = _effective_history_days(history, weeks_ago)
    recent_weeks = range(_RECENT_WEEKS)

    slot = F.col("hour_of_week")
    trip_count = F.col("trip_count")
    trips = F.col("trips")
    expected = F.col("expected")
    hourly_counts = history.withColumns(
        {
            "day_start": clock.day_start("hour_start"),
            "hour_of_week": clock.hour_of_week("hour_start"),
        }
    ).withColumn("weeks_ago", weeks_ago)
    zero_filled_slots = (
        history.select("location_id")
        .distinct()
        .select(
            "*",
            F.explode(F.sequence(F.lit(0), F.lit(167))).alias("hour_of_week"),
            F.lit(0).alias("trip_count"),
        )
    )
    slot_counts = (
        hourly_counts.unionByName(zero_filled_slots, allowMissingColumns=True)
        .groupBy("location_id", slot)
        .agg(
            F.sum(trip_count).cast("double").alias("trips"),
            *(
                F.sum(F.when(F.col("weeks_ago") == n, trip_count).otherwise(0)).alias(
                    f"week{n}"
                )
                for n in recent_weeks
            ),
        )
    )
    city_counts = hourly_counts.groupBy(slot).agg(
        F.sum("trip_count").alias("city_trips")
    )

    zone_window = Window.partitionBy("location_id")
    zone_hour_window = Window.partitionBy("location_id", clock.hour_of_day_type(slot))
    zone_trips = F.col("zone_trips")
    shape_factor = _smoothed_ratio(
        F.sum(trips).over(zone_hour_window),
        F.sum(expected).over(zone_hour_window),
        _SHAPE_PRIOR,
    )
    trips_per_day = zone_trips / max(sum(effective_days), 1)
    weekly_levels = [
        _smoothed_ratio(
            F.sum(f"week{n}").over(zone_window),
            trips_per_day * recent_days[n],
            _LEVEL_PRIOR,
        )
        for n in recent_weeks
    ]
    level_factor = F.sort_array(F.array(*weekly_levels))[_RECENT_WEEKS // 2]
    exposure = F.get(F.lit(effective_days), (slot / 24).cast("int"))
    rate = F.try_divide(
        expected * _smoothed_ratio(trips, expected, _HOUR_PRIOR) * level_factor,
        exposure,
    )
    return (
        slot_counts.join(F.broadcast(city_counts), "hour_of_week", "left")
        .withColumn("zone_trips", F.sum(trips).over(zone_window))
        .withColumn(
            "expected",
            zone_trips * F.col("city_trips") / F.sum("city_trips").over(zone_window),
        )
        .withColumn("expected", expected * shape_factor)
        .select(
            "location_id", slot, F.coalesce(rate, F.lit(0.0)).alias("predicted_trips")
        )
    )


def forecast(pickups: DataFrame, start: datetime, hours: int = 14 * 24) -> DataFrame:
    """Forecast ``hours`` from ``start`` using only earlier pickups, and return predictions alongside actual counts."""
    hourly_counts = materialize(zone_hours(pickups))
    cutoff = clock.timestamp_literal(start)
    rates = fit_weekly_rates(hourly_counts.filter(F.col("hour_start") < cutoff), start)
    first_offset = F.pmod(
        F.col("hour_of_week") - clock.hour_of_week(cutoff), F.lit(168)
    )
    return (
        rates.filter(first_offset < hours)
        .withColumn(
            "ahead", F.explode(F.sequence(first_offset, F.lit(hours - 1), F.lit(168)))
        )
        .withColumn(
            "hour_start", clock.add_seconds(cutoff, F.col("ahead") * clock.HOUR)
        )
        .join(
            hourly_counts.filter(F.col("hour_start") >= cutoff),
            ["location_id", "hour_start"],
            "left",
        )
        .select(
            "location_id",
            "hour_start",
            F.zeroifnull("trip_count").alias("actual_trips"),
            "predicted_trips",
        )
    )
