"""Ride duration statistics per route, slow ride detection and hourly congestion."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.operators.joins import lookup_join
from cabpulse.operators.quantiles import MEDIAN, median_by_bins, quantile, ranked_values
from cabpulse.operators.trips import ROUTE

# Each log-scale ratio bin is about 3% wide.
_BINS_PER_LOG_UNIT = 32


def duration_matrix(rides: DataFrame) -> DataFrame:
    """Return the ride count and exact duration statistics for each origin-destination pair."""
    duration = F.col("duration_seconds")
    count = F.col("count")
    return (
        ranked_values(rides, ROUTE, "duration_seconds")
        .groupBy(*ROUTE)
        .agg(
            F.sum(count).alias("rides"),
            (F.sum(duration.cast("double") * count) / F.sum(count)).alias(
                "mean_seconds"
            ),
            F.min(duration).alias("min_seconds"),
            quantile("duration_seconds", MEDIAN).alias("median_seconds"),
            quantile("duration_seconds", Fraction(9, 10)).alias("p90_seconds"),
            F.max(duration).alias("max_seconds"),
        )
    )


def with_route_median(rides: DataFrame) -> DataFrame:
    medians = duration_matrix(rides).select(
        *ROUTE, F.col("median_seconds").alias("route_median_seconds")
    )
    return lookup_join(rides, medians, ROUTE)


def slow_rides(rides: DataFrame, factor: int = 3) -> DataFrame:
    """Return the rides that took more than ``factor`` times their route's median duration."""
    return (
        with_route_median(rides)
        .filter(F.col("duration_seconds") > factor * F.col("route_median_seconds"))
        .withColumn("pickup_time", clock.from_epoch("pickup_time"))
        .select("pickup_time", *ROUTE, "duration_seconds", "route_median_seconds")
    )


def congestion(rides: DataFrame, slow_ratio: float = 1.5) -> DataFrame:
    """Compute the median ratio of ride duration to route median for each pickup hour."""
    ratio = F.col("ratio")
    ratios = with_route_median(rides).select(
        clock.floor_to_period("pickup_time", clock.HOUR).alias("hour"),
        (F.col("duration_seconds") / F.col("route_median_seconds")).alias("ratio"),
    )
    bin_id = F.floor(F.log(ratio) * _BINS_PER_LOG_UNIT)
    return median_by_bins(
        ratios, ["hour"], "ratio", bin_id, slow_rides=ratio > slow_ratio
    ).select(
        clock.from_epoch("hour").alias("hour_start"),
        F.col("rows").alias("rides"),
        F.col("median").alias("congestion_index"),
        "slow_rides",
    )
