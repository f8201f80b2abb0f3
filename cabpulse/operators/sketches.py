"""Sketch-based aggregations whose state does not grow with the number of trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.operators.trips import ROUTE
from cabpulse.sources.scratch import materialize


def daily_route_sketches(
    routed_trips: DataFrame, lg_nom_entries: int = 14
) -> DataFrame:
    """Return the trip count and a theta sketch of the routes for each pickup day.

    A sketch keeps the 2^``lg_nom_entries`` smallest hashes: by default 128 KB and a standard error of 0.8%.
    It depends only on the set of routes, so row order, duplicates and partitioning never affect an estimate.
    """
    origin, destination = (F.col(zone_col).cast("bigint") for zone_col in ROUTE)
    route_key = F.shiftleft(origin, 32).bitwiseOR(destination.bitwiseAND(0xFFFFFFFF))
    return (
        routed_trips.filter(F.col("tpep_pickup_datetime").isNotNull())
        .groupBy(F.col("tpep_pickup_datetime").cast("date").alias("day"))
        .agg(
            F.count("*").alias("trip_count"),
            F.theta_sketch_agg(route_key, lg_nom_entries).alias("routes"),
        )
    )


def distinct_routes(sketches: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimate distinct routes per day, per month and overall (``ALL``) by merging the daily sketches."""
    periods = F.array(
        F.col("day").cast("string"), clock.month_label("day"), F.lit("ALL")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.theta_sketch_estimate(F.theta_union_agg("routes", lg_nom_entries)).alias(
                "distinct_routes"
            ),
        )
    )


def duration_quantiles(timed_trips: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the p50, p90 and p99 durations per pickup zone, to a rank error of 1 / ``accuracy``."""
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "duration_seconds", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        timed_trips.filter(F.col("pulocationid").isNotNull())
        .groupBy(F.col("pulocationid").alias("location_id"))
        .agg(
            F.count("*").alias("rides"),
            *(
                estimates[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def heavy_hitter_routes(
    routed_trips: DataFrame, inverse_support: int = 1000, num_stages: int = 2
) -> DataFrame:
    """Find the routes with at least 1 / ``inverse_support`` of all trips, without counting every route.

    Uses the multistage filter of Estan and Varghese. The first pass hashes routes into a fixed number of
    counters per stage, of which at most ``inverse_support`` can reach the threshold. The second pass counts only
    the routes whose counters all reach it. There are no false negatives, and the reported counts are exact.
    """
    width = 16 * inverse_support

    def counter_index(stage: int) -> Column:
        return F.pmod(F.hash(F.lit(stage), *ROUTE), F.lit(width)) + stage * width

    hits = routed_trips.select(
        F.explode(F.array(*map(counter_index, range(num_stages)))).alias("counter")
    )
    counters = materialize(hits.groupBy("counter").count())
    trip_count = (counters.agg(F.sum("count")).first()[0] or 0) // num_stages
    is_heavy = F.col("count") * inverse_support >= trip_count
    heavy_counters = F.broadcast(counters.filter(is_heavy).select("counter"))
    candidates = routed_trips
    for stage in range(num_stages):
        candidates = candidates.join(
            heavy_counters, counter_index(stage) == F.col("counter"), "left_semi"
        )
    return (
        candidates.groupBy(*ROUTE)
        .count()
        .filter(is_heavy)
        .withColumnRenamed("count", "estimated_trips")
    )
