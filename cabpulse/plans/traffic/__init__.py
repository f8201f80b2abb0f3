"""Fleet, route and route network analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabpulse.operators import fleet, network, routes, sketches
from cabpulse.operators.trips import (
    rides,
    slim_trips,
    timed_trips,
    trip_events,
    filter_routed_trips,
)
from cabpulse.sources.scratch import work_folder
from cabpulse.sources.tables import TRIPS


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly fleet load: active trips, peak concurrency and occupied time.

    A trip is active from its pickup second (inclusive) to its drop-off second (exclusive). Trips with zero duration
    or lasting more than a day are excluded.
    """
    return fleet.hourly_load(timed_trips(TRIPS.read(spark, data_dir)))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net cab flow (drop-offs minus pickups) per zone and hour, with a daily running total.

    Pickups and drop-offs count independently if they have a timestamp and a zone. ``day_balance`` resets at midnight.
    """
    return fleet.net_flow(trip_events(slim_trips(TRIPS.read(spark, data_dir))))


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the wait between a drop-off and the next pickup in the same zone, by hour of day.

    A drop-off is ``matched`` if a pickup occurs strictly after it and within an hour. One pickup may match
    multiple drop-offs, so the mean wait is a lower bound.
    """
    return fleet.waits_for_next_pickup(
        trip_events(slim_trips(TRIPS.read(spark, data_dir)))
    )


def route_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix with ride counts and exact duration statistics for every route.

    A ride is a trip with both zones and a positive duration. The median and 90th percentile are not interpolated.
    """
    return routes.duration_matrix(rides(TRIPS.read(spark, data_dir)))


def slow_trip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides that took over three times their route's median, e.g. due to traffic jams or meters left running.

    The lower median is used for an even number of rides. Duplicate records are preserved.
    """
    return routes.slow_rides(rides(TRIPS.read(spark, data_dir)))


def hourly_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly congestion relative to typical durations, adjusted for the route mix.

    Each ride's duration is divided by its route's median. ``congestion_index`` is the hour's exact median of
    these ratios, and ``slow_rides`` counts those above 1.5.
    """
    return routes.congestion(rides(TRIPS.read(spark, data_dir)))


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct route counts per day, per month and overall from sketches in ``tables/route_sketches``.

    ``period`` is a date, a month or ``ALL``. Trip counts are exact; estimates are typically within 1%.
    """
    daily_sketches_df = sketches.daily_route_sketches(
        filter_routed_trips(TRIPS.read(spark, data_dir))
    )
    return sketches.distinct_routes(
        (work_folder(spark, work_dir) / "tables/route_sketches").store(
            daily_sketches_df
        )
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail duration quantiles per pickup zone in bounded memory.

    Each estimate is an observed duration with a rank error of at most 0.1% of the zone's ride count.
    """
    return sketches.duration_quantiles(timed_trips(TRIPS.read(spark, data_dir)))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter routes (at least 0.1% of all trips) in bounded memory.

    Only candidate selection is approximate. A second pass counts the candidates, so the result is exact.
    """
    return sketches.heavy_hitter_routes(
        filter_routed_trips(TRIPS.read(spark, data_dir))
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank over the observed trip flows.

    The damping factor is 0.85, with random restarts in any zone. The scores sum to 1.
    """
    return network.flow_rank(filter_routed_trips(TRIPS.read(spark, data_dir)))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest travel times between zones, including pairs with no direct trips.

    Routes are weighted by median duration. One row per connected pair; ``direct_seconds`` is null with no direct route.
    """
    return network.travel_times(rides(TRIPS.read(spark, data_dir)))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into traffic regions connected by each zone's largest outbound flow.

    Each zone links to its top destination, with ties broken by the lower id. A region's id is its minimum zone id.
    """
    return network.catchments(filter_routed_trips(TRIPS.read(spark, data_dir)))
