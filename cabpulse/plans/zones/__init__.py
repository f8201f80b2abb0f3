"""Zone and district demand analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabpulse.operators import correlation, demand
from cabpulse.operators.trips import pickups, zone_pickups
from cabpulse.sources.tables import TRIPS, ZONES


def top_zones_by_day(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Rank each day's busiest pickup zones, with their names and their share of the day's trips.

    Ties are broken by the lower zone id. A zone missing from the lookup table keeps its rank and has a null name.
    """
    return demand.busiest_zones(
        zone_pickups(TRIPS.read(spark, data_dir)), ZONES.read(spark, data_dir), top
    )


def district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by pickup district and weekday, with a subtotal for each and a grand total.

    ``level`` identifies the grouping set, and rolled-up columns contain ``ALL``. Pickups with no known district
    are counted under ``Unknown``, so every level sums to the same total.
    """
    return demand.district_totals(
        pickups(TRIPS.read(spark, data_dir)), ZONES.read(spark, data_dir)
    )


def zone_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in pickups for each zone.

    Weeks start on Monday, and partial weeks are not extrapolated. The percentage is null after a week with no pickups.
    """
    return demand.week_over_week(zone_pickups(TRIPS.read(spark, data_dir)))


def zone_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlation of hourly demand between zones.

    Returns one row per zone pair, with the Pearson correlation of their pickup counts over all hours with at least
    one pickup citywide. The correlation is null if either zone's count is constant.
    """
    return correlation.demand_correlation(zone_pickups(TRIPS.read(spark, data_dir)))


def zone_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the strongest change point in each zone's daily demand, which can indicate a stale baseline.

    Only complete days are used, with at least 14 on each side. Every zone gets a row, so use ``strength``, the sum
    of squares explained by the split, to distinguish real level shifts from noise.
    """
    return demand.detect_level_shifts(zone_pickups(TRIPS.read(spark, data_dir)))
