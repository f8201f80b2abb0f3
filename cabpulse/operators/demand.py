"""Demand by zone and district, and how it changes over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.functions.baseline import EXACT
from cabpulse.operators.counts import zone_counts, zone_days
from cabpulse.operators.ordering import CALENDAR_BLOCK_BITS, with_preceding_sum
from cabpulse.operators.weekdays import COMPLETE_DAY_HOURS
from cabpulse.sources.scratch import materialize


def busiest_zones(pickups: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` pickup zones with their names and their share of the day's pickups."""
    rank_window = Window.partitionBy("day_start").orderBy(
        F.desc("trip_count"), "location_id"
    )
    day_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = zone_days(pickups).withColumns(
        {
            "zone_rank": F.row_number().over(rank_window),
            "share": F.col("trip_count") / F.sum("trip_count").over(day_window),
        }
    )
    return (
        ranked.filter(F.col("zone_rank") <= top_n)
        .join(zones, "location_id", "left")
        .select(
            "day_start", "zone_rank", "location_id", "zone_name", "trip_count", "share"
        )
    )


def district_totals(pickups: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups by district and weekday, with subtotals. Pre-aggregates by zone-day before the join and cube."""
    levels = F.array(*map(F.lit, ("district_weekday", "district", "weekday", "total")))
    return (
        zone_days(pickups)
        .join(zones, "location_id", "left")
        .fillna({"district": "Unknown"})
        .withColumn("day_of_week", clock.weekday_name("day_start"))
        .cube("district", "day_of_week")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            F.sum("trip_count").alias("trip_count"),
            F.count_distinct("location_id").alias("active_zones"),
            F.count_distinct("day_start").alias("active_days"),
        )
        .fillna("ALL", ["district", "day_of_week"])
        .select(
            "level",
            "district",
            "day_of_week",
            "trip_count",
            "active_zones",
            "active_days",
        )
    )


def week_over_week(pickups: DataFrame) -> DataFrame:
    """Compare each zone's pickup count with the previous week's, for every week with pickups in any zone."""
    counts = materialize(zone_counts(pickups, clock.WEEK, "week_start"))
    # Bounded at 53 entries per year, regardless of trip volume.
    calendar = (
        counts.select("week_start")
        .distinct()
        .agg(F.collect_list("week_start"))
        .scalar()
    )
    zones = counts.select("location_id").distinct().withColumn("calendar", calendar)
    previous_week_window = (
        Window.partitionBy("location_id")
        .orderBy(clock.epoch_seconds("week_start"))
        .rangeBetween(-clock.WEEK, -clock.WEEK)
    )
    count = F.col("trip_count")
    previous_count = F.col("previous_count")
    return (
        zones.select("location_id", F.explode("calendar").alias("week_start"))
        .join(counts, ["location_id", "week_start"], "left")
        .fillna({"trip_count": 0})
        .withColumn(
            "previous_count",
            F.coalesce(F.sum(count).over(previous_week_window), F.lit(0)),
        )
        .withColumn(
            "percent_change",
            F.try_divide(100 * (count - previous_count), previous_count),
        )
    )


def _complete_day_series(
    pickups: DataFrame, min_hours: int
) -> tuple[DataFrame, DataFrame]:
    """Return zone counts for the days that are complete citywide, and those days, both with a 1-based ``day_number``."""
    hour_bit = F.expr("shiftleft(1, hour(pickup_time))")
    zone_day_counts = materialize(
        pickups.withColumn("day_start", clock.period_start("pickup_time", clock.DAY))
        .groupBy("location_id", "day_start")
        .agg(F.count("*").alias("trip_count"), F.bit_or(hour_bit).alias("hours"))
    )
    days = zone_day_counts.groupBy("day_start").agg(
        F.bit_count(F.bit_or("hours")).alias("hours")
    )
    days = days.filter(F.col("hours") >= min_hours)
    days = with_preceding_sum(
        days,
        clock.epoch_seconds("day_start"),
        F.lit(1),
        "earlier_days",
        CALENDAR_BLOCK_BITS,
    )
    days = materialize(
        days.select("day_start", (F.col("earlier_days") + 1).alias("day_number"))
    )
    return (
        zone_day_counts.join(days, "day_start").select(
            "location_id", "day_number", "trip_count"
        ),
        days,
    )


def detect_level_shifts(
    pickups: DataFrame, min_days: int = 14, min_hours: int = COMPLETE_DAY_HOURS
) -> DataFrame:
    """Find the single change point in the mean that explains the most variance in each zone's daily series.

    The cumulative count is constant between two days with pickups, so split strength peaks at one end of
    that range. Only the endpoints are evaluated, so days without pickups need no rows.
    """
    series, days = _complete_day_series(pickups, min_hours)
    day_count = days.count()
    zone_window = Window.partitionBy("location_id").orderBy("day_number")
    day_number = F.col("day_number")
    running_total = F.col("so_far")

    def build_split_range(first: Column, last: Column, trips: Column) -> Column:
        """Build the range of candidate splits after ``first`` to ``last`` days, each preceded by ``trips`` trips."""
        return F.struct(
            F.greatest(first, F.lit(min_days)).alias("first"),
            F.least(last, F.lit(day_count - min_days)).alias("last"),
            trips.alias("trips_before"),
        )

    split_ranges = F.array(
        build_split_range(
            F.col("previous"), day_number - 1, running_total - F.col("trip_count")
        ),
        build_split_range(day_number, F.col("next") - 1, running_total),
    )
    splits = (
        series.withColumns(
            {
                "so_far": F.sum("trip_count").over(zone_window),
                "total": F.sum("trip_count").over(Window.partitionBy("location_id")),
                "previous": F.lag(day_number, 1, 0).over(zone_window),
                "next": F.lead(day_number, 1, day_count + 1).over(zone_window),
            }
        )
        .select("location_id", "total", F.inline(split_ranges))
        .filter(F.col("first") <= F.col("last"))
        .withColumn(
            "days_before", F.explode(F.array_distinct(F.array("first", "last")))
        )
    )

    days_before = F.col("days_before")
    days_after = day_count - F.col("days_before")
    trips_before = F.col("trips_before")
    contrast = (days_before * F.col("total") - day_count * trips_before).cast(EXACT)
    contrast_sq = contrast * contrast
    weight = days_before * days_after
    # Strength is proportional to contrast_sq / weight. Sort by integer quotient, then remainder, to preserve exact ties.
    rank_window = Window.partitionBy("location_id").orderBy(
        F.desc((contrast_sq - contrast_sq % weight) / weight),
        F.desc((contrast_sq % weight).cast("double") / weight),
        days_before,
    )
    return (
        splits.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") == 1)
        .join(days, days_before + 1 == day_number)
        .select(
            "location_id",
            F.col("day_start").alias("shift_day"),
            (trips_before / days_before).alias("mean_before"),
            ((F.col("total") - trips_before) / days_after).alias("mean_after"),
            (contrast_sq.cast("double") / weight / day_count).alias("strength"),
        )
    )
