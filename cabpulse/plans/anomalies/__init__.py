"""Jobs that compute traffic baselines and detect anomalies in the trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabpulse.functions import report_text
from cabpulse.functions.baseline import THRESHOLD, AnomalyRule
from cabpulse.operators import weekdays, zone_anomalies
from cabpulse.operators.trips import zone_pickups
from cabpulse.plans.backfills import daily_trip_counts, hourly_trip_counts
from cabpulse.sources.scratch import materialize, work_folder
from cabpulse.sources.tables import TRIPS
from cabpulse.streaming.stages import write_anomaly_report

_SCORE_COLUMNS = ("daily_trip_count", "history", "expected", "stddev", "z_score")


def weekday_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekday's baseline: sample size, mean and population standard deviation of its daily counts.

    Includes every day with a pickup, even partial days. Days with no pickups are omitted, not counted as zero.
    """
    return weekdays.weekday_baselines(daily_trip_counts(spark, data_dir))


def weekday_scores(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each day against its weekday baseline and flag those beyond ``threshold`` standard deviations.

    Returns one row per day with a pickup. Each day is included in its own baseline. Weekdays with zero variance
    are not scored, and a score equal to the threshold (1.5 by default) is not flagged.
    """
    scored = weekdays.score_days(
        daily_trip_counts(spark, data_dir), AnomalyRule(threshold)
    )
    return scored.select(
        "day_start",
        "day_of_week",
        *_SCORE_COLUMNS,
        "percent_diff",
        "is_anomaly",
        "anomaly_type",
    )


def anomaly_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Write a six-line report block for each anomalous day and return the blocks."""
    anomalous_days = materialize(
        weekday_scores(spark, data_dir, threshold).filter("is_anomaly")
    )
    write_anomaly_report(anomalous_days, work_folder(spark, work_dir), "backfill")
    return anomalous_days.select(
        "day_start", report_text.format_anomaly_block().alias("report")
    )


def weekday_stats_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track weekday statistics by month to show how far the batched standard deviation drifts from the exact one.

    Returns one row per month and weekday, with cumulative statistics through that month. The two standard
    deviations match in a weekday's first month; after that the batched value never exceeds the exact one.
    """
    return weekdays.stddev_drift(daily_trip_counts(spark, data_dir))


def complete_day_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Flag anomalies among days with trips in at least 12 hours, so that partial days cannot mask them.

    Every day gets a ``status``: ``NORMAL``, ``HIGH``, ``LOW`` or ``INCOMPLETE``. Incomplete days are not scored.
    """
    scored = weekdays.score_complete_days(
        daily_trip_counts(spark, data_dir), AnomalyRule(threshold)
    )
    return scored.select(
        "day_start",
        "daily_trip_count",
        "hours_with_data",
        "expected",
        "stddev",
        "z_score",
        "status",
    )


def prior_weeks_scores(
    spark: SparkSession, data_dir: str, weeks: int = 8, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each day against the same weekday in the preceding weeks, excluding it from its own baseline.

    ``history`` is the number of those days with pickups; scoring requires at least two distinct counts. Later
    days never change an earlier row.
    """
    scored = weekdays.score_against_prior_weeks(
        daily_trip_counts(spark, data_dir), weeks, AnomalyRule(threshold)
    )
    return scored.select("day_start", *_SCORE_COLUMNS, "anomaly_type")


def hour_of_week_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hour against its hour-of-week median, which is robust to outliers and partial days.

    All 24 hours of each day with a pickup are scored, with empty hours counted as 0. The signed score is in robust
    standard deviations (1.4826 times the median absolute deviation) and is flagged beyond 3.5.
    """
    return weekdays.robust_hour_scores(hourly_trip_counts(spark, data_dir))


def zone_weekday_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Find days on which a zone's pickup count, possibly zero, was anomalous for the weekday.

    A zone's baseline spans all days on which the city had pickups. Only anomalous zone-days are returned.
    """
    series = zone_anomalies.ZoneSeries.daily(zone_pickups(TRIPS.read(spark, data_dir)))
    anomalous_days = series.abnormal_cells(AnomalyRule(threshold)).withColumnRenamed(
        "trip_count", "daily_trip_count"
    )
    return anomalous_days.select(
        "location_id", "day_start", *_SCORE_COLUMNS, "anomaly_type"
    )


def anomaly_episodes(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD, min_hours: int = 3
) -> DataFrame:
    """Group ``min_hours`` or more consecutive anomalous hours in a zone into one episode, for a single alert.

    Hours are scored against the zone's hour-of-week baseline. An episode has a single direction, may cross
    midnight, and includes its actual and expected trip counts.
    """
    return zone_anomalies.find_anomaly_episodes(
        zone_pickups(TRIPS.read(spark, data_dir)), AnomalyRule(threshold), min_hours
    )


def anomaly_zone_drivers(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD, top: int = 5
) -> DataFrame:
    """Return the ``top`` zones that contributed most to each anomalous day's excess or shortfall.

    A zone's ``excess`` is its pickup count minus its mean for that weekday. Ties are broken by lowest zone ID.
    Pickups without a zone are excluded from both the ranking and the daily total.
    """
    return zone_anomalies.top_contributing_zones(
        zone_pickups(TRIPS.read(spark, data_dir)), top, AnomalyRule(threshold)
    )


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the zone alerts that thresholds of 1 to 3 standard deviations would raise, for threshold tuning.

    Returns one row per threshold, with alert counts by direction and the number of zones affected. Zone-days
    whose weekday baseline has zero variance are not scored.
    """
    return zone_anomalies.threshold_sweep(zone_pickups(TRIPS.read(spark, data_dir)))


def clipped_zone_baselines(
    spark: SparkSession, data_dir: str, limit: float = 2.5
) -> DataFrame:
    """Build outlier-free weekday baselines per zone using iterative sigma clipping.

    Each pass removes all days more than ``limit`` standard deviations from the mean of the remaining days.
    ``rounds`` is the number of passes that removed at least one day.
    """
    return zone_anomalies.clipped_baselines(
        zone_pickups(TRIPS.read(spark, data_dir)), limit
    )
