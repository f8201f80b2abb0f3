"""Batch jobs that compute counts from stored data. Unlike the streams, they include the latest, still open period."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabpulse.concurrency import run_concurrently
from cabpulse.operators import counts
from cabpulse.operators.messages import trip_starts
from cabpulse.operators.monthly_merge import ZoneHourTable, file_counts
from cabpulse.operators.trips import pickups
from cabpulse.sources.scratch import materialize, scratch_table, work_folder
from cabpulse.sources.tables import TRIP_START_MESSAGES, TRIPS
from cabpulse.sources.topics import folder_broker
from cabpulse.streaming.stages import DAILY, HOURLY, CountLevel


def hourly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips started in each clock hour of the trip files, with the first and last pickup.

    Every record with a pickup time counts, repeats too. Times are cut to whole seconds; empty hours have no
    row.
    """
    return counts.hourly_counts(pickups(TRIPS.read(spark, data_dir)), "pickup_time")


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips started on each day of the trip files, with the hours covered and the weekday.

    A day is the sum of its hourly counts. ``day_of_week_num`` runs from Sunday 1 to Saturday 7.
    """
    return counts.with_weekday(counts.daily_counts(hourly_trip_counts(spark, data_dir)))


def running_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the trips started up to and including each hour, within its day and overall."""
    return counts.running_totals(hourly_trip_counts(spark, data_dir))


def running_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the trips started up to and including each day, to check the daily stage's logged totals against."""
    daily_df = materialize(
        daily_trip_counts(spark, data_dir).select("day_start", "daily_trip_count")
    )
    totals = counts.with_running_total(daily_df, "day_start", "daily_trip_count")
    return totals.withColumn("running_total", F.col("running_total").cast("bigint"))


def _counts_by_level(
    spark: SparkSession, data_dir: str
) -> list[tuple[CountLevel, DataFrame]]:
    hourly_df = materialize(hourly_trip_counts(spark, data_dir))
    return [(HOURLY, hourly_df), (DAILY, counts.daily_counts(hourly_df))]


def publish_count_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refill the hourly-counts and daily-counts topics from the trip files, and return their messages.

    The messages are those that the stages would send: compact JSON with UTC instants, keyed by the period's
    start.
    """
    broker = folder_broker(work_folder(spark, work_dir))
    level_counts = _counts_by_level(spark, data_dir)
    run_concurrently(
        spark,
        *(partial(level.publish, df, broker, "backfill") for level, df in level_counts),
    )
    hourly_messages, daily_messages = (
        broker(level.topic)
        .read()
        .select(F.lit(level.topic).alias("topic"), "msg_key", "msg_value")
        for level in (HOURLY, DAILY)
    )
    return hourly_messages.unionByName(daily_messages)


def count_report_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the hourly and daily text reports for the trip files and return their lines."""
    work_root = work_folder(spark, work_dir)
    level_counts = _counts_by_level(spark, data_dir)
    run_concurrently(
        spark,
        *(
            partial(level.write_report, df, work_root, "backfill")
            for level, df in level_counts
        ),
    )
    hourly_lines, daily_lines = (
        df.select(F.lit(level.name), level.period, level.line()).toDF(
            "report", "period_start", "line"
        )
        for level, df in level_counts
    )
    return hourly_lines.unionByName(daily_lines)


def local_day_counts(
    spark: SparkSession, data_dir: str, time_zone: str = "America/New_York"
) -> DataFrame:
    """Count trip-start messages per local calendar day, which has 23 or 25 hours on DST transitions.

    ``hours_with_data`` counts UTC hours, so the local hour that repeats when DST ends is counted twice.
    """
    return counts.local_daily_counts(
        trip_starts(TRIP_START_MESSAGES.read(spark, data_dir)), time_zone
    )


def merge_monthly_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the monthly files, oldest first, into ``tables/zone_hours``, and return that table.

    The records are read once. The latest file is merged again to simulate a retry; the merge is idempotent.
    """
    # Sort by month so that reading one file's counts can skip the other files' row groups.
    counts_by_file = scratch_table(
        file_counts(TRIPS.read(spark, data_dir), "file_month").orderBy("file_month")
    )
    table = ZoneHourTable(work_folder(spark, work_dir) / "tables/zone_hours")
    # Collects only one row per file.
    months = sorted(
        row.file_month
        for row in counts_by_file.select("file_month").distinct().collect()
    )
    for month in months + months[-1:]:
        table.merge(
            month,
            counts_by_file.filter(F.col("file_month") == month).drop("file_month"),
        )
    return table.read()
