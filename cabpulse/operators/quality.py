"""Data quality checks on trip records and trip messages before aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.operators.joins import as_lookup
from cabpulse.operators.messages import filter_not_null
from cabpulse.operators.trips import PICKUP, ROUTE, slim_trips, trip_events

_COPIES_PER_CHUNK = 100_000


def with_trip_rejection_reason(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``reason``: the first check that each record fails, or null if it is valid."""
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col("tpep_dropoff_datetime")
    known_zones = as_lookup(zones.select("location_id").distinct())
    joined = trips
    for zone_col in ROUTE:
        joined = joined.join(
            known_zones.toDF(f"known_{zone_col}"),
            F.col(zone_col) == F.col(f"known_{zone_col}"),
            "left",
        )
    reason = (
        F.when(pickup.isNull() | dropoff.isNull(), "missing_time")
        .when(F.isnull("pulocationid") | F.isnull("dolocationid"), "missing_zone")
        .when(
            F.isnull("known_pulocationid") | F.isnull("known_dolocationid"),
            "unknown_zone",
        )
        .when(dropoff < pickup, "negative_duration")
        .when(clock.month_label(pickup) != F.col("file_month"), "outside_month")
    )
    return joined.select(*trips.columns, reason.alias("reason"))


def accepted_trips(checked_trips: DataFrame) -> DataFrame:
    """Deduplicate the valid records, storing the number of dropped duplicates in ``repeats``."""
    valid_trips = checked_trips.filter(F.col("reason").isNull()).drop("reason")
    return valid_trips.groupBy(*valid_trips.columns).agg(
        (F.count("*") - 1).alias("repeats")
    )


def replicate(
    df: DataFrame, count_col: str, per_chunk: int = _COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times in ``count_col``. Large counts are split into chunks across tasks."""
    count = F.col(count_col)
    chunks = df.filter(count > 0).withColumn(
        "_done", F.explode(F.sequence(F.lit(0), count - 1, F.lit(per_chunk)))
    )
    # Set the partition count explicitly, since AQE would coalesce the few small chunk rows into one task.
    repartitioned = chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    size = F.least(count - F.col("_done"), F.lit(per_chunk))
    return repartitioned.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), size))
    ).drop("_done", "_copy", count_col)


def rejected_trips(checked_trips: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return all invalid records and all duplicates of accepted records, each with its ``reason``."""
    duplicates = replicate(accepted, "repeats").withColumn("reason", F.lit("repeat"))
    return checked_trips.filter(F.col("reason").isNotNull()).unionByName(duplicates)


def reconcile_trip_counts(
    trips: DataFrame,
    closed_hours: DataFrame,
    open_hours: DataFrame,
    closed_days: DataFrame,
) -> DataFrame:
    """Return one row with the trip count in each pipeline stage's output, from source files to daily counts."""

    def total_trips(periods: DataFrame, count_col: str) -> Column:
        return periods.agg(F.zeroifnull(F.sum(count_col))).scalar()

    source_counts = trips.agg(
        F.array(F.count("*"), F.count_if(F.isnull("tpep_pickup_datetime")))
    ).scalar()
    timeline_stats = trip_events(slim_trips(trips)).agg(
        F.count("*"), F.min("event_time")
    )
    return timeline_stats.toDF("total_events", "first_event_time").select(
        source_counts[0].alias("trip_rows"),
        "*",
        source_counts[1].alias("trips_without_time"),
        total_trips(closed_hours, "trip_count").alias("trips_in_closed_hours"),
        total_trips(open_hours, "trip_count").alias("trips_in_open_hours"),
        total_trips(closed_days, "daily_trip_count").alias("trips_in_closed_days"),
    )


def count_inflation(trips: DataFrame) -> DataFrame:
    """Compare the raw record count with the number of distinct rides for each pickup day.

    Records belong to the same ride if their times, zones and absolute total amount match; a reversal duplicates
    its ride with a negative total. Partial aggregation collapses duplicates before the shuffle.
    """
    total_amount = F.col("total_amount")
    records = F.col("records")
    rides = F.col("rides")
    return (
        trips.dropna(subset="tpep_pickup_datetime")
        .groupBy(
            "tpep_pickup_datetime", "tpep_dropoff_datetime", *ROUTE, F.abs(total_amount)
        )
        .agg(
            F.count("*").alias("records"), F.bool_or(total_amount < 0).alias("reversed")
        )
        .groupBy(clock.day_start("tpep_pickup_datetime").alias("day_start"))
        .agg(F.sum(records), F.count("*"), F.count_if("reversed"))
        .toDF("day_start", "records", "rides", "reversed_rides")
        .withColumn("inflation_percent", 100 * (records - rides) / rides)
    )


def with_message_rejection_reason(decoded: DataFrame) -> DataFrame:
    """Add ``reason``: the first check that each decoded trip message fails, or null if it is valid."""
    reason = (
        F.when(F.isnull("msg_value") | (F.col("msg_value") == ""), "empty")
        .when(~F.col("is_object"), "not_an_object")
        .when(F.isnull("event_time"), "bad_time")
        .when(F.isnull("trip_id"), "bad_trip_id")
        .when(F.isnull("location_id"), "bad_location")
    )
    return decoded.withColumn("reason", reason)


def find_pairing_errors(decoded: DataFrame) -> DataFrame:
    """Find trips with a missing start or end message, conflicting times, or an end before the start.

    Both topics go through a single aggregation instead of a join, so a heavily repeated trip ID shuffles
    only one row per task.
    """
    is_start = F.col("event_type") == PICKUP.name
    start_time = F.when(is_start, F.col("event_time"))
    end_time = F.when(~is_start, F.col("event_time"))
    trips = (
        filter_not_null(decoded, "trip_id", "event_time")
        .groupBy("trip_id")
        .agg(
            F.count(start_time).alias("start_messages"),
            F.count(end_time).alias("end_messages"),
            F.min(start_time).alias("first_start"),
            F.min(end_time).alias("first_end"),
            (
                (F.max(start_time) > F.min(start_time))
                | (F.max(end_time) > F.min(end_time))
            ).alias("conflicting"),
        )
    )
    error_type = (
        F.when(F.col("start_messages") == 0, "no_start")
        .when(F.col("end_messages") == 0, "no_end")
        .when(F.col("conflicting"), "conflicting_times")
        .when(F.col("first_end") < F.col("first_start"), "end_before_start")
    )
    return trips.filter(error_type.isNotNull()).select(
        "trip_id",
        error_type.alias("problem"),
        "start_messages",
        "end_messages",
        clock.from_epoch("first_start").alias("start_time"),
        clock.from_epoch("first_end").alias("end_time"),
    )
