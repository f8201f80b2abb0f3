"""Fleet distribution and utilization metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.operators.trips import DROPOFF, PICKUP

# Wait-matching tasks per input partition. Each task holds its per-second data three times, in two aggregation tables
# and a sort buffer, and skew from busy zones may double its input.
_WAIT_TASKS = 6


def hourly_load(timed_trips: DataFrame, max_duration: int = clock.DAY) -> DataFrame:
    """Compute active trips, peak concurrent trips and occupied seconds per clock hour.

    Trips of up to ``max_duration`` seconds are split at hour boundaries, and each segment emits a +1 and a -1 delta.
    Every hour therefore starts from zero and gets an independent sweep-line pass over at most 3,601 summed deltas.
    """
    pickup = F.col("pickup_time")
    dropoff = F.col("dropoff_time")
    hour = F.col("hour")
    hours = F.sequence(
        clock.floor_to_period(pickup, clock.HOUR), dropoff - 1, F.lit(clock.HOUR)
    )
    start_delta = F.struct(
        F.greatest(pickup - hour, F.lit(0)).alias("second"), F.lit(1).alias("step")
    )
    end_delta = F.struct(
        F.least(dropoff - hour, F.lit(clock.HOUR)).alias("second"),
        F.lit(-1).alias("step"),
    )
    return (
        timed_trips.filter(F.col("duration_seconds") <= max_duration)
        .withColumn("hour", F.explode(hours))
        .select(hour, F.inline(F.array(start_delta, end_delta)))
        .groupBy(hour, "second")
        .agg(
            F.sum("step").alias("change"),
            F.count_if(F.col("step") > 0).alias("entering"),
        )
        .withColumn(
            "under_way",
            F.sum("change").over(Window.partitionBy(hour).orderBy("second")),
        )
        .groupBy(hour)
        .agg(
            F.sum("entering").alias("active_trips"),
            F.max("under_way").alias("peak_trips"),
            F.sum(-F.col("change") * F.col("second")).alias("occupied_seconds"),
        )
        .select(
            clock.from_epoch(hour).alias("hour_start"),
            "active_trips",
            "peak_trips",
            "occupied_seconds",
        )
    )


def _zone_traffic(events: DataFrame, period_seconds: int, *keys: str) -> DataFrame:
    """Count ``pickups`` and ``dropoffs`` per zone, ``keys`` and period of ``period_seconds`` starting at ``time``."""
    is_pickup = F.col("event_type") == PICKUP.name
    return (
        events.dropna(subset=["event_time", "location_id"])
        .groupBy(
            "location_id",
            *keys,
            clock.floor_to_period("event_time", period_seconds).alias("time"),
        )
        .agg(
            F.count_if(is_pickup).alias("pickups"),
            F.count_if(~is_pickup).alias("dropoffs"),
        )
    )


def net_flow(events: DataFrame) -> DataFrame:
    """Compute drop-offs minus pickups per zone and hour, with a running total since midnight."""
    day_window = Window.partitionBy(
        "location_id", clock.floor_to_period("time", clock.DAY)
    ).orderBy("time")
    net = F.col("dropoffs") - F.col("pickups")
    return _zone_traffic(events, clock.HOUR).select(
        "location_id",
        clock.from_epoch("time").alias("hour_start"),
        "pickups",
        "dropoffs",
        net.alias("net_flow"),
        F.sum(net).over(day_window).alias("day_balance"),
    )


def waits_for_next_pickup(events: DataFrame, max_wait: int = clock.HOUR) -> DataFrame:
    """Compute drop-offs, those followed by a pickup within ``max_wait``, and the mean wait per zone and hour of day.

    This is an as-of match without a join. One shuffle partitions events by zone and day; they are then counted per
    second and scanned in reverse. Early pickups are replicated to the previous day, so waits can span midnight.
    """
    time = F.col("time")
    bucket_seconds = max(clock.DAY, max_wait)
    bucket_start = clock.floor_to_period("event_time", bucket_seconds)
    is_pickup = F.col("is_pickup")
    is_early_pickup = is_pickup & (F.col("event_time") - bucket_start < max_wait)
    buckets = F.when(
        is_early_pickup, F.array(bucket_start, bucket_start - bucket_seconds)
    ).otherwise(F.array(bucket_start))
    # Encode the event type as a boolean instead of a string to reduce shuffle size.
    bucketed_events = (
        events.withColumn("is_pickup", F.col("event_type") == PICKUP.name)
        .select(
            "event_time", "location_id", F.explode(buckets).alias("span"), is_pickup
        )
        .repartition(
            _WAIT_TASKS * max(events.rdd.getNumPartitions(), 1), "location_id", "span"
        )
        .withColumn(
            "event_type", F.when(is_pickup, PICKUP.name).when(~is_pickup, DROPOFF.name)
        )
    )
    lookahead_window = (
        Window.partitionBy("location_id", "span")
        .orderBy(time.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    matched = F.when(F.col("wait") <= max_wait, F.col("dropoffs")).otherwise(0)
    return (
        _zone_traffic(bucketed_events, 1, "span")
        .withColumn(
            "wait",
            F.min(F.when(F.col("pickups") > 0, time)).over(lookahead_window) - time,
        )
        .filter(F.col("dropoffs") > 0)
        .groupBy(
            "location_id",
            (F.pmod(time, F.lit(clock.DAY)) / clock.HOUR)
            .cast("int")
            .alias("hour_of_day"),
        )
        .agg(
            F.sum("dropoffs").alias("dropoffs"),
            F.sum(matched).alias("matched"),
            F.try_divide(F.sum(matched * F.col("wait")), F.sum(matched)).alias(
                "mean_wait_seconds"
            ),
        )
    )
