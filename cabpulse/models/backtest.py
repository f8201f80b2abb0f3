"""Backtest the zone-hour detector by injecting known full-day anomalies into real trip data."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.models.unusual_hours import ZoneHourDetector
from cabpulse.operators.counts import zone_hours
from cabpulse.operators.trips import zone_pickups

NO_PERTURBATION = "none"
TEST_HOURS = 14 * 24


@dataclass(frozen=True)
class Perturbation:
    """An anomaly injected on one test ``day``: each trip occurs ``copies`` times and takes ``slowdown`` times as long.

    It is evaluated only on zone-hours that originally had at least ``min_trips``, as it is undetectable below that.
    """

    name: str
    day: int
    min_trips: int
    copies: int = 1
    slowdown: int = 1


PERTURBATIONS = (
    Perturbation("outage", day=2, min_trips=10, copies=0),
    Perturbation("surge", day=5, min_trips=2, copies=3),
    Perturbation("jam", day=10, min_trips=10, slowdown=3),
)


def _perturbation_field(time_column: str, start: datetime, field: str) -> Column:
    """Return ``field`` of the perturbation on the date of ``time_column``, or its no-op value if there is none."""
    day = F.date_diff(F.col(time_column).cast("date"), F.lit(start.date()))
    cases = (
        F.when(day == perturbation.day, getattr(perturbation, field))
        for perturbation in PERTURBATIONS
    )
    return F.coalesce(
        *cases, F.lit(getattr(Perturbation(NO_PERTURBATION, 0, 0), field))
    )


def perturb_trips(trips: DataFrame, start: datetime) -> DataFrame:
    pickup = "tpep_pickup_datetime"
    dropoff = "tpep_dropoff_datetime"
    duration = F.timestamp_diff("MICROSECOND", pickup, dropoff) * _perturbation_field(
        pickup, start, "slowdown"
    )
    replicated_df = trips.withColumn(
        "copy",
        F.explode(
            F.array_repeat(F.lit(0), _perturbation_field(pickup, start, "copies"))
        ),
    )
    return replicated_df.withColumn(
        dropoff, F.timestamp_add("MICROSECOND", duration, pickup)
    ).drop("copy")


def score_perturbed_trips(trips: DataFrame, start: datetime) -> DataFrame:
    """Train on pickups before ``start``, then score each zone seen in training for every test hour, perturbed or not."""
    trips = trips.dropna(subset=["tpep_pickup_datetime", "pulocationid"])
    cutoff = clock.timestamp_literal(start)
    detector = ZoneHourDetector.fit(
        trips.filter(F.col("tpep_pickup_datetime") < cutoff)
    )
    test_hours = trips.sparkSession.range(1).select(
        F.explode(clock.hour_sequence(cutoff, TEST_HOURS)).alias("hour_start")
    )
    original_counts = zone_hours(
        zone_pickups(trips.filter(F.col("tpep_pickup_datetime") >= cutoff))
    )
    return (
        detector.score(detector.signals(perturb_trips(trips, start), test_hours))
        .join(
            detector.history.filter("pickups > 0").select("location_id").distinct(),
            "location_id",
        )
        .join(original_counts, ["location_id", "hour_start"], "left")
        .select(
            "location_id",
            "hour_start",
            _perturbation_field("hour_start", start, "name").alias("planted"),
            F.zeroifnull("trip_count").alias("original_trips"),
            F.col("pickups").alias("trip_count"),
            F.col("anomaly_score").alias("score"),
        )
    )


def count_concordant_pairs(scored_df: DataFrame) -> DataFrame:
    """Count each perturbation's (perturbed, baseline) zone-hour ``pairs`` and how many are concordant (``won``).

    A pair is concordant if the perturbed zone-hour scores higher. To avoid a cross join, a cumulative sum counts the
    baseline zone-hours strictly below each score.
    """
    thresholds = F.array(
        *(
            F.struct(F.lit(p.name).alias("name"), F.lit(p.min_trips).alias("least"))
            for p in PERTURBATIONS
        )
    )
    has_min_trips = F.col("original_trips") >= F.col("least")
    label = F.col("planted")
    counts_by_score = (
        scored_df.select("*", F.inline(thresholds))
        .groupBy("name", "score")
        .agg(
            F.count_if(has_min_trips & (label == F.col("name"))).alias("disturbed"),
            F.count_if(has_min_trips & (label == NO_PERTURBATION)).alias("ordinary"),
        )
    )
    num_baseline_below = F.sum("ordinary").over(
        Window.partitionBy("name").orderBy("score")
    ) - F.col("ordinary")
    by_perturbation = counts_by_score.withColumn(
        "won", F.col("disturbed") * num_baseline_below
    ).groupBy("name")
    return by_perturbation.agg(
        (F.sum("disturbed") * F.sum("ordinary")).alias("pairs"),
        F.sum("won").alias("won"),
    )


def format_report_lines(scored_df: DataFrame) -> DataFrame:
    percent_suffix = F.when(
        F.col("pairs") > 0,
        F.format_string(", %.1f%% won", 100 * F.col("won") / F.col("pairs")),
    )
    line = F.concat_ws(
        "", F.format_string("BACKTEST: %s - %d pairs", "name", "pairs"), percent_suffix
    )
    return count_concordant_pairs(scored_df).orderBy("name").select(line)
