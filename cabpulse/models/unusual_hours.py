"""Multivariate anomaly detection for zone-hours, based on pickups, drop-offs and ride durations.

Each metric is converted to a signal: its deviation from the zone's baseline. A Gaussian fitted to the signals
captures their covariance, and an hour's anomaly score is its Mahalanobis distance. Congestion at normal volume,
or pickups without the corresponding drop-offs, scores high even though no single count is extreme.

Baseline counts and their dispersion use medians, so outages and spurious days caused by meter resets are scored
without reducing sensitivity. Long outages are scored but excluded from training, so they cannot become the baseline.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.models.duration import DurationModel
from cabpulse.operators.ordering import CALENDAR_BLOCK_BITS, with_preceding_max
from cabpulse.operators.trips import (
    MAX_TRIP_SECONDS,
    PICKUP,
    rides,
    slim_trips,
    trip_events,
)
from cabpulse.sources.scratch import materialize

COUNT_COLUMNS = ("pickups", "dropoffs")
SIGNALS = (*COUNT_COLUMNS, "duration")

# A three-dimensional Gaussian exceeds this Mahalanobis distance with probability 1e-5.
ALERT_DISTANCE = 5.09

# Maximum number of consecutive days without events that counts as a routine gap, such as a weekly day off.
MAX_ROUTINE_GAP_DAYS = 14
# A day with less than this fraction of a typical day's events may be an artifact of meter resets.
_PARTIAL_DAY_FRACTION = 0.1

# Baseline standard deviation of an hour's mean log duration, which does not shrink with the number of rides.
_HOURLY_PACE_STDDEV = 0.05
_VARIANCE_FLOOR = 0.25
# Median of the chi-squared distribution with one degree of freedom.
_CHI_SQUARED_MEDIAN = 0.455

# Shrinkage prior: the number of rides at which a zone's observed pace gets a weight of 0.5.
_PACE_PRIOR_RIDES = 10


def _zone_hour_traffic(trips: DataFrame, duration_model: DurationModel) -> DataFrame:
    """Aggregate event counts and ``pace`` (log of actual over predicted duration, at pickup) per zone and hour."""
    duration = F.col("dropoff_time") - F.col("pickup_time")
    timed_trips = duration_model.predict(slim_trips(trips, "trip_distance")).withColumn(
        "seconds", F.when(duration.between(1, MAX_TRIP_SECONDS), duration)
    )
    is_pickup = F.col("event_type") == PICKUP.name
    seconds = F.when(is_pickup, F.col("seconds"))
    pace = F.log(seconds / F.col("predicted_seconds"))
    return (
        trip_events(timed_trips)
        .dropna(subset=["event_time", "location_id"])
        .groupBy(
            "location_id",
            clock.floor_to_period("event_time", clock.HOUR).alias("hour_start"),
        )
        .agg(
            F.count_if(is_pickup).alias("pickups"),
            F.count_if(~is_pickup).alias("dropoffs"),
            F.count(seconds).alias("rides"),
            F.avg(seconds).alias("mean_duration_seconds"),
            F.avg(pace).alias("pace"),
            F.sum(pace * pace).alias("pace_squares"),
        )
        .withColumn("hour_start", clock.from_epoch("hour_start"))
    )


def _with_previous_day(days: DataFrame) -> DataFrame:
    return with_preceding_max(
        materialize(days), F.col("day"), F.col("day"), "previous", CALENDAR_BLOCK_BITS
    )


def _hours_of_service(traffic: DataFrame, max_gap_days: int) -> DataFrame:
    """Return all hours of the days with events and of the gaps between them. ``routine`` is false in long outages.

    The service period runs from the first to the last day that is neither partial nor isolated. Only long gaps
    outside that period, which come from spurious dates after meter resets, are excluded.
    """
    day = F.col("day")
    previous_day = F.col("previous")
    events = F.col("events")
    by_day = traffic.groupBy(
        clock.floor_to_period(clock.epoch_seconds("hour_start"), clock.DAY).alias("day")
    )
    days = materialize(
        by_day.agg(F.sum(F.col("pickups") + F.col("dropoffs")).alias("events"))
    )
    # Weight the median by event count so that partial days cannot dominate it.
    median_events = days.agg(F.percentile(events, 0.5, events).alias("typical"))
    full_days = days.crossJoin(F.broadcast(median_events)).filter(
        events >= _PARTIAL_DAY_FRACTION * F.col("typical")
    )
    is_short_gap = day - previous_day <= (max_gap_days + 1) * clock.DAY
    service_period = (
        _with_previous_day(full_days)
        .filter(is_short_gap)
        .agg(F.min(previous_day).alias("opened"), F.max(day).alias("closed"))
    )
    should_fill_gap = is_short_gap | (previous_day >= F.col("opened")) & (
        day <= F.col("closed")
    )
    range_start = F.when(should_fill_gap, previous_day + clock.DAY).otherwise(day)
    hour = F.explode(F.sequence(range_start, day + clock.DAY - 1, F.lit(clock.HOUR)))
    hours = (
        _with_previous_day(days)
        .crossJoin(F.broadcast(service_period))
        .withColumn("hour", hour)
    )
    return hours.select(
        clock.from_epoch("hour").alias("hour_start"),
        (is_short_gap | (F.col("hour") >= day)).alias("routine"),
    )


def _build_zone_hour_grid(
    zone_slots: DataFrame, hours: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Expand each zone's hour-of-week slots to calendar hours and join traffic. Size is independent of trip volume."""
    grid = zone_slots.join(
        hours.withColumn("slot", clock.hour_of_week("hour_start")), "slot"
    )
    return grid.join(traffic, ["location_id", "hour_start"], "left").fillna(
        0, list(COUNT_COLUMNS)
    )


def _anscombe_residual(count_col: str) -> Column:
    """Return a count's deviation from its baseline on the Anscombe scale, where Poisson noise has unit variance."""
    return 2 * (
        F.sqrt(F.col(count_col) + 3 / 8) - F.sqrt(F.col(f"usual_{count_col}") + 3 / 8)
    )


def _fit_baselines(traffic: DataFrame, hours: DataFrame) -> DataFrame:
    """Compute median counts per zone and hour of the week, with each zone's overdispersion and baseline pace."""
    slots = (
        traffic.select("location_id")
        .distinct()
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(167))))
    )
    slot_window = Window.partitionBy("location_id", "slot")
    grid = _build_zone_hour_grid(slots, hours, traffic).repartition("location_id")
    grid = materialize(
        grid.withColumns(
            {
                f"usual_{count}": F.median(count).over(slot_window)
                for count in COUNT_COLUMNS
            }
        )
    )
    overdispersion = {
        count: F.try_divide(
            _anscombe_residual(count) ** 2 / _CHI_SQUARED_MEDIAN - 1,
            F.col(f"usual_{count}"),
        )
        for count in COUNT_COLUMNS
    }
    zone_stats = grid.groupBy("location_id").agg(
        *(
            F.greatest(F.median(overdispersion[count]), F.lit(0.0)).alias(
                f"{count}_swing"
            )
            for count in COUNT_COLUMNS
        ),
        # Rides from some zones are consistently slower than their distance suggests and should not be flagged.
        F.zeroifnull(
            F.sum(F.col("pace") * F.col("rides")) / (F.sum("rides") + _PACE_PRIOR_RIDES)
        ).alias("usual_pace"),
    )
    return (
        grid.select("location_id", "slot", "usual_pickups", "usual_dropoffs")
        .distinct()
        .join(zone_stats, "location_id")
    )


def _fit_mahalanobis_distance(training: DataFrame) -> Column:
    """Build an expression for the Mahalanobis distance from the baseline, using the signal covariance in ``training``.

    Hours that are always empty have zero variance, so each variance is floored at 1, the level of random noise.
    """
    signals = [F.col(f"{name}_signal") for name in SIGNALS]
    (second_moments,) = training.agg(
        F.array(*(F.avg(a * b) for a, b in product(signals, repeat=2)))
    ).first()
    covariance = np.nan_to_num(np.array(second_moments, dtype=float)).reshape(
        len(signals), -1
    ) + 1e-12 * np.eye(len(signals))
    scale = np.maximum(1, 1 / np.sqrt(np.diag(covariance)))
    covariance = covariance * np.outer(scale, scale) + _VARIANCE_FLOOR * np.eye(
        len(signals)
    )
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    whitened = [
        sum(weight * signal for weight, signal in zip(row, signals, strict=True))
        for row in whitening
    ]
    return F.sqrt(sum(component * component for component in whitened))


@dataclass(frozen=True)
class ZoneHourDetector:
    """Zone-hour anomaly detector fitted to trips. ``history`` holds the signals for all zone-hours of those trips."""

    durations: DurationModel
    usual: DataFrame
    ride_variance: float
    history: DataFrame | None = None
    distance: Column | None = None

    @classmethod
    def fit(
        cls, trips: DataFrame, max_gap_days: int = MAX_ROUTINE_GAP_DAYS
    ) -> ZoneHourDetector:
        """Fit the detector. The Gaussian excludes outliers and long outages, which would inflate its covariance."""
        duration_model = DurationModel.fit(
            rides(trips, "trip_distance").filter(
                F.col("duration_seconds") <= MAX_TRIP_SECONDS
            )
        )
        traffic = materialize(_zone_hour_traffic(trips, duration_model))
        hours = materialize(_hours_of_service(traffic, max_gap_days))
        routine_hours = hours.filter("routine").select("hour_start")
        (ride_variance,) = traffic.agg(
            F.try_divide(F.sum("pace_squares"), F.sum("rides"))
        ).first()
        detector = cls(
            duration_model,
            materialize(_fit_baselines(traffic, routine_hours)),
            ride_variance or 0.0,
        )
        history = materialize(detector._signals(traffic, hours))
        is_inlier = (
            sum(F.col(f"{name}_signal") ** 2 for name in SIGNALS) <= ALERT_DISTANCE**2
        )
        training = history.join(routine_hours, "hour_start", "semi").filter(is_inlier)
        return replace(
            detector, history=history, distance=_fit_mahalanobis_distance(training)
        )

    def signals(self, trips: DataFrame, hours: DataFrame) -> DataFrame:
        """Compute signals from new trips for every fitted zone and every ``hour_start`` in ``hours``."""
        return self._signals(_zone_hour_traffic(trips, self.durations), hours)

    def score(
        self, signals: DataFrame, alert_distance: float = ALERT_DISTANCE
    ) -> DataFrame:
        """Add each zone-hour's ``anomaly_score``, its strongest signal and an ``is_anomaly`` flag."""
        strongest = F.greatest(
            *(
                F.struct(F.abs(f"{name}_signal"), F.lit(name).alias("name"))
                for name in SIGNALS
            )
        )
        return signals.withColumn("anomaly_score", self.distance).withColumns(
            {
                "main_signal": strongest["name"],
                "is_anomaly": F.col("anomaly_score") > alert_distance,
            }
        )

    def _signals(self, traffic: DataFrame, hours: DataFrame) -> DataFrame:
        count_stddevs = {
            count: F.sqrt(1 + F.col(f"{count}_swing") * F.col(f"usual_{count}"))
            for count in COUNT_COLUMNS
        }
        pace_stddev = F.sqrt(
            F.try_divide(F.lit(self.ride_variance), F.col("rides"))
            + _HOURLY_PACE_STDDEV**2
        )
        return _build_zone_hour_grid(self.usual, hours, traffic).select(
            "location_id",
            "hour_start",
            *COUNT_COLUMNS,
            "mean_duration_seconds",
            *(
                (_anscombe_residual(count) / count_stddevs[count]).alias(
                    f"{count}_signal"
                )
                for count in COUNT_COLUMNS
            ),
            F.coalesce(
                (F.col("pace") - F.col("usual_pace")) / pace_stddev, F.lit(0.0)
            ).alias("duration_signal"),
        )


def score_zone_hours(
    trips: DataFrame, alert_distance: float = ALERT_DISTANCE
) -> DataFrame:
    """Fit a detector to the trips and score every zone that has an event, for every hour of service."""
    detector = ZoneHourDetector.fit(trips)
    return detector.score(detector.history, alert_distance)
