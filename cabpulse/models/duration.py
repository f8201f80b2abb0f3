"""Predict trip duration from distance, zones and pickup time.

Log duration is modelled as a quadratic in log distance plus an effect for each weekday or weekend hour. Missing
or implausible distances are imputed with the mean log distance of the trip's zone pair. Spark aggregates the rides
to one mean per distance bin and hour slot, and the regression is solved on the result (at most 5,000 rows).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.operators.joins import lookup_join
from cabpulse.operators.trips import MAX_TRIP_SECONDS, ROUTE
from cabpulse.sources.scratch import materialize

_PLAUSIBLE_MILES = (0.01, 200.0)
_BINS_PER_LOG_MILE = 10
_HOUR_SLOTS = 48
_ZONE_PAIR = ("_lower_zone", "_upper_zone")

# A bin's weight saturates beyond this many rides, so that a heavily duplicated ride cannot skew the fit.
_SATURATING_RIDES = 20
_HOUR_PENALTY = 0.2


def _with_features(rides: DataFrame) -> DataFrame:
    miles = F.col("trip_distance")
    return rides.withColumns(
        {
            "_log_miles": F.when(miles.between(*_PLAUSIBLE_MILES), F.log(miles)),
            "_slot": clock.hour_of_day_type(
                clock.hour_of_week(clock.from_epoch("pickup_time"))
            ),
            "_lower_zone": F.least(*ROUTE),
            "_upper_zone": F.greatest(*ROUTE),
        }
    )


@dataclass(frozen=True)
class DurationModel:
    distance_terms: list[float]
    hour_effects: list[float]
    usual_log_miles: float
    zone_distances: DataFrame

    @classmethod
    def fit(cls, rides: DataFrame) -> DurationModel:
        """Fit the model in a single pass over rides with a ``trip_distance`` column."""
        bin_keys = ("_band", "_slot")
        summaries = materialize(
            _with_features(rides)
            .withColumn("_band", F.floor(F.col("_log_miles") * _BINS_PER_LOG_MILE))
            .groupingSets([bin_keys, _ZONE_PAIR], *bin_keys, *_ZONE_PAIR)
            .agg(
                F.count("*").alias("rides"),
                F.avg("_log_miles").alias("_usual_log_miles"),
                F.avg(F.log("duration_seconds")).alias("log_seconds"),
            )
        )
        bin_means = summaries.filter(F.col("_slot").isNotNull()).select(
            "rides", "_usual_log_miles", "log_seconds", "_slot"
        )
        ride_counts, log_miles, log_seconds, slot = (
            np.array(bin_means.collect(), dtype=float).reshape(-1, 4).T
        )

        has_distance = ~np.isnan(log_miles)
        mean_log_miles = (
            np.average(log_miles[has_distance], weights=ride_counts[has_distance])
            if has_distance.any()
            else 0.0
        )
        # Rides without a valid distance get zero weight, unless no ride has one.
        weights = np.sqrt(ride_counts / (ride_counts + _SATURATING_RIDES)) * (
            has_distance | ~has_distance.any()
        )
        design_matrix = np.hstack(
            [
                np.vander(np.nan_to_num(log_miles), 3),
                np.eye(_HOUR_SLOTS)[slot.astype(int)],
            ]
        )
        penalty = np.diag(np.sqrt([1e-3, 1e-3, 0.0] + [_HOUR_PENALTY] * _HOUR_SLOTS))
        target = np.concatenate([log_seconds * weights, np.zeros(len(penalty))])
        coefficients = np.linalg.lstsq(
            np.vstack([design_matrix * weights[:, None], penalty]), target
        )[0].tolist()

        zone_distances = summaries.filter(F.col("_slot").isNull()).select(
            *_ZONE_PAIR, "_usual_log_miles"
        )
        return cls(
            coefficients[:3], coefficients[3:], float(mean_log_miles), zone_distances
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` to trips that have the slim schema plus ``trip_distance``."""
        log_miles = F.coalesce(
            "_log_miles", "_usual_log_miles", F.lit(self.usual_log_miles)
        )
        quadratic, linear, intercept = self.distance_terms
        log_seconds = (
            (quadratic * log_miles + linear) * log_miles
            + intercept
            + F.get(F.lit(self.hour_effects), "_slot")
        )
        seconds = F.least(
            F.greatest(F.exp(log_seconds), F.lit(1.0)), F.lit(float(MAX_TRIP_SECONDS))
        )
        features_df = lookup_join(
            _with_features(trips), self.zone_distances, _ZONE_PAIR, "left"
        )
        return features_df.select(*trips.columns, seconds.alias("predicted_seconds"))
