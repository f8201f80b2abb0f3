"""Jobs that train a model on the trip files and apply it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.models import backtest, forecast, profiles, unusual_hours
from cabpulse.models.duration import DurationModel
from cabpulse.operators.trips import MAX_TRIP_SECONDS, ROUTE, rides, zone_pickups
from cabpulse.sources.scratch import materialize, work_folder
from cabpulse.sources.stores import Reports
from cabpulse.sources.tables import TRIPS

TRAIN_UNTIL = datetime(2023, 9, 17)


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Forecast each zone's hourly pickups for the two weeks starting at ``train_until``, alongside the actuals.

    Returns one row per hour for each zone with a pickup before the cutoff. Only those pickups are used for training.
    """
    return forecast.forecast(zone_pickups(TRIPS.read(spark, data_dir)), train_until)


def trip_duration_model(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Train a duration model on rides before ``train_until`` and predict the durations of all later rides.

    Rides longer than six hours are excluded. The only features are pickup time, zones and distance.
    """
    valid_rides = rides(TRIPS.read(spark, data_dir), "trip_distance").filter(
        F.col("duration_seconds") <= MAX_TRIP_SECONDS
    )
    is_training = F.col("pickup_time") < clock.datetime_to_epoch(train_until)
    model = DurationModel.fit(valid_rides.filter(is_training))
    return model.predict(valid_rides.filter(~is_training)).select(
        clock.from_epoch("pickup_time").alias("pickup_time"),
        *ROUTE,
        "trip_distance",
        F.col("duration_seconds").alias("actual_seconds"),
        "predicted_seconds",
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by daily demand profile, so that similar zones can share a baseline.

    A profile is a zone's 24 hourly pickup shares. ``distance`` is the squared distance to its cluster centroid.
    """
    return profiles.cluster_zones(zone_pickups(TRIPS.read(spark, data_dir)))


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each zone-hour jointly on pickups, drop-offs and durations, to detect anomalies that counts alone miss.

    Returns each hour's three signals, their joint ``anomaly_score``, the ``main_signal`` driving it and a flag.
    Every zone has a row for every hour of every service day, including empty hours.
    """
    return unusual_hours.score_zone_hours(TRIPS.read(spark, data_dir))


def anomaly_backtest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Inject an outage, a surge and a traffic jam into a copy of the trips and measure how well they are detected.

    The ``learned_anomaly_scores`` detector is trained on data before ``train_until`` and scores the next two weeks.
    Returns every zone-hour in those weeks. The report shows how often a perturbed hour outscores an unperturbed one.
    """
    scored = materialize(
        backtest.score_perturbed_trips(TRIPS.read(spark, data_dir), train_until)
    )
    report = Reports(work_folder(spark, work_dir)).backtest
    report.append(
        backtest.format_report_lines(scored),
        f"from-{clock.datetime_to_epoch(train_until)}",
    )
    return scored
