"""Jobs that ingest, validate and sort the trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabpulse.operators import quality, trips
from cabpulse.sources.scratch import work_folder
from cabpulse.sources.tables import TRIPS, ZONES
from cabpulse.streaming.producer import ingest


def ingest_trips(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the trip files into ``tables/trips``: epoch times, zones and a surrogate id for every record."""
    return ingest(TRIPS.read(spark, data_dir), work_folder(spark, work_dir))


def validate_trips(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split the trip files into ``tables/clean_trips`` and ``tables/quarantined_trips``.

    A record is rejected for a missing timestamp or zone, an unknown zone, a negative duration, a pickup outside
    its file's month, or as a duplicate of an accepted record. Returns the rejected records with the reason.
    """
    work_root = work_folder(spark, work_dir)
    validated = quality.with_trip_rejection_reason(
        TRIPS.read(spark, data_dir), ZONES.read(spark, data_dir)
    )
    accepted = (work_root / "tables/clean_trips").store(
        quality.accepted_trips(validated)
    )
    rejected = (work_root / "tables/quarantined_trips").store(
        quality.rejected_trips(validated, accepted)
    )
    return rejected.select(
        "file_month",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        *trips.ROUTE,
        "reason",
    )


def daily_count_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate records and fare reversals inflate each day's trip count.

    Returns one row per day, with counts of ``records``, distinct ``rides`` and reversed rides.
    """
    return quality.count_inflation(TRIPS.read(spark, data_dir))


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pickups and drop-offs into one timeline, numbered in order of time, type and zone.

    Each record produces two events with the same ``trip_id``. Positions are consecutive from 1; nulls sort first.
    """
    return trips.build_event_timeline(TRIPS.read(spark, data_dir))


def timeline_head(spark: SparkSession, data_dir: str, events: int = 100) -> DataFrame:
    """Preview the earliest events in the timeline to catch out-of-range dates before publishing.

    Events without a timestamp are excluded.
    """
    return trips.earliest_events(TRIPS.read(spark, data_dir), events)
