"""Views of the trip files: slim records, pickups, rides and the event timeline."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.operators.ordering import with_row_number
from cabpulse.sources import topics

ROUTE = ("pulocationid", "dolocationid")
REPLAY_ORDER = ("event_time", "event_type", "location_id")
_ENDPOINT_COLUMNS = ("pickup_time", "dropoff_time", *ROUTE)

# Maximum expected trip duration.
MAX_TRIP_SECONDS = 6 * clock.HOUR


@dataclass(frozen=True)
class EventKind:
    """A trip event type (pickup or drop-off), with its slim record columns, topic and message zone field."""

    name: str
    time_column: str
    zone_column: str
    topic: str
    zone_field: str


PICKUP = EventKind(
    "pickup", "pickup_time", "pulocationid", topics.TRIP_START, "PULocationID"
)
DROPOFF = EventKind(
    "dropoff", "dropoff_time", "dolocationid", topics.TRIP_END, "DOLocationID"
)
EVENT_KINDS = (PICKUP, DROPOFF)


def slim_trips(trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the pickup and drop-off times in epoch seconds, both zones and any ``extra_cols``."""
    return trips.select(
        clock.epoch_seconds("tpep_pickup_datetime").alias("pickup_time"),
        clock.epoch_seconds("tpep_dropoff_datetime").alias("dropoff_time"),
        *ROUTE,
        *extra_cols,
    )


def assign_trip_ids(trips: DataFrame) -> DataFrame:
    """Return slim records with a unique ``trip_id``. IDs are only stable within one query unless materialized."""
    return slim_trips(trips).select(
        F.monotonically_increasing_id().alias("trip_id"), "*"
    )


def pickups(trips: DataFrame) -> DataFrame:
    """Select each record's ``pickup_time``, truncated to whole seconds, and pickup ``location_id``."""
    pickup_time = clock.period_start("tpep_pickup_datetime", 1)
    return trips.select(
        pickup_time.alias("pickup_time"), F.col("pulocationid").alias("location_id")
    )


def zone_pickups(trips: DataFrame) -> DataFrame:
    """Return the pickups with a non-null zone."""
    return pickups(trips).filter(F.col("location_id").isNotNull())


def filter_routed_trips(trips: DataFrame) -> DataFrame:
    """Keep the records where both zones are non-null."""
    return trips.filter(
        F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull()
    )


def timed_trips(trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Return slim records with a positive ``duration_seconds``."""
    duration = F.col("dropoff_time") - F.col("pickup_time")
    return (
        slim_trips(trips, *extra_cols)
        .withColumn("duration_seconds", duration)
        .filter(F.col("duration_seconds") > 0)
    )


def rides(trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Return slim records with both zones and a positive ``duration_seconds``."""
    return filter_routed_trips(timed_trips(trips, *extra_cols))


def _event_columns(kind: EventKind) -> list[Column]:
    return [
        F.col(kind.time_column).alias("event_time"),
        F.lit(kind.name).alias("event_type"),
        F.col(kind.zone_column).alias("location_id"),
    ]


def events_of_kind(slim_records: DataFrame, kind: EventKind) -> DataFrame:
    """Convert slim records to pickup or drop-off events, keeping ``trip_id`` if present."""
    return slim_records.select("*", *_event_columns(kind)).drop(*_ENDPOINT_COLUMNS)


def trip_events(
    slim_records: DataFrame, kinds: Sequence[EventKind] = EVENT_KINDS
) -> DataFrame:
    """Return the union of ``events_of_kind`` for all ``kinds``, in a single pass over the records."""
    events = F.array(*(F.struct(*_event_columns(kind)) for kind in kinds))
    return slim_records.select("*", F.inline(events)).drop(*_ENDPOINT_COLUMNS)


def build_event_timeline(trips: DataFrame) -> DataFrame:
    """Return all events with their ``position`` in replay order. ``trip_id`` spreads ties across sort tasks."""
    return with_row_number(
        trip_events(assign_trip_ids(trips)), [*REPLAY_ORDER, "trip_id"]
    )


def earliest_events(trips: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` events with a non-null time, using a per-task top-N instead of a full sort."""
    events = trip_events(slim_trips(trips)).filter(F.col("event_time").isNotNull())
    first_events = events.orderBy(*REPLAY_ORDER).limit(limit)
    return first_events.select(
        F.row_number().over(Window.orderBy(*REPLAY_ORDER)).alias("position"), "*"
    )
