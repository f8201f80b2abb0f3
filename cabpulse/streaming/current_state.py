"""Materialized views of a topic's current state that accept arbitrarily late data.

Each view is a streaming aggregation without a watermark. Spark partially aggregates each batch before the shuffle,
merges it into the checkpointed state and emits only the updated rows, which are upserted into a ``KeyedTable``.
The grouping keys are hours, zones and weekdays, so state does not grow with the number of trips.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.operators.counts import hourly_counts
from cabpulse.operators.messages import (
    decode_trip_topics,
    filter_not_null,
    published_days,
    published_hours,
    trip_starts,
)
from cabpulse.operators.trips import DROPOFF, PICKUP
from cabpulse.operators.weekdays import weekday_baselines
from cabpulse.sources.folders import Folder
from cabpulse.sources.stores import KeyedTable
from cabpulse.streaming.runtime import (
    StateGranularity,
    Stream,
    as_wall_clock,
    with_watermark,
)


@dataclass(frozen=True)
class CurrentStateTable:
    """An aggregation over one or more topics, materialized in the keyed table ``tables/<name>``."""

    name: str
    aggregate: Callable[..., DataFrame]
    schema: str
    keys: Sequence[str]
    state: StateGranularity = StateGranularity.PER_PERIOD_OR_ZONE

    def _table(self, work: Folder) -> KeyedTable:
        return KeyedTable(work / f"tables/{self.name}", self.schema, self.keys)

    def stream(self, work: Folder, *messages: DataFrame) -> Stream:
        return Stream(
            self.name,
            self.aggregate(*messages),
            self._table(work).upsert,
            work,
            "update",
            self.state,
        )

    def read(self, work: Folder) -> DataFrame:
        return self._table(work).read()

    def catch_up(self, work: Folder, *messages: DataFrame) -> DataFrame:
        """Process all available messages and return the updated table."""
        self.stream(work, *messages).catch_up()
        return self.read(work)


def latest_hourly_counts(hourly_messages: DataFrame) -> DataFrame:
    """Return the latest published record and the number of versions for each hour."""
    latest_values = [
        F.max_by(name, "msg_offset").alias(name)
        for name in ("trip_count", "first_trip_time", "last_trip_time")
    ]
    by_hour = published_hours(hourly_messages).groupBy("hour_start")
    return by_hour.agg(
        *latest_values,
        F.max("msg_offset").alias("msg_offset"),
        F.count("*").alias("versions"),
    )


def zone_hour_counts(start_messages: DataFrame) -> DataFrame:
    """Count trips per hour and pickup zone."""
    starts = with_watermark(
        filter_not_null(trip_starts(start_messages), "location_id"),
        "event_time",
        lateness=None,
    )
    return as_wall_clock(hourly_counts(starts, "event_time", "location_id"))


def weekday_statistics(daily_messages: DataFrame) -> DataFrame:
    """Compute the exact mean and standard deviation of the published daily counts per weekday."""
    return weekday_baselines(published_days(daily_messages)).drop("day_of_week_num")


def zone_status(start_messages: DataFrame, end_messages: DataFrame) -> DataFrame:
    """Return pickup and drop-off counts and the latest event per zone. Ties prefer pickups, then the higher offset."""
    is_pickup = F.col("event_type") == PICKUP.name
    # Pack the ordering into fixed-width numbers. Taking the max of a struct would force a sort-based aggregation.
    event_order = 2 * F.col("event_time") + is_pickup.cast("bigint")
    sort_key = event_order.cast("decimal(12,0)") * F.lit(Decimal(2**64)) + F.col(
        "msg_offset"
    )
    return (
        filter_not_null(
            decode_trip_topics(start_messages, end_messages),
            "event_time",
            "location_id",
        )
        .groupBy("location_id")
        .agg(
            F.count_if(is_pickup).alias("pickups"),
            F.count_if(~is_pickup).alias("dropoffs"),
            clock.from_epoch(F.max("event_time")).alias("last_event_time"),
            F.when(F.max(event_order) % 2 == 1, PICKUP.name)
            .otherwise(DROPOFF.name)
            .alias("last_event_type"),
            F.max_by("trip_id", sort_key).alias("last_trip_id"),
        )
    )


_COUNTS_SCHEMA = (
    "trip_count bigint, first_trip_time timestamp_ntz, last_trip_time timestamp_ntz"
)

LATEST_HOURLY_COUNTS = CurrentStateTable(
    "latest_hourly_counts",
    latest_hourly_counts,
    f"hour_start timestamp_ntz, {_COUNTS_SCHEMA}, msg_offset bigint, versions bigint",
    ["hour_start"],
)
ZONE_HOUR_COUNTS = CurrentStateTable(
    "zone_hour_counts",
    zone_hour_counts,
    f"hour_start timestamp_ntz, location_id int, {_COUNTS_SCHEMA}",
    ["hour_start", "location_id"],
    StateGranularity.PER_PERIOD_AND_ZONE,
)
WEEKDAY_STATISTICS = CurrentStateTable(
    "weekday_statistics",
    weekday_statistics,
    "day_of_week string, history bigint, expected double, stddev double",
    ["day_of_week"],
)
ZONE_STATUS = CurrentStateTable(
    "zone_status",
    zone_status,
    "location_id int, pickups bigint, dropoffs bigint, "
    "last_event_time timestamp_ntz, last_event_type string, last_trip_id bigint",
    ["location_id"],
)
