"""Completed trips: match each start to every end with the same trip ID within the maximum trip duration.

A single stateful aggregation collects the distinct events per trip ID and day. This deduplicates before the shuffle
and limits matching for a heavily reused ID to events that are close in time. Most groups contain one start and
one end and are paired directly. The rest are split into tiles and repartitioned to avoid skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.operators.messages import decode_trip_messages, filter_not_null
from cabpulse.operators.trips import DROPOFF, MAX_TRIP_SECONDS, PICKUP, EventKind
from cabpulse.sources.folders import Folder
from cabpulse.sources.stores import TimePartitionedTable
from cabpulse.streaming.runtime import (
    EXPIRY_COLUMN,
    StateGranularity,
    Stream,
    with_state_expiry,
)

TILE_EVENTS = 256

_TRIPS_SCHEMA = (
    "trip_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, "
    "start_location_id int, end_location_id int, duration_seconds bigint"
)


def _chunk_array(column: str, size: int) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.size(column), F.lit(size)),
        lambda start: F.slice(column, start, size),
    )


class CompletedTrips:
    """Matches trip starts to ends. By default no late data is dropped, so state grows with the number of trips.

    If ``horizon`` is set, events more than that many seconds behind the latest may be dropped and old state is evicted.
    """

    def __init__(
        self,
        work: Folder,
        max_duration: int = MAX_TRIP_SECONDS,
        horizon: int | None = None,
        tile_events: int = TILE_EVENTS,
    ):
        self._work = work
        self._longest = max_duration
        self._horizon = horizon
        self._tile_events = tile_events
        self._table = TimePartitionedTable(
            work / "tables/completed_trips",
            _TRIPS_SCHEMA,
            F.col("start_time").cast("date"),
        )

    def stream(self, start_messages: DataFrame, end_messages: DataFrame) -> Stream:
        starts = self._events(start_messages, PICKUP, "start", 0)
        events = starts.unionByName(
            self._events(end_messages, DROPOFF, "end", self._longest),
            allowMissingColumns=True,
        )
        state_ttl = (
            None if self._horizon is None else self._horizon + clock.DAY + self._longest
        )
        trip_state = (
            with_state_expiry(events, "day", state_ttl)
            .groupBy("trip_id", "day", EXPIRY_COLUMN)
            .agg(
                F.collect_set("start").alias("starts"),
                F.collect_set("end").alias("ends"),
                F.count("*").alias("seen"),
            )
            .filter((F.size("starts") > 0) & (F.size("ends") > 0))
        )
        return Stream(
            "completed_trips",
            trip_state.drop(EXPIRY_COLUMN),
            self._write,
            self._work,
            "update",
            StateGranularity.PER_TRIP,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _events(
        self, messages: DataFrame, kind: EventKind, output_col: str, lookback: int
    ) -> DataFrame:
        """Explode each event into one row per possible trip start day, up to ``lookback`` seconds earlier."""
        event_time = F.col("event_time")
        start_days = F.sequence(
            clock.floor_to_period(event_time - lookback, clock.DAY),
            event_time,
            F.lit(clock.DAY),
        )
        return filter_not_null(
            decode_trip_messages(messages, kind), "trip_id", "event_time"
        ).select(
            "trip_id",
            F.explode(start_days).alias("day"),
            F.struct(event_time.alias("time"), "location_id").alias(output_col),
        )

    def _pairs(self, trip_state: DataFrame) -> DataFrame:
        start, end = F.col("start"), F.col("end")
        return (
            trip_state.select("trip_id", F.explode("starts").alias("start"), "ends")
            .select("trip_id", start, F.explode("ends").alias("end"))
            .filter((end.time - start.time).between(0, self._longest))
            .select(
                "trip_id",
                clock.from_epoch(start.time).alias("start_time"),
                clock.from_epoch(end.time).alias("end_time"),
                start.location_id.alias("start_location_id"),
                end.location_id.alias("end_location_id"),
                (end.time - start.time).alias("duration_seconds"),
            )
        )

    def _tiles(self, trip_state: DataFrame) -> DataFrame:
        """Pair chunks of starts with chunks of ends, prune pairs whose time ranges cannot match, and repartition."""
        start_times = F.col("starts.time")
        end_times = F.col("ends.time")
        return (
            trip_state.select(
                "trip_id",
                F.sort_array("starts").alias("starts"),
                F.sort_array("ends").alias("ends"),
            )
            .withColumn("starts", F.explode(_chunk_array("starts", self._tile_events)))
            .withColumn("ends", F.explode(_chunk_array("ends", self._tile_events)))
            .filter(
                (start_times[0] <= F.element_at(end_times, -1))
                & (end_times[0] <= F.element_at(start_times, -1) + self._longest)
            )
            .repartition(
                int(trip_state.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            )
        )

    def _write(self, trip_state: DataFrame, label: str) -> None:
        # A group with more than two messages may already have emitted some of its trips in an earlier batch.
        large_groups = trip_state.filter("seen > 2")
        pairs = self._pairs(self._tiles(large_groups))
        existing = self._table.read(
            touched_by=large_groups.select(clock.from_epoch("day").alias("start_time"))
        )
        new_trips = pairs.join(
            existing,
            [pairs[name].eqNullSafe(existing[name]) for name in pairs.columns],
            "left_anti",
        )
        self._table.append(
            self._pairs(trip_state.filter("seen = 2")).union(new_trips), label
        )
