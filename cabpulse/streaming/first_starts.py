"""Deduplicate trip start messages, keeping the one with the lowest offset per trip.

``dropDuplicates`` would keep an arbitrary message within a batch and shuffle all duplicates to one task. An aggregation
deduplicates before the shuffle and keeps the minimum offset in state. It re-emits a trip whenever a duplicate arrives,
so a trip is written only if the message with that offset is in the current batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.operators.joins import lookup_join
from cabpulse.operators.messages import filter_not_null, trip_starts
from cabpulse.sources.folders import Folder
from cabpulse.sources.stores import AppendTable
from cabpulse.streaming.runtime import (
    EXPIRY_COLUMN,
    StateGranularity,
    Stream,
    with_state_expiry,
)

_STARTS_SCHEMA = (
    "trip_id bigint, msg_offset bigint, start_time timestamp_ntz, start_location_id int"
)


def _min_offset_aggregates() -> list[Column]:
    values = (
        F.min_by(name, "msg_offset").alias(name)
        for name in ("start_time", "start_location_id")
    )
    return [F.min("msg_offset").alias("msg_offset"), *values]


class TripStartDeduplicator:
    """Deduplicates trip starts by trip ID. By default state is retained indefinitely.

    If ``horizon`` is set, starts more than that many seconds behind the latest may be dropped and old state is evicted.
    """

    def __init__(self, work: Folder, horizon: int | None = None):
        self._work = work
        self._horizon = horizon
        self._table = AppendTable(work / "tables/first_starts", _STARTS_SCHEMA)

    def stream(self, start_messages: DataFrame) -> Stream:
        starts = filter_not_null(trip_starts(start_messages), "trip_id").withColumns(
            {
                "start_time": clock.from_epoch("event_time"),
                "start_location_id": F.col("location_id"),
            }
        )
        by_trip = starts.groupBy("trip_id")
        if self._horizon is not None:
            # Eviction needs event time in the key. Use two buckets per start so duplicates a horizon apart share one.
            bucket_seconds = max(self._horizon, 1)
            buckets = F.array(
                *(
                    clock.floor_to_period("event_time", bucket_seconds) + shift
                    for shift in (0, bucket_seconds)
                )
            )
            by_trip = with_state_expiry(
                starts.withColumn("span", F.explode(buckets)),
                "span",
                2 * bucket_seconds,
            ).groupBy("trip_id", EXPIRY_COLUMN)
        first_starts = by_trip.agg(
            *_min_offset_aggregates(), F.count("*").alias("copies")
        ).drop(EXPIRY_COLUMN)
        updates = first_starts.unionByName(
            start_messages.select("msg_offset"), allowMissingColumns=True
        )
        return Stream(
            "first_starts",
            updates,
            self._write,
            self._work,
            "update",
            StateGranularity.PER_TRIP,
        )

    def read(self) -> DataFrame:
        """Return one row per trip, keeping the lowest offset even if it arrived later (e.g. from another partition)."""
        starts = self._table.read()
        return (
            starts.groupBy("trip_id").agg(*_min_offset_aggregates())
            if len(self._table.parts.paths()) > 1
            else starts
        )

    def _write(self, updates: DataFrame, label: str) -> None:
        batch_offsets = updates.filter("trip_id IS NULL").select("msg_offset")
        first_starts = updates.filter("trip_id IS NOT NULL")
        if self._horizon is not None:
            first_starts = first_starts.groupBy("trip_id").agg(
                *_min_offset_aggregates(), F.max("copies").alias("copies")
            )
        deduplicated = lookup_join(
            batch_offsets, first_starts.filter("copies > 1"), ["msg_offset"]
        )
        self._table.append(
            first_starts.filter("copies = 1").unionByName(deduplicated), label
        )
