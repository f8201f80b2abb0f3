"""Decode the trip topics into typed events and archive them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.operators.messages import (
    decode_trip_topics,
    decode_trip_messages,
    filter_not_null,
)
from cabpulse.operators.trips import PICKUP, EventKind
from cabpulse.sources.folders import Folder
from cabpulse.streaming.runtime import ParquetSink, StateGranularity, Stream


def decode_typed_events(messages: DataFrame, kind: EventKind) -> DataFrame:
    """Decode each trip message into one row, with nulls for malformed fields."""
    prefix = "start" if kind is PICKUP else "end"
    return decode_trip_messages(messages, kind).select(
        "msg_offset",
        "trip_id",
        F.col("location_id").alias(f"{prefix}_location_id"),
        clock.from_epoch("event_time").alias(f"{prefix}_time"),
    )


def archive_trip_events(
    start_messages: DataFrame, end_messages: DataFrame, work: Folder
) -> Stream:
    """Land both topics in ``tables/trip_events``, one folder per event date.

    There is no shuffle: a topic is nearly in time order, so each task writes to few dates anyway, and a
    crowded date stays spread over the tasks that read it.
    """
    event_time = clock.from_epoch("event_time")
    event_date = event_time.cast("date").alias("event_date")
    events_df = filter_not_null(
        decode_trip_topics(start_messages, end_messages), "event_time"
    ).select(
        "trip_id",
        event_time.alias("event_time"),
        "event_type",
        "location_id",
        "msg_offset",
        event_date,
    )
    sink = ParquetSink(work / "tables/trip_events", ["event_date"])
    return Stream("trip_events", events_df, sink, work, state=StateGranularity.NONE)
