"""Encode and decode the messages of the four topics, for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabpulse.functions import clock, json_fields
from cabpulse.functions.json_fields import INSTANT, JsonField
from cabpulse.operators.trips import DROPOFF, PICKUP, EventKind


def _fields(**field_types: str) -> tuple[JsonField, ...]:
    return tuple(
        JsonField(name, field_type, name) for name, field_type in field_types.items()
    )


# Schemas of the count messages. The first field is the period start, which is also the message key.
HOURLY_COUNT_FIELDS = _fields(
    hour_start=INSTANT,
    trip_count="bigint",
    first_trip_time=INSTANT,
    last_trip_time=INSTANT,
)
DAILY_COUNT_FIELDS = _fields(
    day_start=INSTANT,
    daily_trip_count="bigint",
    hours_with_data="bigint",
    first_trip_of_day=INSTANT,
    last_trip_of_day=INSTANT,
)

# Daily counts published within the same interval of this length are scored as one batch.
SCORING_INTERVAL_SECONDS = 10
ARRIVING_DAYS_SCHEMA = (
    "msg_offset bigint, day_start timestamp_ntz, daily_trip_count bigint, hours_with_data bigint, "
    "batch_start timestamp_ntz"
)

_UTC_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def trip_fields(kind: EventKind) -> tuple[JsonField, ...]:
    """Return the schema of a trip-start or trip-end message."""
    return (
        JsonField("trip_id", "bigint", "trip_id"),
        JsonField("time", "bigint", "event_time"),
        JsonField(kind.zone_field, "int", "location_id"),
    )


def decode(messages: DataFrame, fields: Sequence[JsonField]) -> DataFrame:
    """Add ``is_object`` and one column per field, null where the field is missing or has the wrong type."""
    payload = F.col("msg_value")
    json_object = json_fields.extract_valid_object(payload, F.col("_parsed"))
    values = {
        field: json_fields.extract_typed_value(json_object, field) for field in fields
    }
    is_plain = F.lit(False)
    if all(field.kind != INSTANT for field in fields):
        is_plain = F.coalesce(json_fields.has_plain_layout(payload, fields), is_plain)
        values = {
            field: F.when(
                F.col("_plain"), json_fields.extract_plain_value(payload, fields, field)
            ).otherwise(value)
            for field, value in values.items()
        }
    decoded = F.struct(
        (F.col("_plain") | json_object.isNotNull()).alias("is_object"),
        *(value.alias(field.column) for field, value in values.items()),
    )
    # The generator blocks predicate pushdown. Without it, each downstream filter would parse the payload again.
    return (
        messages.withColumn("_plain", is_plain)
        .withColumn(
            "_parsed",
            F.when(~F.col("_plain"), json_fields.parse_strict_json(payload, fields)),
        )
        .select(*messages.columns, F.inline(F.array(decoded)))
    )


def decode_trip_messages(
    messages: DataFrame, kind: EventKind, min_event_time: int = 0
) -> DataFrame:
    """Add ``trip_id``, ``event_time``, ``location_id``, ``event_type`` and ``topic`` to every message.

    ``event_time`` is in epoch seconds, and null before ``min_event_time`` or after the year 9999. This rejects
    millisecond timestamps, any one of which would permanently close every open window.
    """
    event_time = F.col("event_time")
    return decode(messages, trip_fields(kind)).withColumns(
        {
            "event_time": F.when(
                event_time.between(min_event_time, clock.MAX_EPOCH_SECONDS), event_time
            ),
            "event_type": F.lit(kind.name),
            "topic": F.lit(kind.topic),
        }
    )


def decode_trip_topics(start_messages: DataFrame, end_messages: DataFrame) -> DataFrame:
    return decode_trip_messages(start_messages, PICKUP).unionByName(
        decode_trip_messages(end_messages, DROPOFF)
    )


def filter_not_null(decoded: DataFrame, *columns: str) -> DataFrame:
    """Keep the decoded messages where all of ``columns`` are non-null."""
    return decoded.dropna(subset=list(columns))


def trip_starts(start_messages: DataFrame, min_event_time: int = 0) -> DataFrame:
    """Decode trip-start messages, keeping those with a valid event time."""
    return filter_not_null(
        decode_trip_messages(start_messages, PICKUP, min_event_time), "event_time"
    )


def published_hours(messages: DataFrame) -> DataFrame:
    """The hourly-counts messages with a readable hour and count."""
    return filter_not_null(
        decode(messages, HOURLY_COUNT_FIELDS), "hour_start", "trip_count"
    )


def published_days(messages: DataFrame) -> DataFrame:
    """The daily-counts messages with a readable day and count."""
    return filter_not_null(
        decode(messages, DAILY_COUNT_FIELDS), "day_start", "daily_trip_count"
    )


def arrival_interval(interval_seconds: int) -> Column:
    """Return the start of the epoch-aligned interval in which a message was appended, in epoch seconds."""
    return clock.floor_to_period(clock.epoch_seconds("appended_at"), interval_seconds)


def arriving_days(
    messages: DataFrame, interval: int | None = SCORING_INTERVAL_SECONDS
) -> DataFrame:
    """Decode daily counts and assign the same ``batch_start`` to those appended within one ``interval``.

    If ``interval`` is None, each day is its own batch and batches are ordered by date.
    """
    batch_start = (
        F.col("day_start")
        if interval is None
        else clock.from_epoch(arrival_interval(interval))
    )
    days = published_days(messages).withColumn("batch_start", batch_start)
    return days.select(
        "msg_offset", "day_start", "daily_trip_count", "hours_with_data", "batch_start"
    )


def encode_trip_events(events: DataFrame, kind: EventKind) -> DataFrame:
    """Encode events of one kind as keyless messages like ``{"trip_id":1, "time":1696500000, "PULocationID":77}``."""

    def encode_field(field: JsonField) -> Column:
        return F.concat(
            F.lit(f'"{field.name}":'),
            F.coalesce(F.col(field.column).cast("string"), F.lit("null")),
        )

    payload = F.concat(
        F.lit("{"), F.concat_ws(", ", *map(encode_field, trip_fields(kind))), F.lit("}")
    )
    return events.select(
        F.lit(None).cast("string").alias("msg_key"), payload.alias("msg_value")
    )


def encode_counts(counts: DataFrame, fields: Sequence[JsonField]) -> DataFrame:
    """Encode hourly or daily counts as JSON messages keyed by period start."""
    payload = F.to_json(
        F.struct(*(field.column for field in fields)),
        {"timestampNTZFormat": _UTC_TIMESTAMP_FORMAT},
    )
    return counts.select(
        F.col(fields[0].column).cast("string").alias("msg_key"),
        payload.alias("msg_value"),
    )
