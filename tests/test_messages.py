"""Tests comparing the message decoder with Python's JSON parser. The corrupted payloads are synthetic."""

import json
import random

from cabpulse.operators.messages import (
    HOURLY_COUNT_FIELDS,
    decode,
    encode_counts,
    trip_fields,
)
from cabpulse.operators.trips import PICKUP
from cabpulse.sources.tables import ENVELOPE_SCHEMA
from cabpulse.streaming.stages import HOURLY
from tests.awkward_data import MALFORMED_PAYLOADS
from tests.support import (
    timestamp_at,
    build_envelopes,
    create_df,
    collect_sorted_rows,
    start,
)


def parse_strictly(payload):
    def reject_constant(name):
        raise ValueError(name)

    def to_int_or_none(value, bits):
        return (
            value
            if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
            else None
        )

    try:
        body = json.loads(payload or "", parse_constant=reject_constant)
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return False, None, None, None
    return (
        True,
        to_int_or_none(body.get("trip_id"), 64),
        to_int_or_none(body.get("time"), 64),
        to_int_or_none(body.get("PULocationID"), 32),
    )


def corrupt_message(rng, payload):
    fragments = (
        "",
        " ",
        "\n",
        *'{}[],:"-.e0\\',
        "9" * 10,
        "null",
        ",null]",
        "]",
        "NaN",
        '"time":5,',
        ',"x":[{}]',
    )
    for _ in range(rng.randrange(1, 4)):
        position = rng.choice((0, len(payload), *[rng.randrange(len(payload) + 1)] * 6))
        payload = (
            payload[:position]
            + rng.choice(fragments)
            + payload[position + rng.choice((0, 0, 1, 12)) :]
        )
    return payload


def test_decode_matches_strict_parser_on_corrupted_messages(spark):
    rng = random.Random(5)
    seed_payloads = [start(8589934601, timestamp_at(), 77)] * 30 + [
        payload for payload in MALFORMED_PAYLOADS if payload
    ]
    payloads = [
        *MALFORMED_PAYLOADS,
        *(corrupt_message(rng, rng.choice(seed_payloads)) for _ in range(20_000)),
    ]
    decoded_df = decode(
        create_df(spark, ENVELOPE_SCHEMA, build_envelopes(payloads)),
        trip_fields(PICKUP),
    )
    decoded_rows = collect_sorted_rows(
        decoded_df, "msg_offset", "is_object", "trip_id", "event_time", "location_id"
    )
    pairs = zip(payloads, decoded_rows, strict=True)
    assert [
        (payload, row[1:])
        for payload, row in pairs
        if row[1:] != parse_strictly(payload)
    ] == []


def test_timestamps_require_timezone_offset_and_convert_to_utc(spark):
    expected_by_input = {
        "2023-06-05T07:00:00.000Z": timestamp_at(hours=7),
        "2023-06-05T08:00:00.000+01:00": timestamp_at(hours=7),
        "2023-06-04T23:30:00.250-07:30": timestamp_at(hours=7, milliseconds=250),
        "2023-06-05T07:00:00.000": None,
        "2023-06-31T07:00:00.000Z": None,
        "2023": None,
        "now": None,
        1685948400: None,
    }
    messages_df = create_df(
        spark,
        ENVELOPE_SCHEMA,
        build_envelopes(
            json.dumps({"hour_start": value}) for value in expected_by_input
        ),
    )
    assert collect_sorted_rows(
        decode(messages_df, HOURLY_COUNT_FIELDS), "msg_offset", "hour_start"
    ) == [*enumerate(expected_by_input.values())]


def test_counts_round_trip_through_encode_and_decode(spark):
    hourly_rows = [
        (
            timestamp_at(),
            2**63 - 1,
            timestamp_at(seconds=1.25),
            timestamp_at(seconds=3599),
        ),
        (timestamp_at(hours=1), None, None, None),
    ]
    decoded_df = decode(
        encode_counts(create_df(spark, HOURLY.schema, hourly_rows), HOURLY.fields),
        HOURLY.fields,
    )
    columns = [field.column for field in HOURLY.fields]
    assert collect_sorted_rows(decoded_df, "msg_key", *columns) == [
        (str(row[0]), *row) for row in hourly_rows
    ]
