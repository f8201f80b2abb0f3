"""Small edge-case tables for tests. All rows, including the malformed payloads, are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.support import (
    timestamp_at,
    daily_count_message,
    end,
    hourly_count_message,
    format_timestamp,
    start,
    trip,
)

ZONE_IDS = (1, 1, 1, 2, 2, 3, 4, 5, 6, 7, -5, 0, 2**31 - 1, None)
EPOCH = datetime(1970, 1, 1)

MALFORMED_PAYLOADS = (
    None,
    "",
    " ",
    "null",
    "7",
    '""',
    "{}",
    "not json",
    '{"trip_id":1, "time":1686000000, "PULocationID":3',
    '{"trip_id":1, "time":1686000000, "PULocationID":3} trailing',
    '{"trip_id":1, "time":1686000000, "PULocationID":3}]',
    '{"trip_id":1, "time":1686000000},{"time":1686000001}',
    '[{"trip_id":1, "time":1686000000, "PULocationID":3}]',
    "{'trip_id':1, 'time':1686000000}",
    '{"trip_id":1, "time":1686000000.0, "PULocationID":3}',
    '{"trip_id":1, "time":1686e6, "PULocationID":3}',
    '{"trip_id":1, "time":"1686000000", "PULocationID":3}',
    '{"trip_id":1, "time":01686000000, "PULocationID":3}',
    '{"trip_id":1, "time":1686000000000, "PULocationID":3}',
    '{"trip_id":1, "time":-1, "PULocationID":3}',
    '{"trip_id":1, "time":9223372036854775807, "PULocationID":3}',
    '{"trip_id":1, "time":1686000000, "PULocationID":2147483648}',
    '{"trip_id":9223372036854775808, "time":1686000000, "PULocationID":3}',
    '{"trip_id":-9223372036854775808, "time":1686000000, "PULocationID":-3}',
    '{"trip_id":true, "time":1686000000, "PULocationID":[3]}',
    '{"trip_id":2, "Time":1686000000, "pulocationid":3}',
    '{"trip_id":3, "time":1686000000, "time":"later", "PULocationID":3}',
    '{"trip_id":4, "time":"earlier", "time":1686000000, "PULocationID":3}',
    '{"trip_id":5, "time":{"time":1686000000}, "PULocationID":3}',
    '{"relay":{"time":5, "time":6}, "trip_id":6, "t\\u0069me":1686000000, "PULocationID":3, "note":"}, 圏外"}',
    '\n { "PULocationID" : 3 ,\t"time" : 1686000000 , "trip_id" : 7 }\r\n',
)


def _trips(rng: random.Random) -> list[dict]:
    durations = (
        None,
        -60,
        -0.4,
        0,
        0.4,
        1,
        300,
        300,
        450,
        600,
        900,
        901,
        3600,
        21600,
        21601,
        86400,
        86401,
        400000,
    )
    seconds = (0, 0, 9, 10, 600, 1800.7, 3599.999999)
    distances = (None, -1.0, 0.0, 0.7, 2.0, 2.0, 9.0, 1e12, float("inf"))
    rows = []
    for day in (day for day in range(120) if day % 17 != 3):
        for _ in range(rng.choice((1, 24, 26, 28, 30, 30, 70))):
            pickup_time = timestamp_at(
                days=day, hours=rng.randrange(24), seconds=rng.choice(seconds)
            )
            extra_fields = {
                "trip_distance": rng.choice(distances),
                "total_amount": rng.choice((None, 0.0, 12.5)),
            }
            rows.append(
                trip(
                    pickup_time,
                    rng.choice(ZONE_IDS),
                    rng.choice(ZONE_IDS),
                    rng.choice(durations),
                    **extra_fields,
                )
            )
    rows += [{**row, "total_amount": -12.5} for row in rng.sample(rows, 60)]
    rows += [
        trip(timestamp_at(days=40, hours=hour), 9, 10) for hour in range(20, 28)
    ] * 9
    rows += [
        trip(timestamp_at(weeks=week, hours=hour), 11, 12)
        for week in range(16)
        if week != 6
        for hour in range(22, 27)
    ]
    rows += [
        trip(None),
        trip(None, None, None, None),
        trip(timestamp_at(days=3), 13, 14),
    ]
    rows += [trip(timestamp_at(days=70), file_month="2023-06")]
    rows += [
        trip(timestamp_at(days=1), file_month=name)
        for name in ("", "../2023-06", "2023-06 ")
    ]
    # Timestamps at or before the epoch, and in the North American DST gap and overlap.
    edge_case_times = (
        "1969-12-31 23:59:59.5",
        "1969-12-29 08:00",
        "1970-01-01",
        "2023-03-12 02:30",
        "2022-11-06 01:30",
    )
    rows += [trip(datetime.fromisoformat(text)) for text in edge_case_times]
    rows += rng.sample(rows, 200) * 2
    rng.shuffle(rows)
    return rows


def _make_topic(
    rng: random.Random, messages: list[tuple[datetime, str | None]]
) -> list[dict]:
    """Build shuffled topic records. Offsets follow arrival order, start negative and have gaps of varying size."""
    offset, rows = -(2**45), []
    for appended_at, value in sorted(messages, key=lambda message: message[0]):
        offset += rng.choice((1, 1, 1, 2**10, 2**21, 2**39))
        rows.append(
            {"msg_offset": offset, "appended_at": appended_at, "msg_value": value}
        )
    rng.shuffle(rows)
    return rows


def _make_trip_topics(rng: random.Random) -> tuple[list[dict], list[dict]]:
    def sample_arrival_time(event_time: datetime) -> datetime:
        return event_time + timedelta(
            seconds=rng.choice((-30, 0, 0.9, 0.9, 10, 11, 70, 4000, 90000, 700000))
        )

    starts, ends = [], []
    for i in range(900):
        trip_id = rng.choice((i + 100, i + 100, i + 100, 99, None))
        start_time = timestamp_at(
            minutes=15 * rng.randrange(1800),
            seconds=rng.choice((0, 0, 0, 1, 9, 10, 899)),
        )
        for _ in range(rng.choice((0, 1, 1, 1, 2))):
            event_time = start_time + timedelta(seconds=rng.choice((0, 0, 0, 900, 901)))
            starts.append(
                (
                    sample_arrival_time(event_time),
                    start(trip_id, event_time, rng.choice(ZONE_IDS)),
                )
            )
        for _ in range(rng.choice((0, 1, 1, 1, 2))):
            event_time = start_time + timedelta(
                seconds=rng.choice((-1, 0, 600, 600, 21600, 21601))
            )
            ends.append(
                (
                    sample_arrival_time(event_time),
                    end(trip_id, event_time, rng.choice(ZONE_IDS)),
                )
            )
    starts += [
        (timestamp_at(), start(50, EPOCH)),
        (timestamp_at(), start(51, EPOCH)),
        *((timestamp_at(days=1), payload) for payload in MALFORMED_PAYLOADS),
    ]
    ends += [
        (timestamp_at(), end(50, EPOCH)),
        *(
            (timestamp_at(days=1), payload and payload.replace("PU", "DO"))
            for payload in MALFORMED_PAYLOADS
        ),
    ]
    return _make_topic(rng, starts + rng.sample(starts, 60)), _make_topic(
        rng, ends + rng.sample(ends, 60)
    )


def _make_unsynced_starts(rng: random.Random) -> list[dict]:
    messages = [(timestamp_at(days=1), payload) for payload in MALFORMED_PAYLOADS]
    for trip_id in range(600):
        arrival_time = timestamp_at(
            minutes=50 * rng.randrange(600), seconds=rng.choice((0, 9, 10.9))
        )
        clock_skew = rng.choice(
            (-700000, -4000, -11, 0, 0, 599, 600, 601, 86400, 10**10)
        )
        messages.append(
            (arrival_time, start(trip_id, arrival_time + timedelta(seconds=clock_skew)))
        )
    return _make_topic(rng, messages)


def _make_count_topics(rng: random.Random) -> tuple[list[dict], list[dict]]:
    counts = (0, -4, 100, 100, 110, 120, 130, 400, 5_000_000_000, None, "many", 100.0)
    hourly_messages, daily_messages = [], []
    for _ in range(300):
        hour = timestamp_at(hours=rng.randrange(200), minutes=rng.choice((0, 0, 0, 30)))
        times = (
            format_timestamp(hour + timedelta(seconds=1.25), 2),
            format_timestamp(hour),
            "unknown",
            "2023-02-30T00:00:00.000Z",
            5,
        )
        time_bounds = {
            "first_trip_time": rng.choice(times),
            "last_trip_time": rng.choice(times),
        }
        hourly_messages.append(
            (
                timestamp_at(days=20),
                hourly_count_message(
                    hour, rng.choice(counts), rng.choice((0, 1, -5)), **time_bounds
                ),
            )
        )
        appended_at = timestamp_at(
            days=200, seconds=10 * rng.randrange(14) + rng.choice((0, 5, 9.999999))
        )
        day = timestamp_at(days=rng.randrange(150))
        daily_messages.append(
            (
                appended_at,
                daily_count_message(day, rng.choice(counts), rng.choice((0, 1, -5))),
            )
        )
    hourly_messages.append(
        (timestamp_at(days=20), hourly_count_message(EPOCH - timedelta(hours=1), 7))
    )
    malformed_messages = [
        (timestamp_at(days=200), payload) for payload in MALFORMED_PAYLOADS
    ]
    return _make_topic(rng, hourly_messages + malformed_messages), _make_topic(
        rng, daily_messages + malformed_messages
    )


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    starts, ends = _make_trip_topics(rng)
    hourly_messages, daily_messages = _make_count_topics(rng)
    districts = {
        1: "North",
        2: "north",
        3: "Nørth ",
        4: None,
        5: "Unknown",
        6: "ALL",
        9: "",
        10: "North",
        2**40: "X",
    }
    return {
        "trips": _trips(rng),
        "zones": [
            {"location_id": zone, "district": name, "zone_name": name}
            for zone, name in districts.items()
        ],
        "trip_start_messages": starts,
        "trip_end_messages": ends,
        "unsynced_start_messages": _make_unsynced_starts(random.Random(seed)),
        "hourly_count_messages": hourly_messages,
        "daily_count_messages": daily_messages,
    }
