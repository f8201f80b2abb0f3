"""Tests for the streams that run alongside the monitor, using multiple micro-batches with a restart after each."""

import random
import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cabpulse.functions.clock import DAY, WEEK
from cabpulse.plans import live_views
from cabpulse.sources.folders import Folder
from cabpulse.sources.stores import TimePartitionedTable
from cabpulse.streaming import current_state, windows
from cabpulse.streaming.completed import CompletedTrips
from cabpulse.streaming.first_starts import TripStartDeduplicator
from cabpulse.streaming.overdue import OverdueTrips
from cabpulse.streaming.revisions import AlertRevisions
from cabpulse.streaming.runtime import to_table
from tests.support import (
    FakeTopic,
    timestamp_at,
    daily_count_message,
    end,
    build_envelopes,
    track_input_files,
    hourly_count_message,
    sort_rows,
    get_period_partitions,
    collect_sorted_rows,
    start,
    read_committed_rows,
    write_tables,
)


def delete_last_commit(work, query_name):
    """Delete the latest checkpoint commit to simulate a crash between the sink write and Spark's commit."""
    commits_dir = Path(work.path, "checkpoints", query_name, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def set_batch_times(work, query_name, *timestamps_ms):
    """Overwrite the processing timestamps of the first batches in the checkpoint's offset log."""
    for batch_id, timestamp_ms in enumerate(timestamps_ms):
        offset_file = Path(
            work.path, "checkpoints", query_name, "offsets", str(batch_id)
        )
        offset_file.write_text(
            re.sub(
                r'"batchTimestampMs":\d+',
                f'"batchTimestampMs":{timestamp_ms}',
                offset_file.read_text(),
            )
        )
        offset_file.with_name(f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("horizon", [None, 10 * WEEK])
def test_deduplicates_starts_across_batches(work, horizon):
    topic = FakeTopic(work)
    deduplicator = TripStartDeduplicator(work, horizon)
    for batch in (
        [start(1, timestamp_at(hours=9), None), start(1, timestamp_at(), 6)],
        [start(1, timestamp_at(weeks=9), 7), start(2, timestamp_at(), 8)],
    ):
        topic.send(*batch)
        deduplicator.stream(topic.stream()).catch_up()
    assert collect_sorted_rows(
        deduplicator.read(), "trip_id", "start_time", "start_location_id"
    ) == [(1, timestamp_at(hours=9), None), (2, timestamp_at(), 8)]
    assert len(read_committed_rows(work, "tables/first_starts")) == 2


@pytest.mark.parametrize("horizon, batch_bytes", [(None, 1), (DAY, 1), (DAY, 10**9)])
def test_deduplication_keeps_lowest_offset_even_if_read_last(
    spark, work, tmp_path, horizon, batch_bytes
):
    topic = FakeTopic(Folder(spark, str(tmp_path)), "trip_start_messages.parquet")
    for offset in (9, 1):
        topic.send(start(1, timestamp_at(seconds=offset), offset), first_offset=offset)
    deduplicated_df = live_views.dedupe_trip_starts_stream(
        spark, str(tmp_path), work.path, horizon, batch_bytes
    )
    assert collect_sorted_rows(deduplicated_df) == [(1, 1, timestamp_at(seconds=1), 1)]
    assert batch_bytes > 1 or (work / "checkpoints/first_starts/commits/1").exists()


@pytest.mark.parametrize("second_time", [60_000, 0], ids=["equal", "earlier"])
@pytest.mark.parametrize(
    "view, name",
    [(TripStartDeduplicator, "first_starts"), (CompletedTrips, "completed_trips")],
)
def test_non_increasing_batch_timestamps_do_not_duplicate_rows(
    work, view, name, second_time
):
    topics = [FakeTopic(work, "starts"), FakeTopic(work, "ends")][
        : 1 if view is TripStartDeduplicator else 2
    ]
    stream = view(work).stream(*(topic.stream() for topic in topics))
    for timestamps_ms in ([60_000], [60_000, second_time]):
        for topic, build_message in zip(topics, (start, end), strict=False):
            topic.send(build_message(1, timestamp_at()))
        # A failed batch's timestamp is already in the offset log, and the retry reuses it.
        with pytest.raises(StreamingQueryException):
            replace(stream, sink=lambda batch_df, label: 1 / 0).catch_up()
        set_batch_times(work, name, *timestamps_ms)
        stream.catch_up()
    assert [row["trip_id"] for row in read_committed_rows(work, f"tables/{name}")] == [
        1
    ]


def test_joins_starts_and_ends_across_batches_in_either_order(work):
    start_topic = FakeTopic(work, "starts")
    end_topic = FakeTopic(work, "ends")
    completed = CompletedTrips(work)
    stream = completed.stream(start_topic.stream(), end_topic.stream())

    start_topic.send(
        start(1, timestamp_at(hours=23)),
        start(3, timestamp_at()),
        start(9, timestamp_at(weeks=5)),
    )
    end_topic.send(end(2, timestamp_at(minutes=5)), end(9, timestamp_at(weeks=6)))
    stream.catch_up()
    start_topic.send(start(1, timestamp_at(hours=23)), start(2, timestamp_at()))
    end_topic.send(
        end(1, timestamp_at(hours=29)),
        end(2, timestamp_at(minutes=5)),
        end(3, timestamp_at(hours=6, seconds=1)),
    )
    stream.catch_up()
    delete_last_commit(work, "completed_trips")
    stream.catch_up()
    assert collect_sorted_rows(completed.read(), "trip_id", "duration_seconds") == [
        (1, 21600),
        (2, 300),
    ]
    assert (work / "checkpoints").names() == ["completed_trips"]
    assert (work / "checkpoints/completed_trips/state").names() == ["0"]


@pytest.mark.parametrize("batches", [1, 4])
def test_reused_trip_id_emits_each_pair_once_regardless_of_batch_count(work, batches):
    rng = random.Random(5)
    start_events, end_events = (
        [
            (
                rng.choice((7, 7, n % 9)),
                timestamp_at(hours=rng.randrange(30)),
                rng.choice((1, None)),
            )
            for n in range(80)
        ]
        for _ in range(2)
    )
    start_topic = FakeTopic(work, "starts")
    end_topic = FakeTopic(work, "ends")
    completed = CompletedTrips(work, tile_events=3)
    for batch_id in range(batches):
        start_topic.send(*(start(*event) for event in start_events[batch_id::batches]))
        end_topic.send(*(end(*event) for event in end_events[batch_id::batches]))
        completed.stream(start_topic.stream(), end_topic.stream()).catch_up()
    pairs = {
        (*a[:2], b[1], a[2], b[2], (b[1] - a[1]).total_seconds())
        for a in start_events
        for b in end_events
        if a[0] == b[0]
    }
    assert collect_sorted_rows(completed.read()) == sort_rows(
        pair for pair in pairs if 0 <= pair[-1] <= 21600
    )


def test_overdue_batch_reads_only_alert_partitions_for_late_starts(work, monkeypatch):
    start_topic = FakeTopic(work, "starts")
    end_topic = FakeTopic(work, "ends")
    overdue = OverdueTrips(work)
    stream = overdue.stream(start_topic.stream(), end_topic.stream())
    input_files = track_input_files(monkeypatch, TimePartitionedTable, "read")
    for days, expected_partitions in (
        ([0, 1, 2, 3], set()),
        ([4, 5], set()),
        ([1, 6], {"2023-06-06"}),
    ):
        start_topic.send(*(start(day, timestamp_at(days=day)) for day in days))
        end_topic.send(end(99, timestamp_at(days=days[-1])))
        stream.catch_up()
        assert get_period_partitions(input_files) == expected_partitions
    assert collect_sorted_rows(overdue.alerts(), "trip_id") == [
        (day,) for day in range(6)
    ]


def test_daily_count_corrections_raise_reverse_and_retract_alerts(work):
    topic = FakeTopic(work)

    def send_and_get_active_alerts(*counts):
        topic.send(
            *(
                daily_count_message(timestamp_at(weeks=week), count)
                for week, count in counts
            )
        )
        AlertRevisions(work).catch_up(topic.stream())
        return collect_sorted_rows(
            AlertRevisions(work).in_force(), "day_start", "status"
        )

    assert send_and_get_active_alerts(
        (0, 200), (1, 100), (2, 100), (3, 100), (4, 100)
    ) == [(timestamp_at(), "HIGH")]
    delete_last_commit(work, "alert_revisions")
    assert send_and_get_active_alerts((0, 999), (0, 50)) == [(timestamp_at(), "LOW")]
    assert send_and_get_active_alerts((1, 50)) == []
    assert collect_sorted_rows(AlertRevisions(work).log()) == [
        (timestamp_at(minutes=1), timestamp_at(), "NORMAL", "HIGH", 200, 120, 40),
        (timestamp_at(minutes=2), timestamp_at(), "HIGH", "LOW", 50, 90, 20),
        (
            timestamp_at(minutes=3),
            timestamp_at(),
            "LOW",
            "NORMAL",
            50,
            80,
            pytest.approx(600**0.5),
        ),
    ]


def test_overdue_trip_alerts_once_only_after_both_topics_pass_deadline(work):
    start_topic = FakeTopic(work, "starts")
    end_topic = FakeTopic(work, "ends")
    overdue = OverdueTrips(work)

    def send_and_get_alerts(new_starts, new_ends):
        start_topic.send(*new_starts)
        end_topic.send(*new_ends)
        overdue.stream(start_topic.stream(), end_topic.stream()).catch_up()
        return collect_sorted_rows(overdue.alerts())

    expected_alert = (1, timestamp_at(), timestamp_at(hours=6))
    assert (
        send_and_get_alerts(
            [
                start(1, timestamp_at()),
                start(2, timestamp_at()),
                start(7, timestamp_at(days=1)),
            ],
            [end(8, timestamp_at(hours=6, seconds=10))],
        )
        == []
    )
    assert send_and_get_alerts(
        [], [end(2, timestamp_at(hours=6)), end(8, timestamp_at(hours=6, seconds=11))]
    ) == [expected_alert]
    delete_last_commit(work, "overdue")
    assert send_and_get_alerts([start(1, timestamp_at())], []) == [expected_alert]


@pytest.mark.parametrize(
    "table, batches, columns, expected",
    [
        (
            current_state.LATEST_HOURLY_COUNTS,
            [
                [
                    hourly_count_message(timestamp_at(), 5),
                    hourly_count_message(timestamp_at(hours=1), 6),
                ],
                [hourly_count_message(timestamp_at(), 3, offset_hours=1)],
            ],
            ("hour_start", "trip_count", "versions"),
            [(timestamp_at(), 3, 2), (timestamp_at(hours=1), 6, 1)],
        ),
        (
            current_state.ZONE_HOUR_COUNTS,
            [
                [start(1, timestamp_at(minutes=30)), start(2, timestamp_at(weeks=3))],
                [start(3, timestamp_at(minutes=1))],
            ],
            ("first_trip_time", "trip_count"),
            [(timestamp_at(minutes=1), 2), (timestamp_at(weeks=3), 1)],
        ),
        (
            current_state.WEEKDAY_STATISTICS,
            [
                [
                    daily_count_message(timestamp_at(), 10),
                    daily_count_message(timestamp_at(days=1), 7),
                ],
                [daily_count_message(timestamp_at(weeks=1), 20)],
            ],
            ("day_of_week", "history", "expected", "stddev"),
            [("Monday", 2, 15, 5), ("Tuesday", 1, 7, 0)],
        ),
    ],
    ids=["hours", "zone hours", "weekdays"],
)
def test_current_state_table_is_idempotent_on_batch_retry(
    work, table, batches, columns, expected
):
    topic = FakeTopic(work)
    for batch in batches:
        topic.send(*batch)
        table.catch_up(work, topic.stream())
    delete_last_commit(work, table.name)
    assert (
        collect_sorted_rows(table.catch_up(work, topic.stream()), *columns) == expected
    )


def test_late_event_is_counted_without_replacing_latest_zone_event(work):
    start_topic = FakeTopic(work, "starts")
    end_topic = FakeTopic(work, "ends")
    start_topic.send(start(1, timestamp_at(hours=5), 4))
    current_state.ZONE_STATUS.catch_up(work, start_topic.stream(), end_topic.stream())
    start_topic.send(start(2, timestamp_at(), 4))
    end_topic.send(end(3, timestamp_at(hours=5), 4))
    zone_status_df = current_state.ZONE_STATUS.catch_up(
        work, start_topic.stream(), end_topic.stream()
    )
    assert collect_sorted_rows(zone_status_df) == [
        (4, 2, 1, timestamp_at(hours=5), "pickup", 1)
    ]


def test_session_window_spans_batches_and_closes_910_seconds_after_last_start(work):
    topic = FakeTopic(work)
    stream = to_table("spells", windows.sessionize_pickups(topic.stream()), work)
    for batch in (
        [start(1, timestamp_at())],
        [
            start(2, timestamp_at(seconds=900)),
            start(3, timestamp_at(seconds=1810), zone=2),
        ],
    ):
        topic.send(*batch)
        stream.catch_up()
    assert collect_sorted_rows(stream.written()) == [
        (1, timestamp_at(), timestamp_at(seconds=900), 2)
    ]


def test_archive_is_partitioned_by_date_and_idempotent(spark, work, tmp_path):
    starts = build_envelopes([start(1, timestamp_at(hours=23))])
    ends = build_envelopes([end(1, timestamp_at(hours=24))])
    data_dir = write_tables(
        tmp_path / "data", trip_start_messages=starts, trip_end_messages=ends
    )
    for _ in range(2):
        summary_df = live_views.archive_trip_events_stream(spark, data_dir, work.path)
        assert collect_sorted_rows(summary_df, "event_type", "events") == [
            ("dropoff", 1),
            ("pickup", 1),
        ]
    assert (work / "tables/trip_events").names() == [
        "event_date=2023-06-05",
        "event_date=2023-06-06",
    ]


@pytest.mark.parametrize(
    "follow, expected",
    [
        (live_views.dedupe_trip_starts_stream, [1, 2, 3, 5]),
        (live_views.completed_trips_stream, [1, 3, 5]),
        (live_views.overdue_trips_stream, [2]),
    ],
)
def test_drops_only_events_older_than_horizon(spark, work, tmp_path, follow, expected):
    data_folder = Folder(spark, str(tmp_path))
    start_topic, end_topic = (
        FakeTopic(data_folder, f"trip_{event_type}_messages.parquet")
        for event_type in ("start", "end")
    )
    start_topic.send(
        start(1, timestamp_at()),
        start(2, timestamp_at()),
        start(3, timestamp_at(days=9)),
    )
    end_topic.send(
        end(1, timestamp_at(minutes=5)),
        end(3, timestamp_at(days=9)),
        end(4, timestamp_at(minutes=5)),
        end(5, timestamp_at(days=8, hours=6)),
    )
    follow(spark, data_folder.path, work.path, horizon=DAY)
    start_topic.send(
        start(1, timestamp_at()),
        start(4, timestamp_at()),
        start(3, timestamp_at(days=9)),
        start(5, timestamp_at(days=8, seconds=1)),
    )
    assert [
        trip_id
        for trip_id, *_ in collect_sorted_rows(
            follow(spark, data_folder.path, work.path, horizon=DAY)
        )
    ] == expected
    for checkpoint in Path(work.path, "checkpoints").iterdir():
        state_keys = {
            row.key[0]
            for row in spark.read.load(str(checkpoint), "statestore").collect()
        }
        assert state_keys == {3, 5}
