"""Tests for trip ingestion, validation and publishing. Generated IDs are arbitrary, so the tests use round trips."""

import json
from collections import Counter, defaultdict
from datetime import UTC
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabpulse.functions.clock import HOUR, datetime_to_epoch
from cabpulse.operators.quality import replicate
from cabpulse.operators.trips import slim_trips
from cabpulse.sources.folders import Folder
from cabpulse.sources.tables import read_trip_files
from cabpulse.sources.topics import FolderTopic, folder_broker
from cabpulse.streaming.producer import TripProducer
from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    parametrize_jobs,
    query_duckdb,
    read_report,
    collect_sorted_rows,
    read_committed_rows,
    read_topic_values,
    trip,
    create_trips_df,
)

RECORDS_QUERY = "SELECT epoch(pickup_time)::BIGINT, pulocationid, epoch(dropoff_time)::BIGINT, dolocationid FROM records"


def nulls_first_key(values):
    return [(value is not None, value) for value in values]


def reconstruct_records(events, type_column, start_value):
    """Rebuild trip records by pairing the start and end events for each trip ID."""
    events_by_trip = defaultdict(list)
    for event in sorted(events, key=lambda event: event[type_column] != start_value):
        events_by_trip[event.trip_id].append(event)
    assert all(a[type_column] != b[type_column] for a, b in events_by_trip.values())
    return [
        (a.event_time, a.location_id, b.event_time, b.location_id)
        for a, b in events_by_trip.values()
    ]


@parametrize_jobs("ingest_trips")
def test_stores_every_record_with_unique_id(run, data_dir):
    records = run.values("pickup_time", "pulocationid", "dropoff_time", "dolocationid")
    assert_same_rows(records, query_duckdb(data_dir, RECORDS_QUERY))
    assert len({row.trip_id for row in run.rows} - {None}) == len(run.rows)
    assert_same_rows(
        [tuple(row.values()) for row in read_committed_rows(run.work, "tables/trips")],
        run.rows,
    )


@parametrize_jobs("event_timeline")
def test_timeline_assigns_sequential_positions_to_all_events(run, data_dir):
    events = sorted(run.rows, key=lambda event: event.position)
    assert [event.position for event in events] == list(range(1, len(events) + 1))
    sort_keys = [
        nulls_first_key((event.event_time, event.event_type, event.location_id))
        for event in events
    ]
    assert sort_keys == sorted(sort_keys)
    assert_same_rows(
        reconstruct_records(events, "event_type", "pickup"),
        query_duckdb(data_dir, RECORDS_QUERY),
    )


@parametrize_jobs("publish_trip_messages")
def test_records_round_trip_through_start_and_end_messages(run, data_dir):
    assert_same_rows(
        reconstruct_records(run.rows, "topic", "trip-start"),
        query_duckdb(data_dir, RECORDS_QUERY),
    )
    for row in run.rows:
        zone_field = "PULocationID" if row.topic == "trip-start" else "DOLocationID"
        assert json.loads(row.msg_value) == {
            "trip_id": row.trip_id,
            "time": row.event_time,
            zone_field: row.location_id,
        }
        assert row.msg_key is None


@parametrize_jobs(
    "publish_trip_messages", "traffic_monitor_end_to_end", "traffic_monitor_in_steps"
)
def test_topics_are_ordered_by_event_time_and_totals_are_logged(run, data_dir):
    [(event_count, first_event_time)] = query_duckdb(
        data_dir, "SELECT count(*), epoch(min(event_time))::BIGINT FROM file_events"
    )
    for topic in ("trip-start", "trip-end"):
        times = nulls_first_key(
            message["time"] for message in read_topic_values(run.work, topic)
        )
        assert times == sorted(times) and 2 * len(times) == event_count
    log = read_report(run.work, "check")
    assert (
        f"Total events in dataset: {event_count}\n" in log
        and f"Total events sent: {event_count}\n" in log
    )
    assert (f"First event in epoch seconds: {first_event_time}\n" in log) == (
        event_count > 0
    )
    assert (run.work / "topics/trip-end").exists() == (event_count > 0)


@parametrize_jobs("validate_trips")
def test_clean_and_quarantined_records_reconcile_with_input(run, data_dir):
    records = pq.read_table(f"{data_dir}/trips.parquet")
    clean, quarantined = (
        read_committed_rows(run.work, f"tables/{name}_trips")
        for name in ("clean", "quarantined")
    )

    def count_occurrences(rows):
        return Counter(
            tuple(row[name] for name in records.column_names) for row in rows
        )

    assert count_occurrences(clean + quarantined) == count_occurrences(
        records.to_pylist()
    )
    assert len(count_occurrences(clean)) == len(clean)


@parametrize_jobs("quarantine_trip_messages")
def test_every_message_is_accepted_or_rejected_once(run, data_dir):
    accepted = read_committed_rows(run.work, "tables/trip_messages/verdict=accepted")
    assert all(
        None not in (row["trip_id"], row["event_time"], row["location_id"])
        for row in accepted
    )
    processed_offsets = [
        (row["topic"], row["msg_offset"]) for row in accepted
    ] + run.values("topic", "msg_offset")
    assert_same_rows(
        processed_offsets,
        query_duckdb(data_dir, "SELECT topic, msg_offset FROM trip_messages"),
    )


def test_replicates_rows_in_chunks(spark):
    df = create_df(
        spark,
        "name string, times bigint",
        [("none", 0), ("one", 1), ("full", 20), (None, 101)],
    )
    assert Counter(collect_sorted_rows(replicate(df, "times", per_chunk=10))) == {
        ("one",): 1,
        ("full",): 20,
        (None,): 101,
    }


@pytest.mark.parametrize(
    "events_per_send, later_steps", [(1, [0, 1]), (5, [1]), (8, [])]
)
def test_publish_in_steps_is_chronological_and_idempotent(
    spark, work, monkeypatch, events_per_send, later_steps
):
    monkeypatch.setattr(FolderTopic, "atomic", False)
    trips_df = create_trips_df(
        spark,
        [
            trip(timestamp_at(minutes=70)),
            trip(timestamp_at(minutes=55)),
            trip(None, seconds=None),
            trip(timestamp_at()),
        ],
    )
    for _ in range(2):
        assert (
            TripProducer(trips_df, folder_broker(work), work).publish_in_steps(
                events_per_send=events_per_send
            )
            == 8
        )
    midnight = datetime_to_epoch(timestamp_at())
    steps = [name.split("-")[2] for name in (work / "topics/trip-start").names()]
    assert steps == ["None", *(str(midnight + HOUR * hour) for hour in later_steps)]
    for topic, minutes in (("trip-start", (0, 55, 70)), ("trip-end", (10, 65, 80))):
        assert [message["time"] for message in read_topic_values(work, topic)] == [
            None,
            *(midnight + 60 * n for n in minutes),
        ]


def test_folder_topics_publish_all_steps_in_one_parallel_write(spark, work):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    work = Folder(session, work.path)
    trips_df = create_trips_df(
        session, [trip(timestamp_at(hours=7 * n % 40)) for n in range(40)]
    )
    for _ in range(2):
        assert (
            TripProducer(trips_df, folder_broker(work), work).publish_in_steps(
                events_per_send=20
            )
            == 80
        )
    for topic in ("trip-start", "trip-end"):
        [batch_dir] = (work / f"topics/{topic}").names()
        assert len((work / f"topics/{topic}/{batch_dir}").names()) > 1
        times = [message["time"] for message in read_topic_values(work, topic)]
        assert len(times) == 40 and times == sorted(times)


def test_low_volume_hours_are_batched_in_order_and_peak_hour_is_sent_in_parallel(
    spark, work
):
    publish_calls = []

    def publish(messages, label, strict_order):
        publish_calls.append((messages.count(), strict_order))

    records = [trip(timestamp_at(hours=hour), seconds=1) for hour in range(15)] + [
        trip(timestamp_at(hours=5), seconds=1)
    ] * 30
    topic = SimpleNamespace(publish=publish, atomic=False)
    producer = TripProducer(create_trips_df(spark, records), lambda name: topic, work)
    producer.publish_in_steps(events_per_send=20)
    assert (
        publish_calls[::2] == publish_calls[1::2] == [(5, True), (31, False), (9, True)]
    )


@pytest.mark.parametrize("zone", [None, UTC])
def test_reads_trip_files_with_schema_variations(spark, tmp_path, zone):
    times = pa.array(
        [timestamp_at(hours=1).replace(tzinfo=zone)], pa.timestamp("us", zone)
    )
    columns = {
        "PULocationID": [7],
        "DOLocationID": [8],
        "tpep_pickup_datetime": times,
        "TPEP_dropoff_datetime": times,
    }
    pq.write_table(pa.table(columns), tmp_path / "month.parquet")
    epoch_seconds = datetime_to_epoch(timestamp_at(hours=1))
    assert collect_sorted_rows(
        slim_trips(read_trip_files(spark, str(tmp_path / "month.parquet")))
    ) == [(epoch_seconds, epoch_seconds, 7, 8)]
