"""Tests for the monitor's three streaming stages: emission timing, outputs and failure recovery."""

import re
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from cabpulse.operators.weekdays import Spread
from cabpulse.sources import topics
from cabpulse.sources.stores import AppendTable, TextLog
from cabpulse.sources.tables import ENVELOPE_SCHEMA
from cabpulse.streaming.monitor import (
    IMMEDIATE_TRIGGERS,
    MonitorSettings,
    TrafficMonitor,
)
from cabpulse.streaming.runtime import drain, watch
from tests.support import (
    FakeTopic,
    assert_matches_sql,
    timestamp_at,
    connect_duckdb,
    daily_count_message,
    build_envelopes,
    create_df,
    hourly_count_message,
    format_timestamp,
    parametrize_jobs,
    query_duckdb,
    read_report,
    collect_sorted_rows,
    run_job,
    start,
    read_topic_values,
    trip,
    write_tables,
)


def read_logged_totals(work, stage):
    totals = re.findall(
        rf"Batch {stage}-\d+ - total trips processed: (-?\d+)",
        read_report(work, "check"),
    )
    return [int(total) for total in totals]


def publish(monitor, topic, label, *payloads):
    monitor.broker(topic).publish(
        create_df(monitor.work.spark, ENVELOPE_SCHEMA, build_envelopes(payloads)), label
    )


def fail(*arguments, **options):
    raise OSError("the disk is gone")


@parametrize_jobs("hourly_counts_stream", "chained_daily_counts_stream")
def test_closed_hours_are_reported_published_and_totalled(run, data_dir):
    hourly_rows = sorted(
        query_duckdb(
            data_dir, "SELECT *, hour_start + INTERVAL 1 HOUR FROM closed_live_hours"
        )
    )
    assert read_report(run.work, "hourly").splitlines() == [
        f"HOURLY_COUNT: Hour {hour_start}.0 to {hour_end}.0 - {trip_count} trips started"
        for hour_start, trip_count, _, _, hour_end in hourly_rows
    ]
    assert [
        list(message.values())
        for message in read_topic_values(run.work, "hourly-counts")
    ] == [
        [
            format_timestamp(hour_start),
            trip_count,
            format_timestamp(first_time),
            format_timestamp(last_time),
        ]
        for hour_start, trip_count, first_time, last_time, _ in hourly_rows
    ]
    assert read_logged_totals(run.work, "hourly") == (
        [sum(row[1] for row in hourly_rows)] if hourly_rows else []
    )


@parametrize_jobs(
    "daily_counts_stream",
    "chained_daily_counts_stream",
    "traffic_monitor_end_to_end",
    "traffic_monitor_in_steps",
)
def test_closed_days_are_reported_published_and_totalled(run):
    daily_rows = sorted(run.values("day_start", "daily_trip_count", "hours_with_data"))
    reported = re.findall(
        r"DAILY_COUNT: Day (.*)\.0 to .* \((\d+) hours with data\)",
        read_report(run.work, "daily"),
    )
    assert reported == [(str(day), str(hours)) for day, _, hours in daily_rows]
    published = [
        (message["day_start"], message.get("daily_trip_count"))
        for message in read_topic_values(run.work, "daily-counts")
    ]
    assert published == [
        (format_timestamp(day), trip_count) for day, trip_count, _ in daily_rows
    ]
    assert read_logged_totals(run.work, "daily")[-1:] == (
        [sum(trip_count or 0 for _, trip_count, _ in daily_rows)] if daily_rows else []
    )


@parametrize_jobs(
    "weekday_anomalies_stream", "traffic_monitor_end_to_end", "traffic_monitor_live"
)
def test_reports_six_line_block_per_anomalous_day(run):
    blocks = [
        block.splitlines()
        for block in read_report(run.work, "anomalies").split("\n\n")
        if block
    ]
    assert all(len(block) == 6 for block in blocks)
    assert sorted(block[:2] for block in blocks) == sorted(
        [
            f"ANOMALY DETECTED - {row.anomaly_type} TRAFFIC:",
            f"  Date: {row.day_start}.0 ({row.day_of_week})",
        ]
        for row in run.rows
        if row.anomaly_type
    )


@parametrize_jobs("count_report_lines")
def test_backfilled_reports_contain_returned_lines_in_time_order(run):
    for name in ("hourly", "daily"):
        assert read_report(run.work, name).splitlines() == [
            row.line for row in sorted(run.rows) if row.report == name
        ]


@parametrize_jobs("anomaly_report")
def test_backfilled_anomaly_report_contains_returned_blocks(run):
    assert read_report(run.work, "anomalies") == "".join(
        f"{row.report}\n\n" for row in sorted(run.rows)
    )


@parametrize_jobs("traffic_monitor_end_to_end")
def test_stage_outputs_reconcile_with_source_files(spark, run, data_dir, tmp_path):
    check_run = run_job(
        spark, "trip_count_check", data_dir, tmp_path, monitor_dir=run.work.path
    )
    assert_matches_sql(check_run, "trip_count_check", data_dir)
    logged_totals = re.findall(
        r"CHECK: (\w+): (.*)", read_report(check_run.work, "check")
    )
    assert logged_totals == [
        (name, str(total)) for name, total in check_run.rows[0].asDict().items()
    ]


@parametrize_jobs("traffic_monitor_live")
def test_live_run_scores_only_new_days(run, data_dir):
    closed_days_sql = """
        SELECT hour_start::DATE::TIMESTAMP AS day_start, sum(trip_count) FROM closed_live_hours GROUP BY 1
        HAVING day_start + INTERVAL 25 HOUR <= (SELECT max(hour_start) FROM closed_live_hours)"""
    assert sorted(run.values("day_start", "daily_trip_count")) == sorted(
        query_duckdb(data_dir, closed_days_sql)
    )


def test_hourly_window_closes_after_10_second_watermark_delay_and_stays_closed_on_restart(
    work,
):
    topic = FakeTopic(work)

    def send_and_get_hourly_counts(*seconds):
        topic.send(*(start(1, timestamp_at(seconds=second)) for second in seconds))
        monitor = TrafficMonitor(work)
        monitor.hourly_stream(topic.stream()).catch_up()
        return collect_sorted_rows(
            monitor.hourly.with_totals(), "hour_start", "trip_count", "running_total"
        )

    assert send_and_get_hourly_counts(0, 3600, 3609) == []
    assert send_and_get_hourly_counts(3599, 3610) == [(timestamp_at(), 2, 2)]
    assert send_and_get_hourly_counts(5, 7210) == [
        (timestamp_at(), 2, 2),
        (timestamp_at(hours=1), 3, 5),
    ]
    assert read_logged_totals(work, "hourly") == [2, 5]


def test_stage_fails_to_restart_when_checkpoint_is_missing(work):
    stream = TrafficMonitor(work).hourly_stream(FakeTopic(work).stream())
    stream.catch_up()
    shutil.rmtree(f"{work.path}/checkpoints")
    with pytest.raises(FileNotFoundError, match="use a new work folder"):
        stream.start()


def test_max_lead_prevents_future_dated_start_from_advancing_watermark(work):
    topic = FakeTopic(work)
    monitor = TrafficMonitor(work, settings=MonitorSettings(max_lead=7200))
    for batch in (
        [start(1, timestamp_at()), start(2, timestamp_at(weeks=500))],
        [start(3, timestamp_at(minutes=1)), start(4, timestamp_at(minutes=61))],
    ):
        topic.send(*batch)
        monitor.hourly_stream(topic.stream()).catch_up()
    assert collect_sorted_rows(monitor.hourly.counts(), "hour_start", "trip_count") == [
        (timestamp_at(), 2)
    ]


@pytest.mark.parametrize(
    "sink, write",
    [(topics.FolderTopic, "publish"), (TextLog, "append"), (TextLog, "note")],
)
def test_partially_failed_batch_is_retried_without_duplicates(
    work, monkeypatch, sink, write
):
    topic = FakeTopic(work)
    topic.send(
        *(start(hour, timestamp_at(hours=hour, seconds=10)) for hour in range(3))
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the disk is gone"
    ):
        patch.setattr(sink, write, fail)
        TrafficMonitor(work).hourly_stream(topic.stream()).catch_up()

    monitor = TrafficMonitor(work)
    monitor.hourly_stream(topic.stream()).catch_up()
    assert collect_sorted_rows(
        monitor.hourly.with_totals(), "hour_start", "running_total"
    ) == [(timestamp_at(), 1), (timestamp_at(hours=1), 2)]
    assert (
        len(read_report(work, "hourly").splitlines())
        == len(read_topic_values(work, "hourly-counts"))
        == 2
    )
    assert read_logged_totals(work, "hourly") == [2]


@pytest.mark.parametrize(
    "spread, stddev", [(Spread.EXACT, 125**0.5), (Spread.BATCHED, 75**0.5)]
)
def test_weekday_statistics_persist_across_restarts_retries_and_other_weekday_batches(
    work, monkeypatch, spread, stddev
):
    topic = FakeTopic(work)
    monitor = TrafficMonitor(work, settings=MonitorSettings(spread=spread))
    for batch in (
        [daily_count_message(timestamp_at(weeks=n), 100 + 10 * n) for n in range(3)],
        [daily_count_message(timestamp_at(days=1), 7)],
    ):
        topic.send(*batch)
        monitor.anomaly_stream(topic.stream()).catch_up()
    topic.send(daily_count_message(timestamp_at(weeks=3), 130))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TextLog, "append", fail)
        monitor.anomaly_stream(topic.stream()).catch_up()

    monitor.anomaly_stream(topic.stream()).catch_up()
    monitor.arrivals.release()
    latest_stats = collect_sorted_rows(
        monitor.scoring.scores().filter("daily_trip_count = 130"),
        "history",
        "expected",
        "stddev",
    )
    assert latest_stats == [(4, 115, pytest.approx(stddev))]
    assert read_report(work, "anomalies").count("ANOMALY") == (spread is Spread.BATCHED)


def test_live_stages_start_at_latest_offset_and_resume_without_data_loss(work):
    monitor = TrafficMonitor(work)
    publish(monitor, topics.TRIP_START, "before", start(1, timestamp_at(minutes=1)))
    with monitor.live(triggers=IMMEDIATE_TRIGGERS) as queries:
        publish(monitor, topics.TRIP_START, "during", start(2, timestamp_at(minutes=2)))
        drain(queries)
    publish(
        monitor,
        topics.TRIP_START,
        "while-down",
        start(3, timestamp_at(minutes=3)),
        start(4, timestamp_at(hours=2)),
    )
    with monitor.live(triggers=IMMEDIATE_TRIGGERS) as queries:
        drain(queries)
    assert collect_sorted_rows(monitor.hourly.counts()) == [
        (timestamp_at(), 2, timestamp_at(minutes=2), timestamp_at(minutes=3))
    ]


def test_downstream_stage_failure_propagates_and_stops_all_queries(work, monkeypatch):
    monitor = TrafficMonitor(work)
    publish(
        monitor,
        topics.HOURLY_COUNTS,
        "hours",
        hourly_count_message(timestamp_at(), 5),
        hourly_count_message(timestamp_at(hours=25), 5),
    )
    monkeypatch.setattr(AppendTable, "append", fail)
    with pytest.raises(StreamingQueryException, match="the disk is gone"):
        with monitor.live(only_new=False, triggers=IMMEDIATE_TRIGGERS) as queries:
            watch(queries)
    assert not any(query.isActive for query in queries)


@pytest.mark.parametrize("cut", [0, 1, 4])
def test_scoring_interval_alerts_are_independent_of_batch_boundaries(work, cut):
    topic = FakeTopic(work)
    messages = [
        daily_count_message(timestamp_at(weeks=week), count)
        for week, count in enumerate([900, 100, 100, 100, 100])
    ]
    for batch in (messages[:cut], messages[cut:]):
        topic.send(*batch, appended_at=timestamp_at())
        TrafficMonitor(work).anomaly_stream(topic.stream()).catch_up()
    monitor = TrafficMonitor(work)
    assert collect_sorted_rows(monitor.scoring.scores()) == []
    topic.send(
        daily_count_message(timestamp_at(days=1), 7),
        appended_at=timestamp_at(seconds=10),
    )
    monitor.anomaly_stream(topic.stream()).catch_up()
    assert collect_sorted_rows(
        monitor.scoring.anomalies(), "day_start", "history", "z_score"
    ) == [(timestamp_at(), 5, pytest.approx(2))]


def test_next_batch_completes_partially_failed_buffer_flush(work, monkeypatch):
    topic = FakeTopic(work)
    monitor = TrafficMonitor(work)
    topic.send(daily_count_message(timestamp_at(), 10))
    monitor.anomaly_stream(topic.stream()).catch_up()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TextLog, "append", fail)
        monitor.arrivals.release()

    monitor = TrafficMonitor(work)
    topic.send(daily_count_message(timestamp_at(weeks=1), 20))
    monitor.anomaly_stream(topic.stream()).catch_up()
    monitor.arrivals.release()
    assert collect_sorted_rows(
        monitor.scoring.scores(), "daily_trip_count", "history"
    ) == [(10, 1), (20, 2)]


def test_watch_scores_day_without_waiting_for_next_message(work):
    monitor = TrafficMonitor(work, settings=MonitorSettings(scoring_interval=1))
    publish(monitor, topics.DAILY_COUNTS, "day", daily_count_message(timestamp_at(), 5))
    with ThreadPoolExecutor() as pool, monitor.live(
        only_new=False, triggers=IMMEDIATE_TRIGGERS
    ) as queries:
        watch_future = pool.submit(monitor.watch, queries)
        deadline = time.monotonic() + 120
        while (
            monitor.scoring.scores().isEmpty()
            and not watch_future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
    watch_future.result()
    assert collect_sorted_rows(monitor.scoring.scores(), "day_start") == [
        (timestamp_at(),)
    ]


def test_pipeline_ignores_redelivered_hourly_and_daily_counts(work):
    monitor = TrafficMonitor(work)
    hourly_messages = [
        hourly_count_message(timestamp_at(), 5),
        hourly_count_message(timestamp_at(hours=1), 7),
    ]
    publish(monitor, topics.HOURLY_COUNTS, "first", *hourly_messages)
    monitor.catch_up()
    publish(
        monitor,
        topics.HOURLY_COUNTS,
        "again",
        *hourly_messages,
        hourly_count_message(timestamp_at(hours=25), 1),
    )
    publish(
        monitor,
        topics.DAILY_COUNTS,
        "again",
        daily_count_message(timestamp_at(), 12).replace("24", "2"),
    )
    monitor.catch_up()
    assert collect_sorted_rows(
        monitor.daily.counts(), "daily_trip_count", "hours_with_data"
    ) == [(12, 2)]
    assert collect_sorted_rows(
        monitor.scoring.scores(), "daily_trip_count", "history"
    ) == [(12, 1)]


def test_live_stages_use_1_5_and_10_second_triggers_without_changing_session_conf(
    spark, work, monkeypatch
):
    triggers = []
    observed_confs = []
    original_conf = spark.conf.getAll
    original_trigger = DataStreamWriter.trigger
    original_start = DataStreamWriter.start

    def record_trigger(writer, **kwargs):
        triggers.append(kwargs["processingTime"])
        return original_trigger(writer, **kwargs)

    def record_conf_from_other_thread_and_start(writer):
        with ThreadPoolExecutor() as pool:
            observed_confs.append(pool.submit(lambda: spark.conf.getAll).result())
        return original_start(writer)

    monkeypatch.setattr(DataStreamWriter, "trigger", record_trigger)
    monkeypatch.setattr(
        DataStreamWriter, "start", record_conf_from_other_thread_and_start
    )
    with TrafficMonitor(work).live():
        assert triggers == ["1 second", "5 seconds", "10 seconds"]
    assert observed_confs == [original_conf] * 3 and spark.conf.getAll == original_conf


def test_count_check_detects_hour_missing_from_stage_output(spark, work, tmp_path):
    pickup_times = [
        timestamp_at(),
        timestamp_at(hours=3),
        timestamp_at(hours=3),
        timestamp_at(hours=25),
        timestamp_at(hours=27),
    ]
    monitor = TrafficMonitor(work)
    publish(
        monitor,
        topics.TRIP_START,
        "lossy",
        *(
            start(1, pickup_time)
            for pickup_time in pickup_times
            if pickup_time != timestamp_at(hours=3)
        ),
    )
    monitor.catch_up()
    data_dir = write_tables(tmp_path / "data", trips=map(trip, pickup_times))
    (totals,) = run_job(
        spark, "trip_count_check", data_dir, tmp_path / "check", monitor_dir=work.path
    ).rows
    assert (totals.trip_rows, *totals[3:]) == (5, 0, 2, 1, 1)


def test_warm_start_alerts_on_first_live_day_and_reads_history_once(
    spark, work, tmp_path
):
    history = [trip(timestamp_at(weeks=week)) for week in range(5)]
    starts = [
        start(1, pickup_time)
        for pickup_time in [
            timestamp_at(weeks=3),
            *[timestamp_at(weeks=4)] * 6,
            timestamp_at(weeks=4, hours=25),
            timestamp_at(weeks=5),
        ]
    ]
    data_dir = write_tables(
        tmp_path / "data", trips=history, trip_start_messages=build_envelopes(starts)
    )
    for _ in range(2):
        scored_days = run_job(
            spark,
            "warm_start_monitor_stream",
            data_dir,
            work.path,
            handover=timestamp_at(weeks=4),
        ).rows
        assert scored_days == [(timestamp_at(weeks=4), 6, 5, 2, 2, 2, "HIGH")]
        Path(data_dir, "trips.parquet").write_text("made unreadable for the test")
    assert read_report(work, "anomalies").count("ANOMALY DETECTED - HIGH") == 1
