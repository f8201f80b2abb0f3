from datetime import datetime

import pyarrow.parquet as pq
import pytest

from cabpulse import cli
from cabpulse.operators.weekdays import Spread
from cabpulse.plans import all_jobs, monitoring
from tests.support import (
    timestamp_at,
    read_report,
    read_topic_values,
    trip,
    write_tables,
)


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*arguments):
        cli.main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def three_trips(tmp_path):
    return write_tables(
        tmp_path / "data",
        trips=[trip(timestamp_at(hours=hours)) for hours in (0, 25, 27)],
    )


def test_list_prints_all_job_names_and_descriptions(command):
    lines = command("list").splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(all_jobs())
    assert all(line.endswith(".") for line in lines[1::2])


def test_settings_are_cast_to_job_parameter_types():
    settings = [("spread", "exact"), ("deliveries", "5")]
    arguments = cli.build_job_arguments(
        monitoring.weekday_anomalies_stream, settings, "folder"
    )
    assert arguments == {"spread": Spread.EXACT, "deliveries": 5, "work_dir": "folder"}
    arguments = cli.build_job_arguments(
        monitoring.traffic_monitor_restart, [("stop_at", "2023-07-01 08:00")], None
    )
    assert arguments == {"stop_at": datetime(2023, 7, 1, 8)}


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["no_such_job"], "unknown job"),
        (["timeline_head", "--set", "rows=5"], "it has: events"),
        (["timeline_head", "--set", "events=many"], "events: invalid"),
        (["timeline_head", "--work", "folder"], "keeps no tables"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    command, capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        command("run", "--data", "folder", *arguments)
    assert complaint in capsys.readouterr().err


def test_run_prints_or_writes_result(command, three_trips, tmp_path):
    base_args = ("run", "timeline_head", "--data", three_trips, "--set", "events=2")
    assert "event_time: long" in command(*base_args)
    command(*base_args, "--output", tmp_path / "head")
    assert pq.read_table(tmp_path / "head")["event_type"].to_pylist() == [
        "pickup",
        "dropoff",
    ]


def test_publish_is_idempotent_and_assigns_unique_ids_across_inputs(
    command, three_trips, work, tmp_path
):
    next_month_dir = write_tables(
        tmp_path / "next", trips=[trip(timestamp_at(weeks=5))]
    )
    for input_dir, event_count in (
        (three_trips, 6),
        (next_month_dir, 2),
        (three_trips, 6),
    ):
        output = command(
            "publish", "--trips", f"{input_dir}/trips.parquet", "--work", work.path
        )
        assert output == f"Total events sent: {event_count}\n"
    start_ids, end_ids = (
        [message["trip_id"] for message in read_topic_values(work, topic)]
        for topic in ("trip-start", "trip-end")
    )
    assert start_ids == end_ids and len(start_ids) == len(set(start_ids)) == 4


def test_live_runs_producer_alongside_streaming_stages(command, three_trips, work):
    timing_args = (
        "--step",
        86400,
        "--every",
        "1 second",
        "1 second",
        "1 second",
        "--until-idle",
    )
    command(
        "live",
        "--trips",
        f"{three_trips}/trips.parquet",
        "--work",
        work.path,
        *timing_args,
    )
    day = "Day 2023-06-05 00:00:00.0 to 2023-06-06 00:00:00.0"
    assert (
        read_report(work, "daily")
        == f"DAILY_COUNT: {day} - 1 trips started (1 hours with data)\n"
    )
    assert (
        command("report", "hourly", "--work", work.path)
        == read_report(work, "hourly")
        != ""
    )
