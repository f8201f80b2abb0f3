"""Command-line interface to list and run jobs, publish trip files, run the live monitor and print reports."""

from __future__ import annotations

import argparse
import hashlib
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from cabpulse.functions import clock
from cabpulse.functions.baseline import AnomalyRule
from cabpulse.operators.weekdays import Spread
from cabpulse.plans import all_jobs
from cabpulse.session import build_session
from cabpulse.sources.folders import Folder
from cabpulse.sources.scratch import scratch_scope
from cabpulse.sources.stores import Reports
from cabpulse.sources.tables import read_trip_files
from cabpulse.sources.topics import Broker, folder_broker, kafka_broker
from cabpulse.streaming.monitor import (
    LIVE_RETENTION,
    LIVE_TRIGGERS,
    MonitorSettings,
    TrafficMonitor,
)
from cabpulse.streaming.producer import TripProducer

_COMMON_PARAMETERS = ("spark", "data_dir", "work_dir")
_TYPE_PARSERS = {datetime: datetime.fromisoformat, str | None: str, int | None: int}


class UsageError(Exception):
    """Raised when the command-line arguments are invalid for the requested job."""


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _get_job_parameters(job: Callable) -> dict[str, object]:
    """Return the job-specific parameters and their defaults."""
    parameters = inspect.signature(job).parameters
    return {
        name: parameter.default
        for name, parameter in parameters.items()
        if name not in _COMMON_PARAMETERS
    }


def build_job_arguments(
    job: Callable, assignments: Sequence[tuple[str, str]], work_dir: str | None
) -> dict[str, object]:
    """Build a job's keyword arguments, converting each value to its annotated type."""
    arguments: dict[str, object] = {}
    type_hints = typing.get_type_hints(job)
    for name, text in assignments:
        if name not in _get_job_parameters(job):
            valid_names = ", ".join(_get_job_parameters(job)) or "none"
            raise UsageError(
                f"{job.__name__} has no setting {name!r}; it has: {valid_names}"
            )
        try:
            arguments[name] = _TYPE_PARSERS.get(type_hints[name], type_hints[name])(
                text
            )
        except ValueError as error:
            raise UsageError(f"{name}: {error}") from error
    if work_dir is not None:
        if "work_dir" not in type_hints:
            raise UsageError(
                f"{job.__name__} keeps no tables or reports; use --output to store its result"
            )
        arguments["work_dir"] = work_dir
    return arguments


def _description(job: Callable) -> str:
    settings = "".join(
        f" [{setting}={default}]"
        for setting, default in _get_job_parameters(job).items()
    )
    return f"{job.__name__}{settings}\n    {inspect.getdoc(job).splitlines()[0]}\n"


def _list(options: argparse.Namespace) -> None:
    print("".join(map(_description, options.jobs.values())), end="")


def _run(options: argparse.Namespace) -> None:
    job = options.jobs.get(options.job)
    if job is None:
        raise UsageError(f"unknown job {options.job!r}; see the list command")
    arguments = build_job_arguments(job, options.set, options.work)
    with scratch_scope():
        result_df = job(build_session(options.master), options.data, **arguments)
        if options.output:
            result_df.write.parquet(options.output)
        else:
            result_df.printSchema()
            result_df.show(options.rows, truncate=False)


def _report(options: argparse.Namespace) -> None:
    with scratch_scope():
        for line in getattr(
            Reports(Folder(build_session(options.master), options.work)), options.name
        ).lines():
            print(line)


def _create_work_folder_and_broker(
    options: argparse.Namespace, retention: int | None = None
) -> tuple[Folder, Broker]:
    work_folder = Folder(build_session(options.master), options.work)
    if options.kafka:
        return work_folder, kafka_broker(
            work_folder, options.kafka, dict(options.kafka_option)
        )
    return work_folder, folder_broker(work_folder, retention)


def _publish(options: argparse.Namespace) -> None:
    work_folder, broker = _create_work_folder_and_broker(options)
    trips_df = read_trip_files(work_folder.spark, *options.trips)
    paths_hash = hashlib.sha256(
        "\n".join(sorted(trips_df.inputFiles())).encode()
    ).hexdigest()[:16]
    producer = TripProducer(trips_df, broker, work_folder, f"trips_{paths_hash}")
    step_seconds = options.step or (clock.HOUR if options.kafka else None)
    print(
        f"Total events sent: {producer.publish_in_steps(step_seconds) if step_seconds else producer.publish()}"
    )


def _live(options: argparse.Namespace) -> None:
    rule = AnomalyRule(options.threshold)
    settings = MonitorSettings(
        options.lateness,
        rule=rule,
        spread=options.spread,
        max_lead=options.max_lead,
        stamped=options.stamped,
    )
    monitor = TrafficMonitor(
        *_create_work_folder_and_broker(options, LIVE_RETENTION), settings
    )
    with monitor.live(not options.from_oldest, options.every) as queries:
        if options.trips:
            _publish(options)
        (monitor.drain if options.until_idle else monitor.watch)(queries)


def _add_assignment_option(
    parser: argparse.ArgumentParser, flag: str, text: str
) -> None:
    parser.add_argument(
        flag,
        help=text,
        type=_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )


def _add_feed_options(parser: argparse.ArgumentParser, needs_trips: bool) -> None:
    parser.add_argument(
        "--work", required=True, help="folder for tables, reports and checkpoints"
    )
    parser.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="bootstrap servers; without them, topics are WORK/topics/*",
    )
    _add_assignment_option(
        parser, "--kafka-option", "an option of Spark's Kafka connector"
    )
    parser.add_argument(
        "--trips",
        nargs="+",
        required=needs_trips,
        metavar="PATH",
        help="Parquet files to publish",
    )
    parser.add_argument(
        "--step",
        type=int,
        help="seconds within which trips may overtake: an hour on Kafka",
    )


def _build_spark_parser() -> argparse.ArgumentParser:
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master", help="Spark master; leave out under spark-submit"
    )
    return spark_parser


def add_job_commands(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Callable]
) -> argparse.Action:
    """Add the ``list`` and ``run`` subcommands for ``jobs``. Return the subparsers so callers can add more."""
    parser.set_defaults(jobs=jobs)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name every job and its settings").set_defaults(
        command=_list
    )

    run_parser = subparsers.add_parser(
        "run", parents=[_build_spark_parser()], help="run one job"
    )
    run_parser.add_argument("job")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--work", help="folder for the job's tables, topics, reports and checkpoints"
    )
    _add_assignment_option(run_parser, "--set", "one of the job's settings")
    run_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    run_parser.add_argument("--rows", type=int, default=100, help="rows to show")
    run_parser.set_defaults(command=_run)
    return subparsers


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cabpulse", description="Taxi traffic monitoring on Spark."
    )
    subparsers = add_job_commands(parser, all_jobs())
    spark_parser = _build_spark_parser()

    publish_parser = subparsers.add_parser(
        "publish", parents=[spark_parser], help="publish trip files as messages"
    )
    _add_feed_options(publish_parser, needs_trips=True)
    publish_parser.set_defaults(command=_publish)

    defaults = MonitorSettings()
    live_parser = subparsers.add_parser(
        "live",
        parents=[spark_parser],
        help="run the monitor's three stages until stopped",
    )
    _add_feed_options(live_parser, needs_trips=False)
    live_parser.add_argument(
        "--from-oldest",
        action="store_true",
        help="on the first start, read what the topics hold too",
    )
    live_parser.add_argument(
        "--until-idle", action="store_true", help="end once every stage has caught up"
    )
    live_parser.add_argument(
        "--every",
        nargs=3,
        default=LIVE_TRIGGERS,
        metavar="INTERVAL",
        help="per stage, like '5 seconds'",
    )
    live_parser.add_argument(
        "--lateness",
        type=int,
        default=defaults.trip_lateness,
        help="seconds an hour stays open",
    )
    live_parser.add_argument(
        "--max-lead",
        type=int,
        help="skip starts dated more than this many seconds after their arrival",
    )
    live_parser.add_argument(
        "--threshold",
        type=float,
        default=defaults.rule.threshold,
        help="standard deviations to alert at",
    )
    live_parser.add_argument(
        "--spread", type=Spread, choices=list(Spread), default=defaults.spread
    )
    live_parser.add_argument(
        "--stamped",
        action="store_true",
        help="begin each count line with the time of writing",
    )
    live_parser.set_defaults(command=_live)

    report_parser = subparsers.add_parser(
        "report", parents=[spark_parser], help="print one of a work folder's reports"
    )
    report_parser.add_argument("name", choices=Reports.NAMES)
    report_parser.add_argument("--work", required=True, help="the work folder")
    report_parser.set_defaults(command=_report)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    parser = parser or _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cabpulse").setLevel(logging.INFO)
    try:
        options.command(options)
    except UsageError as error:
        parser.error(str(error))
