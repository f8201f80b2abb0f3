"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import inspect
import json
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from cabpulse.functions.clock import datetime_to_epoch
from cabpulse.plans import all_jobs
from cabpulse.plans.statements import all_statements, with_shared_views
from cabpulse.sources import tables
from cabpulse.sources.folders import Folder

INPUT_TABLES = (
    tables.TRIPS,
    tables.ZONES,
    tables.TRIP_START_MESSAGES,
    tables.TRIP_END_MESSAGES,
    tables.UNSYNCED_START_MESSAGES,
    tables.HOURLY_COUNT_MESSAGES,
    tables.DAILY_COUNT_MESSAGES,
)
MONDAY = datetime(2023, 6, 5)
STATEMENTS = all_statements()

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from midnight on ``MONDAY``."""
    return MONDAY + timedelta(**offset)


def create_arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema.split(", "))
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    column_names = [field.split()[0] for field in schema.split(", ")]
    records = (
        row if isinstance(row, Mapping) else dict(zip(column_names, row, strict=True))
        for row in rows
    )
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def create_trips_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, tables.TRIPS.schema, rows)


def write_tables(data_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write the input tables as Parquet and return the directory path. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(table.schema, rows.get(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def trip(
    pickup: datetime | None,
    origin: int | None = 1,
    destination: int | None = 2,
    seconds=600,
    **other,
) -> dict:
    return {
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": (
            None if seconds is None else (pickup or MONDAY) + timedelta(seconds=seconds)
        ),
        "pulocationid": origin,
        "dolocationid": destination,
        "trip_distance": 2.0,
        "file_month": f"{pickup or MONDAY:%Y-%m}",
        **other,
    }


def start(trip_id: int | None, time: datetime, zone: int | None = 1) -> str:
    return json.dumps(
        {"trip_id": trip_id, "time": datetime_to_epoch(time), "PULocationID": zone},
        separators=(", ", ":"),
    )


def end(trip_id: int | None, time: datetime, zone: int | None = 2) -> str:
    return start(trip_id, time, zone).replace("PULocationID", "DOLocationID")


def format_timestamp(time: datetime, offset_hours: int = 0) -> str:
    local_time = (time + timedelta(hours=offset_hours)).isoformat(
        timespec="milliseconds"
    )
    return local_time + (f"{offset_hours:+03d}:00" if offset_hours else "Z")


def hourly_count_message(
    hour: datetime, count: object, offset_hours: int = 0, **other: object
) -> str:
    return json.dumps(
        {
            "hour_start": format_timestamp(hour, offset_hours),
            "trip_count": count,
            **other,
        }
    )


def daily_count_message(day: datetime, count: object, offset_hours: int = 0) -> str:
    return json.dumps(
        {
            "day_start": format_timestamp(day, offset_hours),
            "daily_trip_count": count,
            "hours_with_data": 24,
        }
    )


def build_envelopes(
    values: Iterable[str | None], first_offset: int = 0, appended_at: datetime = MONDAY
) -> list[dict]:
    return [
        {"msg_offset": offset, "appended_at": appended_at, "msg_value": value}
        for offset, value in enumerate(values, first_offset)
    ]


class FakeTopic:
    """File-backed test topic that appends one batch per send, timestamped one minute apart by default."""

    def __init__(self, work: Folder, name: str = "feed"):
        self._spark = work.spark
        self._folder = Path(work.path, name)
        self._folder.mkdir(parents=True)
        self._batches = 0

    def send(
        self,
        *values: str | None,
        appended_at: datetime | None = None,
        first_offset: int | None = None,
    ) -> None:
        self._batches += 1
        rows = build_envelopes(
            values,
            first_offset or self._batches * 1_000_000,
            appended_at or timestamp_at(minutes=self._batches),
        )
        staging_path = self._folder / f"_{self._batches}.parquet"
        pq.write_table(create_arrow_table(tables.ENVELOPE_SCHEMA, rows), staging_path)
        staging_path.rename(self._folder / f"{self._batches}.parquet")

    def stream(self) -> DataFrame:
        return self._spark.readStream.schema(tables.ENVELOPE_SCHEMA).parquet(
            str(self._folder)
        )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def count_shuffled_rows(df: DataFrame) -> float:
    """Execute the query and sum the row counts of the shuffle stages in its final plan."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return sum(map(float, re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)))


def sort_rows(rows: Iterable[Sequence]) -> list:
    def sort_key(row: Sequence) -> list:
        return [
            (
                value is None,
                float(f"{value:.6g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    def values_match(a: object, b: object) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if both_floats else a == b

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS SELECT * FROM '{data_dir}/{table.name}.parquet'"
        )
    return connection


def query_duckdb(data_dir: str | Path, query: str) -> list[tuple]:
    """Run DuckDB SQL over the input tables and the shared views."""
    return connect_duckdb(data_dir).execute(with_shared_views(query)).fetchall()


@dataclass(frozen=True)
class JobRun:
    """Output schema, rows and working directory of a completed job."""

    columns: list[tuple[str, str]]
    rows: list[Row]
    work: Folder

    def values(self, *columns: str) -> list[tuple]:
        return [tuple(row[column] for column in columns) for row in self.rows]


def run_job(
    spark: SparkSession, name: str, data_dir: str, work_dir: Path, **settings: object
) -> JobRun:
    job = all_jobs()[name]
    if "work_dir" in inspect.signature(job).parameters:
        settings["work_dir"] = str(work_dir)
    result_df = job(spark, data_dir, **settings)
    return JobRun(result_df.dtypes, result_df.collect(), Folder(spark, str(work_dir)))


def parametrize_jobs(*names: str) -> pytest.MarkDecorator:
    """Parametrize a test with the jobs that the ``run`` fixture executes."""
    return pytest.mark.parametrize("job", names)


def _to_spark_type(sql_type: object) -> str:
    name = str(sql_type).lower()
    return {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}.get(
        name, name
    )


def assert_matches_sql(run: JobRun, job: str, data_dir: str | Path) -> None:
    expected = connect_duckdb(data_dir).execute(STATEMENTS[job])
    assert run.columns == [
        (name, _to_spark_type(dtype)) for name, dtype, *_ in expected.description
    ]
    assert_same_rows(run.rows, expected.fetchall())


def track_input_files(
    monkeypatch: pytest.MonkeyPatch, table_cls: type, method_name: str
) -> list[str]:
    """Patch a method and return a list that accumulates the input files of every DataFrame it returns."""
    files = []
    original_method = getattr(table_cls, method_name)

    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        df = original_method(*args, **kwargs)
        files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(table_cls, method_name, wrapper)
    return files


def get_period_partitions(files: Iterable[str]) -> set[str]:
    """Return the names of the ``TimePartitionedTable`` partition directories containing these files."""
    return {Path(file).parents[1].name for file in files}


def read_report(work: Folder, name: str) -> str:
    files = sorted(Path(work.path, "reports", name).glob("[0-9]*/[!._]*"))
    return "".join(file.read_text(encoding="utf-8") for file in files)


def read_committed_rows(work: Folder, subdir: str) -> list[dict]:
    """Read the committed Parquet rows under a directory without using Spark."""
    root = Path(work.path, subdir)
    files = (
        file
        for file in sorted(root.rglob("*.parquet"))
        if "/_" not in f"/{file.relative_to(root)}"
    )
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


def read_topic_values(work: Folder, topic: str) -> list[dict]:
    """Return the parsed messages of a folder topic in offset order."""
    messages = sorted(
        read_committed_rows(work, f"topics/{topic}"),
        key=lambda message: message["msg_offset"],
    )
    return [json.loads(message["msg_value"]) for message in messages]
