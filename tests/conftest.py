from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cabpulse.session import build_session
from cabpulse.sources.folders import Folder
from tests.awkward_data import make_edge_case_tables
from tests.support import JobRun, run_job, write_tables

MAX_CONCURRENT_JOBS = 8


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a Spark session in a time zone with DST and a half-hour offset to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.memory": "6g",
        # The inputs are too small to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def work(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path / "work"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(
        Path(
            os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"),
            "sf0.01",
        )
    )


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def dataset(request: pytest.FixtureRequest) -> str:
    """Parametrize tests over the sample, edge-case and empty datasets."""
    return request.param


@pytest.fixture(scope="session")
def data_dir(
    request: pytest.FixtureRequest,
    dataset: str,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    if dataset == "sample":
        return request.getfixturevalue("sample_dir")
    return write_tables(
        tmp_path_factory.mktemp(dataset),
        **(make_edge_case_tables() if dataset == "awkward" else {}),
    )


@pytest.fixture(scope="session")
def started_jobs(
    request, spark, dataset, data_dir, tmp_path_factory
) -> Iterator[dict[str, Future[JobRun]]]:
    """Run the jobs required by the selected tests concurrently, once per dataset, and yield their futures."""
    test_params = (
        item.callspec.params
        for item in request.session.items
        if "run" in item.fixturenames
    )
    jobs = dict.fromkeys(
        params["job"] for params in test_params if params["dataset"] == dataset
    )
    # Submit monitor jobs first: they take the longest and spend much of that time waiting on timers.
    jobs = sorted(jobs, key=lambda job: "monitor" not in job)
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        job: pool.submit(run_job, spark, job, data_dir, tmp_path_factory.mktemp(job))
        for job in jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(started_jobs: dict[str, Future[JobRun]], job: str) -> JobRun:
    """Return the result and written output of the job named by the test's ``job`` parameter."""
    return started_jobs[job].result()
