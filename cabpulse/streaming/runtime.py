"""Utilities for starting, draining and stopping streaming queries."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabpulse.functions import clock
from cabpulse.sources.folders import Folder
from cabpulse.sources.scratch import cached

IMMEDIATE_TRIGGER = "0 seconds"
EXPIRY_COLUMN = "_expiry"

_SPARK_STREAMING = "org.apache.spark.sql.execution.streaming"
_COMMON_QUERY_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.pollingDelay": "50ms",
    # The queries load no custom classes, so they can share a class loader and reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_SPARK_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# A plain rename is atomic on POSIX file systems, and the default manager spawns subprocesses for each rename.
_POSIX_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_SPARK_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SUMMARY_PARTITION_DIVISOR = 32


class StateGranularity(Enum):
    """Granularity of a query's state keys. Each state partition adds a commit to every micro-batch."""

    NONE = auto()
    PER_PERIOD_OR_ZONE = auto()
    PER_PERIOD_AND_ZONE = auto()
    PER_TRIP = auto()


def _in_isolated_session(df: DataFrame, conf_overrides: Mapping[str, str]) -> DataFrame:
    """Rebind ``df`` to a new session with the same config plus overrides, leaving the original session unchanged."""
    source_session = df.sparkSession
    isolated_session = source_session.newSession()
    for key, value in {
        **source_session.conf.getAll,
        **conf_overrides,
    }.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    view = f"stream_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return isolated_session.table(
            f"{isolated_session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        source_session.catalog.dropGlobalTempView(view)


@dataclass(frozen=True)
class ParquetSink:
    """Configuration for Spark's built-in exactly-once file sink."""

    folder: Folder
    partition_by: Sequence[str] = ()


@dataclass(frozen=True)
class Stream:
    """Definition of a streaming query that has not been started.

    A callable ``sink`` receives each non-empty micro-batch, cached, and a batch label that is stable across retries.
    The query checkpoints to ``checkpoints/<name>`` in the ``work`` folder and resumes from there on restart.
    """

    name: str
    rows: DataFrame
    sink: ParquetSink | Callable[[DataFrame, str], object]
    work: Folder
    output_mode: str = "append"
    state: StateGranularity = StateGranularity.PER_PERIOD_OR_ZONE

    def _start_settings(self) -> dict[str, str]:
        conf = self.rows.sparkSession.conf
        defaults = _COMMON_QUERY_CONF | (
            _POSIX_CHECKPOINT_CONF if self.work.is_local else {}
        )
        if self.state is StateGranularity.PER_TRIP:
            defaults |= _ROCKSDB_STATE_CONF
        settings = {key: conf.get(key, value) for key, value in defaults.items()}
        num_partitions = int(
            conf.get(_SHUFFLE_PARTITIONS_KEY, None)
            or self.rows.sparkSession.sparkContext.defaultParallelism
        )
        if self.state is StateGranularity.PER_PERIOD_OR_ZONE:
            # Partial aggregation leaves little data to shuffle, so few partitions suffice and AQE is unnecessary.
            num_partitions = min(
                num_partitions, max(2, num_partitions // _SUMMARY_PARTITION_DIVISOR)
            )
            settings["spark.sql.adaptive.enabled"] = "false"
        return settings | {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # count() evaluates every partition, which commits the state even if the sink skips a retried batch.
            if batch_df.count():
                self.sink(batch_df, f"{self.name}-{batch_id}")

    def _checkpoint(self) -> str:
        """Return the checkpoint path. Raise if it was lost, as batch labels would repeat and sinks would skip new data."""
        checkpoint = self.work / f"checkpoints/{self.name}"
        start_marker = self.work / f"_started/{self.name}"
        if start_marker.exists() and not checkpoint.exists():
            raise FileNotFoundError(
                f"{checkpoint.path} is gone; restore it or use a new work folder"
            )
        checkpoint.ensure()
        start_marker.ensure()
        return checkpoint.path

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``trigger_interval``. Without an interval, process available data and stop."""
        checkpoint = self._checkpoint()
        writer = (
            _in_isolated_session(self.rows, self._start_settings())
            .writeStream.queryName(f"{self.name}-{zlib.crc32(checkpoint.encode()):08x}")
            .outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        if isinstance(self.sink, ParquetSink):
            writer = writer.format("parquet").option("path", self.sink.folder.path)
            writer = writer.partitionBy(*self.sink.partition_by)
        else:
            writer = writer.foreachBatch(self._write_batch)
        return writer.start()

    def catch_up(self) -> None:
        self.start().awaitTermination()

    def written(self) -> DataFrame:
        """Read the rows the query has committed to its ``ParquetSink``."""
        return self.rows.sparkSession.read.schema(self.rows.schema.toDDL()).parquet(
            self.sink.folder.path
        )


def to_table(
    name: str,
    df: DataFrame,
    work: Folder,
    state: StateGranularity = StateGranularity.PER_PERIOD_OR_ZONE,
) -> Stream:
    """Define a streaming query that appends ``df`` to ``tables/<name>``."""
    return Stream(name, df, ParquetSink(work / f"tables/{name}"), work, state=state)


@contextmanager
def running(queries: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Yield the running queries and stop them all on exit, including when one fails to start."""
    with ExitStack() as stack:
        started_queries = []
        for query in queries:
            stack.callback(query.stop)
            started_queries.append(query)
        yield started_queries


def _raise_first_failure(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        if failure := query.exception():
            raise failure


def drain(queries: Sequence[StreamingQuery]) -> None:
    """Block until all available data is processed. ``queries`` must be ordered from upstream to downstream."""
    for query in queries:
        query.processAllAvailable()
        _raise_first_failure(queries)


def run_together(streams: Iterable[Stream]) -> None:
    """Run chained queries until all available data is processed. If one fails, stop them all and raise its error."""
    with running(stream.start(IMMEDIATE_TRIGGER) for stream in streams) as queries:
        drain(queries)


def watch(
    queries: Sequence[StreamingQuery], on_poll: Callable[[], object] = lambda: None
) -> None:
    """Call ``on_poll`` every second until any query terminates, and raise its error if it failed."""
    while all(query.isActive for query in queries):
        on_poll()
        queries[0].awaitTermination(1)
    _raise_first_failure(queries)


def with_watermark(
    df: DataFrame, time_col: str, lateness: int | None, origin: int = 0
) -> DataFrame:
    """Convert a column of epoch seconds to event time, adding a watermark unless ``lateness`` is ``None``.

    Spark's initial watermark is the Unix epoch, so events at or before it are always late. Event time is
    measured from ``origin`` instead, to support sources with earlier timestamps.
    """
    df = df.withColumn(time_col, F.timestamp_seconds(F.col(time_col) - origin))
    return df if lateness is None else df.withWatermark(time_col, f"{lateness} seconds")


def with_state_expiry(
    df: DataFrame, time_col: str, ttl_seconds: int | None
) -> DataFrame:
    """Add ``EXPIRY_COLUMN``. State keyed by it is evicted once it is ``ttl_seconds`` behind the latest event time."""
    return with_watermark(
        df.withColumn(EXPIRY_COLUMN, F.col(time_col)), EXPIRY_COLUMN, ttl_seconds
    )


def as_wall_clock(df: DataFrame, origin: int = 0) -> DataFrame:
    """Convert every event-time column back to a wall-clock timestamp."""
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return df.withColumns(
        {
            name: clock.add_seconds(clock.from_instant(name), origin)
            for name in timestamp_cols
        }
    )
