"""Message topics backed by Kafka or by the file system.

Both implementations return the same envelope schema (``msg_offset``, ``appended_at``, ``msg_key``, ``msg_value``),
so the pipeline stages are independent of the backend.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.sources.folders import Folder
from cabpulse.sources.stores import AppendTable
from cabpulse.sources.tables import ENVELOPE_SCHEMA

# Topic names.
TRIP_START = "trip-start"
TRIP_END = "trip-end"
HOURLY_COUNTS = "hourly-counts"
DAILY_COUNTS = "daily-counts"

_MAX_KAFKA_PARTITIONS = 1 << 16


class Topic(Protocol):
    # Whether a published batch becomes visible atomically, so its messages cannot arrive out of order.
    atomic: bool

    def publish(
        self, messages: DataFrame, label: str, strict_order: bool = False
    ) -> None:
        """Append sorted rows with ``msg_key`` and ``msg_value``. Idempotent per ``label``.

        With ``strict_order``, a single task sends all messages so that consumers see them in order.
        """

    def read(self) -> DataFrame:
        """Read the current contents of the topic as a batch DataFrame."""

    def subscribe(self) -> DataFrame:
        """Stream the topic from the earliest offset."""

    def subscribe_to_new(self, subscriber_folder: Folder) -> DataFrame:
        """Stream messages published after the consumer that owns ``subscriber_folder`` first subscribed."""


Broker = Callable[[str], Topic]


class FolderTopic:
    """A Parquet-backed topic. Batches are published atomically, so ordering is always strict.

    Subscribers list the topic's files on every trigger. ``retention`` limits the number of visible batches, similar to
    Kafka's time-based retention, which keeps the listing cost bounded. Older batches are archived, not deleted.
    """

    atomic = True

    def __init__(self, folder: Folder, retention: int | None = None):
        self._retention = retention
        self._messages = AppendTable(folder, ENVELOPE_SCHEMA)
        self._spark = folder.spark

    def publish(
        self, messages: DataFrame, label: str, strict_order: bool = False
    ) -> None:
        appended_at = clock.from_instant(F.current_timestamp()).alias("appended_at")
        self._messages.append_numbered(
            messages.select(appended_at, "msg_key", "msg_value"), "msg_offset", label
        )
        if self._retention is not None:
            self._messages.parts.shelve(self._retention)

    def read(self) -> DataFrame:
        return self._messages.read()

    def subscribe(self) -> DataFrame:
        return self._messages.stream()

    def subscribe_to_new(self, subscriber_folder: Folder) -> DataFrame:
        # Persist the starting offset so a restart does not skip messages published during the downtime.
        next_offset = str(self._messages.next_number())
        offset_folder = subscriber_folder / "joined-at"
        offset_folder.create_once(
            lambda path: Folder(self._spark, path).write_text("offset", next_offset)
        )
        starting_offset = int(offset_folder.read_text("offset"))
        return self.subscribe().filter(F.col("msg_offset") >= starting_offset)


def kafka_envelope(records: DataFrame) -> DataFrame:
    """Convert Kafka records to envelopes. Offsets become unique across partitions and preserve per-partition order."""
    return records.select(
        (F.col("offset") * _MAX_KAFKA_PARTITIONS + F.col("partition")).alias(
            "msg_offset"
        ),
        clock.from_instant("timestamp").alias("appended_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's Kafka connector.

    A successful publish writes a commit marker to the ``work`` folder so the batch is not resent. Spark's Kafka
    sink is at-least-once and writes from parallel tasks: a task failure mid-send produces duplicates,
    and a bulk publish is ordered only within each task's range.
    """

    atomic = False

    work: Folder
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def _options(self, **overrides: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options, **overrides}

    def _stream(self, starting_offsets: str) -> DataFrame:
        options = self._options(subscribe=self.name, startingOffsets=starting_offsets)
        return kafka_envelope(
            self.work.spark.readStream.load(format="kafka", **options)
        )

    def publish(
        self, messages: DataFrame, label: str, strict_order: bool = False
    ) -> None:
        commit_marker = self.work / f"receipts/{self.name}/{label}"
        if not commit_marker.exists():
            records = messages.select(
                F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
            )
            output_records = records.coalesce(1) if strict_order else records
            output_records.write.save(
                format="kafka", mode="append", **self._options(topic=self.name)
            )
            commit_marker.ensure()

    def read(self) -> DataFrame:
        return kafka_envelope(
            self.work.spark.read.load(
                format="kafka", **self._options(subscribe=self.name)
            )
        )

    def subscribe(self) -> DataFrame:
        return self._stream("earliest")

    def subscribe_to_new(self, subscriber_folder: Folder) -> DataFrame:
        return self._stream("latest")


def folder_broker(work: Folder, retention: int | None = None) -> Broker:
    """Return a broker that stores each topic under ``topics/<name>`` in the work folder."""
    return lambda name: FolderTopic(work / f"topics/{name}", retention)


def kafka_broker(
    work: Folder, bootstrap_servers: str, options: Mapping[str, str] | None = None
) -> Broker:
    """Return a broker for the cluster at ``bootstrap_servers``. ``options`` are passed to Spark's Kafka connector."""
    return lambda name: KafkaTopic(work, bootstrap_servers, name, options or {})
