"""Idempotent sinks that commit each batch exactly once, regardless of retries.

Each sink is a directory of numbered parts. A part is labelled with the batch that produced it (a micro-batch or
a monthly file), and adding an existing label is a no-op. Tables support one writer at a time;
logs support concurrent writers as long as their labels differ.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import islice, takewhile
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabpulse.operators.ordering import ROW_BITS, with_row_number
from cabpulse.sources.folders import Folder

_NEXT_NUMBER = "_next_number"

_logger = logging.getLogger(__name__)
_numbering_lock = Lock()


def _read_parquet(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet paths as one DataFrame. With no paths, return an empty one that Spark prunes from joins and unions."""
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    null_columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


class PartStore:
    """Write-once subdirectories named ``<number>-<label>``, numbered in insertion order.

    Each part has two pointer files, ``_numbers/<number>`` and ``_labels/<label>``, so adding a part or looking up a
    recent one needs no directory listing. Pointers are written first and only become valid once the part exists.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._shelf = folder / "_shelved"
        self._last_seen = 0

    def __contains__(self, label: str) -> bool:
        return self._follow(f"_labels/{label}") is not None

    def _follow(self, pointer: str) -> Folder | None:
        name = self.folder.read_text(pointer)
        candidates = (self.folder / name, self._shelf / name) if name else ()
        return next((candidate for candidate in candidates if candidate.exists()), None)

    def _last_number(self) -> int:
        """Find the highest part number by exponential search, which relies on the numbers being contiguous."""
        last, step = self._last_seen, 1
        while step:
            if (self.folder / f"_numbers/{last + step}").exists():
                last, step = last + step, 2 * step
            else:
                step //= 2
        self._last_seen = last
        return last

    def paths(self) -> list[str]:
        return [f"{self.folder.path}/{name}" for name in self.folder.names()]

    def newest_first(self, before: str | None = None) -> Iterator[Folder]:
        """Iterate over parts, newest first, optionally only those visible to batch ``before`` on its first attempt."""
        cutoff_part = before and self._follow(f"_labels/{before}")
        max_number = (
            int(cutoff_part.name.partition("-")[0]) - 1
            if cutoff_part
            else self._last_number()
        )
        return filter(
            None,
            (self._follow(f"_numbers/{number}") for number in range(max_number, 0, -1)),
        )

    def newest_label(self) -> str | None:
        return next((part.name.partition("-")[2] for part in self.newest_first()), None)

    def add(self, label: str, write_fn: Callable[[str], None]) -> str:
        """Stage a part with ``write_fn`` and commit it, unless the label already exists. Returns the part's path."""
        if part := self._follow(f"_labels/{label}"):
            return part.path
        staging = self.folder / f"_staging-{uuid.uuid4().hex}"
        write_fn(staging.path)
        with _numbering_lock:
            number = self._last_number() + 1
            if number == 1 and self.folder.names() and not self._last_number():
                raise FileNotFoundError(
                    f"{self.folder.path}/_numbers is gone; restore it or use a new work folder"
                )
            name = f"{number:010d}-{label}"
            for pointer in (f"_numbers/{number}", f"_labels/{label}"):
                self.folder.write_text(pointer, name, replace=True)
        staging.move_to(self.folder / name)
        return (self.folder / name).path

    def shelve(self, keep_last: int) -> None:
        """Archive all but the latest ``keep_last`` parts, hiding them from listings and streams. Labels stay reserved."""
        old_parts = (
            self._follow(f"_numbers/{number}")
            for number in range(self._last_number() - keep_last, 0, -1)
        )
        parts_to_archive = takewhile(
            lambda part: not part.path.startswith(self._shelf.path),
            filter(None, old_parts),
        )
        for part in reversed(list(parts_to_archive)):
            part.move_to(self._shelf.ensure() / part.name)


class AppendTable:
    """An append-only Parquet table in which each append atomically adds one part."""

    def __init__(self, folder: Folder, schema: str):
        self.parts = PartStore(folder)
        self._folder = folder
        self._schema = StructType.fromDDL(schema)

    def _load(self, paths: Sequence[str]) -> DataFrame:
        return _read_parquet(self._folder.spark, self._schema, paths)

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append ``df``, projected to the table's columns, and return the rows stored under ``label``."""
        return self._load(
            [self.parts.add(label, df.select(*self._schema.names).write.parquet)]
        )

    def read(self) -> DataFrame:
        return self._load(self.parts.paths())

    def newest_part(self, before: str | None = None) -> DataFrame:
        """Read the latest part, which carries state from one batch to the next."""
        return self._load(
            [part.path for part in islice(self.parts.newest_first(before), 1)]
        )

    def append_numbered(self, df: DataFrame, id_column: str, label: str) -> DataFrame:
        """Like ``append``, but fill ``id_column`` with ids that increase monotonically in row order and across parts.

        The ids are not consecutive, so tasks can assign them independently. Each part records the next starting id.
        """

        def write_with_ids(path: str) -> None:
            start_id = self.next_number()
            numbered_df = df.withColumn(
                id_column, F.monotonically_increasing_id() + start_id
            )
            numbered_df.select(*self._schema.names).write.parquet(path)
            part_folder = Folder(self._folder.spark, path)
            # Files are named part-<task>-..., and each task has its own id range.
            num_tasks = max(
                (int(name.split("-")[1]) + 1 for name in part_folder.names()), default=0
            )
            part_folder.write_text(
                _NEXT_NUMBER, str(start_id + (num_tasks << ROW_BITS))
            )

        return self._load([self.parts.add(label, write_with_ids)])

    def next_number(self) -> int:
        """Return the next starting id for ``append_numbered``: above all assigned ids and at most any future id."""
        return next(
            (int(part.read_text(_NEXT_NUMBER)) for part in self.parts.newest_first()), 0
        )

    def stream(self) -> DataFrame:
        """Read the table as a stream. Each micro-batch reads all new parts, so parts never arrive out of order."""
        reader = self._folder.spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self._folder.ensure().path)


class TimePartitionedTable:
    """A Parquet table with one directory of parts per day or month, which allows partition pruning on read."""

    def __init__(self, folder: Folder, schema: str, partition_expr: Column):
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._period = partition_expr.cast("string").alias("period")
        self._staged = PartStore(folder / "_staged")

    def append(self, df: DataFrame, label: str) -> None:
        """Append a part to each partition in ``df``. One job stages all parts, and a retry commits any that remain."""

        def write_partitions(path: str) -> None:
            # The union moves the write into the table's SparkSession, as a stateful stream's session cannot rebalance.
            output_df = _read_parquet(self._folder.spark, self._schema, []).union(
                df.select(*self._schema.names)
            )
            output_df.select("*", self._period).hint(
                "rebalance", "period"
            ).write.partitionBy("period").parquet(path)

        staged = Folder(self._folder.spark, self._staged.add(label, write_partitions))
        for name in staged.names():
            (staged / name).move_to(
                (self._folder / name.partition("=")[2]).ensure() / staged.name
            )

    def read(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the partitions that the rows of ``touched_by`` belong to."""
        return self._load(touched_by, slice(None))

    def newest_parts(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Like ``read``, but read only each partition's latest part, for tables whose parts are partition snapshots."""
        return self._load(touched_by, slice(-1, None))

    def _load(self, touched_by: DataFrame | None, part_slice: slice) -> DataFrame:
        names = self._folder.names()
        if names and touched_by is not None:
            # Safe to collect: there is only one row per day or month.
            names = {
                row.period
                for row in touched_by.select(self._period).distinct().collect()
            }.intersection(names)
        partitions = [self._folder / name for name in names]
        paths = [
            (partition / part).path
            for partition in partitions
            for part in partition.names()[part_slice]
        ]
        return _read_parquet(self._folder.spark, self._schema, paths)


class KeyedTable:
    """A merge-on-read Parquet table with one current row per key.

    An upsert writes only the changed rows, and reads deduplicate to the latest row per key. Every
    ``parts_per_read`` upserts, the table is compacted into a full snapshot, so reads can skip older parts.
    """

    _WHOLE = ".whole"

    def __init__(
        self, folder: Folder, schema: str, keys: Sequence[str], parts_per_read: int = 16
    ):
        self._parts = PartStore(folder)
        self._spark = folder.spark
        self._schema = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._parts_per_read = parts_per_read

    def __contains__(self, label: str) -> bool:
        return label in self._parts or label + self._WHOLE in self._parts

    def _current_paths(self) -> list[str]:
        paths = []
        for part in self._parts.newest_first():
            paths.append(part.path)
            if part.path.endswith(self._WHOLE):
                break
        return paths

    def read(self) -> DataFrame:
        paths = self._current_paths()
        versions_df = _read_parquet(self._spark, self._schema, paths)
        if len(paths) < 2:
            return versions_df
        dedup_window = Window.partitionBy(*self._keys).orderBy(F.desc("_file"))
        ranked_df = versions_df.withColumn(
            "_file", F.col("_metadata.file_path")
        ).withColumn("_age", F.row_number().over(dedup_window))
        return ranked_df.filter(F.col("_age") == 1).drop("_file", "_age")

    def upsert(self, updates_df: DataFrame, label: str) -> None:
        """Upsert the rows of ``updates_df``, whose keys must be unique and non-null."""
        if label in self:
            return
        if len(self._current_paths()) >= self._parts_per_read:
            updates_df = updates_df.unionByName(
                self.read().join(updates_df, self._keys, "left_anti")
            )
            label += self._WHOLE
        self._parts.add(label, updates_df.write.parquet)


class TextLog:
    """An append-only text report whose content is its files concatenated in path order."""

    def __init__(self, folder: Folder):
        self.parts = PartStore(folder)
        self._spark = folder.spark

    def append(
        self, lines_df: DataFrame, label: str, add_timestamp: bool = False
    ) -> None:
        """Append a single text column in its sort order, optionally prefixing each line with the current UTC time."""
        if add_timestamp:
            now = (
                datetime.now(UTC)
                .replace(tzinfo=None)
                .isoformat(timespec="milliseconds")
            )
            lines_df = lines_df.toDF("line").select(
                F.concat(F.lit(f"[{now}] "), "line")
            )
        self.parts.add(label, lines_df.write.text)

    def read(self) -> DataFrame:
        """Read the full log, across all batches, as ``line_number`` (1-based) and ``line`` columns."""
        if not (paths := self.parts.paths()):
            return _read_parquet(
                self._spark,
                StructType.fromDDL("line_number bigint, line string"),
                paths,
            )
        files_df = self._spark.read.text(paths, wholetext=True)
        terminated_lines = F.regexp_extract_all("value", F.lit(r"([^\n]*)\n"))
        lines_df = files_df.select(
            "_metadata.file_path", F.posexplode(terminated_lines).alias("place", "line")
        )
        return with_row_number(lines_df, ["file_path", "place"]).select(
            F.col("position").alias("line_number"), "line"
        )

    def lines(self) -> Iterator[str]:
        """Iterate over all lines in write order."""
        return (
            row.line for row in self.read().orderBy("line_number").toLocalIterator()
        )

    def note(self, lines: Sequence[str], label: str | None = None) -> None:
        """Append a few lines, each prefixed with the current time. Without a label, the write is not idempotent."""
        now = datetime.now(UTC).isoformat(timespec="milliseconds")
        text = "".join(f"[{now}] {line}\n" for line in lines)
        self.parts.add(
            label or uuid.uuid4().hex,
            lambda path: Folder(self._spark, path).write_text("note.txt", text),
        )
        for line in lines:
            _logger.info(line)


class Reports:
    """The text reports stored in a work directory."""

    NAMES = ("hourly", "daily", "anomalies", "check", "backtest")

    def __init__(self, work: Folder):
        self.hourly = TextLog(work / "reports/hourly")
        self.daily = TextLog(work / "reports/daily")
        self.anomalies = TextLog(work / "reports/anomalies")
        self.check = TextLog(work / "reports/check")
        self.backtest = TextLog(work / "reports/backtest")
