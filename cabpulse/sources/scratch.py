"""Intermediate results, kept in the shared ``spark.checkpoint.dir`` so that they outlive any executor."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabpulse.sources.folders import Folder, TemporaryFolder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Large binary values never repeat, and by default Parquet buffers 100 of them before checking the page size.
_COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scratch tables")


def shared_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root is None and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="cabpulse-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, work_dir: str | None = None) -> Folder:
    """Return the directory for a job's tables, reports and checkpoints: ``work_dir`` or a new shared directory."""
    return Folder(spark, work_dir or f"{shared_root(spark)}/work-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregated DataFrame, truncating its lineage so that reusing it does not rescan the input."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but for input-sized data, which is smaller and faster to read as Parquet.

    The files are deleted when the enclosing ``scratch_scope`` exits, or kept indefinitely if there is none.
    """
    return _new_scratch_folder(rows.sparkSession).store(rows)


def _new_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, shared_root(spark))
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables this thread created in the block. Consume dependent DataFrames before then."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def compute_scratch_table(
    spark: SparkSession, compute_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Store the result of ``compute_fn`` as a scratch table and delete its intermediate scratch tables."""
    folder = _new_scratch_folder(spark)
    with scratch_scope():
        return folder.store(compute_fn())


class ReplaceableTable(AbstractContextManager):
    """A compressed scratch table, scoped to a ``with`` block, that keeps only the latest version of ``rows``."""

    def __init__(self, folder: TemporaryFolder, schema: StructType):
        self._folder = folder
        self.rows = folder.spark.read.schema(schema).parquet(folder.path)

    @classmethod
    def of(cls, rows: DataFrame, *partition_by: str) -> ReplaceableTable:
        folder = TemporaryFolder(rows.sparkSession, shared_root(rows.sparkSession))
        folder.create_once(
            rows.write.options(**_COMPACT_PARQUET_OPTIONS)
            .partitionBy(*partition_by)
            .parquet
        )
        return cls(folder, rows.schema)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from its current contents, and read it back."""
        new_table = self.of(rows)
        self._folder.remove()
        self._folder, self.rows = new_table._folder, new_table.rows
        return self.rows

    def split_off(self, column: str, value: int) -> ReplaceableTable:
        """Move a possibly empty partition to a new table without the partition column. No data is copied."""
        spark = self._folder.spark
        partition = self._folder / f"{column}={value}"
        folder = TemporaryFolder(spark, shared_root(spark))
        if partition.exists():
            partition.move_to(folder)
        else:
            folder.ensure()
        return ReplaceableTable(folder, self.rows.drop(column).schema)

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete shuffle files as soon as each query finishes instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
