"""Run vectorized code on the executors, slicing Arrow batches to bound each task's memory usage."""

from __future__ import annotations

import gc
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import cycle
from pathlib import Path
from threading import Lock
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabpulse.llm import ragged
from cabpulse.sources.scratch import work_folder

SLICE_BYTES = 2 << 20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 256
_REUSED_BYTES = 24 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()
_worker_cache: dict[tuple, Any] = {}
_used_cache_keys: set[tuple] = set()
_calls_since_release = cycle(range(16))


def prepare_session(spark: SparkSession) -> None:
    """Configure the session and ship this package to the executors.

    Lowers the Arrow batch size limit from 64 MB to 8 MB unless the caller has set it. This does not affect plans or
    results, but the executor and its workers hold several off-heap copies of each batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(4 * SLICE_BYTES))
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors once per application, so it need not be installed there."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parents[1]
        archive = io.BytesIO()
        if package_dir.is_dir():
            with zipfile.ZipFile(archive, "w") as zip_file:
                for source in package_dir.rglob("*.py"):
                    zip_file.writestr(
                        source.relative_to(package_dir.parent).as_posix(),
                        source.read_bytes(),
                    )
            folder = work_folder(spark)
            folder.write_bytes("cabpulse-tasks.zip", archive.getvalue())
            spark.sparkContext.addPyFile(f"{folder.path}/cabpulse-tasks.zip")
        _shipped_contexts.add(spark.sparkContext)


def text_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a string or list array into slices of about ``SLICE_BYTES``. A larger value gets its own slice, unsplit."""
    sizes = (
        pc.multiply(pc.list_value_length(texts), 8)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    return ragged.batch_slices(sizes.to_numpy() + _ROW_BYTES, SLICE_BYTES)


def load_cached(loader: Callable[[str], Any], path: str) -> Any:
    """Return ``loader(path)``, cached on the worker across tasks and evicted when a task does not use it."""
    _used_cache_keys.add((loader, path))
    if (loader, path) not in _worker_cache:
        _worker_cache[loader, path] = loader(path)
    return _worker_cache[loader, path]


def _evict_unused() -> None:
    for key in _worker_cache.keys() - _used_cache_keys:
        del _worker_cache[key]


def release_memory() -> None:
    """Release unused memory to the OS. Arrow and NumPy each retain their own, and workers are reused across stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@cache
def _freeze_imports() -> None:
    """Freeze existing objects so that the garbage collection after every task does not scan imported modules."""
    gc.collect()
    gc.freeze()


def release_now_and_then() -> None:
    """Release memory only periodically: similar steps reuse the same pages, and reallocating them is slow."""
    if TaskContext.get() is not None:
        _freeze_imports()
    if not next(_calls_since_release):
        release_memory()
        # Freeing a block this large makes the C allocator retain the pages of smaller ones. No pages are touched.
        np.empty(_REUSED_BYTES, np.uint8)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield single-row batches, for inputs where each row is as large as a slice of texts."""
    for batch in batches:
        for row_idx in range(len(batch)):
            yield batch.slice(row_idx, 1)
            release_now_and_then()


def iter_slices(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    release: Callable[[], None] = release_memory,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in text_batch_slices(batch[column]):
            yield batch[batch_slice]
            release()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields lists of columns in ``schema`` order."""
    prepare_session(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _used_cache_keys.clear()
        for columns in func(batches):
            _evict_unused()
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(run, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of texts. It may return any number of rows."""
    return map_partitions(df, lambda batches: map(func, iter_slices(batches)), schema)


def replace_column(
    df: DataFrame, column: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Replace a string or list column with the columns ``func`` computes per slice, one output row per input row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_slices(batches, column):
            yield [*batch.drop_columns(column).columns, *func(batch)]

    return map_partitions(
        df, run, StructType([*df.drop(column).schema, *StructType.fromDDL(schema)])
    )
