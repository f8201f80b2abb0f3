"""Replay a recorded topic in micro-batches, for queries whose output depends on when messages arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabpulse.sources.folders import Folder
from cabpulse.streaming.runtime import IMMEDIATE_TRIGGER, Stream, drain, running


def by_arrival_week() -> Column:
    """Assign one batch ID per week (Monday to Sunday) in which messages were appended."""
    return F.unix_date(F.trunc(F.col("appended_at").cast("date"), "week"))


def by_equal_size_batches(
    messages: DataFrame, sort_key: Column, num_batches: int
) -> Column:
    """Assign messages to ``num_batches`` roughly equal batches ordered by ``sort_key``. Equal keys share a batch."""
    sort_key = sort_key.cast("double")
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = messages.select(sort_key.alias("position")).approxQuantile(
        "position", probabilities, 0.01
    )
    return sum(((sort_key > boundary).cast("int") for boundary in boundaries), F.lit(0))


def replay(
    messages: DataFrame,
    batch_id: Column,
    consumer: Callable[[DataFrame], Stream],
    work: Folder,
) -> Stream:
    """Feed ``messages`` to a query one batch at a time, in ascending order of the integer ``batch_id``.

    The messages are partitioned in a single parallel write without a shuffle. Each partition directory may hold any
    number of files and is moved to the source directory with one rename, so it forms exactly one micro-batch.
    """
    writer = messages.withColumn("delivery", batch_id).write.partitionBy("delivery")
    pending_dir = (work / "replay/pending").create_once(writer.parquet)
    source_dir = (work / "replay/delivered").ensure()
    reader = messages.sparkSession.readStream.schema(messages.schema).option(
        "recursiveFileLookup", "true"
    )
    stream = consumer(reader.parquet(source_dir.path))
    with running([stream.start(IMMEDIATE_TRIGGER)]) as queries:
        drain(queries)
        for partition_name in sorted(
            pending_dir.names(), key=lambda name: int(name.partition("=")[2])
        ):
            (pending_dir / partition_name).move_to(source_dir / partition_name)
            drain(queries)
    return stream
