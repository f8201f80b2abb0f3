"""Distributed best-fit packing of pieces into sequences, using a tree of size-bounded packing rounds.

Each partition is packed with best-fit decreasing. Nearly full bins are final. Underfull bins become the items of the
next round, which merges several partitions. This repeats until one partition remains.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabpulse.llm.binning import best_fit_decreasing
from cabpulse.llm.pieces import SEQUENCE_TOKENS
from cabpulse.llm.tasks import prepare_session
from cabpulse.sources.scratch import scratch_table

ITEMS_PER_PARTITION = 100_000
FAN_IN = 16
FILL_RATIO_THRESHOLD = 0.99

_PLACEMENT_SCHEMA = "partition bigint, item bigint, bin bigint, offset bigint, fill bigint, residual boolean"


def pack_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    partition_items: int = ITEMS_PER_PARTITION,
    fan_in: int = FAN_IN,
    fill_threshold: float = FILL_RATIO_THRESHOLD,
) -> DataFrame:
    """Pack rows by ``length``, adding ``sequence_id`` and ``offset`` so that each sequence is contiguous from 0.

    Rows are hash-partitioned evenly regardless of source or order, and no task in any round holds much more than
    ``partition_items`` lengths. Every row is placed, including duplicates; ties on length are broken by input order.
    Rows whose length is null, below 1 or above ``capacity`` get nulls. Existing ``sequence_id`` and ``offset`` columns
    are overwritten and all other columns are preserved. Empty input produces empty output.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    prepare_session(pieces.sparkSession)
    piece_structs = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece")
    )
    indexed = scratch_table(
        piece_structs.withColumn("item", F.monotonically_increasing_id())
    )
    num_partitions = max(1, -(-indexed.count() // partition_items))
    items = indexed.select(
        F.pmod(F.xxhash64("item"), F.lit(num_partitions)).alias("partition"),
        "item",
        F.col("piece.length").cast("bigint").alias("length"),
    ).filter(F.col("length").between(1, capacity))

    def pack(table: pa.Table) -> pa.Table:
        return _pack_partition(
            table, capacity, fill_threshold, max(1, partition_items // fan_in)
        )

    rounds = [
        scratch_table(items.groupBy("partition").applyInArrow(pack, _PLACEMENT_SCHEMA))
    ]
    while num_partitions > 1:
        num_partitions = -(-num_partitions // fan_in)
        parent_partition = (F.col("partition") % num_partitions).alias("partition")
        items = (
            rounds[-1]
            .filter("residual and item = bin")
            .select(parent_partition, "item", F.col("fill").alias("length"))
        )
        rounds.append(
            scratch_table(
                items.groupBy("partition").applyInArrow(pack, _PLACEMENT_SCHEMA)
            )
        )
    placements = _resolve_placements(rounds)
    return indexed.join(placements, "item", "left").select(
        "piece.*", F.col("bin").alias("sequence_id"), "offset"
    )


def _pack_partition(
    items: pa.Table, capacity: int, fill_threshold: float, max_residuals: int
) -> pa.Table:
    """Pack one partition's items into bins. Each bin takes the id of its first item, so ids are unique in every round.

    If too many bins are underfull, only the ``max_residuals`` emptiest advance to the next round; the rest are final.
    """
    items = items.sort_by("item")
    item_ids = items["item"].to_numpy()
    lengths = items["length"].to_numpy()
    bins, offsets = best_fit_decreasing(lengths, capacity)
    fill = np.bincount(bins, lengths).astype(np.int64)
    first_item = np.empty(len(fill), np.int64)
    first_item[bins[offsets == 0]] = item_ids[offsets == 0]
    is_residual = fill < fill_threshold * capacity
    is_residual[np.argsort(fill, kind="stable")[max_residuals:]] = False
    placements = {
        "bin": first_item[bins],
        "offset": offsets,
        "fill": fill[bins],
        "residual": is_residual[bins],
    }
    return pa.table({"partition": items["partition"], "item": item_ids, **placements})


def _resolve_placements(rounds: list[DataFrame]) -> DataFrame:
    """Resolve the final bin and offset of each first-round item by walking the merge tree down from the root."""
    placements = rounds[-1].select("item", "bin", "offset")
    for round_placements in reversed(rounds[:-1]):
        placements = round_placements.join(
            placements.toDF("bin", "merged_bin", "shift"), "bin", "left"
        ).select(
            "item",
            F.coalesce("merged_bin", "bin").alias("bin"),
            (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
        )
    return placements
