"""Helpers for joining a small lookup table to a large fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabpulse.sources.scratch import materialize

# At this row count, a table with a few numeric columns takes tens of megabytes.
BROADCAST_ROWS = 1_000_000


def as_lookup(table: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow table and mark it for broadcast if it has at most ``broadcast_rows`` rows.

    Adaptive query execution (AQE) alone would learn the size only after shuffling the large side. A table over
    the threshold uses a sort-merge join, where AQE splits skewed partitions.
    """
    table = materialize(table)
    return (
        F.broadcast(table) if table.count() <= broadcast_rows else table.hint("merge")
    )


def lookup_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``table`` to ``facts``, broadcasting it when small enough to avoid shuffling ``facts``."""
    return facts.join(as_lookup(table), list(keys), how)
