"""Global row numbers and running aggregates without moving the whole table into a single window partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabpulse.sources.scratch import scratch_table

# Block widths in bits. For any 64-bit positions, a window holds at most 2^20 rows at the first level
# and 2^22 block totals at each of the next two.
DEFAULT_BLOCK_BITS = (20, 22)
# For hours or days in epoch seconds: a block spans about a year, and the final window has one row per block.
CALENDAR_BLOCK_BITS = (25,)

# ``monotonically_increasing_id`` stores the row number in this many low bits, below the partition ID.
ROW_BITS = 33


def _exclusive_prefix_scan(
    df: DataFrame,
    position: Column,
    value: Column,
    output_col: str,
    block_bits: Sequence[int],
    agg_fn: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Scan within each block of positions, then combine with a recursive scan of the preceding blocks' totals."""
    preceding_window = Window.orderBy(position).rowsBetween(
        Window.unboundedPreceding, -1
    )
    if not block_bits:
        return df.withColumn(output_col, agg_fn(value).over(preceding_window))
    block_id = f"_block{len(block_bits)}"
    carry = f"_carried{len(block_bits)}"
    df = df.withColumn(block_id, F.shiftright(position, block_bits[0]))
    totals = df.groupBy(block_id).agg(agg_fn(value).alias("_total"))
    totals = _exclusive_prefix_scan(
        totals, F.col(block_id), F.col("_total"), carry, block_bits[1:], agg_fn, combine
    )
    # The window leaves the rows partitioned and sorted by block, so a sort-merge join does not reshuffle them.
    return (
        df.withColumn(
            output_col, agg_fn(value).over(preceding_window.partitionBy(block_id))
        )
        .join(totals.select(block_id, carry).hint("merge"), block_id)
        .withColumn(output_col, combine(F.col(output_col), F.col(carry)))
        .drop(block_id, carry)
    )


def with_preceding_sum(
    df: DataFrame,
    position: Column,
    value: Column,
    output_col: str,
    block_bits: Sequence[int] = DEFAULT_BLOCK_BITS,
) -> DataFrame:
    """Add the sum of ``value`` over all rows with a smaller ``position``, or 0 for the first row.

    Positions must be distinct integers. ``df`` is read twice, so pass a materialized DataFrame.
    """

    def null_safe_add(block_sum: Column, carry: Column) -> Column:
        return F.coalesce(block_sum, F.lit(0)) + F.coalesce(carry, F.lit(0))

    return _exclusive_prefix_scan(
        df, position, value, output_col, block_bits, F.sum, null_safe_add
    )


def with_preceding_max(
    df: DataFrame,
    position: Column,
    value: Column,
    output_col: str,
    block_bits: Sequence[int] = DEFAULT_BLOCK_BITS,
) -> DataFrame:
    """Like ``with_preceding_sum``, but add the maximum over preceding rows, or null for the first row."""
    return _exclusive_prefix_scan(
        df, position, value, output_col, block_bits, F.max, F.greatest
    )


def with_following_min(
    df: DataFrame,
    position: Column,
    value: Column,
    output_col: str,
    block_bits: Sequence[int] = DEFAULT_BLOCK_BITS,
) -> DataFrame:
    """Like ``with_preceding_sum``, but add the minimum over following rows, or null for the last row."""
    return _exclusive_prefix_scan(
        df, F.bitwise_not(position), value, output_col, block_bits, F.min, F.least
    )


def with_row_number(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Number the rows consecutively from 1. The ``order_by`` columns must uniquely identify each row.

    Range partitioning balances the sort even for skewed values. The result is written out once because a second
    sort would sample different boundaries. Each partition is then offset by the sizes of the preceding ones.
    """
    numbered = scratch_table(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    numbered = numbered.withColumn("_range", F.shiftright("_id", ROW_BITS))
    # One row per range partition.
    sizes = numbered.groupBy("_range").count()
    offsets = sizes.select(
        "_range",
        (F.sum("count").over(Window.orderBy("_range")) - F.col("count")).alias(
            "_start"
        ),
    )
    position = F.col("_start") + F.col("_id").bitwiseAND((1 << ROW_BITS) - 1) + 1
    return numbered.join(F.broadcast(offsets), "_range").select(
        position.alias("position"), *df.columns
    )
