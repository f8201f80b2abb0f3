"""Exact quantiles per group, computed from value counts instead of collected lists."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabpulse.operators.joins import lookup_join

MEDIAN = Fraction(1, 2)


def _with_ranks(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(value_col)
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counts.withColumns(
        {
            "last_rank": F.sum("count").over(running),
            "group_size": F.sum("count").over(unbounded),
        }
    )


def _reaches_quantile(probability: Fraction) -> Column:
    return (
        F.col("last_rank") * probability.denominator
        >= F.col("group_size") * probability.numerator
    )


def ranked_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value, with its ``count``, ``last_rank`` and ``group_size``.

    Equal values are counted before the shuffle, so the cost of a hot key depends only on its distinct values.
    """
    return _with_ranks(df.groupBy(*keys, value_col).count(), keys, value_col)


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate ``ranked_values`` to the smallest value whose cumulative fraction is at least ``probability``."""
    return F.min(F.when(_reaches_quantile(probability), F.col(value_col)))


def median_by_bins(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bin_id: Column,
    **counters: Column,
) -> DataFrame:
    """Return each group's row count (``rows``) and exact lower ``median``, for high-cardinality values.

    ``bin_id`` must be a coarse non-decreasing function of the value. The first pass counts rows per bin to
    locate the median's bin, and the second pass ranks only the rows in that bin. ``counters`` maps extra
    output columns to conditions whose matching rows are counted during the first pass.
    """
    df = df.withColumn("_band", bin_id)
    bin_counts = df.groupBy(*keys, "_band").agg(
        F.count("*").alias("count"),
        *(F.count_if(condition).alias(name) for name, condition in counters.items()),
    )
    median_bins = (
        _with_ranks(bin_counts, keys, "_band")
        .groupBy(*keys)
        .agg(
            quantile("_band", MEDIAN).alias("_band"),
            F.sum(F.when(_reaches_quantile(MEDIAN), 0).otherwise(F.col("count"))).alias(
                "_below"
            ),
            F.sum("count").alias("rows"),
            *(F.sum(name).alias(name) for name in counters),
        )
    )
    value_counts = (
        lookup_join(df, median_bins, [*keys, "_band"])
        .groupBy(*median_bins.columns, value_col)
        .count()
    )
    return (
        _with_ranks(value_counts, keys, value_col)
        .withColumns(
            {
                "last_rank": F.col("last_rank") + F.col("_below"),
                "group_size": F.col("rows"),
            }
        )
        .groupBy(*keys, "rows", *counters)
        .agg(quantile(value_col, MEDIAN).alias("median"))
    )
