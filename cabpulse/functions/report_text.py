"""Text formatting for the hourly, daily and anomaly reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabpulse.functions import clock

# Report formats. Downstream tools match on this exact wording.
HOURLY_LINE = "HOURLY_COUNT: Hour %s to %s - %d trips started"
DAILY_LINE = "DAILY_COUNT: Day %s to %s - %d trips started (%d hours with data)"
ANOMALY_BLOCK = """\
ANOMALY DETECTED - %s TRAFFIC:
  Date: %s (%s)
  Actual trips: %d
  Expected trips: %.0f (±%.0f)
  Deviation: %.2f standard deviations (%.1f%% difference)
  Based on %d %ss in history"""


def _format_timestamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` with at least one fractional digit, e.g. ``2023-06-01 07:00:00.0``."""
    text = timestamp.cast("string")
    return F.when(text.contains("."), text).otherwise(F.concat(text, F.lit(".0")))


def _format_period_bounds(start_col: str, period_seconds: int) -> tuple[Column, Column]:
    return _format_timestamp(F.col(start_col)), _format_timestamp(
        clock.add_seconds(start_col, period_seconds)
    )


def hourly_line() -> Column:
    """Format a row of hourly counts as a report line."""
    return F.format_string(
        HOURLY_LINE, *_format_period_bounds("hour_start", clock.HOUR), "trip_count"
    )


def daily_line() -> Column:
    """Format a row of daily counts as a report line."""
    return F.format_string(
        DAILY_LINE,
        *_format_period_bounds("day_start", clock.DAY),
        "daily_trip_count",
        "hours_with_data",
    )


def format_anomaly_block() -> Column:
    """Format the six-line report block for an anomalous day."""
    return F.format_string(
        ANOMALY_BLOCK,
        "anomaly_type",
        _format_timestamp(F.col("day_start")),
        "day_of_week",
        "daily_trip_count",
        "expected",
        "stddev",
        "z_score",
        "percent_diff",
        "history",
        "day_of_week",
    )
