"""Time arithmetic that is independent of the session time zone.

Tables and results store UTC times as ``timestamp_ntz``. Trip messages carry epoch seconds, and
watermarks require instants (``timestamp``). ``date_trunc``, ``date_format`` and casts between the
two timestamp types all depend on the session time zone, so none of them is used here.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Epoch seconds of 0001-01-01 00:00:00 and of 9999-12-31 23:59:59.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

# English weekday names, in Spark's ``dayofweek`` order.
WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def timestamp_literal(dt: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def datetime_to_epoch(dt: datetime) -> int:
    """Convert a naive ``datetime`` to epoch seconds."""
    return (dt - datetime(1970, 1, 1)) // timedelta(seconds=1)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return F.timestamp_add("SECOND", F.lit(seconds), timestamp)


def hour_sequence(start: Column | str, num_hours: int) -> Column:
    """Return an array of ``num_hours`` hourly timestamps beginning at ``start``."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(num_hours - 1)),
        lambda hour: add_seconds(start, hour * HOUR),
    )


def from_epoch(seconds: Column | str) -> Column:
    """Convert epoch seconds to ``timestamp_ntz``."""
    return add_seconds(_epoch(), _to_column(seconds))


def from_instant(instant: Column | str) -> Column:
    """Convert a ``timestamp`` to ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to epoch seconds, rounding down."""
    timestamp = _to_column(timestamp)
    truncated_seconds = F.unix_timestamp(timestamp)
    was_rounded_up = (timestamp < _epoch()) & (
        from_epoch(truncated_seconds) > timestamp
    )
    return truncated_seconds - was_rounded_up.cast("bigint")


def floor_to_period(seconds: Column | str, period_seconds: int) -> Column:
    """Round epoch seconds down to a multiple of ``period_seconds``."""
    seconds = _to_column(seconds)
    return seconds - F.pmod(seconds, F.lit(period_seconds))


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the start of the tumbling window that contains ``timestamp``. Weeks begin on Monday.

    Uses ``F.window``, which compiles to integer arithmetic. As with any time window, rows with a null
    timestamp are dropped and only one window is allowed per projection.
    """
    first_monday = 4 * DAY
    return F.window(
        timestamp,
        f"{period_seconds} seconds",
        startTime=f"{first_monday % period_seconds} seconds",
    )["start"]


def day_start(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date").cast("timestamp_ntz")


def month_start(timestamp: Column | str) -> Column:
    return F.trunc(_to_column(timestamp).cast("date"), "month").cast("timestamp_ntz")


def month_label(timestamp: Column | str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return F.substring(_to_column(timestamp).cast("date").cast("string"), 1, 7)


def weekday_number(timestamp: Column | str) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(_to_column(timestamp).cast("date"))


def weekday_names() -> Column:
    return F.array(*map(F.lit, WEEKDAYS))


def weekday_name(timestamp: Column | str) -> Column:
    return F.element_at(weekday_names(), weekday_number(timestamp))


def hour_of_week(timestamp: Column | str) -> Column:
    """Return the hour of the week, from 0 (Sunday 00:00) to 167 (Saturday 23:00)."""
    return (weekday_number(timestamp) - 1) * 24 + F.hour(timestamp)


def hour_of_day_type(week_hour: Column) -> Column:
    """Map an ``hour_of_week`` to 0-23 on weekdays and 24-47 on weekends."""
    return week_hour % 24 + F.when(week_hour.between(24, 6 * 24 - 1), 0).otherwise(24)
