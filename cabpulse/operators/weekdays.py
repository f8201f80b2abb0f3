"""City-wide baselines and anomaly scores per weekday and per hour of the week.

The inputs are daily or hourly counts, so a window holds one row per week of history regardless of trip
volume, and scoring needs no second pass over the trips.
"""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.functions.baseline import (
    DEFAULT_RULE,
    AnomalyRule,
    Baseline,
    anomaly_direction,
    moments,
)
from cabpulse.operators.counts import fill_missing_hours, with_weekday

# A day with trips in fewer hours is incomplete, caused by a meter reset or a file boundary.
COMPLETE_DAY_HOURS = 12

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_STDDEV = 1.4826


def weekday_baselines(days: DataFrame) -> DataFrame:
    """Compute the sample size, mean and population stddev of daily counts per weekday, in batch or streaming."""
    weekday_cols = ["day_of_week", "day_of_week_num"]
    baseline = Baseline.of_row()
    return (
        with_weekday(days)
        .groupBy(*weekday_cols)
        .agg(*moments(F.col("daily_trip_count")))
        .select(
            *weekday_cols,
            "history",
            baseline.expected.alias("expected"),
            baseline.stddev.alias("stddev"),
        )
    )


def score_days(days: DataFrame, rule: AnomalyRule = DEFAULT_RULE) -> DataFrame:
    """Score each day against all days with the same weekday.

    A day is part of its own baseline, so among n days no z-score can exceed the square root of n - 1.
    """
    count = F.col("daily_trip_count")
    baselines = moments(count, Window.partitionBy("day_of_week"))
    return with_weekday(days).select("*", *baselines).withColumns(rule.scores(count))


def score_complete_days(
    days: DataFrame,
    rule: AnomalyRule = DEFAULT_RULE,
    min_hours: int = COMPLETE_DAY_HOURS,
) -> DataFrame:
    """Score complete days against complete days with the same weekday, and add a ``status`` to every day."""
    is_complete = F.col("hours_with_data") >= min_hours
    count = F.when(is_complete, F.col("daily_trip_count"))
    baselines = moments(
        count, Window.partitionBy(clock.weekday_number("day_start"), is_complete)
    )
    status = F.when(is_complete, F.coalesce("anomaly_type", F.lit("NORMAL"))).otherwise(
        "INCOMPLETE"
    )
    return (
        days.select("*", *baselines)
        .withColumns(rule.scores(count))
        .withColumn("status", status)
    )


def score_against_prior_weeks(
    days: DataFrame, lookback_weeks: int = 8, rule: AnomalyRule = DEFAULT_RULE
) -> DataFrame:
    """Score each day against the same weekday in the preceding ``lookback_weeks``, ignoring missing days."""
    count = F.col("daily_trip_count")
    lookback_window = (
        Window.partitionBy(clock.weekday_number("day_start"))
        .orderBy(F.unix_date(F.col("day_start").cast("date")))
        .rangeBetween(-7 * lookback_weeks, -1)
    )
    return days.select("*", *moments(count, lookback_window)).withColumns(
        rule.scores(count)
    )


class Spread(StrEnum):
    """The standard deviation used to score arriving days; see ``statistics_by_batch``."""

    EXACT = "exact"
    BATCHED = "batched"


def statistics_by_batch(
    days: DataFrame, prior_stats: DataFrame | None = None
) -> DataFrame:
    """Compute each weekday's running statistics after each batch; ``batch_start`` identifies and orders batches.

    ``exact_scatter`` covers all days so far. ``batched_scatter`` uses only the count and mean of earlier days,
    so it ignores their variance and depends on the batch boundaries.
    Pass a previous result as ``prior_stats`` to resume from it. Its ``is_latest`` rows are returned with a null
    ``batch_start``, so the state of weekdays with no new days is also carried forward.

    No loop over batches is needed. In the pairwise update of Chan, Golub and LeVeque, a batch adds its own
    squared deviations plus a correction for the shift in the mean. The batched method uses that increment
    alone, and the exact method uses the running sum of the increments.
    """
    batches = (
        with_weekday(days)
        .groupBy("day_of_week", "batch_start")
        .agg(*moments(F.col("daily_trip_count")))
    )
    if prior_stats is not None:
        state = prior_stats.filter("is_latest").selectExpr(
            "day_of_week", "history", "total", "exact_scatter AS scatter"
        )
        batches = batches.unionByName(state, allowMissingColumns=True)
    batches = batches.withColumnsRenamed(
        {"history": "batch_days", "total": "batch_total", "scatter": "batch_scatter"}
    )

    running = Window.partitionBy("day_of_week").orderBy(
        F.asc_nulls_first("batch_start")
    )
    n_batch = F.col("batch_days")
    n_total = F.col("history")
    shift = (n_total * F.col("batch_total") - n_batch * F.col("total")).cast("double")
    correction = F.when(
        n_total > n_batch, shift * shift / (n_total - n_batch) / n_batch / n_total
    ).otherwise(0.0)
    m2_delta = F.col("batch_scatter") / n_batch + correction
    return (
        batches.withColumns(
            {
                "history": F.sum(n_batch).over(running),
                "total": F.sum("batch_total").over(running),
            }
        )
        .withColumns(
            {
                "batched_scatter": m2_delta * n_total,
                "exact_scatter": F.sum(m2_delta).over(running) * n_total,
            }
        )
        .withColumn("is_latest", F.lead(n_batch).over(running).isNull())
        .drop("batch_total", "batch_scatter")
    )


def score_on_arrival(
    days: DataFrame,
    statistics: DataFrame,
    stddev_method: Spread,
    rule: AnomalyRule = DEFAULT_RULE,
) -> DataFrame:
    """Score each day against its weekday's ``statistics_by_batch`` as of the end of its own batch."""
    return (
        with_weekday(days)
        .join(statistics, ["day_of_week", "batch_start"])
        .withColumn("scatter", F.col(f"{stddev_method}_scatter"))
        .withColumns(rule.scores(F.col("daily_trip_count")))
    )


def compare_alerts_by_stddev(
    days: DataFrame, rule: AnomalyRule = DEFAULT_RULE
) -> DataFrame:
    """Return the alerts from the batched stddev and whether the exact stddev, which is never smaller, confirms them."""
    alerts = score_on_arrival(
        days, statistics_by_batch(days), Spread.BATCHED, rule
    ).filter("is_anomaly")
    exact_scores = rule.scores(F.col("daily_trip_count"))
    return alerts.withColumn("scatter", F.col("exact_scatter")).select(
        "msg_offset",
        "day_start",
        "daily_trip_count",
        "expected",
        "anomaly_type",
        F.col("z_score").alias("batched_z_score"),
        exact_scores["z_score"].alias("exact_z_score"),
        exact_scores["is_anomaly"].alias("confirmed"),
    )


def stddev_drift(days: DataFrame) -> DataFrame:
    """Compare the batched and exact standard deviations, using one batch per calendar month."""
    statistics = statistics_by_batch(
        days.withColumn("batch_start", clock.month_start("day_start"))
    )
    batched, exact = (
        Baseline(F.col("history"), F.col("total"), F.col(scatter))
        for scatter in ("batched_scatter", "exact_scatter")
    )
    return statistics.select(
        "batch_start",
        "day_of_week",
        "batch_days",
        "history",
        exact.expected.alias("expected"),
        batched.stddev.alias("batched_stddev"),
        exact.stddev.alias("exact_stddev"),
    )


def hour_of_week_baselines(hours: DataFrame) -> DataFrame:
    """Compute a baseline for each of the 168 hours of the week. Missing hours on days with trips count as 0."""
    by_hour_of_week = fill_missing_hours(hours).groupBy(
        clock.hour_of_week("hour_start").alias("hour_of_week")
    )
    return by_hour_of_week.agg(*moments(F.col("trip_count")))


def score_hours(
    hours: DataFrame, baselines: DataFrame, rule: AnomalyRule = DEFAULT_RULE
) -> DataFrame:
    """Score batch or streaming hourly counts against ``hour_of_week_baselines``, which has at most 168 rows."""
    return (
        hours.withColumn("hour_of_week", clock.hour_of_week("hour_start"))
        .join(F.broadcast(baselines), "hour_of_week", "left")
        .withColumns(rule.scores(F.col("trip_count")))
        .select(
            "hour_start", "trip_count", "expected", "stddev", "z_score", "anomaly_type"
        )
    )


def robust_hour_scores(hours: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score every hour using the median and median absolute deviation of its hour of the week."""
    hour_of_week_window = Window.partitionBy("hour_of_week")
    deviation = F.col("trip_count") - F.col("expected")
    return (
        fill_missing_hours(hours)
        .withColumn("hour_of_week", clock.hour_of_week("hour_start"))
        .withColumn("expected", F.median("trip_count").over(hour_of_week_window))
        .withColumn("mad", F.median(F.abs(deviation)).over(hour_of_week_window))
        .withColumn("score", F.try_divide(deviation, MAD_TO_STDDEV * F.col("mad")))
        .withColumn("anomaly_type", anomaly_direction(F.col("score"), threshold))
        .drop("hour_of_week")
    )
