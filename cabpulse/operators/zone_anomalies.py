"""Zone-level traffic anomaly detection.

A zone's baseline counts periods in which the city had pickups but the zone had none as 0. The full
zone-by-period grid is never materialized: zero-count cells add nothing to a sum, so the calendar only has to
supply their count. Cost scales with the number of non-empty cells rather than zones times periods.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.functions.baseline import (
    DEFAULT_RULE,
    EXACT,
    AnomalyRule,
    Baseline,
    anomaly_direction,
    exact_sum_of_squares,
    exact_sum,
    variance_numerator,
)
from cabpulse.operators.counts import zone_days, zone_hours
from cabpulse.operators.weekdays import score_days
from cabpulse.sources.scratch import materialize

SWEEP_THRESHOLDS = (1.0, 1.5, 2.0, 2.5, 3.0)


@dataclass(frozen=True)
class ZoneSeries:
    """Sparse per-zone time series: the non-empty ``cells`` plus a ``calendar`` of all periods.

    Both have a ``slot`` column that groups comparable periods: the weekday or the hour of the week.
    """

    cells: DataFrame
    calendar: DataFrame
    period: str

    @classmethod
    def daily(cls, pickups: DataFrame) -> ZoneSeries:
        """Build a daily series covering every day with a pickup."""
        cells = materialize(
            zone_days(pickups).withColumn("slot", clock.weekday_number("day_start"))
        )
        return cls(cells, cells.select("day_start", "slot").distinct(), "day_start")

    @classmethod
    def hourly(cls, pickups: DataFrame) -> ZoneSeries:
        """Build an hourly series covering all 24 hours of every day with a pickup."""
        cells = materialize(
            zone_hours(pickups).withColumn("slot", clock.hour_of_week("hour_start"))
        )
        return cls.over_days(
            cells,
            cells.select(clock.day_start("hour_start").alias("day_start")).distinct(),
        )

    @classmethod
    def over_days(cls, hourly_cells: DataFrame, days: DataFrame) -> ZoneSeries:
        """Build an hourly series covering all 24 hours of the given days."""
        hours = days.select(
            F.explode(clock.hour_sequence("day_start", 24)).alias("hour_start")
        )
        return cls(
            hourly_cells,
            hours.withColumn("slot", clock.hour_of_week("hour_start")),
            "hour_start",
        )

    def with_history(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the number of periods in each row's slot, using a broadcast lookup of at most 168 slots."""
        return df.join(
            F.broadcast(
                self.calendar.groupBy("slot").agg(F.count("*").alias("history"))
            ),
            "slot",
            how,
        )

    def baselines(self) -> DataFrame:
        """Compute the baseline for each zone and slot with trips; ``filled`` counts its non-empty cells."""
        count = F.col("trip_count")
        sums = self.cells.groupBy("location_id", "slot").agg(
            F.count("*").alias("filled"),
            exact_sum(count).alias("total"),
            exact_sum_of_squares(count).alias("squares"),
        )
        return self.with_history(sums).select(
            "location_id",
            "slot",
            "filled",
            "history",
            F.col("total").cast("double").alias("total"),
            variance_numerator(
                F.col("history"), F.col("total"), F.col("squares")
            ).alias("scatter"),
        )

    def abnormal_cells(self, rule: AnomalyRule = DEFAULT_RULE) -> DataFrame:
        """Return the scored cells that ``rule`` flags as anomalous, including empty cells.

        Empty cells are generated only where a count of 0 is anomalous. By Cantelli's inequality, at most
        1 / (1 + threshold^2) of such a series is empty, so they add few rows relative to the non-empty cells.
        """
        baselines = materialize(self.baselines())
        non_empty_cells = self.cells.join(baselines, ["location_id", "slot"])
        empty_cells = (
            baselines.filter(rule.scores(F.lit(0))["is_anomaly"])
            .join(self.calendar, "slot")
            .join(self.cells, ["location_id", self.period], "left_anti")
            .withColumn("trip_count", F.lit(0))
        )
        return (
            non_empty_cells.unionByName(empty_cells)
            .withColumns(rule.scores(F.col("trip_count")))
            .filter("is_anomaly")
        )


def _build_zone_weekday_grid(series: ZoneSeries) -> DataFrame:
    """Return the cross product of the zones and the seven weekday slots."""
    zones = series.cells.select("location_id").distinct()
    return zones.select(
        "location_id", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("slot")
    )


def find_anomaly_episodes(
    pickups: DataFrame, rule: AnomalyRule = DEFAULT_RULE, min_hours: int = 3
) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours in which a zone was anomalous in the same direction."""
    zone_window = Window.partitionBy("location_id", "anomaly_type").orderBy(
        "hour_start"
    )
    # Gaps and islands: the ID is constant across consecutive hours and changes after every gap.
    run_id = (
        clock.epoch_seconds("hour_start")
        - F.row_number().over(zone_window).cast("bigint") * clock.HOUR
    )
    return (
        ZoneSeries.hourly(pickups)
        .abnormal_cells(rule)
        .withColumn("run", run_id)
        .groupBy("location_id", "anomaly_type", "run")
        .agg(
            F.min("hour_start").alias("episode_start"),
            clock.add_seconds(F.max("hour_start"), clock.HOUR).alias("episode_end"),
            F.count("*").alias("hours"),
            F.sum("trip_count").alias("trip_count"),
            F.sum("expected").alias("expected_trips"),
        )
        .filter(F.col("hours") >= min_hours)
        .select(
            "location_id",
            "episode_start",
            "episode_end",
            "anomaly_type",
            "hours",
            "trip_count",
            "expected_trips",
        )
    )


def threshold_sweep(
    pickups: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count the zone-day alerts that each threshold would raise, in a single pass."""
    series = ZoneSeries.daily(pickups)
    baselines = series.baselines().filter(F.col("scatter") > 0)
    non_empty_cells = (
        series.cells.drop("day_start")
        .join(baselines, ["location_id", "slot"])
        .withColumn("days", F.lit(1))
    )
    empty_cells = baselines.withColumns(
        {"trip_count": F.lit(0), "days": F.col("history") - F.col("filled")}
    )
    scored = non_empty_cells.unionByName(empty_cells).withColumn(
        "score", Baseline.of_row().signed_score(F.col("trip_count"))
    )

    def sum_or_zero(column: Column | str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    alert_counts = [
        sum_or_zero(
            F.when(
                anomaly_direction(F.col("score"), threshold) == direction, F.col("days")
            )
        ).alias(f"{direction}{i}")
        for i, threshold in enumerate(thresholds)
        for direction in ("HIGH", "LOW")
    ]
    summary_structs = [
        F.struct(
            F.lit(threshold).cast("decimal(2,1)").alias("threshold"),
            sum_or_zero("days").alias("scored"),
            sum_or_zero(f"HIGH{i}").alias("high_alerts"),
            sum_or_zero(f"LOW{i}").alias("low_alerts"),
            F.count_if(F.col(f"HIGH{i}") + F.col(f"LOW{i}") > 0).alias("zones_alerted"),
        )
        for i, threshold in enumerate(thresholds)
    ]
    zone_totals = scored.groupBy("location_id").agg(
        F.sum("days").alias("days"), *alert_counts
    )
    return zone_totals.agg(F.array(*summary_structs).alias("rows")).select(
        F.inline("rows")
    )


def top_contributing_zones(
    pickups: DataFrame, top_n: int = 5, rule: AnomalyRule = DEFAULT_RULE
) -> DataFrame:
    """Return the ``top_n`` zones contributing most to each anomalous day's citywide excess or shortfall."""
    series = ZoneSeries.daily(pickups)
    daily_totals = series.cells.groupBy("day_start", "slot").agg(
        F.sum("trip_count").alias("daily_trip_count"),
        F.count("*").alias("active_zones"),
    )
    anomalous_days = score_days(daily_totals, rule).filter("is_anomaly")
    anomalous_days = materialize(
        anomalous_days.select(
            "day_start", "slot", "anomaly_type", "history", "active_zones"
        )
    )
    zone_totals = (
        series.cells.unionByName(
            _build_zone_weekday_grid(series), allowMissingColumns=True
        )
        .groupBy("location_id", "slot")
        .agg(F.coalesce(F.sum("trip_count"), F.lit(0)).alias("total"))
    )
    anomaly_sign = F.when(F.col("anomaly_type") == "HIGH", 1).otherwise(-1)

    # Zones with no pickups are ranked by baseline alone, so all days of a weekday share one ranking.
    # The best ``top_n`` of them always fall within its first ``active_zones + top_n`` positions.
    baseline_window = Window.partitionBy("slot", "anomaly_type").orderBy(
        anomaly_sign * F.col("total"), "location_id"
    )
    candidates = zone_totals.withColumn(
        "anomaly_type", F.explode(F.array(F.lit("HIGH"), F.lit("LOW")))
    )
    empty_cells = (
        anomalous_days.withColumn(
            "place", F.explode(F.sequence(F.lit(1), F.col("active_zones") + top_n))
        )
        .join(
            candidates.withColumn("place", F.row_number().over(baseline_window)),
            ["slot", "anomaly_type", "place"],
        )
        .join(series.cells, ["location_id", "day_start"], "left_anti")
        .withColumn("trip_count", F.lit(0))
        .drop("place")
    )
    non_empty_cells = series.cells.join(anomalous_days, ["day_start", "slot"]).join(
        zone_totals, ["location_id", "slot"]
    )

    baseline = Baseline.of_row()
    excess = baseline.scaled_excess(F.col("trip_count"))
    contribution_window = Window.partitionBy("day_start").orderBy(
        F.desc(anomaly_sign * excess), "location_id"
    )
    return (
        non_empty_cells.unionByName(empty_cells)
        .select(
            "day_start",
            F.row_number().over(contribution_window).alias("zone_rank"),
            "anomaly_type",
            "location_id",
            "trip_count",
            baseline.expected.alias("expected"),
            (excess / baseline.history).alias("excess"),
        )
        .filter(F.col("zone_rank") <= top_n)
    )


def _clipping_state(counts: Column, num_zeros: Column, num_passes: Column) -> Column:
    """Build the sigma-clipping state: non-zero daily counts, number of zeros, and baseline statistics."""
    zero = F.lit(0).cast(EXACT)
    sample_size = F.size(counts) + num_zeros
    total = F.aggregate(counts, zero, lambda acc, count: acc + count)
    sum_of_squares = F.aggregate(
        counts, zero, lambda acc, count: acc + count.cast(EXACT) * count
    )
    return F.struct(
        counts.alias("counts"),
        num_zeros.alias("zeros"),
        num_passes.alias("passes"),
        sample_size.alias("history"),
        total.alias("total"),
        variance_numerator(sample_size, total, sum_of_squares).alias("scatter"),
    )


def _extract_baseline(state: Column) -> Baseline:
    return Baseline(state["history"], state["total"], state["scatter"])


def _clip_once(state: Column, pass_number: Column, threshold: float) -> Column:
    """Apply one sigma-clipping pass. Once a pass removes nothing, later passes are no-ops."""

    def is_outlier(count: Column) -> Column:
        return anomaly_direction(
            _extract_baseline(state).signed_score(count), threshold
        ).isNotNull()

    drop_zeros = (state["zeros"] > 0) & is_outlier(F.lit(0))
    inliers = F.filter(state["counts"], lambda count: ~is_outlier(count))
    next_state = _clipping_state(
        inliers, F.when(drop_zeros, 0).otherwise(state["zeros"]), pass_number
    )
    should_clip = (state["passes"] == pass_number - 1) & (
        drop_zeros | F.exists(state["counts"], is_outlier)
    )
    return F.when(should_clip, next_state).otherwise(state)


def clipped_baselines(pickups: DataFrame, threshold: float) -> DataFrame:
    """Compute per-zone weekday baselines, sigma-clipping at ``threshold`` standard deviations until convergence.

    A zone has at most 53 counts per weekday per year. They are clipped as an array within a single
    expression, so the number of shuffles does not depend on the number of passes.
    """
    series = ZoneSeries.daily(pickups)
    samples = series.with_history(
        series.cells.unionByName(
            _build_zone_weekday_grid(series), allowMissingColumns=True
        )
        .groupBy("location_id", "slot")
        .agg(F.collect_list("trip_count").alias("counts"))
    )
    counts = F.col("counts")
    clipped = F.col("clipped")
    pass_numbers = F.sequence(F.lit(1), F.size(counts) + 1)
    initial_state = _clipping_state(counts, F.col("history") - F.size(counts), F.lit(0))
    return samples.withColumn(
        "clipped",
        F.aggregate(
            pass_numbers,
            initial_state,
            lambda state, pass_number: _clip_once(state, pass_number, threshold),
        ),
    ).select(
        "location_id",
        F.element_at(clock.weekday_names(), F.col("slot")).alias("day_of_week"),
        clipped["history"].alias("days_kept"),
        (F.col("history") - clipped["history"]).alias("days_removed"),
        clipped["passes"].alias("rounds"),
        _extract_baseline(clipped).expected.alias("expected"),
        _extract_baseline(clipped).stddev.alias("stddev"),
    )
