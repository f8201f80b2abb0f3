"""Mean, standard deviation and z-scores of integer counts.

A baseline has three columns: ``history`` (the sample size n), ``total`` (the sum of the counts) and ``scatter``
(n times the sum of squares minus the squared sum, which is n^2 times the population variance). The sums
are exact decimals, so a baseline does not depend on row order and identical counts have exactly zero variance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"

# Absolute z-score above which a count is anomalous.
THRESHOLD = 1.5

# Floating-point tolerance: a score this close to the threshold counts as equal to it and is not flagged.
_THRESHOLD_TOLERANCE = 1e-12


def exact_sum(count: Column) -> Column:
    return F.sum(count.cast(EXACT))


def exact_sum_of_squares(count: Column) -> Column:
    """Return the sum of squares, or null if it overflows 38 digits."""
    return F.try_sum(count.cast(EXACT) * count.cast(EXACT))


def variance_numerator(
    sample_size: Column, total: Column, sum_of_squares: Column
) -> Column:
    return F.try_subtract(
        F.try_multiply(sample_size, sum_of_squares), F.try_multiply(total, total)
    ).cast("double")


def moments(count: Column, window: WindowSpec | None = None) -> list[Column]:
    """Compute the baseline columns from non-null counts, per group or over ``window`` if given."""

    def apply_window(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    sample_size = apply_window(F.count(count))
    total = apply_window(exact_sum(count))
    # A message can contain any 64-bit count; overflow from squaring it must not fail the stream.
    overflow_fallback = F.when(
        apply_window(F.min(count)) == apply_window(F.max(count)), 0.0
    ).otherwise(apply_window(F.var_pop(count)) * sample_size * sample_size)
    scatter = F.coalesce(
        variance_numerator(
            sample_size, total, apply_window(exact_sum_of_squares(count))
        ),
        overflow_fallback,
    )
    return [
        sample_size.alias("history"),
        total.alias("total"),
        scatter.alias("scatter"),
    ]


@dataclass(frozen=True)
class Baseline:
    """Statistics derived from the three baseline columns."""

    history: Column
    total: Column
    scatter: Column

    @classmethod
    def of_row(cls) -> Baseline:
        return cls(F.col("history"), F.col("total"), F.col("scatter"))

    @property
    def expected(self) -> Column:
        return F.try_divide(self.total.cast("double"), self.history)

    @property
    def stddev(self) -> Column:
        return F.try_divide(F.sqrt(self.scatter), self.history)

    def scaled_excess(self, count: Column) -> Column:
        """Return ``n * (count - mean)``. This is a whole number, so equal deviations compare equal."""
        return self.history * count.cast("double") - self.total.cast("double")

    def signed_score(self, count: Column) -> Column:
        """Return the signed z-score, or null if the variance is zero."""
        return F.try_divide(self.scaled_excess(count), F.sqrt(self.scatter))

    def percent_diff(self, count: Column) -> Column:
        return F.try_divide(100 * self.scaled_excess(count), self.total.cast("double"))


def anomaly_direction(signed_score: Column, threshold: float) -> Column:
    """Return ``HIGH`` or ``LOW`` if the score is strictly beyond the threshold, otherwise null."""
    limit = threshold + _THRESHOLD_TOLERANCE
    return F.when(signed_score > limit, "HIGH").when(signed_score < -limit, "LOW")


@dataclass(frozen=True)
class AnomalyRule:
    """Flags counts whose absolute z-score exceeds ``threshold``, given at least ``min_history`` observations."""

    threshold: float = THRESHOLD
    min_history: int = 2

    def scores(self, count: Column) -> dict[str, Column]:
        """Return the columns that score ``count`` against the baseline in the same row."""
        baseline = Baseline.of_row()
        signed_score = F.when(
            baseline.history >= self.min_history, baseline.signed_score(count)
        )
        anomaly_type = anomaly_direction(signed_score, self.threshold)
        return {
            "expected": baseline.expected,
            "stddev": baseline.stddev,
            "z_score": F.abs(signed_score),
            "percent_diff": baseline.percent_diff(count),
            "is_anomaly": anomaly_type.isNotNull(),
            "anomaly_type": anomaly_type,
        }


DEFAULT_RULE = AnomalyRule()
