"""Monitor stages that persist, report and publish each micro-batch.

Stages hold no in-memory state. Cross-batch state is read from the table parts written by earlier batches,
so restarts and retries produce the same results. Writes are idempotent: completed ones are skipped on replay.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabpulse.concurrency import run_concurrently
from cabpulse.functions import report_text
from cabpulse.functions.baseline import EXACT, AnomalyRule, exact_sum
from cabpulse.functions.json_fields import INSTANT, JsonField
from cabpulse.operators.counts import with_running_total
from cabpulse.operators.messages import (
    DAILY_COUNT_FIELDS,
    HOURLY_COUNT_FIELDS,
    encode_counts,
)
from cabpulse.operators.weekdays import Spread, score_on_arrival, statistics_by_batch
from cabpulse.sources import topics
from cabpulse.sources.folders import Folder
from cabpulse.sources.stores import AppendTable, Reports, TextLog


@dataclass(frozen=True)
class CountLevel:
    """Topic, message schema and report format for an aggregation level (hourly or daily)."""

    name: str
    topic: str
    fields: Sequence[JsonField]
    line: Callable[[], Column]

    @property
    def period(self) -> str:
        return self.fields[0].column

    @property
    def count(self) -> str:
        return self.fields[1].column

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{f.column} {'timestamp_ntz' if f.kind == INSTANT else f.kind}"
            for f in self.fields
        )

    def report(self, work: Folder) -> TextLog:
        return getattr(Reports(work), self.name)

    def write_report(
        self, counts_df: DataFrame, work: Folder, label: str, stamped: bool = False
    ) -> None:
        self.report(work).append(
            counts_df.orderBy(self.period).select(self.line()), label, stamped
        )

    def publish(self, counts_df: DataFrame, broker: topics.Broker, label: str) -> None:
        """Publish one message per period, in strict order so the next stage does not drop earlier periods as late."""
        broker(self.topic).publish(
            encode_counts(counts_df.orderBy(self.period), self.fields),
            label,
            strict_order=True,
        )


HOURLY = CountLevel(
    "hourly", topics.HOURLY_COUNTS, HOURLY_COUNT_FIELDS, report_text.hourly_line
)
DAILY = CountLevel(
    "daily", topics.DAILY_COUNTS, DAILY_COUNT_FIELDS, report_text.daily_line
)


class CountStage:
    """Persists finalized window counts with a running total, reports and publishes them, and logs the total."""

    def __init__(
        self,
        level: CountLevel,
        broker: topics.Broker,
        work: Folder,
        stamped: bool = False,
    ):
        self.level = level
        self._stamped = stamped
        self._broker = broker
        self._work = work
        self._log = Reports(work).check
        self._table = AppendTable(
            work / f"tables/{level.name}_counts",
            f"{level.schema}, running_total {EXACT}",
        )

    def __call__(self, counts_df: DataFrame, label: str) -> None:
        if label in self._log.parts:
            return
        level = self.level
        latest_row = (
            self._table.newest_part(before=label)
            .orderBy(F.desc(level.period))
            .select("running_total")
            .first()
        )
        previous_total = int(latest_row.running_total) if latest_row else 0
        batch_total, *_ = run_concurrently(
            counts_df.sparkSession,
            lambda: counts_df.agg(exact_sum(F.col(level.count))).first()[0],
            lambda: self._table.append(
                with_running_total(
                    counts_df, level.period, level.count, previous_total
                ),
                label,
            ),
            lambda: level.publish(counts_df, self._broker, label),
            lambda: level.write_report(counts_df, self._work, label, self._stamped),
        )
        self._log.note(
            [
                f"CONSUMER: Batch {label} - total trips processed: {previous_total + int(batch_total or 0)}"
            ],
            label,
        )

    def with_totals(self) -> DataFrame:
        """Return every period processed so far, with its ``running_total``."""
        return self._table.read()

    def counts(self) -> DataFrame:
        return self.with_totals().drop("running_total")


def write_anomaly_report(scored_df: DataFrame, work: Folder, label: str) -> None:
    """Append one block per anomalous day to the anomaly report, each followed by a blank line."""
    block = F.concat(report_text.format_anomaly_block(), F.lit("\n"))
    Reports(work).anomalies.append(
        scored_df.filter("is_anomaly").orderBy("day_start").select(block), label
    )


class AnomalyStage:
    """Updates the weekday statistics with each batch of daily counts, then scores those days and reports anomalies."""

    _SCORES = (
        "msg_offset bigint, day_start timestamp_ntz, day_of_week string, daily_trip_count bigint, history bigint, "
        "expected double, stddev double, z_score double, percent_diff double, anomaly_type string, "
        "is_anomaly boolean, hours_with_data bigint"
    )
    _STATISTICS = (
        f"day_of_week string, batch_start timestamp_ntz, history bigint, total {EXACT}, "
        "batched_scatter double, exact_scatter double, is_latest boolean"
    )

    def __init__(self, rule: AnomalyRule, spread: Spread, work: Folder):
        self._rule = rule
        self._spread = spread
        self._work = work
        self._scores = AppendTable(work / "tables/day_scores", self._SCORES)
        self._statistics = AppendTable(
            work / "tables/weekday_history", self._STATISTICS
        )

    def seed(self, days: DataFrame) -> None:
        """Initialize the statistics from historical days without scoring them. No-op if statistics already exist."""
        if self._statistics.parts.newest_label() is None:
            history_df = days.withColumn(
                "batch_start", F.lit(None).cast("timestamp_ntz")
            )
            self._statistics.append(statistics_by_batch(history_df), "seed")

    def __call__(self, days: DataFrame, label: str) -> None:
        previous_stats_df = self._statistics.newest_part(before=label)
        stats_df = self._statistics.append(
            statistics_by_batch(days, previous_stats_df), label
        )
        scored_df = score_on_arrival(days, stats_df, self._spread, self._rule)
        run_concurrently(
            days.sparkSession,
            lambda: write_anomaly_report(scored_df, self._work, label),
            lambda: self._scores.append(scored_df, label),
        )

    def scores(self) -> DataFrame:
        """Return every day processed so far, with the score it was assigned on arrival."""
        return self._scores.read()

    def anomalies(self) -> DataFrame:
        return self.scores().filter("is_anomaly").drop("is_anomaly", "hours_with_data")
