"""Revise alerts as counts change: a new or corrected daily count can raise, retract or reverse alerts for other days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabpulse.concurrency import run_concurrently
from cabpulse.functions import clock
from cabpulse.functions.baseline import DEFAULT_RULE, AnomalyRule, moments
from cabpulse.operators.messages import arriving_days
from cabpulse.sources.folders import Folder
from cabpulse.sources.scratch import cached
from cabpulse.sources.stores import AppendTable
from cabpulse.streaming.intervals import IntervalBufferingSink
from cabpulse.streaming.runtime import Stream

NORMAL = "NORMAL"

_DAYS_SCHEMA = "day_start timestamp_ntz, msg_offset bigint, daily_trip_count bigint"
_STATUS_SCHEMA = (
    "status string, daily_trip_count bigint, expected double, stddev double"
)


def statuses_by_batch(
    messages: DataFrame, existing_counts: DataFrame, rule: AnomalyRule = DEFAULT_RULE
) -> DataFrame:
    """Return each day's count, status and ``previous_status`` after every batch that affects its weekday.

    ``existing_counts`` is treated as an initial batch with a null ``batch_start``. ``is_current`` flags each day's
    latest row. To avoid a loop, each day is joined to its weekday's batches and takes its latest count as of each one.
    """
    daily_counts = messages.unionByName(existing_counts, allowMissingColumns=True)
    daily_counts = daily_counts.withColumn("weekday", clock.weekday_number("day_start"))
    batches = daily_counts.select("weekday", "batch_start").distinct()
    versions = daily_counts.withColumnRenamed("batch_start", "since")
    trip_count = F.col("daily_trip_count")
    history_window = Window.partitionBy("day_start").orderBy("batch_start")
    return (
        versions.join(batches, "weekday")
        .filter(F.isnull("since") | (F.col("since") <= F.col("batch_start")))
        .groupBy("weekday", "batch_start", "day_start")
        .agg(
            F.max("msg_offset").alias("msg_offset"),
            F.max_by(trip_count, "msg_offset").alias("daily_trip_count"),
        )
        .select("*", *moments(trip_count, Window.partitionBy("weekday", "batch_start")))
        .withColumns(rule.scores(trip_count))
        .withColumn("status", F.coalesce("anomaly_type", F.lit(NORMAL)))
        .withColumn(
            "previous_status", F.lag("status", default=NORMAL).over(history_window)
        )
        .withColumn("is_current", F.lead("status").over(history_window).isNull())
    )


class AlertRevisions:
    """Maintains three tables: the latest count per day, the active alerts, and the alert changelog."""

    def __init__(self, work: Folder, rule: AnomalyRule = DEFAULT_RULE):
        self._work = work
        self._rule = rule
        self._days = AppendTable(work / "tables/latest_days", _DAYS_SCHEMA)
        self._alerts = AppendTable(
            work / "tables/alerts", f"day_start timestamp_ntz, {_STATUS_SCHEMA}"
        )
        self._log = AppendTable(
            work / "tables/alert_log",
            f"batch_start timestamp_ntz, day_start timestamp_ntz, previous_status string, {_STATUS_SCHEMA}",
        )
        self.arrivals = IntervalBufferingSink(
            self._revise, work / "tables/revised_days"
        )

    def stream(self, daily_messages: DataFrame) -> Stream:
        return Stream(
            "alert_revisions", arriving_days(daily_messages), self.arrivals, self._work
        )

    def catch_up(self, daily_messages: DataFrame) -> None:
        """Process all available messages, treating the last interval as complete."""
        self.stream(daily_messages).catch_up()
        self.arrivals.release()

    def log(self) -> DataFrame:
        return self._log.read()

    def in_force(self) -> DataFrame:
        return self._alerts.newest_part()

    def _revise(self, messages: DataFrame, label: str) -> None:
        status = F.col("status")
        with cached(
            statuses_by_batch(
                messages, self._days.newest_part(before=label), self._rule
            )
        ) as status_history:
            changes = status_history.filter(
                F.isnotnull("batch_start") & (status != F.col("previous_status"))
            )
            run_concurrently(
                messages.sparkSession,
                lambda: self._log.append(changes, label),
                lambda: self._days.append(status_history.filter("is_current"), label),
                lambda: self._alerts.append(
                    status_history.filter(F.col("is_current") & (status != NORMAL)),
                    label,
                ),
            )
