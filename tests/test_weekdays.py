"""Tests for weekday statistics and anomaly scores, using a reference month and synthetic counts."""

import random
from datetime import datetime, timedelta
from statistics import fmean, pstdev

import pytest

from cabpulse.functions.report_text import format_anomaly_block
from cabpulse.operators.weekdays import (
    Spread,
    score_complete_days,
    score_days,
    score_on_arrival,
    statistics_by_batch,
    weekday_baselines,
)
from tests.support import assert_same_rows, timestamp_at, create_df, collect_sorted_rows

DAILY_COUNTS_SCHEMA = "day_start timestamp_ntz, daily_trip_count bigint, hours_with_data bigint, batch_start timestamp_ntz"

# Daily trip counts for a large city from Friday 31 January 2025, one week per row. The first day is incomplete.
FEBRUARY_COUNTS = (
    (29, 148649, 123646, 98476, 119863, 128369, 126082),
    (138099, 146049, 123431, 108569, 125526, 128920, 142760),
    (158575, 148473, 113726, 94574, 117355, 123679, 142246),
    (133980, 141862, 108970, 97348, 115804, 128974, 144052),
)


def create_february_df(spark, batch_of_week=(0, 0, 0, 0)):
    rows = [
        (
            datetime(2025, 1, 31) + timedelta(weeks=week, days=day),
            count,
            24 if week or day else 2,
            timestamp_at(seconds=batch),
        )
        for week, batch in enumerate(batch_of_week)
        for day, count in enumerate(FEBRUARY_COUNTS[week])
    ]
    return create_df(spark, DAILY_COUNTS_SCHEMA, rows)


def create_weekday_counts_df(spark, *counts_by_weekday):
    """Create a daily counts DataFrame from one list per weekday, starting with Monday, with one batch per week."""
    rows = [
        (timestamp_at(weeks=week, days=weekday), count, 24, timestamp_at(weeks=week))
        for weekday, counts in enumerate(counts_by_weekday)
        for week, count in enumerate(counts)
    ]
    return create_df(spark, DAILY_COUNTS_SCHEMA, rows)


def alerts(scored_df):
    anomalies = scored_df.filter("is_anomaly").collect()
    return {
        f"{day.day_start:%m-%d}": (
            day.anomaly_type,
            round(day.stddev),
            round(day.z_score, 2),
        )
        for day in anomalies
    }


def test_detects_february_anomalies(spark):
    assert alerts(score_days(create_february_df(spark))) == {
        "01-31": ("LOW", 62841, 1.71),
        "02-06": ("LOW", 7364, 1.73),
        "02-10": ("HIGH", 5291, 1.67),
        "02-11": ("HIGH", 3696, 1.59),
        "02-19": ("LOW", 2210, 1.72),
        "02-22": ("LOW", 2738, 1.61),
    }


@pytest.mark.parametrize(
    "batch_of_week, expected",
    [
        (
            (0, 1, 1, 1),
            {
                "02-10": ("HIGH", 5291, 1.67),
                "02-11": ("HIGH", 3696, 1.59),
                "02-19": ("LOW", 2210, 1.72),
            },
        ),
        ((0, 0, 1, 1), {"02-19": ("LOW", 2202, 1.73), "02-22": ("LOW", 2579, 1.70)}),
        ((0, 0, 0, 1), {"02-23": ("LOW", 4892, 1.73)}),
    ],
)
def test_batched_stddev_depends_on_batch_boundaries(spark, batch_of_week, expected):
    daily_df = create_february_df(spark, batch_of_week)
    assert (
        expected.items()
        <= alerts(
            score_on_arrival(daily_df, statistics_by_batch(daily_df), Spread.BATCHED)
        ).items()
    )


@pytest.mark.parametrize(
    "first_saturday, batch_of_week, day, alert",
    [
        (128219, (0, 0, 1, 1), "02-15", ("HIGH", 4647, 1.58)),
        (119493, (0, 0, 0, 1), "02-22", ("HIGH", 1670, 1.73)),
    ],
)
def test_undercount_on_first_saturday_causes_later_high_alert(
    spark, first_saturday, batch_of_week, day, alert
):
    daily_df = create_february_df(spark, batch_of_week).replace(
        FEBRUARY_COUNTS[0][1], first_saturday
    )
    assert (
        alerts(
            score_on_arrival(daily_df, statistics_by_batch(daily_df), Spread.BATCHED)
        )[day]
        == alert
    )


def test_formats_report_block_for_low_traffic_anomaly(spark):
    anomaly_df = score_days(create_february_df(spark)).filter(
        "daily_trip_count = 123679"
    )
    assert anomaly_df.select(format_anomaly_block()).first()[0].splitlines() == [
        "ANOMALY DETECTED - LOW TRAFFIC:",
        "  Date: 2025-02-19 00:00:00.0 (Wednesday)",
        "  Actual trips: 123679",
        "  Expected trips: 127486 (±2210)",
        "  Deviation: 1.72 standard deviations (-3.0% difference)",
        "  Based on 4 Wednesdays in history",
    ]


def test_incomplete_day_is_excluded_from_baseline(spark):
    incomplete_day, friday, *_ = collect_sorted_rows(
        score_complete_days(create_february_df(spark)),
        "day_start",
        "status",
        "expected",
    )[::7]
    assert incomplete_day[1:] == ("INCOMPLETE", None)
    assert friday[1:] == (
        "NORMAL",
        pytest.approx(fmean(week[0] for week in FEBRUARY_COUNTS[1:])),
    )


def test_z_score_at_threshold_is_not_anomalous(spark):
    scored_rows = score_days(
        create_weekday_counts_df(
            spark, [10] * 9 + [17] * 4, [10**9 + 1] * 9 + [10**9] * 4
        )
    ).collect()
    assert sum(day.z_score == pytest.approx(1.5) for day in scored_rows) == 8
    assert not any(day.is_anomaly for day in scored_rows)


def test_constant_counts_have_zero_stddev_at_any_magnitude(spark):
    daily_df = create_weekday_counts_df(spark, [5], [10**9 + 7] * 6, [2**63 - 1] * 5)
    assert collect_sorted_rows(weekday_baselines(daily_df), "stddev") == [(0.0,)] * 3
    assert set(
        collect_sorted_rows(
            statistics_by_batch(daily_df), "batched_scatter", "exact_scatter"
        )
    ) == {(0.0, 0.0)}


def test_batched_stddev_flags_every_single_day_batch_from_fourth_onward(spark):
    daily_df = create_weekday_counts_df(spark, [100, 102, 99, 103, 98])
    scored_df = score_on_arrival(
        daily_df, statistics_by_batch(daily_df), Spread.BATCHED
    )
    expected = [(1, None, False), *((n, (n - 1) ** 0.5, n >= 4) for n in range(2, 6))]
    assert_same_rows(
        collect_sorted_rows(scored_df, "history", "z_score", "is_anomaly"), expected
    )


def test_exact_stddev_matches_cumulative_history_regardless_of_batching(spark):
    rng = random.Random(3)
    rows = [
        (
            timestamp_at(days=day),
            rng.randrange(10**6),
            24,
            timestamp_at(seconds=rng.randrange(9)),
        )
        for day in range(200)
    ]
    daily_df = create_df(spark, DAILY_COUNTS_SCHEMA, rows)
    for day in score_on_arrival(
        daily_df, statistics_by_batch(daily_df), Spread.EXACT
    ).collect():
        history = [
            row[1]
            for row in rows
            if row[0].weekday() == day.day_start.weekday() and row[3] <= day.batch_start
        ]
        assert (day.history, day.expected, day.stddev) == pytest.approx(
            (len(history), fmean(history), pstdev(history))
        )
        assert (day.z_score or 0) <= (day.history - 1) ** 0.5 + 1e-9
