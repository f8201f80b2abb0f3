"""Tests comparing the models with simple baselines on held-out trips."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise, product

import numpy as np
import pytest

from cabpulse.models import forecast, profiles, unusual_hours
from cabpulse.operators.trips import zone_pickups
from cabpulse.plans.learning import TRAIN_UNTIL, anomaly_backtest, trip_duration_model
from tests.support import (
    assert_same_rows,
    timestamp_at,
    parametrize_jobs,
    query_duckdb,
    read_report,
    collect_sorted_rows,
    trip,
    create_trips_df,
    write_tables,
)


@parametrize_jobs("zone_demand_forecast")
def test_forecast_covers_two_weeks_and_is_competitive_with_weekly_mean_baseline(
    run, data_dir
):
    actual_counts = Counter(
        query_duckdb(data_dir, "SELECT location_id, hour_start FROM zone_pickups")
    )
    train_pickups = [
        (zone, hour) for zone, hour in actual_counts.elements() if hour < TRAIN_UNTIL
    ]
    forecast_hours = [TRAIN_UNTIL + timedelta(hours=hours) for hours in range(336)]
    expected_rows = [
        (zone, hour, actual_counts[zone, hour])
        for zone in {zone for zone, _ in train_pickups}
        for hour in forecast_hours
    ]
    assert sorted(run.values("location_id", "hour_start", "actual_trips")) == sorted(
        expected_rows
    )
    assert all(0 <= row.predicted_trips < math.inf for row in run.rows)

    seasonal_totals = Counter(
        (zone, hour.weekday(), hour.hour) for zone, hour in train_pickups
    )
    days_per_weekday = Counter(
        day.weekday() for day in {hour.date() for _, hour in train_pickups}
    )
    baseline_errors = (
        seasonal_totals[zone, hour.weekday(), hour.hour]
        / days_per_weekday[hour.weekday()]
        - trips
        for zone, hour, trips in expected_rows
    )
    baseline_sse = sum(error**2 for error in baseline_errors)
    assert (
        sum((row.predicted_trips - row.actual_trips) ** 2 for row in run.rows)
        <= 1.1 * baseline_sse
    )


def test_forecast_adapts_to_level_shift_in_zone_demand(spark):
    steady_trips = [
        trip(timestamp_at(days=day, hours=8), origin=1) for day in range(70)
    ] * 30
    level_shift_trips = [
        trip(timestamp_at(days=day, hours=8), origin=2)
        for day in [*range(70), *range(49, 70)]
    ] * 30
    forecast_df = forecast.forecast(
        zone_pickups(create_trips_df(spark, steady_trips + level_shift_trips)),
        timestamp_at(days=70),
        hours=24,
    )
    predicted = collect_sorted_rows(
        forecast_df.filter("predicted_trips > 0"),
        "location_id",
        "hour_start",
        "predicted_trips",
    )
    assert predicted == [
        (zone, timestamp_at(days=70, hours=8), pytest.approx(30 * zone, rel=0.05))
        for zone in (1, 2)
    ]


def test_meter_reset_days_are_included_without_diluting_forecast(spark):
    steady_trips = [trip(timestamp_at(days=day, hours=8)) for day in range(70)] * 30
    meter_reset_trips = [
        trip(timestamp_at(weeks=-500 - week, hours=3)) for week in range(4)
    ]
    forecast_df = forecast.forecast(
        zone_pickups(create_trips_df(spark, steady_trips + meter_reset_trips)),
        timestamp_at(days=70),
        hours=24,
    )
    predicted = dict(collect_sorted_rows(forecast_df, "hour_start", "predicted_trips"))
    assert (
        predicted[timestamp_at(days=70, hours=8)] == pytest.approx(30, rel=0.03)
        and 0 < predicted[timestamp_at(days=70, hours=3)] < 0.5
    )


def test_future_pickups_do_not_leak_into_forecast(spark):
    history = [
        trip(timestamp_at(hours=5 * step), origin=step % 3) for step in range(100)
    ]
    future = [trip(timestamp_at(weeks=3), origin=zone) for zone in (1, 9)] * 50
    forecast_without_future, forecast_with_future = (
        forecast.forecast(
            zone_pickups(create_trips_df(spark, rows)), timestamp_at(weeks=3)
        )
        .drop("actual_trips")
        .collect()
        for rows in (history, history + future)
    )
    assert_same_rows(forecast_with_future, forecast_without_future)


@parametrize_jobs("trip_duration_model")
def test_predicts_duration_of_every_holdout_trip_from_its_features(
    run, data_dir, dataset
):
    valid_trips_sql = """(SELECT date_trunc('second', tpep_pickup_datetime) AS pickup_time, pulocationid, dolocationid,
        trip_distance, date_diff('second', pickup_time, date_trunc('second', tpep_dropoff_datetime)) AS seconds
        FROM trips WHERE COLUMNS('locationid') IS NOT NULL AND seconds BETWEEN 1 AND 21600)"""
    holdout_trips = query_duckdb(
        data_dir, f"FROM {valid_trips_sql} WHERE pickup_time >= '{TRAIN_UNTIL}'"
    )
    assert_same_rows([row[:5] for row in run.rows], holdout_trips)
    assert all(0 < row.predicted_seconds < math.inf for row in run.rows)
    assert len({row[:4] for row in run.rows}) == len(
        {(*row[:4], row.predicted_seconds) for row in run.rows}
    )

    # Durations depend on the features only in the sample dataset.
    if dataset == "sample":
        [(median,)] = query_duckdb(
            data_dir,
            f"SELECT median(seconds) FROM {valid_trips_sql} WHERE pickup_time < '{TRAIN_UNTIL}'",
        )
        baseline_abs_error = sum(abs(row.actual_seconds - median) for row in run.rows)
        assert (
            sum(abs(row.actual_seconds - row.predicted_seconds) for row in run.rows)
            <= baseline_abs_error / 2
        )


def test_holdout_durations_do_not_leak_into_predictions(spark, tmp_path):
    def predict_durations(holdout_seconds):
        train_trips = [
            trip(timestamp_at(hours=miles), seconds=200 * miles, trip_distance=miles)
            for miles in range(1, 20)
        ]
        holdout_trips = [
            trip(TRAIN_UNTIL, 1, zone, holdout_seconds, trip_distance=miles)
            for zone, miles in ((2, 5), (99, math.nan))
        ]
        data_dir = write_tables(
            tmp_path / str(holdout_seconds), trips=train_trips + holdout_trips
        )
        return collect_sorted_rows(
            trip_duration_model(spark, data_dir), "dolocationid", "predicted_seconds"
        )

    short_trip_predictions = predict_durations(60)
    assert_same_rows(predict_durations(20_000), short_trip_predictions)
    assert short_trip_predictions[0] == (2, pytest.approx(1000, rel=0.05))


@parametrize_jobs("zone_profile_clusters")
def test_clusters_converge_with_inertia_no_worse_than_peak_period_baseline(
    run, data_dir
):
    counts = defaultdict(lambda: np.zeros(24))
    for zone, hour in query_duckdb(
        data_dir, "SELECT location_id, hour(pickup_time) FROM zone_pickups"
    ):
        counts[zone][hour] += 1
    assert sorted(run.values("location_id", "trip_count")) == sorted(
        (zone, sum(n)) for zone, n in counts.items()
    )
    hourly_counts = np.array([counts[row.location_id] for row in run.rows]).reshape(
        -1, 24
    )
    shares = hourly_counts / hourly_counts.sum(axis=1, keepdims=True)

    def compute_squared_distances(labels):
        return {
            label: ((shares - shares[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in set(labels)
        }

    centroid_distances = compute_squared_distances(
        np.array([row.cluster_id for row in run.rows])
    )
    assert set(centroid_distances) == ({0, 1, 2, 3} if counts else set())
    for index, row in enumerate(run.rows):
        assert row.distance == pytest.approx(centroid_distances[row.cluster_id][index])
        assert row.distance == pytest.approx(
            min(distance[index] for distance in centroid_distances.values())
        )
    peak_periods = hourly_counts.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    baseline_inertia = sum(
        distance[peak_periods == period].sum()
        for period, distance in compute_squared_distances(peak_periods).items()
    )
    assert sum(row.distance for row in run.rows) <= baseline_inertia + 1e-9


@pytest.mark.parametrize("different", [1, 3, 5])
def test_cluster_count_is_capped_by_distinct_profile_count(spark, different):
    rows = [
        trip(timestamp_at(hours=zone % different), origin=zone) for zone in range(10)
    ]
    clusters_df = profiles.cluster_zones(zone_pickups(create_trips_df(spark, rows)))
    assert len(set(collect_sorted_rows(clusters_df, "cluster_id"))) == min(different, 4)


@parametrize_jobs("learned_anomaly_scores")
def test_scores_every_zone_for_every_service_hour(run, data_dir):
    traffic_sql = """SELECT location_id, date_trunc('hour', event_time), count_if(event_type = 'pickup'),
        count_if(event_type = 'dropoff') FROM file_events WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL"""
    counts = {row[:2]: row[2:] for row in query_duckdb(data_dir, traffic_sql)}
    days = sorted({hour.replace(hour=0) for _, hour in counts})
    days += [
        a + timedelta(n)
        for a, b in pairwise(days)
        if (b - a).days <= 15
        for n in range(1, (b - a).days)
    ]
    zone_hours = product(
        {zone for zone, _ in counts},
        [day + timedelta(hours=hour) for day in days for hour in range(24)],
    )
    assert sorted(row[:4] for row in run.rows) == sorted(
        (*key, *counts.get(key, (0, 0))) for key in zone_hours
    )
    assert all(0 <= row.anomaly_score < math.inf for row in run.rows)
    assert sum(row.is_anomaly for row in run.rows) <= 0.05 * len(run.rows)


def test_flags_only_traffic_jam_surge_and_outage_hours(spark):
    rng, rows = random.Random(6), []
    jam_hour = timestamp_at(days=9, hours=8)
    surge_hour = timestamp_at(days=17, hours=9)
    outage_hour = timestamp_at(days=25, hours=10)
    for hour in (
        timestamp_at(days=day, hours=hours) for day in range(56) for hours in (8, 9, 10)
    ):
        for _ in range(
            {surge_hour: 120, outage_hour: 0}.get(hour, rng.randrange(36, 45))
        ):
            duration_seconds = rng.gauss(600, 60) * (2 if hour == jam_hour else 1)
            rows.append(
                trip(
                    hour + timedelta(seconds=rng.randrange(1800)),
                    1,
                    1,
                    duration_seconds,
                )
            )
    anomalies = (
        unusual_hours.score_zone_hours(create_trips_df(spark, rows))
        .filter("is_anomaly")
        .collect()
    )
    duration_signal_by_hour = {
        row.hour_start: row.main_signal == "duration" for row in anomalies
    }
    assert duration_signal_by_hour == {
        jam_hour: True,
        surge_hour: False,
        outage_hour: False,
    }


def generate_zone_trips(hours, mean_trips_per_hour):
    """Generate a Poisson-distributed number of trips per hour, each starting and ending in the same zone and hour."""
    rng = np.random.default_rng(7)
    pickup_times = [
        hour + timedelta(seconds=rng.uniform(0, 1200))
        for hour in hours
        for _ in range(rng.poisson(mean_trips_per_hour))
    ]
    return [
        trip(pickup_time, 1, 1, rng.normal(600, 40)) for pickup_time in pickup_times
    ]


def test_flags_every_hour_of_16_21_and_24_hour_outages(spark):
    outage_hours = {
        timestamp_at(days=day, hours=hour)
        for day, hours in ((9, 16), (23, 21), (40, 24))
        for hour in range(hours)
    }
    service_hours = [
        timestamp_at(hours=hour)
        for hour in range(56 * 24)
        if timestamp_at(hours=hour) not in outage_hours
    ]
    scored_rows = unusual_hours.score_zone_hours(
        create_trips_df(spark, generate_zone_trips(service_hours, 40))
    ).collect()
    assert (
        len(scored_rows) == 56 * 24
        and {row.hour_start for row in scored_rows if row.is_anomaly} == outage_hours
    )


@pytest.mark.parametrize("days", [15, 100])
def test_flags_outage_of_any_length_but_not_gap_after_meter_reset_day(spark, days):
    outage_hours = {timestamp_at(days=28, hours=hour) for hour in range(days * 24)}
    service_hours = [
        timestamp_at(hours=hour)
        for hour in range((56 + days) * 24)
        if timestamp_at(hours=hour) not in outage_hours
    ]
    meter_reset_hours = [timestamp_at(weeks=-500, hours=hour) for hour in range(24)]
    scored_rows = unusual_hours.score_zone_hours(
        create_trips_df(
            spark, generate_zone_trips(service_hours + meter_reset_hours, 40)
        )
    ).collect()
    assert sorted(row.hour_start for row in scored_rows) == sorted(
        [*meter_reset_hours, *service_hours, *outage_hours]
    )
    assert {row.hour_start for row in scored_rows if row.is_anomaly} == outage_hours


def expected_backtest_report(rows):
    """Return the expected report lines and win rates by comparing the scores of all (injected, normal) pairs."""
    lines, win_rates = [], {}
    for anomaly_type, min_trips in (
        (("jam", 10), ("outage", 10), ("surge", 2)) if rows else ()
    ):
        eligible_rows = [row for row in rows if row.original_trips >= min_trips]
        wins = np.greater.outer(
            *(
                [row.score for row in eligible_rows if row.planted == label]
                for label in (anomaly_type, "none")
            )
        )
        lines.append(
            f"BACKTEST: {anomaly_type} - {wins.size} pairs"
            + (f", {wins.mean():.1%} won" if wins.size else "")
        )
        win_rates |= {anomaly_type: wins.mean()} if wins.size >= 100 else {}
    return lines, win_rates


@parametrize_jobs("anomaly_backtest")
def test_backtest_scores_every_zone_hour_after_injecting_anomalies(run, data_dir):
    original_counts = Counter(
        query_duckdb(data_dir, "SELECT location_id, hour_start FROM zone_pickups")
    )
    injections_by_day = defaultdict(
        lambda: ("none", 1), {19: ("outage", 0), 22: ("surge", 3), 27: ("jam", 1)}
    )
    zones = {zone for zone, hour in original_counts if hour < TRAIN_UNTIL}
    assert sorted(row[:5] for row in run.rows) == sorted(
        (
            zone,
            hour,
            injections_by_day[hour.day][0],
            original_counts[zone, hour],
            injections_by_day[hour.day][1] * original_counts[zone, hour],
        )
        for zone, hour in product(
            zones, (TRAIN_UNTIL + timedelta(hours=hours) for hours in range(336))
        )
    )
    lines, win_rates = expected_backtest_report(run.rows)
    assert read_report(run.work, "backtest").splitlines() == lines
    assert all(win_rate >= 0.7 for win_rate in win_rates.values()) and all(
        math.isfinite(row.score) for row in run.rows
    )


def test_backtest_detects_all_three_anomaly_types_in_busy_zone(spark, work, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        trips=generate_zone_trips(
            [timestamp_at(hours=hour) for hour in range(56 * 24)], 15
        ),
    )
    _, win_rates = expected_backtest_report(
        anomaly_backtest(
            spark, data_dir, work.path, train_until=timestamp_at(days=42)
        ).collect()
    )
    assert (
        win_rates.keys() == {"outage", "surge", "jam"}
        and min(win_rates.values()) > 0.98
    )
