"""Job tests on small inputs with hand-computed results, covering ties, thresholds and boundary conditions."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.conftest import MAX_CONCURRENT_JOBS
from tests.support import (
    assert_same_rows,
    timestamp_at,
    daily_count_message,
    end,
    build_envelopes,
    hourly_count_message,
    run_job,
    start,
    trip,
    write_tables,
)


def generate_weekly_pickups(counts, zone=1, **offset):
    """Generate `counts[i]` pickups in week `i`, all at the same time of week."""
    return [
        trip(timestamp_at(weeks=week, **offset), zone)
        for week, count in enumerate(counts)
        for _ in range(count)
    ]


def arrivals(*messages):
    """Build message envelopes from (arrival time, value) pairs."""
    return [
        build_envelopes([value], offset, arrival_time)[0]
        for offset, (arrival_time, value) in enumerate(messages)
    ]


def build_start_messages(*seconds):
    return build_envelopes(start(1, timestamp_at(seconds=second)) for second in seconds)


# Mean 4 and standard deviation 2, so the minimum and maximum are exactly 1.5 standard deviations from the mean.
COUNTS_AT_THRESHOLD = [1, 3, 4, 5, 7]
# Mean 2 and standard deviation 2.
COUNTS_WITH_OUTLIER = [1, 1, 1, 1, 6]

EXAMPLES = {
    "daily_count_inflation": (
        {
            "trips": [
                trip(timestamp_at(), total_amount=total)
                for total in (9.0, 9.0, -9.0, 5.0, None)
            ]
            + [trip(timestamp_at(days=1))]
        },
        [(timestamp_at(), 5, 3, 1, 200 / 3), (timestamp_at(days=1), 1, 1, 0, 0.0)],
    ),
    "feed_silences": (
        {
            "trip_start_messages": arrivals(
                (timestamp_at(seconds=59), start(1, timestamp_at())),
                (timestamp_at(minutes=61), start(2, timestamp_at(minutes=1))),
                (timestamp_at(minutes=61), start(3, timestamp_at(minutes=61))),
                (timestamp_at(minutes=121), None),
                (timestamp_at(minutes=300), start(4, timestamp_at(minutes=121))),
            )
        },
        [
            (timestamp_at(minutes=1), timestamp_at(minutes=61), 60, 1),
            (timestamp_at(minutes=122), timestamp_at(minutes=300), 178, 0),
        ],
    ),
    "batched_alert_audit": (
        {
            "daily_count_messages": arrivals(
                *(
                    (
                        timestamp_at(seconds=9),
                        daily_count_message(timestamp_at(weeks=week), count),
                    )
                    for week, count in enumerate([0, 20, 0, 20])
                ),
                *(
                    (
                        timestamp_at(seconds=9),
                        daily_count_message(timestamp_at(weeks=week, days=1), 10),
                    )
                    for week in range(4)
                ),
                *(
                    (
                        timestamp_at(seconds=10),
                        daily_count_message(timestamp_at(weeks=4, days=day), 15),
                    )
                    for day in (0, 1)
                ),
            )
        },
        [
            (8, timestamp_at(weeks=4), 15, 11.0, "HIGH", 2.0, 4 / 84**0.5, False),
            (9, timestamp_at(weeks=4, days=1), 15, 11.0, "HIGH", 2.0, 2.0, True),
        ],
    ),
    "direct_daily_counts_stream": (
        {
            "trip_start_messages": build_start_messages(
                5, 6, 86399, 86400, 2 * 86400 + 9
            )
        },
        [(timestamp_at(), 3, 2, timestamp_at(seconds=5), timestamp_at(seconds=86399))],
    ),
    "hourly_trip_balance_stream": (
        {
            "trip_start_messages": build_start_messages(0, 3599, 7200, 90000),
            "trip_end_messages": build_envelopes(
                end(1, timestamp_at(seconds=second))
                for second in (600, 3600, 3601, 7210)
            ),
        },
        [(timestamp_at(), 2, 1, 1), (timestamp_at(hours=1), 0, 2, -2)],
    ),
    "prior_weeks_scores": (
        {
            "trips": generate_weekly_pickups([1, 5, 6])
            + generate_weekly_pickups([3, 5, 0, 0, 0, 0, 0, 0, 1, 9], days=1)
        },
        [
            (timestamp_at(), 1, 0, None, None, None, None),
            (timestamp_at(weeks=1), 5, 1, 1.0, 0.0, None, None),
            (timestamp_at(weeks=2), 6, 2, 3.0, 2.0, 1.5, None),
            (timestamp_at(days=1), 3, 0, None, None, None, None),
            (timestamp_at(weeks=1, days=1), 5, 1, 3.0, 0.0, None, None),
            (timestamp_at(weeks=8, days=1), 1, 2, 4.0, 1.0, 3.0, "LOW"),
            (timestamp_at(weeks=9, days=1), 9, 2, 3.0, 2.0, 3.0, "HIGH"),
        ],
    ),
    "hour_of_week_scores": (
        {"trips": generate_weekly_pickups([1, 2, 3, 20])},
        [
            (timestamp_at(), 1, 2.5, 1.0, -1.5 / 1.4826, None),
            (timestamp_at(weeks=1), 2, 2.5, 1.0, -0.5 / 1.4826, None),
            (timestamp_at(weeks=2), 3, 2.5, 1.0, 0.5 / 1.4826, None),
            (timestamp_at(weeks=3), 20, 2.5, 1.0, 17.5 / 1.4826, "HIGH"),
            *(
                (timestamp_at(weeks=week, hours=hour), 0, 0.0, 0.0, None, None)
                for week in range(4)
                for hour in range(1, 24)
            ),
        ],
    ),
    "zone_weekday_anomalies": (
        {
            "trips": generate_weekly_pickups(COUNTS_WITH_OUTLIER)
            + generate_weekly_pickups([0, 5, 5, 5, 5], zone=2)
            + generate_weekly_pickups(COUNTS_AT_THRESHOLD, zone=3, days=1)
        },
        [
            (1, timestamp_at(weeks=4), 6, 5, 2.0, 2.0, 2.0, "HIGH"),
            (2, timestamp_at(), 0, 5, 4.0, 2.0, 2.0, "LOW"),
        ],
    ),
    "anomaly_episodes": (
        {
            "trips": [
                *(
                    row
                    for hour in (23, 24, 25, 30, 31)
                    for row in generate_weekly_pickups(COUNTS_WITH_OUTLIER, hours=hour)
                ),
                *(
                    row
                    for hour in (4, 5, 6)
                    for row in generate_weekly_pickups(
                        [0, 5, 5, 5, 5], zone=2, hours=hour
                    )
                ),
            ]
        },
        [
            (
                1,
                timestamp_at(weeks=4, hours=23),
                timestamp_at(weeks=4, hours=26),
                "HIGH",
                3,
                18,
                6.0,
            ),
            (2, timestamp_at(hours=4), timestamp_at(hours=7), "LOW", 3, 0, 12.0),
        ],
    ),
    "anomaly_zone_drivers": (
        {
            "trips": generate_weekly_pickups([0, 0, 0, 0, 10], zone=9)
            + [
                row
                for zone in (8, 7)
                for row in generate_weekly_pickups(COUNTS_WITH_OUTLIER, zone)
            ]
            + generate_weekly_pickups([5, 0, 0, 0, 0], zone=1)
            + [trip(timestamp_at(days=1), zone) for zone in (2, 3, 4)]
        },
        [
            (timestamp_at(weeks=4), 1, "HIGH", 9, 10, 2.0, 8.0),
            (timestamp_at(weeks=4), 2, "HIGH", 7, 6, 2.0, 4.0),
            (timestamp_at(weeks=4), 3, "HIGH", 8, 6, 2.0, 4.0),
            (timestamp_at(weeks=4), 4, "HIGH", 2, 0, 0.0, 0.0),
            (timestamp_at(weeks=4), 5, "HIGH", 3, 0, 0.0, 0.0),
        ],
    ),
    "anomaly_threshold_sweep": (
        {
            "trips": generate_weekly_pickups([0, 5, 5, 5, 5])
            + generate_weekly_pickups([1] * 5, zone=2)
            + generate_weekly_pickups(COUNTS_AT_THRESHOLD, zone=3, days=1)
        },
        [(Decimal("1.0"), 10, 1, 2, 2), (Decimal("1.5"), 10, 0, 1, 1)]
        + [(Decimal(threshold), 10, 0, 0, 0) for threshold in ("2.0", "2.5", "3.0")],
    ),
    "clipped_zone_baselines": (
        {
            "trips": generate_weekly_pickups([1, 1, 1, 1, 3, 3, 3, 3, 20, 200])
            + generate_weekly_pickups([0, 0, 5, 5, 5, 5, 5, 5, 5, 5], zone=2)
        },
        [(1, "Monday", 8, 2, 2, 2.0, 1.0), (2, "Monday", 10, 0, 0, 4.0, 2.0)],
    ),
    "live_hour_scores_stream": (
        {
            "trips": generate_weekly_pickups([1, 5])
            + generate_weekly_pickups([0, 2], hours=1),
            "trip_start_messages": build_start_messages(
                *[0] * 6, *[3600] * 3, 7200, 86400, 90010
            ),
        },
        [
            (timestamp_at(), 6, 3.0, 2.0, 1.5, None),
            (timestamp_at(hours=1), 3, 1.0, 1.0, 2.0, "HIGH"),
            (timestamp_at(hours=2), 1, 0.0, 0.0, None, None),
            (timestamp_at(days=1), 1, None, None, None, None),
        ],
    ),
    "local_day_counts": (
        {
            "trip_start_messages": build_envelopes(
                start(1, datetime.fromisoformat(f"2023-{utc}"))
                for utc in (
                    "03-12 04:59:59",
                    "03-12 05:00",
                    "03-13 03:59",
                    "11-05 05:30",
                    "11-05 06:30",
                    "11-06 04:59",
                )
            )
        },
        [
            (date(2023, 3, 11), "Saturday", datetime(2023, 3, 11, 5), 24, 1, 1),
            (date(2023, 3, 12), "Sunday", datetime(2023, 3, 12, 5), 23, 2, 2),
            (date(2023, 11, 5), "Sunday", datetime(2023, 11, 5, 4), 25, 3, 3),
        ],
    ),
    "trip_pairing_audit": (
        {
            "trip_start_messages": build_envelopes(
                [
                    *(
                        start(trip_id, timestamp_at(seconds=5))
                        for trip_id in (1, 1, 2, 4, 5)
                    ),
                    start(4, timestamp_at(days=1)),
                ]
            ),
            "trip_end_messages": build_envelopes(
                [
                    end(1, timestamp_at(seconds=5)),
                    *(end(n, timestamp_at()) for n in (3, 4, 5, None)),
                ]
            ),
        },
        [
            (2, "no_end", 1, 0, timestamp_at(seconds=5), None),
            (3, "no_start", 0, 1, None, timestamp_at()),
            (4, "conflicting_times", 2, 1, timestamp_at(seconds=5), timestamp_at()),
            (5, "end_before_start", 1, 1, timestamp_at(seconds=5), timestamp_at()),
        ],
    ),
    "feed_lag_by_hour": (
        {
            "trip_start_messages": arrivals(
                (timestamp_at(seconds=10.9), start(1, timestamp_at())),
                (timestamp_at(seconds=11), start(2, timestamp_at())),
                (timestamp_at(), start(3, timestamp_at(seconds=30))),
            ),
            "trip_end_messages": arrivals((timestamp_at(hours=1), "{}")),
        },
        [
            ("trip-start", timestamp_at(), 3, 0, 1, -3.0, 11),
            ("trip-end", timestamp_at(hours=1), 1, 1, 0, None, None),
        ],
    ),
    "lateness_allowance_sweep": (
        {"trip_start_messages": build_start_messages(3610, 3610, 3600, 3599, 10)},
        [
            (0, 5, 3, 2),
            (10, 5, 2, 2),
            (60, 5, 1, 0),
            (600, 5, 1, 0),
            (3600, 5, 0, 0),
            (86400, 5, 0, 0),
        ],
    ),
    "missing_hour_gaps": (
        {
            "hourly_count_messages": build_envelopes(
                [
                    *(
                        hourly_count_message(timestamp_at(hours=hour), 1, 2)
                        for hour in (26, 21, 22.5, 28)
                    ),
                    hourly_count_message(timestamp_at(hours=27), "1"),
                ]
            )
        },
        [
            (timestamp_at(hours=23), timestamp_at(hours=26), 3),
            (timestamp_at(hours=27), timestamp_at(hours=28), 1),
        ],
    ),
    "republished_day_conflicts": (
        {
            "daily_count_messages": build_envelopes(
                [
                    daily_count_message(timestamp_at(), 9),
                    daily_count_message(timestamp_at(), 4, 1),
                    daily_count_message(timestamp_at(), 7, -5),
                    *[daily_count_message(timestamp_at(days=1), 3)] * 2,
                ]
            )
        },
        [(timestamp_at(), 3, 4, 9, 5, 7)],
    ),
    "sliding_zone_demand_stream": (
        {"trip_start_messages": build_start_messages(899, 900, 3610)},
        [(timestamp_at(minutes=-45), timestamp_at(minutes=15), 1, 1)]
        + [
            (timestamp_at(minutes=minute), timestamp_at(minutes=minute + 60), 1, 2)
            for minute in (-30, -15, 0)
        ],
    ),
    "trips_in_progress": (
        {
            "trips": [
                trip(timestamp_at(minutes=minute), seconds=n)
                for minute, n in ((0, 600), (10, 6600), (70, 1), (0, 0))
            ]
        },
        [(timestamp_at(), 2, 1, 3600), (timestamp_at(hours=1), 2, 2, 3601)],
    ),
    "zone_net_flow": (
        {
            "trips": [
                trip(timestamp_at(), 1, None),
                trip(timestamp_at(hours=23), 1, 1, 3600),
                trip(None, 2, 2),
            ]
        },
        [
            (1, timestamp_at(), 1, 0, -1, -1),
            (1, timestamp_at(hours=23), 1, 0, -1, -2),
            (1, timestamp_at(days=1), 0, 1, 1, 1),
            (2, timestamp_at(), 0, 1, 1, 1),
        ],
    ),
    "next_pickup_wait": (
        {
            "trips": [
                trip(timestamp_at(), None, 1, seconds)
                for seconds in (599, 600, 3000, 4200)
            ]
            + [
                trip(timestamp_at(seconds=4200), 1, None),
                trip(timestamp_at(seconds=4300), 2, None),
            ]
        },
        [(1, 0, 3, 2, 2400.0), (1, 1, 1, 0, None)],
    ),
    "route_durations": (
        {
            "trips": [trip(timestamp_at(), seconds=10 * n) for n in range(11)]
            + [trip(timestamp_at(seconds=0.9), 2, 2, 0.2)]
        },
        [(1, 2, 10, 55.0, 10, 50, 90, 100), (2, 2, 1, 1.0, 1, 1, 1, 1)],
    ),
    "slow_trip_outliers": (
        {
            "trips": [
                trip(timestamp_at(), seconds=n) for n in (50, 60, 100, 300, 301, 301)
            ]
            + [trip(timestamp_at(), 2, 1, 9000)]
        },
        [(timestamp_at(), 1, 2, 301, 100)] * 2,
    ),
    "hourly_congestion": (
        {
            "trips": [
                trip(timestamp_at(), seconds=seconds) for seconds in (50, 80, 100, 150)
            ]
            + [trip(timestamp_at(hours=1), seconds=seconds) for seconds in (151, 400)]
        },
        [(timestamp_at(), 4, 0.8, 0), (timestamp_at(hours=1), 2, 1.51, 2)],
    ),
    "top_zones_by_day": (
        {
            "trips": [
                trip(timestamp_at(), zone) for zone in [*range(1, 13), *[12] * 8, None]
            ],
            "zones": [
                {"location_id": zone, "zone_name": "Quay"} for zone in range(1, 12)
            ],
        },
        [
            (timestamp_at(), 1, 12, None, 9, 0.45),
            *(
                (timestamp_at(), zone + 1, zone, "Quay", 1, 0.05)
                for zone in range(1, 10)
            ),
        ],
    ),
    "district_rollup": (
        {
            "trips": [
                trip(timestamp_at(), 1),
                trip(timestamp_at(weeks=1), 1),
                trip(timestamp_at(days=1), 2),
                trip(timestamp_at(), None),
                trip(timestamp_at(), 9),
            ],
            "zones": [{"location_id": zone, "district": "North"} for zone in (1, 2)],
        },
        [
            ("district_weekday", "North", "Monday", 2, 1, 2),
            ("district_weekday", "North", "Tuesday", 1, 1, 1),
            ("district_weekday", "Unknown", "Monday", 2, 1, 1),
            ("district", "North", "ALL", 3, 2, 3),
            ("district", "Unknown", "ALL", 2, 1, 1),
            ("weekday", "ALL", "Monday", 4, 2, 2),
            ("weekday", "ALL", "Tuesday", 1, 1, 1),
            ("total", "ALL", "ALL", 5, 3, 3),
        ],
    ),
    "zone_week_over_week": (
        {
            "trips": generate_weekly_pickups([4, 5, 0, 1], days=6, seconds=86399)
            + generate_weekly_pickups([2], zone=2)
        },
        [
            (1, timestamp_at(), 4, 0, None),
            (1, timestamp_at(weeks=1), 5, 4, 25.0),
            (1, timestamp_at(weeks=3), 1, 0, None),
            (2, timestamp_at(), 2, 0, None),
            (2, timestamp_at(weeks=1), 0, 2, -100.0),
            (2, timestamp_at(weeks=3), 0, 0, None),
        ],
    ),
    "zone_demand_correlation": (
        {
            "trips": generate_weekly_pickups([1, 2, 3])
            + generate_weekly_pickups([4, 0, 2], zone=2)
            + generate_weekly_pickups([1, 1, 1], zone=3)
        },
        [(1, 2, -0.5, 2), (1, 3, None, 3), (2, 3, None, 2)],
    ),
    "zone_level_shifts": (
        {
            "trips": [
                trip(timestamp_at(days=day, hours=hour))
                for day in range(31)
                for hour in range(11 if day == 3 else 12)
            ]
            + [trip(timestamp_at(days=day), 2) for day in range(16, 31)] * 2
        },
        [
            (1, timestamp_at(days=15), 12.0, 12.0, 0.0),
            (2, timestamp_at(days=16), 0.0, 2.0, 30.0),
        ],
    ),
    "early_start_guard_stream": (
        {
            "unsynced_start_messages": arrivals(
                (timestamp_at(seconds=0.9), start(1, timestamp_at(seconds=600))),
                (timestamp_at(seconds=0.9), start(2, timestamp_at(seconds=601))),
                (timestamp_at(seconds=0.9), start(3, timestamp_at(weeks=900))),
                (timestamp_at(weeks=1), start(4, timestamp_at(seconds=5))),
                (timestamp_at(weeks=1), start(5, timestamp_at(seconds=3610))),
                (timestamp_at(weeks=2), start(6, timestamp_at())),
            )
        },
        [(timestamp_at(), 2, timestamp_at(seconds=5), timestamp_at(seconds=600))],
    ),
    "period_close_delays": (
        {
            "trip_start_messages": arrivals(
                (timestamp_at(), start(1, timestamp_at())),
                (timestamp_at(seconds=3500), start(2, timestamp_at(seconds=3609))),
                (timestamp_at(seconds=3590.9), start(3, timestamp_at(seconds=3610))),
                (timestamp_at(hours=24), start(4, timestamp_at(hours=24))),
                (timestamp_at(hours=24), start(5, timestamp_at(hours=5))),
                (
                    timestamp_at(hours=25, seconds=20),
                    start(6, timestamp_at(hours=25, seconds=10)),
                ),
                (timestamp_at(hours=27), start(7, timestamp_at(hours=27))),
            )
        },
        [
            ("hour", timestamp_at(), 2, timestamp_at(seconds=3590), -10),
            ("hour", timestamp_at(hours=1), 3, timestamp_at(hours=24), 22 * 3600),
            ("hour", timestamp_at(hours=24), 5, timestamp_at(hours=25, seconds=20), 20),
            ("hour", timestamp_at(hours=25), 6, timestamp_at(hours=27), 3600),
            ("day", timestamp_at(), 6, timestamp_at(hours=27), 3 * 3600),
        ],
    ),
    "estimate_incomplete_days": (
        {
            "hourly_count_messages": build_envelopes(
                [hourly_count_message(timestamp_at(hours=n), 10) for n in range(24)]
                + [hourly_count_message(timestamp_at(weeks=1), n) for n in (99, 30)]
            )
        },
        [
            *((timestamp_at(days=day), 0, 0, 0.0, 0.0) for day in range(1, 7)),
            (timestamp_at(weeks=1), 1, 30, 250.0, 375.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def started_examples(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and yield their futures, keyed by job name."""

    def run_example(name, base_dir):
        return run_job(
            spark,
            name,
            write_tables(base_dir / "data", **EXAMPLES[name][0]),
            base_dir / "work",
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "started_examples" in item.fixturenames
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected_rows(started_examples, name):
    assert_same_rows(started_examples[name].result().rows, EXAMPLES[name][1])
