"""Scalability tests for query plan shape and for code paths that only large datasets normally reach."""

import random
import re
from collections import defaultdict
from itertools import accumulate
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from cabpulse.functions.clock import DAY, HOUR
from cabpulse.operators.correlation import demand_correlation
from cabpulse.operators.fleet import waits_for_next_pickup
from cabpulse.operators.joins import as_lookup
from cabpulse.operators.messages import trip_starts
from cabpulse.operators.ordering import (
    with_preceding_max,
    with_preceding_sum,
    with_row_number,
)
from cabpulse.operators.trips import zone_pickups
from cabpulse.plans import all_jobs
from cabpulse.sources.tables import TRIP_START_MESSAGES
from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    collect_sorted_rows,
    count_shuffled_rows,
    trip,
    create_trips_df,
)

EVENTS_SCHEMA = "event_time bigint, event_type string, location_id int"


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, columns, shuffles",
    [
        ("hourly_trip_counts", 1, 1),
        ("daily_trip_counts", 1, 2),
        ("weekday_stats", 1, 3),
        ("weekday_scores", 1, 3),
        ("timeline_head", 4, 0),
        ("zone_net_flow", 4, 2),
        ("route_durations", 4, 2),
        ("trips_in_progress", 2, 2),
        ("next_pickup_wait", 4, 2),
    ],
)
def test_plan_has_single_pruned_scan_and_no_python_udfs(
    spark, sample_dir, plan_of, name, columns, shuffles
):
    plan = plan_of(all_jobs()[name](spark, sample_dir))
    assert [schema.count(":") for schema in re.findall(r"ReadSchema: (.*)", plan)] == [
        columns
    ]
    assert len(re.findall(r"\) Exchange", plan)) <= shuffles
    assert not re.search("Python|Arrow|Join|Cartesian|SinglePartition", plan)


def test_pickup_waits_shuffle_valid_events_once_and_skip_null_zone_or_time(spark):
    valid_events = [
        (8 * n, "pickup" if n % 2 else "dropoff", n % 3) for n in range(10_000)
    ]
    invalid_events = [(None, "dropoff", 1), (5, "pickup", None)] * 2000
    waits_df = waits_for_next_pickup(
        create_df(spark, EVENTS_SCHEMA, valid_events + invalid_events)
    )
    assert len(valid_events) <= count_shuffled_rows(waits_df) < 1.1 * len(valid_events)


@pytest.mark.parametrize("longest_wait", [0, HOUR, 2 * DAY])
def test_pickup_waits_handle_duplicates_and_nulls_at_day_boundaries(
    spark, longest_wait
):
    rng = random.Random(10)
    times = [
        day * DAY + second
        for day in range(-2, 3)
        for second in (-HOUR, -1, 0, 1, HOUR - 1, HOUR, 9 * HOUR)
    ]
    choices = (
        [None, *times],
        [None, "pickup", "dropoff", "dropoff"],
        [None, *range(8)],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(700)]
    rows += rows[:100]
    waits = defaultdict(list)
    for time, _, zone in (
        row for row in rows if row[1] == "dropoff" and None not in row
    ):
        gaps = (
            row[0] - time
            for row in rows
            if row[1:] == ("pickup", zone) and row[0] is not None and row[0] > time
        )
        waits[zone, time % DAY // HOUR].append(min(gaps, default=longest_wait + 1))
    matched = {
        key: [wait for wait in group if wait <= longest_wait]
        for key, group in waits.items()
    }
    expected = [
        (*key, len(waits[key]), len(group), fmean(group) if group else None)
        for key, group in matched.items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            waits_for_next_pickup(create_df(spark, EVENTS_SCHEMA, rows), longest_wait)
        ),
        expected,
    )
    assert (
        collect_sorted_rows(
            waits_for_next_pickup(create_df(spark, EVENTS_SCHEMA, []), longest_wait)
        )
        == []
    )


def test_json_is_parsed_once_when_filtering_on_multiple_fields(
    spark, sample_dir, plan_of
):
    starts_df = trip_starts(TRIP_START_MESSAGES.read(spark, sample_dir)).filter(
        "trip_id > 0 AND location_id > 0"
    )
    assert plan_of(starts_df).count("from_json") == 1


@pytest.mark.parametrize(
    "limit, join", [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, plan_of, limit, join):
    assert join in plan_of(
        spark.range(100).join(as_lookup(spark.range(10), limit), "id")
    )


def test_running_aggregates_span_block_boundaries_at_every_level(spark):
    rng = random.Random(8)
    sparse_positions = {
        rng.choice((-1, 1)) * rng.randrange(2 ** rng.randrange(63)) for _ in range(400)
    }
    rows = [
        (position, rng.randrange(-99, 99) + index)
        for index, position in enumerate(sorted(sparse_positions))
    ]
    df = create_df(spark, "position bigint, value bigint", rows)
    df = with_preceding_sum(df, F.col("position"), F.col("value"), "total")
    df = with_preceding_max(df, F.col("position"), F.col("value"), "greatest")
    positions, values = zip(*rows, strict=True)
    expected = zip(
        positions,
        accumulate(values, initial=0),
        [None, *accumulate(values, max)],
        strict=False,
    )
    assert collect_sorted_rows(df, "position", "total", "greatest") == list(expected)


def test_row_numbers_are_contiguous_when_skewed_value_spans_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(3000).selectExpr(
        "if(id % 3 = 0, id, 1500) AS value", "id"
    )
    numbered_df = with_row_number(skewed_df, ["value", "id"])
    assert len(numbered_df.inputFiles()) == 4
    assert collect_sorted_rows(numbered_df) == [
        (position, *row)
        for position, row in enumerate(collect_sorted_rows(skewed_df), 1)
    ]


def test_correlations_are_independent_of_tile_size(spark):
    rng = random.Random(9)
    rows = [
        trip(timestamp_at(hours=rng.randrange(40)), rng.randrange(9))
        for _ in range(200)
    ] + [trip(timestamp_at(days=9), 50)]
    pickups_df = zone_pickups(create_trips_df(spark, rows))
    tiled_rows = collect_sorted_rows(
        demand_correlation(pickups_df, tile_zones=3, tile_hours=7)
    )
    assert len(tiled_rows) == 45
    assert_same_rows(tiled_rows, collect_sorted_rows(demand_correlation(pickups_df)))
