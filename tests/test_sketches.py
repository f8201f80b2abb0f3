"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

from cabpulse.operators import sketches
from tests.support import parametrize_jobs, query_duckdb, collect_sorted_rows

ROUTED_RECORDS_CLAUSE = (
    "FROM records WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL"
)


@parametrize_jobs("approx_distinct_routes")
def test_distinct_route_estimates_are_within_five_percent(run, data_dir):
    period_expr = "unnest([strftime(pickup_time, '%Y-%m-%d'), strftime(pickup_time, '%Y-%m'), 'ALL']) AS period"
    exact_rows = query_duckdb(
        data_dir,
        f"""SELECT period, count(*), count(DISTINCT (pulocationid, dolocationid))
        FROM (SELECT *, {period_expr} {ROUTED_RECORDS_CLAUSE} AND pickup_time IS NOT NULL) GROUP BY 1""",
    )
    for row, (period, trip_count, route_count) in zip(
        sorted(run.rows), sorted(exact_rows), strict=True
    ):
        assert (row.period, row.trip_count) == (period, trip_count)
        assert abs(row.distinct_routes - route_count) <= max(2, 0.05 * route_count)


def test_saturated_sketch_is_compact_accurate_and_ignores_duplicates(spark):
    day_expr = "TIMESTAMP_NTZ '2023-06-05' AS tpep_pickup_datetime"
    routes_df = spark.range(200_000).selectExpr(
        day_expr, "int(id / 500) AS pulocationid", "int(id % 500) - 9 AS dolocationid"
    )
    sketch_df, duplicates_sketch_df = (
        sketches.daily_route_sketches(df)
        for df in (routes_df, routes_df.union(routes_df).repartition(3))
    )
    estimates = collect_sorted_rows(
        sketches.distinct_routes(sketch_df), "period", "distinct_routes"
    )
    assert estimates == collect_sorted_rows(
        sketches.distinct_routes(duplicates_sketch_df), "period", "distinct_routes"
    )
    assert all(abs(estimate - 200_000) < 10_000 for _, estimate in estimates)
    assert len(sketch_df.first().routes) < 140_000


@parametrize_jobs("approx_duration_quantiles")
def test_quantiles_are_observed_durations_within_rank_tolerance(run, data_dir):
    exact_rows = query_duckdb(
        data_dir,
        """SELECT pulocationid, list(duration_seconds ORDER BY duration_seconds)
        FROM records WHERE pulocationid IS NOT NULL AND duration_seconds > 0 GROUP BY 1""",
    )
    for row, (zone, durations) in zip(
        sorted(run.rows), sorted(exact_rows), strict=True
    ):
        assert (row.location_id, row.rides) == (zone, len(durations))
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_seconds"]
            tolerance = 0.005 * row.rides + 1
            min_rank = bisect_left(durations, estimate) + 1
            max_rank = bisect_right(durations, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * row.rides
                <= max_rank + tolerance
            )


@parametrize_jobs("approx_heavy_routes")
def test_heavy_routes_match_exact_routes_meeting_min_support(run, data_dir):
    route_counts = Counter(
        query_duckdb(
            data_dir, f"SELECT pulocationid, dolocationid {ROUTED_RECORDS_CLAUSE}"
        )
    )
    total = route_counts.total()
    assert sorted(run.rows) == sorted(
        (*route, count)
        for route, count in route_counts.items()
        if 1000 * count >= total
    )
