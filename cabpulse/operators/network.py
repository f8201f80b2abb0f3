"""Graph algorithms with zones as vertices and the trips between them as edges.

Trips are first aggregated to one edge per route. The algorithms then iterate on the edges alone until
convergence, with checkpoints so that losing an executor never triggers recomputation from the trips.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabpulse.operators.routes import duration_matrix
from cabpulse.operators.trips import ROUTE
from cabpulse.sources.scratch import materialize

_STEPS_PER_CYCLE = 8
_EXTRAPOLATED_CYCLES = 4
_VISITS = [f"v{step + 1}" for step in range(_STEPS_PER_CYCLE)]
_MOVES = [f"(v{step + 1} - v{step})" for step in range(_STEPS_PER_CYCLE)]
_LAST_STEP_ONLY = [0.0] * (_STEPS_PER_CYCLE - 1) + [1.0]


def _count_flows(routed_trips: DataFrame) -> DataFrame:
    return routed_trips.groupBy(*ROUTE).count().toDF("origin", "destination", "trips")


def _filter_inter_zone_trips(routed_trips: DataFrame) -> DataFrame:
    return routed_trips.filter(F.col("pulocationid") != F.col("dolocationid"))


def _zone_totals(flows: DataFrame) -> DataFrame:
    outbound = flows.select(
        F.col("origin").alias("location_id"),
        F.col("trips").alias("out"),
        F.lit(0).alias("in"),
    )
    inbound = flows.select("destination", F.lit(0), "trips")
    by_zone = outbound.union(inbound).groupBy("location_id")
    return by_zone.agg(F.sum("out").alias("departures"), F.sum("in").alias("arrivals"))


def _run_power_iterations(edges: DataFrame, visits: DataFrame) -> DataFrame:
    """Starting from ``v0``, add the iterates ``v1``, ``v2``, ..., each 1 plus the zone's weighted inflow.

    The edges are shuffled only once, and each step's output is already partitioned by the next step's join key.
    """
    for step in range(_STEPS_PER_CYCLE):
        prior_iterates = [
            F.expr(f"max(v{n}) FILTER (WHERE origin = destination) AS v{n}")
            for n in range(step + 1)
        ]
        visits = (
            edges.join(visits.withColumnRenamed("location_id", "origin"), "origin")
            .groupBy(F.col("destination").alias("location_id"))
            .agg(*prior_iterates, F.expr(f"1 + sum(share * v{step}) AS v{step + 1}"))
        )
    return visits


def _extrapolation_weights(iterates: DataFrame) -> list[float]:
    """Compute reduced rank extrapolation weights, which sum to 1 and minimize the norm of the combined residual."""
    dot_products = ", ".join(f"sum({a} * {b})" for a in _MOVES for b in _MOVES)
    gram = np.nan_to_num(
        np.array(iterates.selectExpr(f"array({dot_products})").first()[0], dtype=float)
    )
    gram = gram.reshape(len(_MOVES), -1)
    weights = np.linalg.solve(
        gram + (1e-14 * np.trace(gram) or 1.0) * np.eye(len(gram)), np.ones(len(gram))
    )
    return (weights / weights.sum()).tolist()


def _weighted_sum(weights: Sequence[float], terms: Sequence[str]) -> Column:
    return sum(
        weight * F.expr(term) for weight, term in zip(weights, terms, strict=True)
    )


def flow_rank(
    routed_trips: DataFrame, damping: float = 0.85, tolerance: float = 2e-5
) -> DataFrame:
    """Compute each zone's PageRank over the trip flows, to a relative error of twice the ``tolerance``.

    Scores are proportional to the solution of ``visits = 1 + damping * inflow``, a form that needs no special
    handling of dangling nodes. If no zone's residual exceeds the tolerance, neither does the relative error of
    its visits. The first cycles end with an extrapolation; later ones use plain power iteration, which is
    guaranteed to converge.
    """
    flows = materialize(_count_flows(routed_trips))
    zones = materialize(_zone_totals(flows))
    edge_weight = (
        damping * F.col("trips") / F.sum("trips").over(Window.partitionBy("origin"))
    )
    # Zero-weight self-loops retain zones with no inbound edges and carry each zone's prior iterates forward.
    self_loops = zones.select("location_id", "location_id", F.lit(0.0))
    edges = materialize(
        flows.select("origin", "destination", edge_weight.alias("share")).union(
            self_loops
        )
    )

    iterates, visits = zones, F.lit(1.0)
    for cycle in count():
        iterates = materialize(
            _run_power_iterations(
                edges, iterates.select("location_id", visits.alias("v0"))
            )
        )
        weights = (
            _extrapolation_weights(iterates)
            if cycle < _EXTRAPOLATED_CYCLES
            else _LAST_STEP_ONLY
        )
        visits = _weighted_sum(weights, _VISITS)
        max_residual, total_visits = iterates.agg(
            F.max(F.abs(_weighted_sum(weights, _MOVES))), F.sum(visits)
        ).first()
        if max_residual is None or max_residual <= tolerance:
            break
    scores = iterates.select(
        "location_id", (visits / F.lit(total_visits)).alias("score")
    )
    return scores.join(zones, "location_id")


def _shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths using Bellman-Ford with path doubling.

    Each iteration extends the newly improved paths with the best known ones, so a path of n edges takes
    about log2(n) iterations.
    """
    best_paths = edges.withColumn("improved", F.lit(True))
    while not (frontier := best_paths.filter("improved")).isEmpty():
        extensions = best_paths.drop("improved").toDF("destination", "next", "more")
        candidates = (
            frontier.join(extensions, "destination")
            .filter(F.col("origin") != F.col("next"))
            .select(
                "origin",
                F.col("next").alias("destination"),
                (F.col("seconds") + F.col("more")).alias("seconds"),
            )
        )
        best_paths = materialize(
            best_paths.withColumn("known", F.col("seconds"))
            .unionByName(candidates, allowMissingColumns=True)
            .groupBy("origin", "destination")
            .agg(
                F.min("seconds").alias("seconds"),
                (~F.min("seconds").eqNullSafe(F.min("known"))).alias("improved"),
            )
        )
    return best_paths.drop("improved")


def travel_times(rides: DataFrame) -> DataFrame:
    """Return the shortest travel time for each connected pair of zones, weighting routes by median duration."""
    medians = duration_matrix(_filter_inter_zone_trips(rides)).select(
        *ROUTE, "median_seconds"
    )
    edges = materialize(medians.toDF("origin", "destination", "seconds"))
    paths = _shortest_paths(edges)
    join_keys = ["from_location_id", "to_location_id"]
    return paths.toDF(*join_keys, "travel_seconds").join(
        edges.toDF(*join_keys, "direct_seconds"), join_keys, "left"
    )


def _main_destinations(routed_trips: DataFrame) -> DataFrame:
    """Return each zone's most frequent destination, or null if it has no trips to other zones."""
    is_outbound = F.col("location_id") == F.col("origin")
    top_destination = F.min(
        F.when(is_outbound, F.struct(-F.col("trips"), "destination"))
    )["destination"]
    return (
        _count_flows(_filter_inter_zone_trips(routed_trips))
        .withColumn("location_id", F.explode(F.array("origin", "destination")))
        .groupBy("location_id")
        .agg(top_destination.alias("main_destination"))
    )


def catchments(routed_trips: DataFrame) -> DataFrame:
    """Find the connected components of the graph that links each zone to its main destination.

    Following main destinations ends in a cycle or a sink, and each component has exactly one of these. Pointer
    jumping doubles the length of every zone's walk per iteration, so a chain of n zones takes about log2(n)
    iterations. ``least`` is the minimum zone ID on the walk, and ``beyond`` the minimum on the next walk of equal
    length. Once neither changes for any zone, ``beyond`` is the minimum of the final cycle and labels the component.
    """
    zone = F.col("location_id")
    walks = materialize(
        _main_destinations(routed_trips).withColumns(
            {
                "reached": F.coalesce("main_destination", zone),
                "least": zone,
                "beyond": F.lit(None).cast("int"),
            }
        )
    )
    while True:
        extensions = walks.select(zone, "reached", "least").toDF(
            "reached", "further", "least_onward"
        )
        changed = (F.col("least_onward") < F.col("least")) | ~F.col(
            "least_onward"
        ).eqNullSafe(F.col("beyond"))
        walks = materialize(
            walks.join(extensions, "reached").select(
                zone,
                "main_destination",
                F.col("further").alias("reached"),
                F.least("least", "least_onward").alias("least"),
                F.col("least_onward").alias("beyond"),
                changed.alias("changed"),
            )
        )
        if not walks.filter("changed").count():
            break
    components = walks.groupBy("beyond").agg(
        F.min(zone).alias("catchment_id"), F.count("*").alias("catchment_size")
    )
    return walks.join(components, "beyond").select(
        zone, "main_destination", "catchment_id", "catchment_size"
    )
