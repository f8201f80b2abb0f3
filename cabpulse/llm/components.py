"""Connected components, computed in memory for a single task's edges or on Spark for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabpulse.sources.scratch import scratch_table


def find_local_roots(
    num_nodes: int, edges: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest node index in each node's component, using a single pass over ``edges``."""
    roots = np.arange(num_nodes)
    for left, right in edges:
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
    return roots


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node of its component as ``root``, omitting the roots themselves.

    Each input edge must point from a ``node`` to a smaller ``root``.

    Large-star and small-star steps alternate until every component is a star (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014). A chain of n nodes takes about log n iterations, and the edge count never grows.
    A node's neighbours are only aggregated and joined, never collected, so components can be arbitrarily large.
    """
    edges_df = scratch_table(edges_df.distinct())
    while not _is_star_forest(edges_df):
        grandparents_df = _get_min_roots(edges_df).toDF("root", "least")
        large_star_df = edges_df.join(grandparents_df, "root", "left").select(
            "node", F.coalesce("least", "root").alias("root")
        )
        large_star_df = scratch_table(large_star_df)
        relinked_node = F.when(
            F.col("root") == F.col("least"), F.col("node")
        ).otherwise(F.col("root"))
        small_star_df = large_star_df.join(
            _get_min_roots(large_star_df), "node"
        ).select(relinked_node.alias("node"), F.col("least").alias("root"))
        edges_df = scratch_table(small_star_df.distinct())
    return edges_df


def _get_min_roots(edges_df: DataFrame) -> DataFrame:
    # Materialize so that downstream joins have a plain shuffle on both sides, which lets AQE split skewed keys.
    return scratch_table(edges_df.groupBy("node").agg(F.min("root").alias("least")))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints_df = edges_df.select(
        F.stack(F.lit(2), "node", F.lit(True), "root", F.lit(False)).alias(
            "end", "has_root"
        )
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.bool_or("has_root").alias("has_root"), F.count("*").alias("degree")
    )
    return degrees_df.filter("has_root and degree > 1").count() == 0
