"""Correlation matrix of hourly zone demand, computed by block matrix multiplication.

A self-join of the counts would emit every pair of zones for every hour. Instead, the hours-by-zones
matrix is split into tiles of bounded size, each task multiplies two tiles, and the partial products are summed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.functions.baseline import (
    exact_sum_of_squares,
    exact_sum,
    variance_numerator,
)
from cabpulse.operators.counts import zone_hours
from cabpulse.sources.scratch import materialize

_PRODUCTS_SCHEMA = (
    "location_a int, location_b int, products double, shared_hours bigint"
)


def _make_tile_product_udf() -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
    """Build the tile product UDF. Closures are serialized by value, so executors need numpy but not this package."""

    def multiply_tiles(key, cells):
        zone, block, hour, count = (
            cells[name].to_numpy()
            for name in ("location_id", "block", "hour", "trip_count")
        )
        hours, row_idx = np.unique(hour, return_inverse=True)

        def build_tile(block_id):
            block_mask = block == block_id.as_py()
            zones, col_idx = np.unique(zone[block_mask], return_inverse=True)
            counts = np.zeros((len(hours), len(zones)))
            np.add.at(counts, (row_idx[block_mask], col_idx), count[block_mask])
            return zones, counts

        (left_zones, left), (right_zones, right) = build_tile(key[0]), build_tile(
            key[1]
        )
        a, b = np.meshgrid(left_zones, right_zones, indexing="ij")
        pair_mask = a < b if key[0] == key[1] else a != b
        return pa.table(
            {
                "location_a": np.minimum(a, b)[pair_mask],
                "location_b": np.maximum(a, b)[pair_mask],
                "products": (left.T @ right)[pair_mask],
                "shared_hours": (np.sign(left).T @ np.sign(right))[pair_mask].astype(
                    np.int64
                ),
            }
        )

    return multiply_tiles


def demand_correlation(
    pickups: DataFrame, tile_zones: int = 256, tile_hours: int = 1024
) -> DataFrame:
    """Compute the Pearson correlation of each pair of zones over the hours with pickups in any zone."""
    count = F.col("trip_count")
    hour = clock.epoch_seconds("hour_start").alias("hour")
    cells = materialize(zone_hours(pickups).select("location_id", hour, count))
    zone_count, hour_count, first_hour = cells.agg(
        F.count_distinct("location_id"), F.count_distinct("hour"), F.min("hour")
    ).first()
    zone_stats = cells.groupBy("location_id").agg(
        exact_sum(count).cast("double").alias("total"),
        variance_numerator(
            F.lit(hour_count), exact_sum(count), exact_sum_of_squares(count)
        ).alias("scatter"),
    )

    # Pad every zone with a zero count in the first hour so that pairs with no overlapping hours are still emitted.
    padding = zone_stats.select(
        "location_id",
        F.lit(first_hour).cast("bigint").alias("hour"),
        F.lit(0).alias("trip_count"),
    )
    block_count = zone_count // tile_zones + 1
    products = (
        cells.unionByName(padding)
        .withColumn("block", F.pmod(F.hash("location_id"), F.lit(block_count)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1))))
        .withColumns(
            {
                "left": F.least("block", "partner"),
                "right": F.greatest("block", "partner"),
                "span": clock.floor_to_period("hour", tile_hours * clock.HOUR),
            }
        )
        .groupBy("left", "right", "span")
        .applyInArrow(_make_tile_product_udf(), _PRODUCTS_SCHEMA)
        .groupBy("location_a", "location_b")
        .agg(
            F.sum("products").alias("products"),
            F.sum("shared_hours").alias("shared_hours"),
        )
    )

    for side in "ab":
        products = products.join(
            zone_stats.toDF(f"location_{side}", f"total_{side}", f"scatter_{side}"),
            f"location_{side}",
        )
    denominator = F.sqrt(F.col("scatter_a") * F.col("scatter_b"))
    correlation = (
        hour_count * F.col("products") - F.col("total_a") * F.col("total_b")
    ) / denominator
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
    return products.select(
        "location_a",
        "location_b",
        F.when(denominator > 0, clamped).alias("correlation"),
        "shared_hours",
    )
