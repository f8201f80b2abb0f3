"""A persistent table of trip counts per hour and zone, updated incrementally from monthly files."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabpulse.functions import clock
from cabpulse.operators.counts import hourly_counts
from cabpulse.sources.folders import Folder
from cabpulse.sources.scratch import cached
from cabpulse.sources.stores import TimePartitionedTable

_KEYS = ["hour_start", "location_id"]
_SCHEMA = (
    "hour_start timestamp_ntz, location_id int, trip_count bigint, "
    "first_trip_time timestamp_ntz, last_trip_time timestamp_ntz, files bigint"
)


def file_counts(trips: DataFrame, *extra_keys: str) -> DataFrame:
    """Count trips by hour, zone and any ``extra_keys``, as input for ``ZoneHourTable.merge``."""
    pickups = trips.select(
        clock.period_start("tpep_pickup_datetime", 1).alias("time"),
        "pulocationid",
        *extra_keys,
    )
    return hourly_counts(
        pickups.toDF("time", "location_id", *extra_keys).dropna(),
        "time",
        "location_id",
        *extra_keys,
    )


class ZoneHourTable:
    """Trip counts per hour and zone, summed over all loaded files and partitioned by month.

    Files may arrive in any order and may contain trips from other months. A merge reads and replaces only
    the partitions in which the file has trips.
    """

    def __init__(self, folder: Folder):
        self._table = TimePartitionedTable(
            folder, _SCHEMA, clock.month_label("hour_start")
        )

    def read(self) -> DataFrame:
        return self._table.newest_parts()

    def load(self, file_name: str, trips: DataFrame) -> None:
        """Merge the records of one file. Idempotent: a file name that was already loaded is skipped."""
        with cached(file_counts(trips)) as counts:
            self.merge(file_name, counts)

    def merge(self, file_name: str, counts: DataFrame) -> None:
        # The file name comes from the input data, so hash it before using it in a path.
        label = f"file-{hashlib.sha256(file_name.encode()).hexdigest()}"
        combined = self._table.newest_parts(touched_by=counts).unionByName(
            counts.withColumn("files", F.lit(1))
        )
        agg_fns = {
            "trip_count": F.sum,
            "first_trip_time": F.min,
            "last_trip_time": F.max,
            "files": F.sum,
        }
        self._table.append(
            combined.groupBy(*_KEYS).agg(
                *(fn(name).alias(name) for name, fn in agg_fns.items())
            ),
            label,
        )
