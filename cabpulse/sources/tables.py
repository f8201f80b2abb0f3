"""Input tables: trip records, the zone lookup table and recorded messages from the four topics.

Each table is stored in the data directory as ``<name>.parquet``, either a single file or a directory of files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabpulse.functions import clock

ENVELOPE_SCHEMA = (
    "msg_offset bigint, appended_at timestamp_ntz, msg_key string, msg_value string"
)


@dataclass(frozen=True)
class InputTable:
    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def stream(
        self, spark: SparkSession, data_dir: str, max_batch_bytes: int | None = None
    ) -> DataFrame:
        """Read the table as a stream. The first micro-batch has all existing files, up to ``max_batch_bytes`` if set."""
        # The file source only accepts a single file as a glob, and a glob with no matches yields an empty
        # stream. Open the table in batch mode first to fail fast on an invalid path.
        self.read(spark, data_dir)
        options = (
            {} if max_batch_bytes is None else {"maxBytesPerTrigger": max_batch_bytes}
        )
        return (
            spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(f"{data_dir}/{{{self.name}.parquet}}")
        )


TRIPS = InputTable(
    "trips",
    "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, pulocationid int, dolocationid int, "
    "passenger_count int, trip_distance double, store_and_fwd_flag string, payment_type int, "
    "fare_amount double, tip_amount double, total_amount double, file_month string",
)
ZONES = InputTable("zones", "location_id bigint, district string, zone_name string")
TRIP_START_MESSAGES = InputTable("trip_start_messages", ENVELOPE_SCHEMA)
TRIP_END_MESSAGES = InputTable("trip_end_messages", ENVELOPE_SCHEMA)
UNSYNCED_START_MESSAGES = InputTable("unsynced_start_messages", ENVELOPE_SCHEMA)
HOURLY_COUNT_MESSAGES = InputTable("hourly_count_messages", ENVELOPE_SCHEMA)
DAILY_COUNT_MESSAGES = InputTable("daily_count_messages", ENVELOPE_SCHEMA)


def read_trip_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read external Parquet trip files, keeping only the timestamp and zone columns that the producer needs.

    Column name casing, zone id integer width and timestamp type vary by publisher, so the schema is
    inferred from the files.
    """
    raw_df = spark.read.parquet(*paths)
    ltz_columns = {
        name.lower() for name, dtype in raw_df.dtypes if dtype == "timestamp"
    }
    time_columns = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return raw_df.select(
        *(
            (clock.from_instant(name) if name in ltz_columns else F.col(name)).alias(
                name
            )
            for name in time_columns
        ),
        *(
            F.col(name).try_cast("int").alias(name)
            for name in ("pulocationid", "dolocationid")
        ),
    )
