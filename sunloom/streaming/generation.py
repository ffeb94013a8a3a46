"""Streaming jobs for national generation data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, isnull, try_divide

from sunloom.functions.times import floor_hour
from sunloom.measures import GRID_HOUR_KEYS, SOLAR
from sunloom.operators.bounds import apply_bounds
from sunloom.operators.reshape import union_by_name
from sunloom.session import allow_duplicate_json_keys, run_concurrently
from sunloom.sources.generation import parse_generation
from sunloom.sources.tables import GENERATION_PAYLOADS, GENERATION_READINGS
from sunloom.storage.workspace import checkpoint
from sunloom.streaming.job import StreamJob

_HOURLY_SCHEMA = f"""
    grid_id bigint, hour_ts timestamp, {SOLAR} double, n_readings bigint, last_fetched_at timestamp,
    total double, n_values bigint
"""
_QUARANTINE_SCHEMA = "payload_id bigint, grid_id bigint, fetched_at timestamp, reason string, evidence string"


class NationalSolarStream(StreamJob):
    """Aggregates incoming responses into ``hourly`` national solar output; invalid records go to ``quarantine``.

    Each hour stores a running sum and count, so its mean can be updated however late a response arrives.
    """

    inputs = (GENERATION_PAYLOADS,)
    arrival_column = "fetched_at"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        allow_duplicate_json_keys(spark)
        self.hourly = self.table("hourly", _HOURLY_SCHEMA, "hour_ts", GRID_HOUR_KEYS)
        self.quarantine = self.table("quarantine", _QUARANTINE_SCHEMA, "fetched_at")

    def prepare(self, payloads_df: DataFrame) -> DataFrame:
        return parse_generation(payloads_df)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = checkpoint(batch_df)
        hourly_df = (
            parsed_df.filter(isnull("reason"))
            .groupBy("grid_id", floor_hour("reading_ts").alias("hour_ts"))
            .agg(
                count("*").alias("n_readings"),
                F.max("fetched_at").alias("last_fetched_at"),
                F.sum(SOLAR).alias("total"),
                count(SOLAR).alias("n_values"),
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(
                parsed_df.filter(isnotnull("reason")), batch_id
            ),
            lambda: self.hourly.merge(hourly_df, _merge_hours, batch_id),
        )

    def result(self) -> DataFrame:
        return self.hourly.read().drop("total", "n_values")


def _merge_hours(stored: DataFrame, new: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_readings", "total", "n_values")]
    merged_df = (
        union_by_name([stored, new])
        .groupBy(*GRID_HOUR_KEYS)
        .agg(*sums, F.max("last_fetched_at").alias("last_fetched_at"))
    )
    return apply_bounds(merged_df.withColumn(SOLAR, try_divide("total", "n_values")))


class ReadingLandingStream(StreamJob):
    """Appends generation readings to ``readings``, deduplicating redeliveries however late they occur.

    A duplicate has the same arrival time as the original, so only the batch's time range is checked.
    """

    inputs = (GENERATION_READINGS,)

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.readings = self.table(
            "readings", GENERATION_READINGS.schema, "received_at"
        )

    def prepare(self, readings_df: DataFrame) -> DataFrame:
        return readings_df

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.readings.insert_unseen(batch_df, ["reading_id"])

    def result(self) -> DataFrame:
        return self.readings.read()


def stream_generation_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the saved generation responses into cleaned hourly national solar output."""
    return NationalSolarStream(spark, output_dir).replay(data_dir)


def stream_dedup_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the generation feed into a table deduplicated by ``reading_id``."""
    return ReadingLandingStream(spark, output_dir).replay(data_dir)
