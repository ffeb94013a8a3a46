"""Resample the live regional feed to hourly values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from sunloom.functions.times import add_hours
from sunloom.measures import REGION_HOUR_KEYS, REGION_MEASURES, double_columns_ddl
from sunloom.session import run_concurrently
from sunloom.sources.tables import REGIONAL_READINGS
from sunloom.streaming.hourly_means import HourlyMeans
from sunloom.streaming.job import StreamJob

MAX_DELAY_HOURS = 24

_HOURLY_SCHEMA = f"grid_id bigint, region_name string, hour_ts timestamp, {double_columns_ddl(REGION_MEASURES)}, n_rows bigint"


class RegionalHourlyStream(StreamJob):
    """Maintains ``hourly`` values per region, without gap filling or cleaning; invalid rows go to ``diverted``.

    Lateness is based on each row's event time and arrival time, so the result doesn't depend on batch sizes.
    """

    inputs = (REGIONAL_READINGS,)

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.means = HourlyMeans(
            self.table("hourly", _HOURLY_SCHEMA, "hour_ts", REGION_HOUR_KEYS),
            REGION_MEASURES,
        )
        self.diverted = self.table(
            "diverted", f"{REGIONAL_READINGS.schema}, reason string", "received_at"
        )

    def prepare(self, readings_df: DataFrame) -> DataFrame:
        reason = (
            when(isnull("region_name"), "no_region")
            .when(isnull("reading_ts"), "no_time")
            .when(col("received_at") < col("reading_ts"), "too_early")
            .when(
                col("received_at") > add_hours("reading_ts", MAX_DELAY_HOURS),
                "too_late",
            )
        )
        return readings_df.withColumn("reason", reason)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.means.absorb(batch_df.filter("reason IS NULL"), batch_id),
            lambda: self.diverted.append(
                batch_df.filter("reason IS NOT NULL"), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.means.hours.read()


def stream_regional_hourly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the regional feed into hourly means, accepting readings up to a day late and quarantining the rest."""
    return RegionalHourlyStream(spark, output_dir).replay(data_dir)
