"""Incrementally maintain the cleaned, joined hourly table from the three live feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sunloom.functions.times import floor_hour
from sunloom.measures import (
    CONSUMPTION,
    GRID_KEYS,
    GRID_HOUR_KEYS,
    IRRADIANCE,
    REGION_KEYS,
    SOLAR,
    double_columns_ddl,
)
from sunloom.operators.missing import drop_incomplete
from sunloom.operators.reshape import union_by_name
from sunloom.operators.skew import join_lookup
from sunloom.plans.hourly import align_sources, join_sources, solar_readings
from sunloom.plans.region_history import RegionHistory
from sunloom.session import run_concurrently
from sunloom.sources.tables import FEEDS, HOURLY_HISTORY
from sunloom.streaming.hourly_means import HourlyMeans
from sunloom.streaming.job import StreamJob

# Generation and irradiance series have no region, so they use an empty string as the region name.
_SERIES = ["source", *REGION_KEYS]
_MEASURES = (SOLAR, *IRRADIANCE, CONSUMPTION)
_COLUMNS = f"source string, grid_id bigint, region_name string, {double_columns_ddl(_MEASURES)}"


class UnifiedHourlyStream(StreamJob):
    """Maintains ``hourly`` so that it matches a batch build over all data received so far.

    Each micro-batch updates the affected hours of each series. Each grid is then rebuilt over the time range
    that those hours can affect, which for regions includes the surrounding interpolated hours. A batch
    that affects most day partitions, such as when processing a backlog, triggers a full rebuild.
    """

    inputs = tuple(FEEDS.values())

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        schema = f"hour_ts timestamp, {_COLUMNS}"
        series_table = self.table(
            "series_hours",
            schema,
            "hour_ts",
            [*_SERIES, "hour_ts"],
            cluster_by=["source"],
        )
        self.means = HourlyMeans(series_table, _MEASURES)
        self.regions = RegionHistory(series_table, "source = 'regional'")
        self.hourly = self.table(
            "hourly", HOURLY_HISTORY.schema, "hour_ts", GRID_HOUR_KEYS
        )

    def prepare(
        self, generation_df: DataFrame, irradiance_df: DataFrame, regional_df: DataFrame
    ) -> DataFrame:
        empty_region = {"region_name": lit("")}
        feeds = {
            # Generation uses a simple hourly mean, so truncate all readings in an hour to the same timestamp.
            "generation": solar_readings(generation_df).withColumns(
                {**empty_region, "reading_ts": floor_hour("reading_ts")}
            ),
            "irradiance": irradiance_df.withColumns(empty_region),
            "regional": regional_df,
        }
        readings_df = union_by_name(
            df.withColumn("source", lit(source)) for source, df in feeds.items()
        )
        return drop_incomplete(readings_df, [*_SERIES, "reading_ts"]).select(
            *_SERIES, "reading_ts", *_MEASURES
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        commit = self.means.absorb(batch_df, batch_id)
        if commit.spans_most_days():
            rebuilt_df = _join_series(self.means.hours.read(), self.regions.filled())
            run_concurrently(
                self.spark,
                lambda: self.regions.note_edges(commit),
                lambda: self.hourly.replace_all(rebuilt_df),
            )
            return
        self.regions.note_edges(commit)
        spans_df, days = self.regions.reach(commit)
        series_df = join_lookup(
            self.means.hours.read(days), spans_df, GRID_KEYS
        ).filter("hour_ts BETWEEN from_ts AND until_ts")
        self.hourly.upsert(
            _join_series(series_df, self.regions.filled_within(spans_df, days))
        )

    def result(self) -> DataFrame:
        return self.hourly.read()


def _join_series(series_df: DataFrame, regional_df: DataFrame) -> DataFrame:
    generation_df = series_df.filter("source = 'generation'")
    irradiance_df = series_df.filter("source = 'irradiance'")
    return join_sources(align_sources(generation_df, irradiance_df, regional_df))


def stream_unified_hourly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the three feeds into the cleaned, joined hourly table, updating hours as late readings arrive."""
    return UnifiedHourlyStream(spark, output_dir).replay(data_dir)
