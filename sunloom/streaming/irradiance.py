"""Streaming jobs for the irradiance feed: out-of-bounds alerts and live output estimates."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from sunloom.learning.boosting import BoostedModel
from sunloom.learning.forecast import (
    ESTIMATE_COLUMNS,
    estimate_output,
    train_and_save_history_model,
)
from sunloom.measures import UPPER_BOUNDS, GRID_HOUR_KEYS, IRRADIANCE
from sunloom.operators.missing import drop_incomplete
from sunloom.operators.skew import join_lookup
from sunloom.sources.tables import IRRADIANCE_READINGS, SOLAR_PARKS
from sunloom.storage.workspace import output_folder
from sunloom.streaming.hourly_means import HourlyMeans
from sunloom.streaming.job import StreamJob

_ALERT_SCHEMA = """
    reading_id bigint, measure string, kind string, observed double, grid_id bigint, park_id bigint,
    reading_ts timestamp, latitude double, longitude double, received_at timestamp
"""


class BoundsAlertStream(StreamJob):
    """Appends one row to ``alerts`` per physically impossible value, enriched with the park's coordinates.

    A redelivered reading keeps its original arrival time, so it is deduplicated against alerts from that time.
    """

    inputs = (IRRADIANCE_READINGS,)

    def __init__(
        self, spark: SparkSession, parks_df: DataFrame, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir)
        self.positions = parks_df.select("park_id", "latitude", "longitude")
        self.alerts = self.table("alerts", _ALERT_SCHEMA, "received_at")

    def prepare(self, readings_df: DataFrame) -> DataFrame:
        checked_df = readings_df.select(
            "*", inline(array(*map(_bounds_violation, IRRADIANCE)))
        )
        return checked_df.filter(isnotnull("kind")).drop(*IRRADIANCE)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.insert_unseen(
            join_lookup(batch_df, self.positions, ["park_id"], "left"),
            ["reading_id", "measure"],
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("received_at")


def _bounds_violation(measure: str) -> Column:
    value = col(measure)
    kind = when(value < 0, "negative").when(
        value > UPPER_BOUNDS[measure], "above_ceiling"
    )
    return struct(
        lit(measure).alias("measure"), kind.alias("kind"), value.alias("observed")
    )


class ScoringStream(StreamJob):
    """Maintains hourly ``estimates`` of each grid's output, rescoring hours affected by late readings."""

    inputs = (IRRADIANCE_READINGS,)

    def __init__(
        self, spark: SparkSession, model_dir: str, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir)
        schema = f"grid_id bigint, hour_ts timestamp, {ESTIMATE_COLUMNS}"
        score_fn = partial(estimate_output, model=BoostedModel.load(spark, model_dir))
        self.means = HourlyMeans(
            self.table("estimates", schema, "hour_ts", GRID_HOUR_KEYS),
            IRRADIANCE,
            finish=score_fn,
        )

    def prepare(self, readings_df: DataFrame) -> DataFrame:
        return drop_incomplete(readings_df, ["reading_ts"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.means.absorb(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.means.hours.read()


def stream_bounds_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the irradiance feed, emitting one alert per value that is negative or above its upper bound."""
    return BoundsAlertStream(
        spark, SOLAR_PARKS.read_raw(spark, data_dir), output_dir
    ).replay(data_dir)


def stream_score_irradiance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model on the hourly history, then use it to score the irradiance stream.

    A restarted run reuses the saved model that produced the earlier estimates.
    """
    output_dir = output_folder(spark, "stream", output_dir)
    if not BoostedModel.is_saved(spark, model_dir := f"{output_dir}/model"):
        train_and_save_history_model(spark, data_dir, model_dir)
    return ScoringStream(spark, model_dir, output_dir).replay(data_dir)
