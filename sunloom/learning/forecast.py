"""Day-ahead solar forecasting, the primary use case of the hourly dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, max_by, struct, when

from sunloom.functions.numbers import NEAR_ZERO_THRESHOLD
from sunloom.functions.stats import mean_absolute, root_mean_square
from sunloom.functions.times import add_hours, to_epoch_day, utc_day
from sunloom.learning.boosting import BoostedModel, fit_boosting
from sunloom.learning.examples import FEATURES, LABEL, load_complete_history
from sunloom.measures import UPPER_BOUNDS, GRID_KEYS, GRID_HOUR_KEYS, double_columns_ddl
from sunloom.operators.bounds import apply_bounds, clip_to_range
from sunloom.operators.resample import hourly_mean, with_hour
from sunloom.plans.collect import average_sites
from sunloom.session import run_concurrently
from sunloom.sources.generation import GENERATION
from sunloom.sources.irradiance import IRRADIANCE_SITES
from sunloom.storage.day_table import DayTable
from sunloom.storage.workspace import checkpoint, output_folder, save_table

ESTIMATE_COLUMNS = double_columns_ddl([*FEATURES, "predicted_mw"])

_TARGET_KEYS = ["grid_id", "reading_ts"]
_FORECAST_SCHEMA = (
    f"grid_id bigint, reading_ts timestamp, payload_id bigint, {ESTIMATE_COLUMNS}"
)


def train_and_save_history_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> None:
    """Fit a single model on the complete history rows of all grids and save it to ``model_dir``."""
    fit_boosting(load_complete_history(spark, data_dir)).save(spark, model_dir)


def estimate_output(irradiance: DataFrame, model: BoostedModel) -> DataFrame:
    """Apply feature bounds and add ``predicted_mw``, clipped to the physical range (null if any feature is null)."""
    scored_df = model.score(apply_bounds(irradiance, FEATURES))
    return scored_df.withColumn(
        "predicted_mw", clip_to_range("predicted_mw", UPPER_BOUNDS[LABEL])
    )


def forecast_day_ahead(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each grid's hourly solar output from the previous day's latest weather forecast.

    Writes ``model`` and ``forecasts`` under ``output_dir``. Forecasts are partitioned by target day
    and upserted by grid and hour.
    """
    output_dir = output_folder(spark, "forecast", output_dir)
    model_dir = f"{output_dir}/model"
    _, weather_df = run_concurrently(
        spark,
        lambda: train_and_save_history_model(spark, data_dir, model_dir),
        lambda: checkpoint(_latest_weather(IRRADIANCE_SITES.usable(spark, data_dir))),
    )
    forecast_table = DayTable(
        spark, f"{output_dir}/forecasts", _FORECAST_SCHEMA, "reading_ts", _TARGET_KEYS
    )
    forecast_table.upsert(
        estimate_output(weather_df, BoostedModel.load(spark, model_dir))
    )
    return forecast_table.read()


def verify_day_ahead(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the stored day-ahead forecasts against actual output, per grid and day.

    ``skill`` is the relative RMSE reduction over the 24-hour persistence baseline; negative means worse.
    Only hours with a forecast, an actual and a baseline are evaluated and written to ``scored`` under ``output_dir``.
    """
    output_dir = output_folder(spark, "forecast", output_dir)

    def load_hourly_actuals() -> DataFrame:
        hourly_df = apply_bounds(
            hourly_mean(GENERATION.usable(spark, data_dir), GRID_KEYS, [LABEL])
        )
        return checkpoint(
            hourly_df.select(*GRID_HOUR_KEYS, col(LABEL).alias("actual_mw")).dropna()
        )

    forecasts_df, actuals_df = run_concurrently(
        spark,
        lambda: forecast_day_ahead(spark, data_dir, output_dir),
        load_hourly_actuals,
    )
    baseline_df = actuals_df.withColumn("hour_ts", add_hours("hour_ts", 24)).toDF(
        *GRID_HOUR_KEYS, "baseline_mw"
    )
    joined_df = (
        with_hour(forecasts_df.filter("predicted_mw IS NOT NULL"))
        .join(actuals_df, GRID_HOUR_KEYS)
        .join(baseline_df, GRID_HOUR_KEYS)
    )
    scored_df = save_table(
        joined_df.select(*_TARGET_KEYS, "actual_mw", "predicted_mw", "baseline_mw"),
        f"{output_dir}/scored",
    )

    error = col("predicted_mw") - col("actual_mw")
    baseline_rmse = col("baseline_rmse")
    daily_df = scored_df.groupBy(
        "grid_id", utc_day("reading_ts").alias("target_day")
    ).agg(
        count("*").alias("n_scored"),
        avg("actual_mw").alias("mean_actual_mw"),
        avg(error).alias("bias"),
        mean_absolute(error).alias("mae"),
        root_mean_square(error).alias("rmse"),
        root_mean_square(col("baseline_mw") - col("actual_mw")).alias("baseline_rmse"),
    )
    return daily_df.withColumn(
        "skill",
        when(baseline_rmse >= NEAR_ZERO_THRESHOLD, 1 - col("rmse") / baseline_rmse),
    )


def _latest_weather(site_readings_df: DataFrame) -> DataFrame:
    is_next_day = to_epoch_day("reading_ts") == to_epoch_day("fetched_at") + 1
    latest = max_by(struct("payload_id", *FEATURES), struct("fetched_at", "payload_id"))
    return (
        average_sites(
            site_readings_df.filter("endpoint = 'forecast'").filter(is_next_day),
            ["fetched_at"],
        )
        .groupBy(*_TARGET_KEYS)
        .agg(latest.alias("latest"))
        .select(*_TARGET_KEYS, "latest.*")
    )
