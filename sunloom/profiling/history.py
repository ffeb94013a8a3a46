"""Jobs that profile the stored hourly table. Non-finite values are ignored and no cleaning is applied."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when

from sunloom.functions.times import hour_label
from sunloom.measures import (
    GRID_KEYS,
    GRID_HOUR_KEYS,
    IRRADIANCE,
    MEASURES,
    REGIONAL_SOLAR,
    SOLAR,
)
from sunloom.operators.quantiles import TUKEY_HINGES, exact_quantiles, with_fences
from sunloom.operators.reshape import to_long_non_null, to_long
from sunloom.operators.standardise import standardise
from sunloom.profiling import describe
from sunloom.sources.tables import HOURLY_HISTORY
from sunloom.storage.workspace import checkpoint


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean, median and standard deviation of each measure per grid."""
    return describe.summarise(HOURLY_HISTORY.read(spark, data_dir), GRID_KEYS)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for each measure across all grids, using Tukey hinges."""
    return describe.tukey_box_stats(HOURLY_HISTORY.read(spark, data_dir), [])


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that lie more than 1.5 times the IQR beyond their grid's Tukey hinges."""
    history = HOURLY_HISTORY.read(spark, data_dir)
    hinges = exact_quantiles(history, GRID_KEYS, MEASURES, TUKEY_HINGES)
    flagged = with_fences(
        to_long_non_null(history, GRID_HOUR_KEYS, MEASURES),
        hinges,
        ["grid_id", "measure"],
    )
    fence = "if(side = 'low', low_fence, high_fence) AS fence"
    return flagged.filter("side IS NOT NULL").selectExpr(
        *GRID_HOUR_KEYS, "measure", "value AS observed", "side", fence
    )


def daily_mean_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average irradiance and both solar series per day, and standardise them within each grid."""
    daily_df = checkpoint(
        describe.daily_means(HOURLY_HISTORY.read(spark, data_dir), GRID_KEYS)
    )
    return standardise(daily_df, GRID_KEYS, describe.DAILY_SCORES)


def hourly_zscores_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise irradiance and both solar series per grid, in long format with the hour of day."""
    measures = (*IRRADIANCE, SOLAR, REGIONAL_SOLAR)
    z_scores = standardise(
        HOURLY_HISTORY.read(spark, data_dir),
        GRID_KEYS,
        {measure: measure for measure in measures},
    )
    labelled = z_scores.withColumn("hour_of_day", hour_label("hour_ts"))
    long_df = to_long(labelled, [*GRID_HOUR_KEYS, "hour_of_day"], measures)
    return long_df.select(
        *GRID_HOUR_KEYS, "measure", "hour_of_day", col("value").alias("z_score")
    )


def hourly_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of irradiance and output z-scores per hour of day, to compare daily curves."""
    return describe.hourly_boxes(HOURLY_HISTORY.read(spark, data_dir), GRID_KEYS)


def daily_trend_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each grid's daily solar output with daily irradiance and the regional total."""
    return describe.daily_trend(
        describe.daily_means(HOURLY_HISTORY.read(spark, data_dir), GRID_KEYS), GRID_KEYS
    )


def peak_hour_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' peak hour and its offset from the national output peak, to detect time-zone errors."""
    peaks = describe.peak_hours(HOURLY_HISTORY.read(spark, data_dir), GRID_KEYS)
    national_peak = F.max(when(col("measure") == SOLAR, col("peak_hour"))).over(
        Window.partitionBy(*GRID_KEYS)
    )
    return peaks.withColumn(
        "offset_hours", pmod(col("peak_hour") - national_peak + 12, 24) - 12
    )
