"""Descriptive statistics for hourly data, grouped by arbitrary ``keys``.

Input rows have ``hour_ts`` and the six measures, with null as the only missing-value marker. No
cleaning is applied, so that data-quality problems stay visible.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, min_by, stddev_samp, when

from sunloom.functions.numbers import FLOAT_TOLERANCE
from sunloom.functions.stats import pearson, trend_line, has_variance
from sunloom.functions.times import hour_label, hour_of_day, utc_day
from sunloom.measures import DNI, GHI, MEASURES, REGIONAL_SOLAR, SOLAR
from sunloom.operators.missing import drop_incomplete
from sunloom.operators.quantiles import (
    MEDIAN,
    QUARTILES,
    TUKEY_HINGES,
    compute_exact_box_stats,
    exact_quantiles,
)
from sunloom.operators.reshape import aggregate_to_long
from sunloom.operators.standardise import standardise

# Measures compared at daily granularity, mapped to their z-score column names.
DAILY_SCORES = {GHI: "ghi_z", SOLAR: "solar_z", REGIONAL_SOLAR: "csv_z"}
# The measures whose daily curves should rise and fall together.
CURVE_MEASURES = (DNI, SOLAR, REGIONAL_SOLAR)


def summarise(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, min, max, mean, exact median and sample standard deviation per key and measure."""
    return with_medians(
        compute_moments(df, keys), exact_quantiles(df, keys, MEASURES, MEDIAN), keys
    )


def compute_moments(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the summary statistics that don't require a sort, plus each key's ``n_rows``."""

    def build_agg_exprs(measure: str) -> list[Column]:
        stddev = when(has_variance(measure), stddev_samp(measure)).when(
            count(measure) > 1, 0.0
        )
        return [
            count("*").alias("n_rows"),
            count(measure).alias("n_values"),
            F.min(measure).alias("min_value"),
            F.max(measure).alias("max_value"),
            avg(measure).alias("mean_value"),
            stddev.alias("sd_value"),
        ]

    return aggregate_to_long(
        df, keys, {measure: build_agg_exprs(measure) for measure in MEASURES}
    )


def with_medians(
    moments: DataFrame, medians: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build a summary by joining ``compute_moments`` output to the ``median_value`` of each key and measure."""
    join_keys = [*keys, "measure"]
    joined = moments.join(medians.select(*join_keys, "median_value"), join_keys, "left")
    return joined.select(
        *join_keys,
        "n_values",
        "min_value",
        "max_value",
        "mean_value",
        "median_value",
        "sd_value"
    )


def tukey_box_stats(
    df: DataFrame, keys: Sequence[str], max_group_size: int | None = None
) -> DataFrame:
    """Compute box plot statistics with Tukey hinges per key and measure."""
    box_stats = compute_exact_box_stats(
        df, keys, MEASURES, TUKEY_HINGES, max_group_size
    )
    return box_stats.withColumnsRenamed({"q1": "lower_hinge", "q3": "upper_hinge"})


def hourly_boxes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute box plot statistics of z-scores per key, hour of day and curve measure."""
    z_scores = standardise(df, keys, {measure: measure for measure in CURVE_MEASURES})
    labelled = z_scores.withColumn("hour_of_day", hour_label("hour_ts"))
    box_stats = compute_exact_box_stats(
        labelled, [*keys, "hour_of_day"], CURVE_MEASURES, QUARTILES
    )
    return box_stats.withColumnRenamed("median_value", "median_z")


def peak_hours(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the hour of day with the highest median per key and curve measure. Ties go to the earliest hour."""
    hourly_df = df.withColumn("hour", hour_of_day("hour_ts"))
    return peak_hours_from_medians(
        exact_quantiles(hourly_df, [*keys, "hour"], CURVE_MEASURES, MEDIAN), keys
    )


def peak_hours_from_medians(medians: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``peak_hours`` from a precomputed ``median_value`` per key, measure and ``hour``."""
    group_keys = [*keys, "measure"]
    return (
        medians.withColumn(
            "highest", F.max("median_value").over(Window.partitionBy(*group_keys))
        )
        .filter(col("median_value") >= col("highest") - FLOAT_TOLERANCE)
        .groupBy(*group_keys)
        .agg(
            F.min("hour").alias("peak_hour"),
            min_by("median_value", "hour").alias("peak_median"),
        )
    )


def daily_means(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Average global irradiance and both solar series per UTC day, over hours where all three are non-null."""
    return (
        drop_incomplete(df, DAILY_SCORES)
        .groupBy(*keys, utc_day("hour_ts").alias("utc_day"))
        .agg(
            count("*").alias("n_hours"),
            *(avg(measure).alias(measure) for measure in DAILY_SCORES)
        )
    )


def daily_trend(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Correlate daily output with irradiance and the regional total, and regress it on irradiance.

    For z-scores, the regression line passes through the origin and its slope, ``slope_z``, equals the correlation.
    """
    slope, intercept = trend_line(GHI, SOLAR)
    return (
        daily_df.groupBy(*keys)
        .agg(
            count("*").alias("n_days"),
            pearson(GHI, SOLAR).alias("r_ghi_solar"),
            pearson(SOLAR, REGIONAL_SOLAR).alias("r_solar_csv"),
            slope.alias("slope"),
            intercept.alias("intercept"),
        )
        .withColumn("slope_z", col("r_ghi_solar"))
    )
