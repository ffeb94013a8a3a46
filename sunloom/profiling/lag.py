"""Detect and correct the lag between irradiance and output. A positive lag means irradiance trails output."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regr_count, struct, when

from sunloom.functions.numbers import FLOAT_TOLERANCE
from sunloom.functions.stats import pearson
from sunloom.measures import GHI, GRID_KEYS, GRID_HOUR_KEYS, IRRADIANCE, MEASURES, SOLAR
from sunloom.operators.shift import expand_lags, join_shifted_values
from sunloom.operators.skew import join_lookup
from sunloom.sources.tables import HOURLY_HISTORY
from sunloom.storage.workspace import output_folder, save_table

MAX_LAG_HOURS = 3


def lag_correlations(hourly_df: DataFrame, max_lag: int = MAX_LAG_HOURS) -> DataFrame:
    """Correlate output with global irradiance ``lag_hours`` later, per grid and lag.

    ``is_best`` flags each grid's highest correlation. Near ties go to the smallest absolute lag,
    then to the negative one.
    """
    lag = col("lag_hours")
    grid_window = Window.partitionBy(*GRID_KEYS)
    is_near_max = col("r") >= col("highest") - FLOAT_TOLERANCE
    best_lag = F.min(when(is_near_max, struct(F.abs(lag), lag))).over(grid_window)[
        "lag_hours"
    ]
    return (
        expand_lags(hourly_df, GRID_KEYS, GHI, range(-max_lag, max_lag + 1))
        .groupBy("grid_id", "lag_hours")
        .agg(
            regr_count(SOLAR, "shifted").alias("n_pairs"),
            pearson(SOLAR, "shifted").alias("r"),
        )
        .withColumn("highest", F.max("r").over(grid_window))
        .withColumn("is_best", lag.eqNullSafe(best_lag))
        .drop("highest")
    )


def irradiance_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for a lag between irradiance and output by correlating them at shifts of up to three hours."""
    return lag_correlations(HOURLY_HISTORY.read(spark, data_dir))


def realign_irradiance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a corrected edition of the hourly table, with each grid's irradiance shifted by its best lag.

    Irradiance is null where the source hour is missing. The stored table is not modified.
    """
    history = HOURLY_HISTORY.read(spark, data_dir)
    best_lags = (
        lag_correlations(history).filter("is_best").select("grid_id", "lag_hours")
    )
    with_lags = join_lookup(
        history.drop(*IRRADIANCE), best_lags, GRID_KEYS, "left"
    ).fillna(0, ["lag_hours"])
    shifted = join_shifted_values(
        with_lags,
        history,
        GRID_KEYS,
        {name: name for name in IRRADIANCE},
        col("lag_hours"),
    )
    output_path = f"{output_folder(spark, 'realigned', output_dir)}/hourly_realigned"
    return save_table(
        shifted.select(*GRID_HOUR_KEYS, "lag_hours", *MEASURES), output_path
    )
