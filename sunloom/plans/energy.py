"""Energy reports. An hourly mean in MW equals that hour's energy in MWh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    substring_index,
    try_divide,
)

from sunloom.functions.numbers import NEAR_ZERO_THRESHOLD, safe_divide
from sunloom.functions.times import utc_day
from sunloom.measures import (
    UPPER_BOUNDS,
    CONSUMPTION,
    GRID_DAY_KEYS,
    REGION_KEYS,
    SOLAR,
    SOLAR_TYPE,
)
from sunloom.operators.bounds import apply_bounds, clip_negative
from sunloom.operators.interpolate import fill_hours
from sunloom.operators.missing import drop_incomplete
from sunloom.operators.ranking import rank_with_tolerance
from sunloom.operators.resample import hourly_mean, hourly_mean_of_instants
from sunloom.operators.skew import join_lookup
from sunloom.sources.tables import (
    GENERATION_READINGS,
    HOURLY_HISTORY,
    REGIONAL_READINGS,
)
from sunloom.storage.workspace import checkpoint


def solar_share_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each grid's solar energy, consumption and solar share by day, by month and overall."""
    measures = [SOLAR, CONSUMPTION]
    hourly = drop_incomplete(
        apply_bounds(HOURLY_HISTORY.read(spark, data_dir), measures), measures
    )
    daily = hourly.groupBy("grid_id", utc_day("hour_ts").alias("utc_day")).agg(
        count("*").alias("n_hours"),
        F.sum(SOLAR).alias("solar_mwh"),
        F.sum(CONSUMPTION).alias("consumption_mwh"),
        F.max(SOLAR).alias("peak_solar_mw"),
    )
    # Explode the daily aggregates, rather than the hourly rows, into the three rollup levels.
    day = col("utc_day").cast("string")
    return (
        daily.withColumn(
            "period_label",
            explode(array(day, substring_index(day, "-", 2), lit("all"))),
        )
        .groupBy("grid_id", "period_label")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_hours", "solar_mwh", "consumption_mwh")
            ),
            F.max("peak_solar_mw").alias("peak_solar_mw"),
        )
        .withColumn("solar_share", try_divide("solar_mwh", "consumption_mwh"))
    )


def regional_solar_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each grid's regions by daily solar energy and compute their share. Ties get the same rank."""
    hourly = hourly_mean_of_instants(
        REGIONAL_READINGS.read(spark, data_dir), REGION_KEYS, [SOLAR]
    )
    daily = checkpoint(
        apply_bounds(fill_hours(hourly, REGION_KEYS, [SOLAR]), [SOLAR])
        .filter(isnotnull(SOLAR))
        .groupBy("grid_id", utc_day("hour_ts").alias("utc_day"), "region_name")
        .agg(
            F.sum(SOLAR).alias("solar_mwh"),
            count_if(col(f"{SOLAR}_filled")).alias("n_filled"),
        )
    )
    ranked = _with_day_total(
        rank_with_tolerance(daily, GRID_DAY_KEYS, "solar_mwh", NEAR_ZERO_THRESHOLD),
        daily,
        "solar_mwh",
    )
    return ranked.select(
        *daily.columns,
        safe_divide("solar_mwh", "day_total").alias("grid_share"),
        col("rank").cast("int").alias("day_rank"),
    )


def generation_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily energy and share of each production type. Only solar has an upper bound."""
    hourly = hourly_mean(
        GENERATION_READINGS.read(spark, data_dir),
        ["grid_id", "production_type"],
        ["production_mw"],
    )
    power = col("production_mw")
    is_plausible = (col("production_type") != SOLAR_TYPE) | (
        power <= UPPER_BOUNDS[SOLAR]
    )
    daily = checkpoint(
        hourly.filter(power.isNotNull() & is_plausible)
        .groupBy("grid_id", utc_day("hour_ts").alias("utc_day"), "production_type")
        .agg(
            count("*").alias("n_hours"), F.sum(clip_negative(power)).alias("energy_mwh")
        )
    )
    with_totals = _with_day_total(daily, daily, "energy_mwh")
    return with_totals.select(
        *daily.columns, try_divide("energy_mwh", "day_total").alias("mix_share")
    )


def _with_day_total(df: DataFrame, daily: DataFrame, energy_column: str) -> DataFrame:
    return join_lookup(
        df,
        daily.groupBy(*GRID_DAY_KEYS).agg(F.sum(energy_column).alias("day_total")),
        GRID_DAY_KEYS,
    )
