"""Audits of solar park locations and the quality of their irradiance readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
)

from sunloom.functions.numbers import NEAR_ZERO_THRESHOLD, FLOAT_TOLERANCE
from sunloom.functions.stats import pearson
from sunloom.measures import (
    UPPER_BOUNDS,
    DHI,
    DNI,
    GHI,
    GRID_KEYS,
    GRID_HOUR_KEYS,
    IRRADIANCE,
    PARK_KEYS,
    SOLAR,
)
from sunloom.operators.bounds import apply_bounds, null_above
from sunloom.operators.missing import drop_incomplete
from sunloom.operators.nearest import nearest_site
from sunloom.operators.resample import hourly_mean, hourly_mean_of_instants
from sunloom.plans.hourly import solar_readings
from sunloom.sources.irradiance import IRRADIANCE_SITES
from sunloom.sources.tables import GENERATION_READINGS, IRRADIANCE_READINGS, SOLAR_PARKS

CLOSURE_TOLERANCE = 0.1


def match_parks_to_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each park to the nearest weather site in its grid; a large distance indicates wrong coordinates."""
    parks = SOLAR_PARKS.read(spark, data_dir)
    nearest = nearest_site(
        parks, IRRADIANCE_SITES.usable(spark, data_dir), GRID_KEYS, "park_id"
    )
    return parks.select("park_id", "grid_id").join(nearest, "park_id", "left")


def park_representativeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how national output correlates with each park's irradiance and with the mean across parks."""

    def clean_measure(hourly_df: DataFrame, measure: str) -> DataFrame:
        return (
            apply_bounds(hourly_df, [measure])
            .filter(isnotnull(measure))
            .drop("n_rows", "n_instants")
        )

    irradiance = IRRADIANCE_READINGS.read(spark, data_dir)
    generation = clean_measure(
        hourly_mean(
            solar_readings(GENERATION_READINGS.read(spark, data_dir)),
            GRID_KEYS,
            [SOLAR],
        ),
        SOLAR,
    )
    grid_ghi = clean_measure(
        hourly_mean_of_instants(irradiance, GRID_KEYS, [GHI]), GHI
    ).withColumnRenamed(GHI, "grid_ghi")
    return (
        clean_measure(hourly_mean_of_instants(irradiance, PARK_KEYS, [GHI]), GHI)
        .join(generation.join(grid_ghi, GRID_HOUR_KEYS), GRID_HOUR_KEYS)
        .groupBy(*PARK_KEYS)
        .agg(
            count("*").alias("n_hours"),
            pearson(GHI, SOLAR).alias("r_park"),
            pearson("grid_ghi", SOLAR).alias("r_all_parks"),
        )
    )


def irradiance_closure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per park that direct and diffuse irradiance sum to global irradiance during daylight.

    This only holds if the direct component is horizontal; a ratio well above 1 suggests it is
    direct normal irradiance.
    """
    component_sum = col(DNI) + col(DHI)
    exceeds_tolerance = (
        F.abs(component_sum - col(GHI)) > col(GHI) * CLOSURE_TOLERANCE + FLOAT_TOLERANCE
    )
    return (
        drop_incomplete(
            IRRADIANCE_READINGS.read(spark, data_dir), [*PARK_KEYS, *IRRADIANCE]
        )
        .filter(col(GHI) > 0)
        .select("reading_id", *PARK_KEYS, *IRRADIANCE)
        .distinct()
        .groupBy(*PARK_KEYS)
        .agg(
            count("*").alias("n_readings"),
            (F.sum(component_sum) / F.sum(GHI)).alias("closure_ratio"),
            count_if(exceeds_tolerance).alias("n_off"),
        )
    )


def find_masked_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hours in which averaging masks an irradiance reading above the upper bound.

    Cleaning applies upper bounds to the mean across parks, so one park's spike can go undetected in a
    plausible ``kept_value``. ``sound_value`` is the mean excluding readings above the bound.
    """
    bounded_columns = {
        f"sound_{name}": null_above(name, UPPER_BOUNDS[name]) for name in IRRADIANCE
    }
    readings = IRRADIANCE_READINGS.read(spark, data_dir).withColumns(bounded_columns)

    def build_comparison(name: str) -> Column:
        bounded_mean = null_above(name, UPPER_BOUNDS[name]).alias("kept_value")
        return struct(
            lit(name).alias("measure"),
            bounded_mean,
            col(f"sound_{name}").alias("sound_value"),
        )

    return (
        hourly_mean_of_instants(readings, GRID_KEYS, [*IRRADIANCE, *bounded_columns])
        .select(*GRID_HOUR_KEYS, inline(array(*map(build_comparison, IRRADIANCE))))
        .filter(col("kept_value") - col("sound_value") > NEAR_ZERO_THRESHOLD)
    )
