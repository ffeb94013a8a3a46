"""Convert direct horizontal irradiance to direct normal irradiance.

The ``dni`` column holds the weather service's "direct radiation", which is defined on a horizontal
surface. Irradiance on a surface facing the sun is higher, especially at low solar elevations.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide, when

from sunloom.functions.sun import solar_elevation_sine
from sunloom.measures import UPPER_BOUNDS, DNI, PARK_KEYS
from sunloom.operators.bounds import apply_bounds, null_above
from sunloom.operators.duplicates import collapse_mean
from sunloom.operators.skew import join_lookup
from sunloom.sources.tables import IRRADIANCE_READINGS, SOLAR_PARKS

# Below this angle, dividing by the sine of the solar elevation mostly amplifies errors.
MIN_ELEVATION_DEGREES = 5.0


def convert_direct_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert direct horizontal irradiance to ``direct_normal`` for each park and timestamp.

    The result is null at low solar elevations, for parks without coordinates, and where it would exceed
    the upper bound, which suggests an incorrect timestamp or coordinates.
    """
    readings = collapse_mean(
        IRRADIANCE_READINGS.read(spark, data_dir), [*PARK_KEYS, "reading_ts"], [DNI]
    )
    park_locations = SOLAR_PARKS.read(spark, data_dir).drop("grid_id")
    elevation_sine = col("sun_height")
    direct_normal = when(
        elevation_sine >= math.sin(math.radians(MIN_ELEVATION_DEGREES)),
        try_divide(DNI, elevation_sine),
    )
    return (
        join_lookup(apply_bounds(readings, [DNI]), park_locations, ["park_id"], "left")
        .withColumn(
            "sun_height", solar_elevation_sine("reading_ts", "latitude", "longitude")
        )
        .select(
            *PARK_KEYS,
            "reading_ts",
            DNI,
            elevation_sine,
            null_above(direct_normal, UPPER_BOUNDS[DNI]).alias("direct_normal")
        )
    )
