"""Column names, keys and physical limits shared by all jobs.

Power is in MW and irradiance in W/m². Each grid has one national generation series, a set of
solar parks and a set of regions.
"""

from collections.abc import Iterable

SOLAR = "solar_production_mw"
GHI = "ghi"
DNI = "dni"
DHI = "dhi"
REGIONAL_SOLAR = "solar_production_mw_csv"
CONSUMPTION = "consumption_mw"

IRRADIANCE = (GHI, DNI, DHI)
MEASURES = (SOLAR, GHI, DNI, DHI, REGIONAL_SOLAR, CONSUMPTION)
REGION_MEASURES = (SOLAR, CONSUMPTION)

# The measures that each source contributes to the hourly table.
SOURCE_MEASURES = {
    "generation": (SOLAR,),
    "irradiance": IRRADIANCE,
    "regional": (REGIONAL_SOLAR, CONSUMPTION),
}

# The maximum physically plausible value of each measure.
UPPER_BOUNDS = {
    SOLAR: 22_000.0,
    GHI: 1_400.0,
    DNI: 1_000.0,
    DHI: 600.0,
    REGIONAL_SOLAR: 22_000.0,
    CONSUMPTION: 102_000.0,
}

SOLAR_TYPE = "SOLAR"

GRID_KEYS = ["grid_id"]
GRID_HOUR_KEYS = ["grid_id", "hour_ts"]
GRID_DAY_KEYS = ["grid_id", "utc_day"]
REGION_KEYS = ["grid_id", "region_name"]
REGION_HOUR_KEYS = [*REGION_KEYS, "hour_ts"]
PARK_KEYS = ["grid_id", "park_id"]


def double_columns_ddl(names: Iterable[str]) -> str:
    """Return a DDL schema string that declares each named column as a double."""
    return ", ".join(f"{name} double" for name in names)
