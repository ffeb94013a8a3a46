"""Solar position, computed with the Astronomical Almanac's low-precision formulas.

They are accurate to about 0.01 degrees from 1950 to 2050 (Michalsky, Solar Energy 40, 1988).
"""

from pyspark.sql import Column
from pyspark.sql.functions import cos, radians, sin, unix_seconds

from sunloom.functions import ColumnOrName, as_column
from sunloom.functions.times import DAY_SECONDS

# Noon UTC on 2000-01-01, in days since 1970-01-01.
_J2000 = 10_957.5


def solar_elevation_sine(
    instant: ColumnOrName, latitude: ColumnOrName, longitude: ColumnOrName
) -> Column:
    """Return the sine of the solar elevation angle: 1 at the zenith, 0 on the horizon, negative at night."""
    days = unix_seconds(instant) / DAY_SECONDS - _J2000
    mean_anomaly = radians(357.528 + 0.9856003 * days)
    ecliptic_longitude = radians(
        280.460
        + 0.9856474 * days
        + 1.915 * sin(mean_anomaly)
        + 0.020 * sin(2 * mean_anomaly)
    )
    obliquity = radians(23.439 - 0.0000004 * days)
    sidereal_angle = radians(
        280.46061837 + 360.98564736629 * days + as_column(longitude)
    )

    # Dot product of the sun and zenith unit vectors in equatorial coordinates.
    x = cos(ecliptic_longitude)
    y, z = (trig_fn(obliquity) * sin(ecliptic_longitude) for trig_fn in (cos, sin))
    latitude = radians(latitude)
    return (
        cos(latitude) * (x * cos(sidereal_angle) + y * sin(sidereal_angle))
        + sin(latitude) * z
    )
