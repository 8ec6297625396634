"""Geographic distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

# Mean radius of the earth.
EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Return the haversine distance in km between two points given in degrees, or null if any coordinate is null."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(from_lat)) * cos(radians(to_lat))
    hav_angle = haversine(to_lat - from_lat) + cos_lat_product * haversine(
        to_lon - from_lon
    )
    # Floating-point error can push the haversine slightly outside [0, 1] for antipodal points.
    return (
        2 * EARTH_RADIUS_KM * atan2(sqrt(F.abs(hav_angle)), sqrt(F.abs(1 - hav_angle)))
    )
