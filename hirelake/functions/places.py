"""Column functions for parsing locations and computing distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    contains,
    cos,
    instr,
    lit,
    radians,
    sin,
    sqrt,
    substr,
    substring_index,
    trim,
    when,
)

from hirelake.functions.common import ColumnOrName, regexp_extract_or_null

EARTH_RADIUS_KM = 6371.0

# API location labels have the format "69 - Lyon".
_SEPARATOR = " - "


def extract_town(label: ColumnOrName) -> Column:
    """Extract the town from a location label, or return the whole label if it has no department prefix."""
    separator_pos = instr(label, _SEPARATOR)
    return trim(
        substr(
            label, when(separator_pos > 0, separator_pos + len(_SEPARATOR)).otherwise(1)
        )
    )


def department(label: ColumnOrName) -> Column:
    """Extract the department from a location label, defaulting to `unknown`."""
    prefix = trim(substring_index(label, _SEPARATOR, 1))
    return when(contains(label, lit(_SEPARATOR)), prefix).otherwise("unknown")


def place(location: ColumnOrName) -> Column:
    """Extract the first run of letters and hyphens: `Paris 13e` becomes `Paris`, but `75 - Paris` becomes `-`."""
    return regexp_extract_or_null(location, "([A-Za-zÀ-ÿ-]+)")


def valid_coordinates(latitude: Column, longitude: Column) -> Column:
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_km(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = F.pow(sin(radians(other_latitude - latitude) / 2), 2)
    lon_term = F.pow(sin(radians(other_longitude - longitude) / 2), 2)
    half_chord = sqrt(
        lat_term + cos(radians(latitude)) * cos(radians(other_latitude)) * lon_term
    )
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
