"""Column expressions for Brazilian regions and geographic distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0

# The five regions of Brazil with the two-letter codes of their states.
REGION_STATES = {
    "North": ["AC", "AP", "AM", "PA", "RO", "RR", "TO"],
    "Northeast": ["AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"],
    "Center-West": ["DF", "GO", "MT", "MS"],
    "Southeast": ["ES", "MG", "RJ", "SP"],
    "South": ["PR", "RS", "SC"],
}

# The slug used for each region in column names, in alphabetical order.
REGION_SLUGS = {
    region: region.lower().replace("-", "_") for region in sorted(REGION_STATES)
}


def state_to_region(state: Column) -> Column:
    """Map a state code to its region, or to null unless it exactly matches one of the 27 codes."""
    return coalesce(
        *[when(state.isin(codes), region) for region, codes in REGION_STATES.items()]
    )


def haversine_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Return the haversine distance in km between two points in degrees; null if either is missing."""
    lat_term = sin(radians(lat_b - lat_a) / 2) ** 2
    lng_term = sin(radians(lng_b - lng_a) / 2) ** 2
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lng_term
    # Clamp to 1: for antipodal points, rounding error can push the value outside asin's domain.
    angle = 2 * asin(least(sqrt(F.abs(haversine)), lit(1.0)))
    return when(lat_a.isNotNull() & lat_b.isNotNull(), EARTH_RADIUS_KM * angle)
