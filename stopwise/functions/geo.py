"""Column expressions for coordinates in degrees and spherical distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    concat,
    conv,
    cos,
    floor,
    lit,
    nanvl,
    pi,
    radians,
    repeat,
    sin,
    sqrt,
    substring_index,
    translate,
    when,
)

from stopwise.functions.columns import ColumnOrName, as_column, with_columns_no_pushdown

EARTH_RADIUS_M = 6_371_000.0

PLAIN_DECIMAL_PATTERN = r"^ *-?[0-9]+(\.[0-9]+)? *\z"


def parse_plain_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal such as ``-20.5``, returning null for decimal commas, exponents, ``NaN``, etc."""
    text = as_column(text)
    return when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double") + 0.0)


def is_valid_gps_fix(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Return true for in-range coordinates other than (0, 0), which receivers send when they have no fix."""
    lon, lat = as_column(lon), as_column(lat)
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ((lat != 0) | (lon != 0))


def with_parsed_coordinates(df: DataFrame) -> DataFrame:
    """Parse the ``lat`` and ``lon`` string columns as doubles, setting both to null unless they form a valid fix."""
    parsed_df = with_columns_no_pushdown(
        df, lat=parse_plain_decimal("lat"), lon=parse_plain_decimal("lon")
    )
    return parsed_df.withColumns(
        {
            name: when(is_valid_gps_fix("lon", "lat"), col(name))
            for name in ("lat", "lon")
        }
    )


def haversine_m(
    lon1: ColumnOrName,
    lat1: ColumnOrName,
    lon2: ColumnOrName,
    lat2: ColumnOrName,
    radius_m: float = EARTH_RADIUS_M,
) -> Column:
    """Return the great-circle distance between two points in metres, or null if either is missing."""
    lon1, lat1, lon2, lat2 = map(as_column, (lon1, lat1, lon2, lat2))
    lat_term = F.pow(sin(radians(lat2 - lat1) / 2), 2)
    lon_term = (
        cos(radians(lat1))
        * cos(radians(lat2))
        * F.pow(sin(radians(lon2 - lon1) / 2), 2)
    )
    # For antipodal points, rounding error can push the sum above 1, which makes asin return NaN.
    return 2 * radius_m * nanvl(asin(sqrt(lat_term + lon_term)), pi() / 2)


def within_radius(
    lon: ColumnOrName, lat: ColumnOrName, centre: tuple[float, float], km: float = 0.5
) -> Column:
    """Return true for points at most ``km`` kilometres from ``centre``, given as (longitude, latitude)."""
    return haversine_m(lon, lat, lit(centre[0]), lit(centre[1])) <= km * 1000


def cartesian_m(lon: ColumnOrName, lat: ColumnOrName) -> dict[str, Column]:
    """Convert to Earth-centred Cartesian coordinates ``x``, ``y`` and ``z``, in metres.

    A grid on these axes has no discontinuity at the poles or the antimeridian, and the Euclidean distance
    between two points never exceeds their great-circle distance.
    """
    axis_distance_m = EARTH_RADIUS_M * cos(radians(lat))
    return {
        "x": axis_distance_m * cos(radians(lon)),
        "y": axis_distance_m * sin(radians(lon)),
        "z": EARTH_RADIUS_M * sin(radians(lat)),
    }


def z_order(lon: ColumnOrName, lat: ColumnOrName, bits: int = 20) -> Column:
    """Interleave the bits of both coordinates into a Z-order sort key that roughly preserves spatial locality."""

    def spread_bits(degrees: ColumnOrName) -> Column:
        quantized = floor((as_column(degrees) + 180) / 360 * (2**bits - 1))
        return conv(F.bin(quantized), 4, 10).cast("long")

    return spread_bits(lon) * 2 + spread_bits(lat)


def wkt_point(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Format coordinates as WKT ``POINT(lon lat)``, using plain decimals that round-trip exactly."""
    return concat(
        lit("POINT("),
        _format_plain_decimal(lon),
        lit(" "),
        _format_plain_decimal(lat),
        lit(")"),
    )


def _format_plain_decimal(degrees: ColumnOrName) -> Column:
    text = as_column(degrees).cast("string")
    prefix = when(text.startswith("-"), "-0.").otherwise("0.")
    zeros = repeat(lit("0"), substring_index(text, "E-", -1).try_cast("int") - 1)
    digits = translate(substring_index(text, "E-", 1), "-.", "")
    return when(text.contains("E-"), concat(prefix, zeros, digits)).otherwise(text)
