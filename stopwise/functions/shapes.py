"""Polygon geometry represented as nested arrays: polygons, rings, points, then [longitude, latitude]."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    flatten,
    forall,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from stopwise.functions.columns import ColumnOrName, as_column
from stopwise.functions.jsontext import parse_complete_json

POLYGONS_TYPE = "array<array<array<array<double>>>>"

_WKT_PATTERN = r"^\s*(?:MULTI)?POLYGON\s*(\([-+0-9.eE,()\s]*+)\z"
_WKT_POINT_PATTERN = r"([-+0-9.eE]++)\s*+([-+0-9.eE]*+)"


def parse_polygons(shape: ColumnOrName) -> Column:
    """Parse a WKT or GeoJSON polygon or multipolygon, returning null for truncated or unsupported input."""
    shape = as_column(shape)
    coordinates = when(shape.rlike(r"^\s*\{"), _geojson_coordinates(shape)).otherwise(
        _wkt_coordinates(shape)
    )
    return parse_complete_json(
        coordinates, "array<array<array<array<string>>>>"
    ).try_cast(POLYGONS_TYPE)


def has_closed_rings(polygons: ColumnOrName) -> Column:
    """Return true if there is at least one ring and every ring is closed, with four or more points, all finite."""

    def is_valid_point(point: Column) -> Column:
        return (size(point) >= 2) & forall(
            point, lambda coordinate: F.abs(coordinate) < float("inf")
        )

    def is_closed(ring: Column) -> Column:
        return (
            (size(ring) >= 4)
            & forall(ring, is_valid_point)
            & (get(ring, 0) == get(ring, size(ring) - 1))
        )

    rings = flatten(polygons)
    return coalesce((size(rings) > 0) & forall(rings, is_closed), lit(False))


def northward_edges(ring: ColumnOrName) -> Column:
    """Return a ring's non-horizontal edges, oriented from south (x1, y1) to north (x2, y2).

    The consistent orientation ensures that adjacent zones compute identical crossings on a shared border.
    """
    ring = as_column(ring)

    def make_edge(south: Column, north: Column) -> Column:
        return struct(
            south[0].alias("x1"),
            south[1].alias("y1"),
            north[0].alias("x2"),
            north[1].alias("y2"),
        )

    def orient_northward(a: Column, b: Column) -> Column:
        return when(a[1] < b[1], make_edge(a, b)).when(a[1] > b[1], make_edge(b, a))

    return array_compact(zip_with(ring, F.slice(ring, 2, size(ring)), orient_northward))


def crossing_lon(edge: Column, lat: ColumnOrName) -> Column:
    """Return the longitude where a northward edge crosses ``lat``, or null. The northern endpoint is excluded."""
    lat = as_column(lat)
    x1, y1, x2, y2 = (edge[name] for name in ("x1", "y1", "x2", "y2"))
    return when((y1 <= lat) & (lat < y2), x1 + (lat - y1) * (x2 - x1) / (y2 - y1))


def _wkt_coordinates(shape: Column) -> Column:
    points = regexp_replace(
        regexp_extract(shape, _WKT_PATTERN, 1), _WKT_POINT_PATTERN, '["$1","$2"]'
    )
    coords_json = translate(points, "()", "[]")
    return when(shape.rlike(r"^\s*MULTI"), coords_json).otherwise(
        _wrap_in_brackets(coords_json)
    )


def _geojson_coordinates(shape: Column) -> Column:
    def extract_coordinates(geometry: Column) -> Column:
        geom_type = geometry["type"]
        coords_json = geometry["coordinates"]
        return when(geom_type == "MultiPolygon", coords_json).when(
            geom_type == "Polygon", _wrap_in_brackets(coords_json)
        )

    geometry = parse_complete_json(shape, "struct<type: string, coordinates: string>")
    return transform(array(geometry), extract_coordinates)[0]


def _wrap_in_brackets(text: Column) -> Column:
    return concat(lit("["), text, lit("]"))
