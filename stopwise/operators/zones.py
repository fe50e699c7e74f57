"""Polygon zone parsing and point-in-polygon joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    min_by,
    sequence,
    size,
    transform,
    when,
)

from stopwise.functions.columns import (
    ColumnOrName,
    as_column,
    with_columns_no_pushdown,
    filled,
    named,
)
from stopwise.functions.shapes import (
    crossing_lon,
    has_closed_rings,
    parse_polygons,
    northward_edges,
)
from stopwise.operators.ordering import with_single_row

# Maps each area kind to the columns that hold the ID and name of the containing zone.
AREA_COLUMNS = {
    "neighbourhood": ("neighbourhood_id", "neighbourhood"),
    "section": ("section_id", "section_name"),
}

SHAPE_MEASURES = [
    "polygons",
    "holes",
    "points",
    "min_lon",
    "min_lat",
    "max_lon",
    "max_lat",
]

_BANDS_PER_TILE = 32
_MIN_TILE_DEGREES = 4.0**-5


def parse_zones(zones: DataFrame) -> DataFrame:
    """Replace the WKT or GeoJSON ``shape`` with ``is_valid``, the parsed ``outline``, its size and bounding box.

    Missing, empty, truncated or unclosed shapes are invalid; their outline and measures are null.
    """
    parsed = with_columns_no_pushdown(zones, outline=parse_polygons("shape")).drop(
        "shape"
    )
    validated = with_columns_no_pushdown(parsed, is_valid=has_closed_rings("outline"))
    points = flatten(flatten("outline"))
    lons = transform(points, lambda point: point[0])
    lats = transform(points, lambda point: point[1])
    outer_ring_count = size(F.filter("outline", lambda polygon: size(polygon) > 0))
    measures = {
        "outline": col("outline"),
        "polygons": size("outline"),
        "holes": size(flatten("outline")) - outer_ring_count,
        "points": size(points),
        "min_lon": array_min(lons),
        "min_lat": array_min(lats),
        "max_lon": array_max(lons),
        "max_lat": array_max(lats),
    }
    return validated.withColumns(
        {name: when(col("is_valid"), value) for name, value in measures.items()}
    )


def join_attributes(
    layer: DataFrame,
    layer_key: str,
    attributes: DataFrame,
    attribute_key: str,
    columns: Sequence[ColumnOrName],
) -> DataFrame:
    """Parse the layer and inner join its valid features to ``attributes`` on ``code``, adding ``columns``.

    The join key is the feature property ``layer_key`` and the attribute column ``attribute_key``, compared as
    strings. Null or empty keys never match. Unmatched features and attribute rows are dropped.
    """
    keyed_features = layer.withColumn("code", col("properties")[layer_key]).filter(
        filled("code")
    )
    keyed_attributes = attributes.select(
        named(attribute_key).cast("string").alias("_code"), *columns
    )
    return (
        parse_zones(keyed_features)
        .filter("is_valid")
        .join(keyed_attributes, col("code") == col("_code"))
        .drop("_code")
    )


def explode_zone_edges(zones: DataFrame, *columns: str) -> DataFrame:
    """Explode valid zones into one row per non-horizontal ``edge``, keeping ``columns``."""
    rings = zones.filter("is_valid").select(
        *columns, explode(flatten("outline")).alias("ring")
    )
    return rings.select(*columns, explode(northward_edges("ring")).alias("edge"))


def join_containing_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Join each point to every parsed zone that contains it, adding ``zone_id``.

    Uses ray casting: a point is inside if an eastward ray crosses an odd number of edges, which excludes
    holes. A point on a boundary is treated as just east of it, or just north of a horizontal edge.

    Each zone is indexed on square tiles of roughly its own size, split into narrow latitude bands that
    list only the edges intersecting them. A point looks up its band once per tile size in use and tests
    only a few edges, regardless of zone size or complexity.
    """
    extent = greatest(
        col("max_lon") - col("min_lon"),
        col("max_lat") - col("min_lat"),
        lit(_MIN_TILE_DEGREES),
    )
    tiled_zones = zones.filter("is_valid").withColumn(
        "_tile", F.pow(4.0, floor(log(4.0, extent)))
    )

    def get_tile_column(lon: ColumnOrName) -> Column:
        return floor(as_column(lon) / col("_tile"))

    def get_band_index(lat: ColumnOrName) -> Column:
        return floor(as_column(lat) / col("_tile") * _BANDS_PER_TILE)

    # The collected list is bounded because all of a band's edges come from a single zone row.
    bands = (
        explode_zone_edges(tiled_zones, "zone_id", "_tile")
        .withColumn(
            "_band",
            explode(sequence(get_band_index("edge.y1"), get_band_index("edge.y2"))),
        )
        .groupBy("zone_id", "_tile", "_band")
        .agg(
            collect_list("edge").alias("_edges"),
            F.min(least("edge.x1", "edge.x2")).alias("_west"),
            F.max(greatest("edge.x1", "edge.x2")).alias("_east"),
        )
        .withColumn(
            "_column",
            explode(sequence(get_tile_column("_west"), get_tile_column("_east"))),
        )
    )
    # Tile sizes are powers of four, so ten sizes cover every scale from a street block to the globe.
    probes = (
        with_single_row(points, tiled_zones.agg(collect_set("_tile").alias("_tiles")))
        .select(*points.columns, explode_outer("_tiles").alias("_tile"))
        .withColumns(
            {"_band": get_band_index("lat"), "_column": get_tile_column("lon")}
        )
    )
    candidates = probes.join(bands, ["_tile", "_band", "_column"])
    crossing_count = size(
        F.filter("_edges", lambda edge: col("lon") < crossing_lon(edge, "lat"))
    )
    is_inside = col("lon").between(col("_west"), col("_east")) & (
        crossing_count.bitwiseAND(1) == 1
    )
    return candidates.filter(is_inside).select(*points.columns, "zone_id")


def assign_zone(points: DataFrame, zones: DataFrame, key_col: str) -> DataFrame:
    """Return the ID and name of the containing neighbourhood and section for each ``key_col`` in ``points``.

    If zones of the same kind overlap, the smallest ID is used. If none contains the point, ID and name are null.
    """
    areas = zones.filter(col("kind").isin(list(AREA_COLUMNS)))
    matches = join_containing_zones(points.select(key_col, "lon", "lat"), areas)
    agg_exprs = []
    for kind, (id_col, name_col) in AREA_COLUMNS.items():
        zone_id_for_kind = when(col("kind") == kind, col("zone_id"))
        agg_exprs += [
            F.min(zone_id_for_kind).alias(id_col),
            min_by("zone_name", zone_id_for_kind).alias(name_col),
        ]
    assignments = (
        matches.join(areas.select("zone_id", "kind", "zone_name"), "zone_id")
        .groupBy(key_col)
        .agg(*agg_exprs)
    )
    return points.select(key_col).join(assignments, key_col, "left")
