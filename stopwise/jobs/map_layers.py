"""Jobs that load zones and places, assign bus stops to zones, and combine map layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from stopwise.functions.columns import ColumnOrName, named
from stopwise.jobs.graph_store import GraphStore
from stopwise.operators import layers, places, statistics, zones
from stopwise.operators.graph import build
from stopwise.operators.graph.model import Graph
from stopwise.sources.delimited import read_text_columns, write_csv
from stopwise.sources.layers import read_layer
from stopwise.sources.parquet import write_compacted
from stopwise.workspace import materialize

_ZONE_EDGE_TYPES = {"IS_IN_NEIGHBOURHOOD": "neighbourhood", "IS_IN_SECTION": "section"}


def load_zones(raw_zones: DataFrame, table_path: str, invalid_path: str) -> DataFrame:
    """Parse zone geometries, write valid and invalid zones to separate paths, and return all zones."""
    parsed = materialize(zones.parse_zones(raw_zones), "zones")
    write_compacted(parsed.filter("is_valid"), table_path)
    write_compacted(
        parsed.filter(~col("is_valid")).select("zone_id", "kind", "zone_name"),
        invalid_path,
    )
    return parsed


def load_joined_layer(
    spark: SparkSession,
    layer_path: str,
    file_format: str,
    layer_key: str,
    attributes_path: str,
    attribute_key: str,
    columns: Sequence[ColumnOrName] | None = None,
) -> DataFrame:
    """Read a map layer and join it to an attribute CSV with a header row, using ``join_attributes``.

    ``columns`` defaults to all non-key CSV columns, as strings. Each joined polygon gets a unique ``zone_id``,
    so the result can be used in ``hex_polyfill`` or a zone join.
    """
    attributes = read_text_columns(spark, attributes_path)
    if columns is None:
        columns = [named(name) for name in attributes.columns if name != attribute_key]
    layer = read_layer(spark, layer_path, file_format)
    joined = zones.join_attributes(layer, layer_key, attributes, attribute_key, columns)
    return materialize(
        joined.select(monotonically_increasing_id().alias("zone_id"), "*"),
        "joined-layer",
    )


def load_places(
    raw_places: DataFrame, parsed_zones: DataFrame, store: GraphStore
) -> DataFrame:
    """Locate the places, merge them and their zone edges into the store, and return them."""
    parsed_zones = materialize(
        parsed_zones.filter(col("kind").isin(list(zones.AREA_COLUMNS))), "zones"
    )
    located = materialize(places.locate_places(raw_places, parsed_zones), "places")
    vertices = build.build_place_vertices(located) | build.build_zone_vertices(
        parsed_zones
    )
    store.merge(Graph(vertices, build.build_zone_edges("Place", located)))
    return located


def link_stops_to_zones(
    registry: DataFrame, parsed_zones: DataFrame, store: GraphStore
) -> DataFrame:
    """Add any missing edges from each stop to the neighbourhood and section that contain it.

    Existing edges are never updated, even if zone boundaries change. Returns every stop with its stored zones.
    """
    assigned = materialize(
        zones.assign_zone(registry, parsed_zones, "stop_id"), "stop-zones"
    )
    edges = build.build_zone_edges("BusStop", assigned)
    for name, existing_edges in store.read().edges.items():
        if name in edges:
            edges[name] = edges[name].join(
                existing_edges, ["src_label", "src_id"], "left_anti"
            )
    merged_edges = store.merge(Graph(edges=edges)).edges

    stops = registry.select("stop_id")
    for name, kind in _ZONE_EDGE_TYPES.items():
        stop_edges = merged_edges[name].filter(col("src_label") == "BusStop")
        stop_zones = stop_edges.select(
            "src_id", col("dst_id").cast("long"), "zone_name"
        )
        stops = stops.join(
            stop_zones.toDF("stop_id", *zones.AREA_COLUMNS[kind]), "stop_id", "left"
        )
    return stops


def unify_map_layers(
    reports: DataFrame, raw_zones: DataFrame, raster: DataFrame, out_folder: str
) -> DataFrame:
    """Write noise, population and elevation per hex cell to ``cells``, and their statistics to the ``summary`` CSV."""
    cells = layers.unified_layers(reports, zones.parse_zones(raw_zones), raster)
    write_compacted(cells, f"{out_folder}/cells")
    cells = cells.sparkSession.read.schema(cells.schema).parquet(f"{out_folder}/cells")
    summary = statistics.profile(cells.drop("q", "r")).drop(
        "distinct_count", "top_value", "top_count"
    )
    write_csv(summary, f"{out_folder}/summary")
    return cells
