"""Build vertex and edge tables from the staged datasets.

A vertex id is its key columns concatenated with ``|``, so both endpoint ids of an edge can be derived
from the source row without a join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat_ws,
    get,
    left,
    length,
    lit,
    nullif,
    substr,
    xxhash64,
)

from stopwise.functions.columns import ColumnOrName, as_column, filled
from stopwise.functions.geo import wkt_point
from stopwise.operators.graph.calendar import ID_LENGTHS, calendar_id
from stopwise.operators.graph.model import (
    EDGE_COLUMNS,
    VERTEX_COLUMNS,
    Graph,
    id_prefix,
)
from stopwise.operators.network import LINE_ATTRIBUTES, STOP_ATTRIBUTES
from stopwise.operators.ordering import (
    bloom_semi_join,
    select_min_numeric_row,
    select_min_row,
    bloom_anti_join,
)
from stopwise.operators.pings import PING_KEY
from stopwise.operators.timetable import TRIP_KEY
from stopwise.workspace import materialize

Tables = dict[str, DataFrame]

# Key columns for each vertex label.
VERTEX_KEYS = {
    "Line": ["line_code"],
    "BusStop": ["stop_id"],
    "Direction": ["line_code", "direction"],
    "Schedule": TRIP_KEY,
    "Vehicle": ["vehicle"],
    "StopEvent": ["line_code", "vehicle", "ts"],
    "Position": PING_KEY,
    "Place": ["place_id"],
    "Neighbourhood": ["zone_id"],
    "Section": ["zone_id"],
    "Company": ["code"],
    "Category": ["code"],
}

# Non-key property columns and caption columns of the transit network vertices.
PROPERTIES = {
    "Line": LINE_ATTRIBUTES,
    "BusStop": [*STOP_ATTRIBUTES, "wkt"],
    "Schedule": ["end_time", "end_stop"],
}
CAPTIONS = {"Line": "line_name", "BusStop": "stop_name"}

# Edge types expected on every vertex of a label when the network and timetable are complete.
EXPECTED_EDGES = {
    "Line": ["EXISTS_LINE", "HAS_TRIP"],
    "Direction": ["STARTS_ON_POINT", "ENDS_ON_POINT", "HAS_SCHEDULE_AT"],
    "BusStop": ["NEXT_STOP"],
    "Vehicle": ["HAS_VEHICLE_SCHEDULED"],
}

# Vertices scoped to a single day. They and their edges are partitioned by service_date.
DAILY_LABELS = ("Schedule", "StopEvent", "Position")


class VertexRef(NamedTuple):
    """A vertex label and the column expression that computes its id."""

    label: str
    id: Column


def vertex(label: str, **key_overrides: str) -> VertexRef:
    """Return a reference to a ``label`` vertex. ``key_overrides`` maps key columns to their source column names."""
    return VertexRef(
        label,
        _composite_key(*(key_overrides.get(name, name) for name in VERTEX_KEYS[label])),
    )


def calendar_vertex_ref(label: str, time_col: str) -> VertexRef:
    """Return a reference to the calendar node at level ``label`` that contains ``time_col``."""
    return VertexRef(label, calendar_id(label, time_col))


def build_vertex_table(
    label: str,
    rows: DataFrame,
    properties: Sequence[str] = (),
    caption: str | None = None,
) -> DataFrame:
    """Deduplicate to one vertex per id, keeping the earliest row and breaking ties by the smallest ``properties``."""
    date_cols = [
        F.col(name) for name in ("first_date", "service_date") if name in rows.columns
    ]
    value_cols = [
        name for name in (*properties, *VERTEX_KEYS[label]) if name != "service_date"
    ]
    first_date = coalesce(*date_cols, lit(None).cast("date"))
    with_ids = rows.withColumns(
        {"vertex_id": vertex(label).id, "first_date": first_date}
    )
    deduped = select_min_row(with_ids, ["vertex_id"], ["first_date", *value_cols])
    with_caption = deduped.withColumn(
        "caption", F.col(caption) if caption else lit(None).cast("string")
    )
    partition_cols = (
        [F.col("first_date").alias("service_date")] if label in DAILY_LABELS else []
    )
    return with_caption.select(*VERTEX_COLUMNS, *value_cols, *partition_cols)


def build_edge_table(
    rows: DataFrame,
    src: VertexRef,
    dst: VertexRef,
    vertices: Mapping[str, DataFrame] | None = None,
    qualifier: Sequence[str] = (),
    properties: Sequence[str] = (),
) -> DataFrame:
    """Build distinct edges from ``rows``, dropping those with an endpoint missing from ``vertices``, if given.

    Duplicate edges are merged by taking the minimum of each property. Daily endpoints are not
    validated, because they are built from the same rows as their edges. Those edges are
    repartitioned by the ``id_prefix`` of the daily endpoint.
    """
    partition_cols = (
        ["service_date"]
        if src.label in DAILY_LABELS or dst.label in DAILY_LABELS
        else []
    )
    key_exprs = [
        lit(src.label),
        src.id,
        lit(dst.label),
        dst.id,
        _composite_key(*qualifier),
    ]
    edges = rows.select(*key_exprs, *properties, *partition_cols).toDF(
        *EDGE_COLUMNS, *properties, *partition_cols
    )
    min_aggs = [F.min(name).alias(name) for name in properties]
    if partition_cols:
        edges = edges.withColumn(
            "_stem", id_prefix("src_id" if src.label in DAILY_LABELS else "dst_id")
        )
        edges = edges.repartition("_stem")
    group_keys = [name for name in edges.columns if name not in properties]
    edges = edges.groupBy(*group_keys).agg(*min_aggs) if min_aggs else edges.distinct()
    for id_col, endpoint in (("src_id", src), ("dst_id", dst)):
        if vertices is not None and endpoint.label not in DAILY_LABELS:
            edges = edges.join(
                vertices[endpoint.label].select(F.col("vertex_id").alias(id_col)),
                id_col,
                "left_semi",
            )
    return edges.select(*EDGE_COLUMNS, *properties, *partition_cols)


def build_entity_vertices(**sources: DataFrame) -> Tables:
    """Build a vertex table for each ``label=DataFrame`` keyword argument."""

    def build_table(label: str, rows: DataFrame) -> DataFrame:
        if label == "StopEvent":
            return _build_event_vertices(rows)
        return build_vertex_table(
            label, rows, PROPERTIES.get(label, ()), CAPTIONS.get(label)
        )

    return {label: build_table(label, rows) for label, rows in sources.items()}


def build_calendar_graph(tree: DataFrame, depth: str = "Hour") -> Graph:
    """Convert ``build_time_tree`` output of the given ``depth`` to vertices with CONTAINS and NEXT edges."""
    labels = list(ID_LENGTHS)[: list(ID_LENGTHS).index(depth) + 1]
    vertex_cols = [
        F.col("node_id"),
        lit(None).cast("date"),
        lit(None).cast("string"),
        F.col("node_value"),
    ]
    parent_label = get(
        lit(labels), array_position(lit(labels), F.col("label")).cast("int") - 2
    )
    contains_edges = tree.select(
        parent_label, "parent_id", "label", "node_id", lit("")
    ).toDF(*EDGE_COLUMNS)
    next_edges = tree.select("label", "node_id", "label", "next_id", lit("")).toDF(
        *EDGE_COLUMNS
    )
    return Graph(
        {
            label: tree.filter(F.col("label") == label)
            .select(*vertex_cols)
            .toDF(*VERTEX_COLUMNS, "node_value")
            for label in labels
        },
        {
            "CONTAINS": contains_edges.dropna(subset=["src_id"]),
            "NEXT": next_edges.dropna(subset=["dst_id"]),
        },
    )


def build_line_edges(
    daily_lines: DataFrame, next_stop: DataFrame, vertices: Tables
) -> Tables:
    """Build edges from each day to its active lines, and between consecutive bus stops."""
    stop_refs = vertex("BusStop", stop_id="from_stop"), vertex(
        "BusStop", stop_id="to_stop"
    )
    active_lines = daily_lines.filter("is_active")
    return {
        "EXISTS_LINE": build_edge_table(
            active_lines,
            calendar_vertex_ref("Day", "service_date"),
            vertex("Line"),
            vertices,
        ),
        "NEXT_STOP": build_edge_table(
            next_stop,
            *stop_refs,
            vertices,
            qualifier=["line_code", "direction"],
            properties=[
                "first_date",
                "line_code",
                "direction",
                *LINE_ATTRIBUTES,
                "metres",
            ],
        ),
    }


def build_direction_edges(
    endpoints: DataFrame, stops: DataFrame, vertices: Tables
) -> Tables:
    """Build edges from lines to directions, and from directions to their origin, destination and served stops."""
    direction = vertex("Direction")
    return {
        "HAS_TRIP": build_edge_table(endpoints, vertex("Line"), direction, vertices),
        "STARTS_ON_POINT": build_edge_table(
            endpoints, direction, vertex("BusStop", stop_id="origin_stop"), vertices
        ),
        "ENDS_ON_POINT": build_edge_table(
            endpoints,
            direction,
            vertex("BusStop", stop_id="destination_stop"),
            vertices,
        ),
        "HAS_BUS_STOP": build_edge_table(stops, direction, vertex("BusStop"), vertices),
    }


def build_schedule_edges(trips: DataFrame, vertices: Tables) -> Tables:
    """Build edges from directions to their scheduled trips, and from trips to their vehicles."""
    return {
        "HAS_SCHEDULE_AT": build_edge_table(
            trips, vertex("Direction"), vertex("Schedule"), vertices
        ),
        "HAS_VEHICLE_SCHEDULED": build_edge_table(
            trips, vertex("Schedule"), vertex("Vehicle"), vertices
        ),
    }


def build_time_edges(
    events: DataFrame, vertices: Tables, tracks: DataFrame | None = None
) -> Tables:
    """Build edges linking stop events to their hour and vehicle, and to their second if the calendar has that level.

    Line-to-vehicle edges are built from ``tracks`` if given, otherwise from ``events``.
    """
    event = vertex("StopEvent")
    edges = {
        "EXISTS_STOP": build_edge_table(
            events, calendar_vertex_ref("Hour", "ts"), event, vertices
        ),
        "STOPPED_AT": build_edge_table(events, vertex("Vehicle"), event, vertices),
        "HAS_VEHICLE": build_edge_table(
            events if tracks is None else tracks,
            vertex("Line"),
            vertex("Vehicle"),
            vertices,
        ),
    }
    if "Second" in vertices:
        edges["HAPPENED_AT"] = build_edge_table(
            events, event, calendar_vertex_ref("Second", "ts"), vertices
        )
    return edges


def build_event_stop_edges(
    visits: DataFrame, moved_to: DataFrame, vertices: Tables
) -> Tables:
    """Build edges from each stop event to the bus stops it visited and to the next event."""
    start = vertex("StopEvent", ts="start_ts")
    end = vertex("StopEvent", ts="end_ts")
    return {
        "EVENT_STOP": build_edge_table(
            visits,
            vertex("StopEvent"),
            vertex("BusStop"),
            vertices,
            qualifier=["direction"],
            properties=["distance_m"],
        ),
        "MOVED_TO": build_edge_table(
            moved_to, start, end, properties=["seconds", "metres", "speed_kmh"]
        ),
    }


def build_position_graph(pings: DataFrame, chain: DataFrame) -> Graph:
    """Build Position vertices from distinct pings, and MOVES_TO edges from ``build_position_chain`` output."""

    def build_position_id(prefix: str) -> Column:
        return vertex(
            "Position", ts=f"{prefix}ts", lat=f"{prefix}lat", lon=f"{prefix}lon"
        ).id

    label = lit("Position")
    vertices = pings.select(
        build_position_id(""),
        "service_date",
        lit(None).cast("string"),
        *PING_KEY,
        "service_date",
    )
    edges = chain.select(
        label,
        build_position_id("from_"),
        label,
        build_position_id("to_"),
        lit(""),
        *chain.columns,
    )
    return Graph(
        {"Position": vertices.toDF(*VERTEX_COLUMNS, *PING_KEY, "service_date")},
        {"MOVES_TO": edges.toDF(*EDGE_COLUMNS, *chain.columns)},
    )


def build_place_vertices(places: DataFrame) -> Tables:
    """Build Place vertices from geolocated health units and terminals."""
    properties = [
        "kind",
        "place_name",
        "address",
        "lat",
        "lon",
        "wkt",
        "neighbourhood",
        "section_name",
    ]
    return {
        "Place": build_vertex_table(
            "Place",
            places.withColumn("wkt", wkt_point("lon", "lat")),
            properties,
            "place_name",
        )
    }


def build_zone_vertices(zones: DataFrame) -> Tables:
    """Build Neighbourhood and Section vertices from the valid parsed zones."""
    return {
        label: build_vertex_table(
            label,
            zones.filter(F.col("is_valid") & (F.col("kind") == kind)),
            ["zone_name"],
            "zone_name",
        )
        for kind, label in (("neighbourhood", "Neighbourhood"), ("section", "Section"))
    }


def build_dimension_vertices(dimensions: DataFrame) -> Tables:
    """Build bus company and service category vertices, each captioned with the name variant that sorts first."""
    cleaned = dimensions.filter(filled("code")).withColumn(
        "name", nullif("caption", lit(""))
    )
    return {
        label: build_vertex_table(
            label, cleaned.filter(F.col("dimension") == dimension), ["name"], "name"
        )
        for dimension, label in (("company", "Company"), ("category", "Category"))
    }


def build_zone_edges(label: str, zone_assignments: DataFrame) -> Tables:
    """Build edges from ``label`` vertices to the neighbourhood and section matched by ``assign_zone``."""

    def build_edges_to(zone_label: str, id_col: str, name_col: str) -> DataFrame:
        matched = zone_assignments.filter(F.col(id_col).isNotNull()).withColumn(
            "zone_name", F.col(name_col)
        )
        return build_edge_table(
            matched,
            vertex(label),
            vertex(zone_label, zone_id=id_col),
            properties=["zone_name"],
        )

    return {
        "IS_IN_NEIGHBOURHOOD": build_edges_to(
            "Neighbourhood", "neighbourhood_id", "neighbourhood"
        ),
        "IS_IN_SECTION": build_edges_to("Section", "section_id", "section_name"),
    }


def build_proximity_edges(
    terminal_links: DataFrame, walks: DataFrame, stops_at: DataFrame
) -> Tables:
    """Build edges from bus stops to their terminals and walkable places, and from stop events to nearby stops."""
    with_date = stops_at.withColumn("service_date", F.col("ts").cast("date"))
    return {
        "IS_IN_TERMINAL": build_edge_table(
            terminal_links, vertex("BusStop"), vertex("Place")
        ),
        "WALK": build_edge_table(
            walks, vertex("BusStop"), vertex("Place"), properties=["metres"]
        ),
        "STOPS_AT": build_edge_table(
            with_date, vertex("StopEvent"), vertex("BusStop"), properties=["metres"]
        ),
    }


def _build_event_vertices(events: DataFrame) -> DataFrame:
    """Build the stop event vertex table, by far the largest, like ``build_vertex_table`` but without a sort.

    A vehicle rarely has two positions in one second, so only rows that share a key hash are deduplicated and the rest
    pass through. Only numeric columns are aggregated; line and vehicle are then parsed back out of the vertex id.
    """
    with_ids = events.withColumn("vertex_id", vertex("StopEvent").id)
    hashed = with_ids.withColumn(
        "number", xxhash64(_composite_key("line_code", "vehicle"), "ts")
    )
    duplicate_hashes = materialize(
        hashed.groupBy("number").count().filter(F.col("count") > 1).drop("count"),
        "shared-ids",
    )

    candidates = bloom_semi_join(hashed, duplicate_hashes).withColumn(
        "cut", length("line_code")
    )
    deduped = select_min_numeric_row(
        candidates, ["vertex_id", "service_date", "ts"], ["lat", "lon", "cut"]
    )
    track_key = left(
        "vertex_id", length("vertex_id") - length(F.col("ts").cast("string")) - 1
    )
    deduped = deduped.withColumns(
        {
            "line_code": left(track_key, "cut"),
            "vehicle": substr(track_key, F.col("cut") + 2),
        }
    )

    all_events = bloom_anti_join(hashed, duplicate_hashes).unionByName(
        deduped, allowMissingColumns=True
    )
    vertices = all_events.withColumns(
        {"first_date": F.col("service_date"), "caption": lit(None).cast("string")}
    )
    return vertices.select(
        *VERTEX_COLUMNS, "lat", "lon", *VERTEX_KEYS["StopEvent"], "service_date"
    )


def _composite_key(*cols: ColumnOrName) -> Column:
    return concat_ws("|", *(as_column(col).cast("string") for col in cols))
