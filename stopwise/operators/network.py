"""Build the bus network from the daily line and stop feeds.

Inputs are feed tables with a ``service_date`` column. Strings are compared exactly and never normalized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_distinct,
    desc,
    get,
    lit,
    rank,
    split,
)

from stopwise.functions.columns import filled
from stopwise.functions.geo import haversine_m, with_parsed_coordinates, wkt_point
from stopwise.operators.ordering import select_min_row, with_group_totals

LINE_DAY = ["service_date", "line_code"]
ROUTE = [*LINE_DAY, "direction"]
LINE_ATTRIBUTES = ["line_name", "category", "color", "card_only"]
STOP_ATTRIBUTES = ["stop_name", "stop_type", "lat", "lon"]
EDGE_KEY = ["line_code", "direction", "from_stop", "to_stop"]


def get_listed_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct listings of each line per service date."""
    return (
        lines.filter(filled("line_code")).select(*LINE_DAY, *LINE_ATTRIBUTES).distinct()
    )


def flag_active_lines(lines: DataFrame, pings: DataFrame) -> DataFrame:
    """Return ``get_listed_lines`` with an ``is_active`` flag that is true if the line has pings that day."""
    active_lines = pings.select(*LINE_DAY).distinct().withColumn("is_active", lit(True))
    return (
        get_listed_lines(lines)
        .join(active_lines, LINE_DAY, "left")
        .fillna(False, ["is_active"])
    )


def select_primary_listings(daily_lines: DataFrame) -> DataFrame:
    """Deduplicate to one listing per active line and day, keeping the first in attribute order (nulls last)."""
    return select_min_row(
        daily_lines.filter("is_active"), [*LINE_DAY, "is_active"], LINE_ATTRIBUTES
    )


def line_stops(line_points: DataFrame, daily_lines: DataFrame) -> DataFrame:
    """Return the distinct stop listings per active line and direction. Unparseable coordinates become null."""
    listings = _filter_active_lines(
        line_points.filter(filled("line_code", "direction", "stop_id")), daily_lines
    )
    return with_parsed_coordinates(
        listings.select(*ROUTE, "stop_id", *STOP_ATTRIBUTES)
    ).distinct()


def get_route_points(line_points: DataFrame) -> DataFrame:
    """Return the distinct route stops that have a line, a direction and a non-negative integer ``seq``."""
    valid = line_points.filter(
        filled("line_code", "direction", "stop_id") & col("seq").rlike(r"^[0-9]{1,9}\z")
    )
    return valid.select(
        *ROUTE, col("seq").try_cast("int"), "stop_id", "stop_name"
    ).distinct()


def route_segments(
    line_points: DataFrame, daily_lines: DataFrame, drop_loops: bool = False
) -> DataFrame:
    """Return pairs of stops with consecutive ``seq``, once per line listing, including inactive lines.

    A gap in ``seq`` disconnects the route and a duplicate ``seq`` branches it. ``drop_loops`` excludes
    self-loops (segments from a stop to itself).
    """
    points = get_route_points(line_points)

    def prefix_points(end: str) -> DataFrame:
        return points.withColumnsRenamed(
            {"seq": f"{end}_seq", "stop_id": f"{end}_stop", "stop_name": f"{end}_name"}
        )

    segments = (
        prefix_points("from")
        .withColumn("to_seq", col("from_seq") + 1)
        .join(prefix_points("to"), [*ROUTE, "to_seq"])
    )
    if drop_loops:
        segments = segments.filter(col("from_stop") != col("to_stop"))
    return segments.join(daily_lines, LINE_DAY).select(
        *ROUTE,
        "from_seq",
        "to_seq",
        "from_stop",
        "from_name",
        "to_stop",
        "to_name",
        *LINE_ATTRIBUTES,
        "is_active",
    )


def route_endpoints(line_points: DataFrame, daily_lines: DataFrame) -> DataFrame:
    """Return each active route's origin (lowest ``seq``) and destination (highest), one row per combination."""
    points = _filter_active_lines(get_route_points(line_points), daily_lines)

    def select_endpoint_stops(end: str, order_by: Column) -> DataFrame:
        ranked = points.withColumn(
            "place", rank().over(Window.partitionBy(*ROUTE).orderBy(order_by))
        )
        return ranked.filter(col("place") == 1).select(
            *ROUTE,
            col("stop_id").alias(f"{end}_stop"),
            col("stop_name").alias(f"{end}_name"),
        )

    return select_endpoint_stops("origin", asc("seq")).join(
        select_endpoint_stops("destination", desc("seq")), ROUTE
    )


def route_paths(line_points: DataFrame, daily_lines: DataFrame) -> DataFrame:
    """Number each active route's stops by ``step``, from 0 to ``last_step``. Routes with ``seq`` gaps are dropped."""
    points = (
        _filter_active_lines(get_route_points(line_points), daily_lines)
        .select(*ROUTE, "seq", "stop_id")
        .distinct()
    )
    with_stats = with_group_totals(
        points,
        ROUTE,
        first_seq=F.min("seq"),
        last_step=F.max("seq") - F.min("seq"),
        steps=count_distinct("seq"),
    )
    contiguous = with_stats.filter(col("steps") == col("last_step") + 1)
    return contiguous.select(
        *ROUTE, (col("seq") - col("first_seq")).alias("step"), "stop_id", "last_step"
    )


def stop_registry(stops: DataFrame) -> DataFrame:
    """Return the earliest record with coordinates for each bus stop. Later changes are ignored."""
    with_coords = stops.filter(col("lat").isNotNull()).withColumnRenamed(
        "service_date", "first_date"
    )
    earliest = select_min_row(
        with_coords, ["stop_id"], ["first_date", *STOP_ATTRIBUTES]
    )
    return earliest.select(
        "stop_id", *STOP_ATTRIBUTES, "first_date", wkt_point("lon", "lat").alias("wkt")
    )


def next_stop_edges(segments: DataFrame, registry: DataFrame) -> DataFrame:
    """Build the edge list across all dates: one edge per line, direction and pair of consecutive registered stops."""
    return locate_edges(extract_edge_observations(segments), registry)


def extract_edge_observations(segments: DataFrame) -> DataFrame:
    """Extract edges from the segments of active lines, including those whose stops have no coordinates yet."""
    day = col("service_date")
    return merge_edge_observations(
        segments.filter("is_active").withColumns({"first_date": day, "last_date": day})
    )


def locate_edges(edges: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep the observed edges between registered stops and add their length as ``metres``."""
    joined = edges
    for end in ("from", "to"):
        stop_coords = registry.select("stop_id", "lon", "lat").toDF(
            f"{end}_stop", f"{end}_lon", f"{end}_lat"
        )
        joined = joined.join(stop_coords, f"{end}_stop")
    return joined.select(
        *edges.columns,
        haversine_m("from_lon", "from_lat", "to_lon", "to_lat").alias("metres"),
    )


def merge_edge_observations(observations: DataFrame) -> DataFrame:
    """Aggregate to one row per edge, with its first and last dates and the attributes from its first date."""
    merged = select_min_row(
        observations,
        EDGE_KEY,
        ["first_date", *LINE_ATTRIBUTES],
        last_date=F.max("last_date"),
    )
    return merged.select(*EDGE_KEY, "first_date", "last_date", *LINE_ATTRIBUTES)


def split_stop_name(stops: DataFrame) -> DataFrame:
    """Add ``address`` and ``neighbourhood`` from the first two dash-separated parts of ``stop_name``, untrimmed.

    If the name has no dash, both columns contain the full name.
    """
    parts = split("stop_name", "-", 3)
    return stops.withColumns(
        {
            "address": get(parts, 0),
            "neighbourhood": coalesce(get(parts, 1), "stop_name"),
        }
    )


def _filter_active_lines(df: DataFrame, daily_lines: DataFrame) -> DataFrame:
    return df.join(
        daily_lines.filter("is_active").select(*LINE_DAY), LINE_DAY, "left_semi"
    )
