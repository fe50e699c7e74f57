"""Reports on bus lines: operating companies, lengths and shared stops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    inline,
    lit,
    nullif,
    size,
    sort_array,
    struct,
)

from stopwise.functions.columns import filled
from stopwise.operators.network import LINE_DAY, ROUTE
from stopwise.operators.ordering import with_group_totals
from stopwise.operators.spatial import as_centres, distance_join

NEAR_RADIUS_M = 500.0

# Dimensions in the itinerary feed, mapped to their code and caption columns.
DIMENSIONS = {
    "company": ("company_code", "company"),
    "category": ("category_code", "category"),
    "itinerary": ("itinerary_id", "itinerary"),
}


def extract_dimensions(sections: DataFrame) -> DataFrame:
    """Return the distinct ``code`` and ``caption`` pairs of every ``dimension``, including nulls."""
    dimension_structs = (
        struct(
            lit(name).alias("dimension"),
            col(code).alias("code"),
            col(caption).alias("caption"),
        )
        for name, (code, caption) in DIMENSIONS.items()
    )
    return sections.select(inline(array(*dimension_structs))).distinct()


def count_lines_per_company(sections: DataFrame) -> DataFrame:
    """Count distinct lines per day and company name. A company code counts under every name it has in the feed."""
    company_lines = _with_dimension_captions(sections, ["company"])
    return company_lines.groupBy("service_date", "company").agg(
        count_distinct("line_code").alias("line_count")
    )


def count_lines_per_company_category(
    sections: DataFrame, lines: DataFrame
) -> DataFrame:
    """Count distinct lines per day, company name and category name, including only the lines listed that day."""
    company_lines = _with_dimension_captions(sections, ["company", "category"])
    listed_lines = company_lines.join(
        lines.select(*LINE_DAY).distinct(), LINE_DAY, "left_semi"
    )
    return listed_lines.groupBy("service_date", "company", "category").agg(
        count_distinct("line_code").alias("line_count")
    )


def get_line_names(
    lines: DataFrame, group_cols: Sequence[str] = tuple(LINE_DAY)
) -> DataFrame:
    """Return the minimum ``line_name`` per group, so that duplicate records cannot cause join fan-out."""
    return (
        lines.filter(filled("line_code"))
        .groupBy(*group_cols)
        .agg(F.min("line_name").alias("line_name"))
    )


def count_stops_per_line(line_points: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the distinct stops of each listed line per day, across all directions."""
    stop_counts = line_points.groupBy(*LINE_DAY).agg(
        count_distinct(nullif("stop_id", lit(""))).alias("stop_count")
    )
    return get_line_names(lines).join(stop_counts, LINE_DAY)


def shared_segments(stop_edges: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per line and segment between two stop names, with the segment's line count."""
    segment_key = ["from_name", "to_name"]
    named_edges = _with_stop_names(stop_edges, registry).dropna(subset=segment_key)
    return with_group_totals(
        named_edges.select(*segment_key, "line_code").distinct(),
        segment_key,
        line_count=count("*"),
    )


def collect_lines_per_stop(
    stop_edges: DataFrame, registry: DataFrame, line_codes: Sequence[str] | None = None
) -> DataFrame:
    """Collect all lines serving each stop name that has a departure on one of ``line_codes`` (default: any line)."""
    is_selected = (
        lit(True) if line_codes is None else col("line_code").isin(list(line_codes))
    )
    endpoints = array(
        struct(col("from_stop").alias("stop_id"), is_selected.alias("leaves")),
        struct(col("to_stop").alias("stop_id"), lit(False).alias("leaves")),
    )
    served_stops = (
        stop_edges.select("line_code", inline(endpoints))
        .join(registry.filter(col("stop_name").isNotNull()), "stop_id")
        .groupBy("stop_name")
        .agg(
            sort_array(collect_set("line_code")).alias("line_codes"),
            bool_or("leaves").alias("is_left"),
        )
    )
    line_count = size("line_codes").cast("long").alias("line_count")
    return served_stops.filter("is_left").select("stop_name", "line_codes", line_count)


def compute_line_length(stop_edges: DataFrame) -> DataFrame:
    """Compute segment counts and kilometres per line, both over all edges and deduplicated by ordered stop pair."""
    stop_pairs = stop_edges.groupBy("line_code", "from_stop", "to_stop").agg(
        count("*").alias("edges"), F.max("metres").alias("metres")
    )
    return stop_pairs.groupBy("line_code").agg(
        F.sum("edges").alias("segments"),
        (F.sum(col("edges") * col("metres")) / 1000).alias("km"),
        count("*").alias("distinct_segments"),
        (F.sum("metres") / 1000).alias("distinct_km"),
    )


def find_nearby_lines(
    centres: DataFrame,
    key: str,
    stop_edges: DataFrame,
    registry: DataFrame,
    radius_m: float = NEAR_RADIUS_M,
) -> DataFrame:
    """For each ``key`` in ``centres``, find the stops within ``radius_m`` and the lines that depart from them."""
    stops = registry.select(
        col("stop_id").alias("near_stop"),
        col("stop_name").alias("near_name"),
        "lon",
        "lat",
    )
    departures = stop_edges.select(
        col("from_stop").alias("near_stop"), "line_code"
    ).distinct()
    nearby_stops = distance_join(
        stops, as_centres(centres, key), radius_m, inclusive=True
    )
    km = F.round(col("metres") / 1000, 2).alias("km")
    return nearby_stops.join(departures, "near_stop").select(
        key, "near_stop", "line_code", "near_name", km
    )


def find_nearby_served_stops(
    points: DataFrame,
    stop_edges: DataFrame,
    registry: DataFrame,
    radius_m: float = NEAR_RADIUS_M,
) -> DataFrame:
    """Join each point (lon, lat) to every served stop within ``radius_m``, with the ``line_codes`` serving it."""
    endpoints = stop_edges.select(
        explode(array("from_stop", "to_stop")).alias("stop_id"), "line_code"
    )
    served_stops = registry.join(
        endpoints.groupBy("stop_id").agg(collect_set("line_code").alias("line_codes")),
        "stop_id",
    )
    nearby_stops = distance_join(
        points,
        as_centres(served_stops, "stop_id", "line_codes"),
        radius_m,
        inclusive=True,
    )
    return nearby_stops.select("lon", "lat", "stop_id", "line_codes", "metres")


def summarize_nearby_transit(points: DataFrame, nearby_stops: DataFrame) -> DataFrame:
    """Aggregate ``find_nearby_served_stops`` per point. Points with no nearby stops are kept, with empty arrays."""
    by_point = nearby_stops.unionByName(points, allowMissingColumns=True).groupBy(
        "lon", "lat"
    )
    stop_ids = sort_array(collect_set("stop_id"))
    line_codes = sort_array(array_distinct(flatten(collect_list("line_codes"))))
    return by_point.agg(
        stop_ids.alias("stop_ids"),
        line_codes.alias("line_codes"),
        size(stop_ids).cast("long").alias("stop_count"),
        size(line_codes).cast("long").alias("line_count"),
        F.round(F.min("metres") / 1000, 2).alias("nearest_km"),
    )


def find_origin_successors(
    endpoints: DataFrame, stop_edges: DataFrame, registry: DataFrame
) -> DataFrame:
    """Find the stops that follow each route's origin on any line, flagging those that follow it on the route itself."""
    edges = stop_edges.select(
        "line_code",
        "direction",
        col("from_stop").alias("origin_stop"),
        col("to_stop").alias("next_stop"),
    )
    successors = edges.groupBy("origin_stop", "next_stop").agg(
        count("*").alias("edge_count")
    )
    stop_names = registry.select(
        col("stop_id").alias("next_stop"), col("stop_name").alias("next_name")
    )
    origins = endpoints.select(*ROUTE, "origin_stop").distinct()
    on_own_route = col("own").isNotNull().alias("on_own_route")
    return (
        origins.join(successors.join(stop_names, "next_stop"), "origin_stop")
        .join(edges.withColumn("own", lit(True)), edges.columns, "left")
        .select(*origins.columns, "next_stop", "next_name", "edge_count", on_own_route)
    )


def _with_dimension_captions(
    sections: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    column_pairs = [DIMENSIONS[name] for name in dimensions]
    lines = (
        sections.filter(filled("line_code"))
        .select(*LINE_DAY, *(code for code, _ in column_pairs))
        .distinct()
    )
    for code, caption in column_pairs:
        lines = lines.join(
            sections.filter(filled(code, caption)).select(code, caption).distinct(),
            code,
        )
    return lines


def _with_stop_names(stop_edges: DataFrame, registry: DataFrame) -> DataFrame:
    for endpoint in ("from", "to"):
        stop_names = registry.select("stop_id", "stop_name").toDF(
            f"{endpoint}_stop", f"{endpoint}_name"
        )
        stop_edges = stop_edges.join(stop_names, f"{endpoint}_stop")
    return stop_edges
