"""Queries that write parts of the graph to ``out_dir`` and return the stored data.

Queries that accept ``start`` and ``end`` merge that date range into the existing data in ``out_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length, lit, zeroifnull

from stopwise.datasets import Datasets
from stopwise.functions.clock import Day
from stopwise.jobs import graph_store
from stopwise.jobs.graph_store import SHARED_DATASETS, GraphStore, import_graph
from stopwise.operators import pings
from stopwise.operators.graph import build, model
from stopwise.operators.graph.calendar import build_time_tree
from stopwise.operators.graph.model import Graph, Hop
from stopwise.operators.ordering import union_all
from stopwise.workspace import materialize, new_scratch_path

_EDGE_KEY_COLUMNS = ["edge_type", "src_id", "dst_id", "qualifier"]


def position_chain(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store every GPS position as a vertex, linked to the next position for the same vehicle, line and day."""
    # Not materializing the pings keeps them partitioned by vehicle and slot, so neither table reshuffles them.
    processed_pings = Datasets.in_folder(spark, data_dir).processed_pings
    chain = pings.build_position_chain(processed_pings)
    stored_graph = _open_graph_store(spark, out_dir).replace(
        build.build_position_graph(processed_pings, chain)
    )
    return stored_graph.edges["MOVES_TO"].select(*chain.columns)


def calendar_tree(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, depth: str = "Hour"
) -> DataFrame:
    """Store the years, months, days and hours that the line feed spans, each linked to its parent and successor."""
    tree = materialize(
        build_time_tree(Datasets.in_folder(spark, data_dir).feed("bus_lines"), depth),
        "calendar",
    )
    _open_graph_store(spark, out_dir).merge(build.build_calendar_graph(tree, depth))
    return tree


def moved_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges between consecutive stop events of a vehicle on one line, at most twenty minutes apart."""
    return Datasets.in_folder(spark, data_dir).moved_to_edges


def graph_vertices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Import lines, stops, directions, scheduled trips, vehicles, stop events and the calendar as vertices."""
    data = Datasets.in_folder(spark, data_dir, start, end, keep=["stop_events"])
    return graph_store.import_vertices(
        data, _open_graph_store(spark, out_dir)
    ).all_vertices()


def graph_network_edges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Import the vertices, then the edges that describe the network and its timetable."""
    data = Datasets.in_folder(
        spark, data_dir, start, end, keep=["tracks", "route_endpoints"]
    )
    return (
        import_graph(data, _open_graph_store(spark, out_dir), [graph_store.NETWORK])
        .all_edges()
        .select(*_EDGE_KEY_COLUMNS)
    )


def graph_event_edges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Import the vertices, then the edges that link each stop event to its time, location and vehicle."""
    data = Datasets.in_folder(spark, data_dir, start, end, keep=SHARED_DATASETS)
    return (
        import_graph(data, _open_graph_store(spark, out_dir), [graph_store.EVENTS])
        .all_edges()
        .select(*_EDGE_KEY_COLUMNS)
    )


def graph_map_edges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Import zones, places and operators, then the zone, terminal, walking and stop event edges of the stops."""
    data = Datasets.in_folder(
        spark,
        data_dir,
        start,
        end,
        keep=["stop_events", "stop_zones", "located_places"],
    )
    return (
        graph_store.import_map(data, _open_graph_store(spark, out_dir))
        .all_edges()
        .drop("qualifier")
    )


def export_graph_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the graph as CSV for a bulk loader, and return per-dataset statistics from the exported files."""
    exported_graph = graph_store.export_graph(
        _build_full_graph(spark, data_dir), out_dir or new_scratch_path(spark, "export")
    )

    def count_characters(*columns: str) -> Column:
        return sum(zeroifnull(length(column)) for column in columns)

    vertices = exported_graph.all_vertices().select(
        lit("vertex"), "label", "vertex_id", count_characters("vertex_id", "caption")
    )
    edges = exported_graph.all_edges().select(
        lit("edge"), "edge_type", "src_id", count_characters(*_EDGE_KEY_COLUMNS[1:])
    )
    return (
        vertices.union(edges)
        .toDF("kind", "dataset", "id", "characters")
        .groupBy("kind", "dataset")
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
            F.sum("characters").alias("text_chars"),
        )
    )


def graph_detach_delete(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deletions: Sequence[str] = ("StopEvent", "MOVED_TO"),
) -> DataFrame:
    """For each label or edge type in ``deletions``, store a copy of the graph without it and compare row counts."""
    out_dir = out_dir or new_scratch_path(spark, "deletions")
    graph = GraphStore(spark, f"{out_dir}/whole").replace(
        _build_full_graph(spark, data_dir)
    )
    counts_before = model.count_table_rows(graph).withColumnRenamed(
        "row_count", "rows_before"
    )

    def delete_and_compare(name: str) -> DataFrame:
        target = {"label": name} if name in graph.vertices else {"edge_type": name}
        remaining_graph = GraphStore(spark, f"{out_dir}/without_{name}").replace(
            model.detach_delete(graph, **target)
        )
        row_counts = counts_before.join(
            model.count_table_rows(remaining_graph), ["kind", "dataset"], "left"
        )
        rows_after = zeroifnull("row_count").alias("rows_after")
        return row_counts.select(
            lit(name).alias("deletion"), *counts_before.columns, rows_after
        )

    return union_all([delete_and_compare(name) for name in deletions])


def graph_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices per label and year, with totals."""
    data = Datasets.in_folder(spark, data_dir, keep=["stop_events"])
    return model.count_vertices_by_year(Graph(graph_store.build_core_vertices(data)))


def graph_gaps(
    spark: SparkSession, data_dir: str, start: Day | None = None, end: Day | None = None
) -> DataFrame:
    """Find missing edges: inactive lines, directions without endpoints or trips, isolated stops, unscheduled buses."""
    data = Datasets.in_folder(
        spark,
        data_dir,
        start,
        end,
        keep=["tracks", "route_endpoints", "scheduled_trips"],
    )
    vertices = graph_store.build_core_vertices(data)
    return model.find_missing_edges(
        Graph(vertices, graph_store.network_edges(data, vertices)), build.EXPECTED_EDGES
    )


def line_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's destination stops, whether it also starts there, and how many other lines start there."""
    data = Datasets.in_folder(spark, data_dir, keep=["route_endpoints"])
    vertices = build.build_entity_vertices(
        Line=data.daily_lines,
        BusStop=data.stop_registry,
        Direction=data.route_endpoints,
    )
    graph = Graph(
        vertices,
        build.build_direction_edges(data.route_endpoints, data.line_stops, vertices),
    )

    def get_line_stop_pairs(edge_type: str) -> DataFrame:
        matches = model.expand(
            graph,
            "BusStop",
            [Hop(edge_type, backward=True), Hop("HAS_TRIP", backward=True)],
        )
        return matches.select(
            col("id_2").alias("line_code"), col("id_0").alias("stop_id")
        ).distinct()

    origins = get_line_stop_pairs("STARTS_ON_POINT")
    origin_counts = origins.groupBy("stop_id").agg(count("*").alias("starting"))
    destinations = get_line_stop_pairs("ENDS_ON_POINT").join(
        origins.withColumn("own", lit(1)), origins.columns, "left"
    )
    return destinations.join(origin_counts, "stop_id", "left").select(
        "line_code",
        "stop_id",
        col("own").isNotNull().alias("turns_here"),
        (zeroifnull("starting") - zeroifnull("own")).alias("other_lines"),
    )


def _open_graph_store(spark: SparkSession, out_dir: str | None) -> GraphStore:
    return GraphStore(spark, out_dir or new_scratch_path(spark, "graph"))


def _build_full_graph(spark: SparkSession, data_dir: str) -> Graph:
    data = Datasets.in_folder(
        spark, data_dir, keep=[*SHARED_DATASETS, "vehicle_registry"]
    )
    vertices = graph_store.build_core_vertices(data)
    return Graph(
        vertices,
        graph_store.network_edges(data, vertices)
        | graph_store.event_edges(data, vertices),
    )
