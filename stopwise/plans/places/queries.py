"""Queries that match bus stops to containing or nearby zones, terminals and health units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stopwise.datasets import Datasets
from stopwise.jobs.graph_store import GraphStore
from stopwise.jobs.map_layers import link_stops_to_zones
from stopwise.operators import labels, places, visits
from stopwise.operators.ordering import union_all
from stopwise.sources.delimited import write_and_read_csv, write_csv
from stopwise.sources.parquet import read_table
from stopwise.workspace import materialize, new_scratch_path


def stop_zones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match every bus stop to its neighbourhood and section, and store the matches as graph edges."""
    data = Datasets.in_folder(spark, data_dir)
    store = GraphStore(spark, out_dir or new_scratch_path(spark, "graph"))
    return link_stops_to_zones(data.stop_registry, data.parsed_zones, store)


def repair_section_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each place's section name with the official name when there is exactly one match."""
    official_names = (
        read_table(spark, data_dir, "zones")
        .filter(col("kind") == "section")
        .select("zone_name")
    )
    stored_names = read_table(spark, data_dir, "places").select(
        "place_id", col("section_name").alias("stored_name")
    )
    return labels.repair_labels(stored_names, "stored_name", official_names)


def terminal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match bus stops to the terminals mentioned in their names."""
    data = Datasets.in_folder(spark, data_dir)
    return places.link_terminals(data.stop_registry, data.table("places"))


def walk_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (bus stop, health unit) pairs that are less than two kilometres apart."""
    return Datasets.in_folder(spark, data_dir).walk_edges


def stops_at_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (stop event, bus stop) pairs that are at most ten metres apart, regardless of line."""
    data = Datasets.in_folder(spark, data_dir)
    return visits.build_stops_at_edges(data.stop_events, data.stop_registry)


def neighbourhood_distances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each health unit's distance to the bus stops in its neighbourhood, and write the nearest as CSV."""
    data = Datasets.in_folder(spark, data_dir, keep=["located_stops", "health_units"])
    distances = materialize(
        places.mark_nearest_stop_in_zone(data.located_stops, data.health_units),
        "distances",
    )
    write_csv(
        distances.filter("is_nearest").drop("is_nearest"),
        out_dir or new_scratch_path(spark, "nearest-stops"),
        sep=";",
    )
    return distances


def nearest_health_unit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the nearest health unit by straight-line distance as CSV, per stop name and per (section, stop name)."""
    data = Datasets.in_folder(spark, data_dir, keep=["located_stops", "health_units"])
    stops = data.located_stops.dropna(subset=["stop_name", "neighbourhood_id"])
    units = data.health_units.dropna(subset=["neighbourhood_id"])
    nearest = places.find_nearest_poi(
        stops.select("stop_id", "stop_name", "section_id", "lon", "lat"), units
    )
    nearest = materialize(nearest, "nearest")
    scopes = {"name": ["stop_name"], "section_and_name": ["section_id", "stop_name"]}
    nearest_per_scope = [
        places.select_nearest_per_group(nearest, keys).withColumn("scope", lit(scope))
        for scope, keys in scopes.items()
    ]
    report = union_all(nearest_per_scope).select(
        "scope", "stop_id", "place_id", "stop_name", "metres"
    )
    return write_and_read_csv(
        report, out_dir or new_scratch_path(spark, "nearest-units"), sep=";"
    )
