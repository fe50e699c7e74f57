"""Queries on network distances to health units and travel times by bus."""

from __future__ import annotations

from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.datasets import NETWORK_VISIT_DEPENDENCIES, Datasets
from stopwise.functions.clock import timestamp_at_second, seconds_between
from stopwise.operators import traffic
from stopwise.operators.graph import paths, snapshots
from stopwise.operators.ordering import top_k, with_single_row
from stopwise.sources.delimited import write_and_read_csv
from stopwise.workspace import new_scratch_path

_LOCATION_TABLES = ["located_stops", "health_units", "walk_edges"]


def network_distances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    directed: bool = False,
) -> DataFrame:
    """Write the shortest ride-and-walk distance from each bus stop to every health unit in its section as CSV."""
    distances = paths.compute_network_distance(
        *_get_routing_inputs(
            Datasets.in_folder(spark, data_dir, keep=_LOCATION_TABLES)
        ),
        directed,
    )
    return write_and_read_csv(
        distances, out_dir or new_scratch_path(spark, "network-distances"), sep=";"
    )


def nearest_unit_by_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    directed: bool = False,
) -> DataFrame:
    """Find each bus stop's nearest health unit in its section by network distance, and write the result as CSV."""
    data = Datasets.in_folder(spark, data_dir, keep=_LOCATION_TABLES)
    nearest = paths.find_nearest_poi_by_network(*_get_routing_inputs(data), directed)
    units = data.health_units.select("place_id", "place_name")
    nearest_with_names = nearest.join(data.located_stops, "stop_id").join(
        units, "place_id"
    )
    report = nearest_with_names.select(
        "stop_id",
        "place_id",
        "stop_name",
        "section_name",
        "neighbourhood",
        "place_name",
        "metres",
    )
    return write_and_read_csv(
        report, out_dir or new_scratch_path(spark, "nearest-units"), sep=";"
    )


def health_access_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest health unit by observed travel time for each bus stop and hour."""
    data = Datasets.in_folder(spark, data_dir)
    travel_times = traffic.segment_travel_times(
        traffic.sessionize_stop_visits(data.stop_visits), data.active_segments
    )
    return paths.find_nearest_places_by_time(
        travel_times.withColumnRenamed("median_s", "seconds"),
        data.walk_edges,
        list(snapshots.HOUR),
    )


def _get_routing_inputs(
    data: Datasets,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return data.located_stops, data.health_units, data.next_stop_edges, data.walk_edges
