"""Queries on bus traffic at stops: visits, headways, network usage and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from stopwise.datasets import NETWORK_VISIT_DEPENDENCIES, Datasets
from stopwise.functions.clock import Day
from stopwise.operators import statistics, traffic
from stopwise.sources.delimited import write_and_read_csv
from stopwise.sources.parquet import read_days, write_partitioned
from stopwise.workspace import new_scratch_path


def stop_visits_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per bus stop, hour, line and direction, and include the total for the direction."""
    return traffic.count_stop_visits_by_hour(
        Datasets.in_folder(spark, data_dir).for_matching().stop_visits
    )


def stop_heat_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a daily heat map of distinct buses per stop, and write it as CSV partitioned by year."""
    data = Datasets.in_folder(spark, data_dir, keep=NETWORK_VISIT_DEPENDENCIES)
    vehicle_counts = traffic.build_stop_heat_map(data.stop_visits, data.stop_registry)
    heat_map = statistics.compute_heat_map_weights(
        vehicle_counts, "vehicles", ["service_date"]
    ).withColumn("year", year("service_date"))
    return write_and_read_csv(
        heat_map, out_dir or new_scratch_path(spark, "heat-map"), partition_by=["year"]
    ).drop("year")


def route_activity(
    spark: SparkSession, data_dir: str, origin_only: bool = False
) -> DataFrame:
    """Compute the hourly traffic of all lines at the stops along each line, or only at its origins."""
    data = Datasets.in_folder(spark, data_dir, keep=NETWORK_VISIT_DEPENDENCIES)
    return traffic.compute_route_activity(
        data.stop_visits, data.route_paths, origin_only
    )


def stop_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bus stops that have no matched visits or lie outside all neighbourhoods or sections."""
    data = Datasets.in_folder(spark, data_dir, keep=NETWORK_VISIT_DEPENDENCIES)
    return traffic.find_coverage_gaps(
        data.stop_registry, data.stop_visits, data.stop_zones
    )


def bus_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways and count bunched arrivals per stop and direction."""
    return traffic.bus_bunching(
        traffic.sessionize_stop_visits(
            Datasets.in_folder(spark, data_dir).for_matching().stop_visits
        )
    )


def stop_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell times per stop and hour."""
    return traffic.compute_dwell_times(
        traffic.sessionize_stop_visits(
            Datasets.in_folder(spark, data_dir).for_matching().stop_visits
        )
    )


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed travel times per network segment and hour."""
    data = Datasets.in_folder(spark, data_dir).for_matching()
    return traffic.segment_travel_times(
        traffic.sessionize_stop_visits(data.stop_visits), data.active_segments
    )


def segment_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buses and lines that used each network segment per day."""
    data = Datasets.in_folder(spark, data_dir).for_matching()
    return traffic.compute_segment_usage(data.stop_visits, data.active_segments)


def approx_stop_vehicles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Store a sketch of distinct buses per stop and day, and estimate monthly and yearly counts from all stored days."""
    path = out_dir or new_scratch_path(spark, "sketches")
    visits = Datasets.in_folder(spark, data_dir, start, end).for_matching().stop_visits
    sketches = traffic.build_daily_vehicle_sketches(visits)
    write_partitioned(sketches, path)
    return traffic.estimate_vehicles_per_period(
        read_days(spark, path, schema=sketches.schema)
    )
