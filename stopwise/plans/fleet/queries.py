"""Queries on fleet size, ping frequency, speed and their changes over time.

Every track starts with a stop event, so queries that only depend on the presence of a vehicle
read the typed pings and skip computing speeds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_last

from stopwise.datasets import Datasets
from stopwise.functions.clock import Day
from stopwise.functions.geo import within_radius
from stopwise.operators import fleet, pings, places
from stopwise.operators.ordering import mark_top_k
from stopwise.sources.delimited import write_and_read_csv
from stopwise.workspace import materialize, new_scratch_path

# The first Thursday of May in two successive years.
DAY_BEFORE, DAY_AFTER = "2019-05-02", "2020-05-07"


def ping_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each daily GPS file by outcome: valid, from another day, or rejected (by reason)."""
    validated_pings = pings.validate_pings(
        Datasets.in_folder(spark, data_dir).feed("gps_pings")
    )
    return pings.summarize_ping_quality(validated_pings)


def pings_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings per vehicle, line and day, flagging each day's top ten and bottom ten."""
    data = Datasets.in_folder(spark, data_dir)
    ping_counts = fleet.count_pings_per_vehicle(
        data.valid_pings, data.table("bus_lines")
    )
    flag_orderings = {"in_top10": [desc("ping_times")], "in_bottom10": ["ping_times"]}
    return mark_top_k(
        ping_counts, ["line_code", "vehicle"], flag_orderings, 10, ["service_date"]
    )


def vehicle_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions and time gaps, newest first, for the vehicles with the most and fewest pings each day."""
    data = Datasets.in_folder(spark, data_dir, keep=["valid_pings"])
    lines = data.table("bus_lines")
    extremes = fleet.find_ping_count_extremes(
        fleet.count_pings_per_vehicle(data.valid_pings, lines)
    )
    return fleet.build_vehicle_trace(
        data.valid_pings, lines, materialize(extremes, "extremes")
    ).select(
        "service_date",
        "extreme",
        "recency",
        "line_code",
        "line_name",
        "vehicle",
        "ts",
        "lat",
        "lon",
        "gap_s",
    )


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the active vehicle count and the speed between stop events for each day."""
    data = Datasets.in_folder(spark, data_dir)
    return fleet.summarize_fleet(data.tracks, data.moved_to_edges)


def motion_by_hour(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] | None = None,
    months: Sequence[int] | None = None,
    days: Sequence[int] | None = None,
    hours: Sequence[int] | None = None,
    lines: Sequence[str] | None = None,
    centre: tuple[float, float] | None = None,
    km: float = 0.5,
) -> DataFrame:
    """Summarize each line's speed by hour of day, optionally filtered by time, line and distance from ``centre``.

    ``centre`` is a (longitude, latitude) pair. A ping keeps its speed even if the previous ping is filtered out.
    """
    filtered_pings = pings.filter_time_slice(
        Datasets.in_folder(spark, data_dir).processed_pings,
        years,
        months,
        days,
        hours,
        lines,
    )
    return fleet.summarize_motion_by_hour(
        filtered_pings.filter(within_radius("lon", "lat", centre, km))
        if centre
        else filtered_pings
    )


def vehicles_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active vehicles per line and day, flagging each day's top ten lines."""
    vehicle_counts = fleet.count_vehicles_per_line(
        Datasets.in_folder(spark, data_dir).tracks
    )
    return mark_top_k(
        vehicle_counts,
        ["line_code"],
        {"in_top10": [desc("vehicles")]},
        10,
        ["service_date"],
    )


def fleet_change(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    before: Day = DAY_BEFORE,
    after: Day = DAY_AFTER,
) -> DataFrame:
    """Write the change in fleet size of each line with at least five vehicles as CSV, largest decrease first."""
    data = Datasets.in_folder(spark, data_dir).on_days(before, after)
    changes = materialize(fleet.fleet_change(data.tracks, before, after), "change")
    sorted_changes = changes.orderBy(desc_nulls_last("vehicles_lost"), "line_code")
    return write_and_read_csv(
        sorted_changes, out_dir or new_scratch_path(spark, "fleet-change")
    )


def neighbourhood_fleet_change(
    spark: SparkSession, data_dir: str, before: Day = DAY_BEFORE, after: Day = DAY_AFTER
) -> DataFrame:
    """Compare the number of buses with a stop event in each neighbourhood between two days."""
    data = Datasets.in_folder(spark, data_dir).on_days(before, after)
    neighbourhoods = data.parsed_zones.filter(col("kind") == "neighbourhood")
    return fleet.compare_fleet_by_zone(data.stop_events, neighbourhoods, before, after)


def stop_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stop events per vehicle, line and day, and include the daily total."""
    return fleet.count_stop_events(Datasets.in_folder(spark, data_dir).stop_events)


def terminal_area_traffic(
    spark: SparkSession, data_dir: str, radius_m: float = fleet.AREA_RADIUS_M
) -> DataFrame:
    """Compute the hourly bus count and mean speed around each terminal."""
    data = Datasets.in_folder(spark, data_dir)
    terminals = places.parse_places(data.table("places"), places.TERMINAL)
    return fleet.area_traffic(data.moved_to_edges, terminals, "place_id", radius_m)


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile speed of each line by hour of day."""
    return fleet.approx_speed_quantiles(
        Datasets.in_folder(spark, data_dir).processed_pings
    )
