"""Queries for scheduled trips, observed trips and schedule adherence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stopwise.datasets import TRIP_DEPENDENCIES, Datasets
from stopwise.functions.clock import Day
from stopwise.operators import fleet, pings, timetable, trips, visits
from stopwise.sources.delimited import write_csv


def schedule_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled trips, numbered chronologically per vehicle, line and day."""
    return timetable.number_vehicle_trips(
        Datasets.in_folder(spark, data_dir).scheduled_trips
    )


def scheduled_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled trips per vehicle and direction, and the vehicles serving each direction."""
    return timetable.summarize_scheduled_fleet(
        Datasets.in_folder(spark, data_dir).scheduled_trips
    )


def published_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published first departure, last departure and headways per line, stop and day type."""
    return timetable.summarize_published_service(
        Datasets.in_folder(spark, data_dir).feed("line_timetable")
    )


def events_in_trips(
    spark: SparkSession, data_dir: str, slack_s: int = visits.TRIP_SLACK_SECONDS
) -> DataFrame:
    """Count stop events in the time window around each scheduled trip. A trip with no events did not run."""
    datasets = Datasets.in_folder(spark, data_dir)
    return visits.count_events_per_trip(
        datasets.stop_events, datasets.scheduled_trips, slack_s
    )


def observed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return origin-to-destination trips inferred from pings, with their duration, distance and speed."""
    return (
        Datasets.in_folder(spark, data_dir, keep=TRIP_DEPENDENCIES)
        .for_matching()
        .observed_trips
    )


def fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop events of the fastest trip per direction and hour."""
    datasets = Datasets.in_folder(
        spark, data_dir, keep=TRIP_DEPENDENCIES
    ).for_matching()
    return trips.fastest_paths(
        datasets.end_visits, datasets.route_endpoints, datasets.moves_to_match
    )


def schedule_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed trip's arrival deviation from the nearest scheduled time."""
    datasets = Datasets.in_folder(
        spark, data_dir, keep=TRIP_DEPENDENCIES
    ).for_matching()
    return trips.schedule_adherence(datasets.observed_trips, datasets.scheduled_trips)


def vehicle_day_report(
    spark: SparkSession,
    data_dir: str,
    lines: Sequence[str] | None = None,
    vehicles: Sequence[str] | None = None,
    start: Day | None = None,
    end: Day | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Summarize pings, distance, stop visits, and scheduled and observed trips for the given lines, vehicles or days.

    Only the pings required by the filters are processed. If ``out_dir`` is set, the matching pings, scheduled
    trips and observed trips are also exported there as CSV, sorted by time.
    """
    datasets = Datasets.in_folder(
        spark, data_dir, start, end, keep=[*TRIP_DEPENDENCIES, "stop_events"]
    ).narrowed(lines, vehicles)
    table_names = (
        "processed_pings",
        "stop_visits",
        "scheduled_trips",
        "observed_trips",
    )
    filtered_dfs = {
        name: pings.filter_tracks(getattr(datasets, name), lines, vehicles)
        for name in table_names
    }
    if out_dir:
        time_cols = {
            "processed_pings": "ts",
            "scheduled_trips": "start_time",
            "observed_trips": "start_ts",
        }
        for name, time_col in time_cols.items():
            write_csv(
                filtered_dfs[name].orderBy(
                    "service_date", time_col, "line_code", "vehicle"
                ),
                f"{out_dir}/{name}",
            )
    return fleet.vehicle_days(*filtered_dfs.values())
