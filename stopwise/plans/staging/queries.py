"""Each query writes CSV with headers, partitioned by service date, and returns the stored data.

``start`` and ``end`` limit a run to an inclusive date range. A run overwrites only the partitions for its own dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopwise.datasets import Datasets
from stopwise.functions.clock import Day
from stopwise.operators import timetable
from stopwise.sources.delimited import write_and_read_csv
from stopwise.workspace import new_scratch_path


def daily_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Stage the lines listed on each day, flagging whether any vehicle sent pings for them."""
    return _write_staging_csv(
        Datasets.in_folder(spark, data_dir, start, end).plan("daily_lines"), out_dir
    )


def line_stops(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Stage the bus stops of every direction of the active lines."""
    return _write_staging_csv(
        Datasets.in_folder(spark, data_dir, start, end).line_stops, out_dir
    )


def route_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Stage the segments between consecutive stops of every direction, with their line attributes."""
    return _write_staging_csv(
        Datasets.in_folder(spark, data_dir, start, end).route_segments, out_dir
    )


def route_endpoints(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Stage the origin and destination of every direction of the active lines."""
    return _write_staging_csv(
        Datasets.in_folder(spark, data_dir, start, end).route_endpoints, out_dir
    )


def scheduled_trips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Stage each vehicle's scheduled end-to-end trips, with their direction."""
    return _write_staging_csv(
        Datasets.in_folder(spark, data_dir, start, end).scheduled_trips, out_dir
    )


def stop_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Stage the pings with a speed of at most 15 km/h or no measurable speed."""
    return _write_staging_csv(
        Datasets.in_folder(spark, data_dir, start, end).stop_events, out_dir
    )


def stop_moves(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Stage the duration, distance and mean speed between each vehicle's consecutive stop events."""
    return _write_staging_csv(
        Datasets.in_folder(spark, data_dir, start, end).stop_moves, out_dir
    )


def stop_visits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Stage the stop events during each scheduled trip, matched to the bus stops of its direction within 60 metres."""
    return _write_staging_csv(
        Datasets.in_folder(spark, data_dir, start, end).for_matching().stop_visits,
        out_dir,
    )


def timetable_legs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Stage the legs between consecutive stop times in each vehicle's block, including the open-ended last leg."""
    stop_times = Datasets.in_folder(spark, data_dir, start, end).feed(
        "vehicle_timetable"
    )
    return _write_staging_csv(
        timetable.number_legs(timetable.build_timetable_legs(stop_times)), out_dir
    )


def _write_staging_csv(df: DataFrame, out_dir: str | None) -> DataFrame:
    return write_and_read_csv(
        df,
        out_dir or new_scratch_path(df.sparkSession, "staged"),
        partition_by=["service_date"],
    )
