"""Scheduled vehicle trips derived from the timetables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    desc_nulls_first,
    lag,
    lit,
    nullif,
    substring,
)

from stopwise.functions.clock import scheduled_minute_of_day, is_valid_scheduled_time
from stopwise.functions.columns import filled
from stopwise.operators.network import LINE_DAY, ROUTE
from stopwise.operators.ordering import (
    with_group_totals,
    with_previous,
    with_row_number,
)

TRIP_KEY = [*ROUTE, "vehicle", "block_code", "start_time", "start_stop"]

_DUTY = ["vehicle", "block_code", *LINE_DAY]


def build_timetable_legs(vehicle_timetable: DataFrame) -> DataFrame:
    """Pair each of a vehicle's stop times with its next one on the same day, line and block.

    Stop times are ordered by time, then stop, with null stops last. The final stop time starts a leg
    whose end columns are null.
    """
    valid_rows = vehicle_timetable.filter(
        filled("line_code", "block_code", "vehicle")
        & is_valid_scheduled_time("due_time")
    )
    stop_times = valid_rows.select(
        *_DUTY,
        col("due_time").alias("start_time"),
        nullif("stop_id", lit("")).alias("start_stop"),
    ).distinct()
    descending_order = [desc("start_time"), desc_nulls_first("start_stop")]
    end_cols = {"end_time": "start_time", "end_stop": "start_stop"}
    return with_previous(
        stop_times, _DUTY, descending_order, _hour("start_time"), end_cols
    )


def number_legs(legs: DataFrame) -> DataFrame:
    """Number the legs of each block from 1 and add their duration in ``minutes``. Reads its input twice."""
    order_by = ["start_time", asc_nulls_last("start_stop")]
    return with_row_number(legs, _DUTY, order_by, "leg_no", _hour("start_time")).select(
        *LINE_DAY,
        "block_code",
        "vehicle",
        col("leg_no").cast("int"),
        "start_time",
        "start_stop",
        "end_time",
        "end_stop",
        (
            scheduled_minute_of_day("end_time") - scheduled_minute_of_day("start_time")
        ).alias("minutes"),
    )


def scheduled_trips(legs: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return the legs that run from a direction's origin to its destination, tagged with that direction.

    Legs only connect consecutive stop times, so runs with an intermediate timing point are excluded.
    Trips never cross midnight.
    """
    route_endpoints = endpoints.select(
        *ROUTE,
        col("origin_stop").alias("start_stop"),
        col("destination_stop").alias("end_stop"),
    ).distinct()
    return legs.join(route_endpoints, [*LINE_DAY, "start_stop", "end_stop"]).select(
        *TRIP_KEY, "end_time", "end_stop"
    )


def number_vehicle_trips(trips: DataFrame) -> DataFrame:
    """Number each vehicle's trips on a line and day in time order. Reads its input twice."""
    order_by = ["start_time", "end_time", "direction", "block_code", "start_stop"]
    numbered = with_row_number(
        trips, ["vehicle", *LINE_DAY], order_by, "trip_no", _hour("start_time")
    )
    return numbered.withColumn("trip_no", col("trip_no").cast("int")).select(
        *LINE_DAY,
        "vehicle",
        "trip_no",
        "direction",
        "block_code",
        "start_time",
        "end_time",
        "start_stop",
        "end_stop",
    )


def count_trips_per_vehicle(trips: DataFrame) -> DataFrame:
    """Count scheduled ``trips`` per day, line, direction and vehicle."""
    return trips.groupBy(*ROUTE, "vehicle").agg(count("*").alias("trips"))


def summarize_scheduled_fleet(trips: DataFrame) -> DataFrame:
    """Return ``count_trips_per_vehicle`` with the number of vehicles scheduled for each direction and day."""
    return with_group_totals(
        count_trips_per_vehicle(trips), ROUTE, direction_vehicles=count("*")
    )


def summarize_published_service(line_timetable: DataFrame) -> DataFrame:
    """Summarize distinct published departures and their headways per file date, line, day type and stop."""
    group_cols = [*LINE_DAY, "day_code", "stop_id"]
    valid_rows = line_timetable.filter(
        filled("line_code", "day_code", "stop_id") & is_valid_scheduled_time("due_time")
    )
    # Each window partition has at most 1,440 rows, one per minute of the day.
    departures = valid_rows.select(*group_cols, "due_time").distinct()
    previous_time = lag("due_time").over(
        Window.partitionBy(*group_cols).orderBy("due_time")
    )
    headways = departures.withColumn(
        "wait",
        scheduled_minute_of_day("due_time") - scheduled_minute_of_day(previous_time),
    )
    return headways.groupBy(*group_cols).agg(
        count("*").alias("departures"),
        F.min("due_time").alias("first_time"),
        F.max("due_time").alias("last_time"),
        avg("wait").alias("mean_wait_minutes"),
        F.max("wait").alias("longest_wait_minutes"),
    )


def _hour(time_col: str) -> Column:
    return substring(time_col, 1, 2)
