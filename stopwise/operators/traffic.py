"""Bus stop traffic metrics computed from matched stop visits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    inline,
    lag,
    lit,
    percentile,
    struct,
    when,
)

from stopwise.functions.clock import seconds_between
from stopwise.operators.moves import MAX_GAP_SECONDS
from stopwise.operators.network import LINE_DAY, ROUTE
from stopwise.operators.ordering import with_group_totals, with_previous
from stopwise.operators.pings import PING_KEY
from stopwise.operators.statistics import column_quantile
from stopwise.workspace import materialize

ARRIVAL_GAP_SECONDS = 300
BUNCHING_THRESHOLD_RATIO = 0.25

# A sketch has 2 ** 14 registers: at most 16 KB, with a standard error of 0.8%.
SKETCH_BITS = 14

_ROUTE_STOP = [*ROUTE, "stop_id"]


def count_stop_visits_by_hour(visits: DataFrame) -> DataFrame:
    """Count visits per day, hour, line, direction and stop, and add the total across the direction's stops."""
    group_cols = ["service_date", "hour_of_day", "line_code", "direction"]
    visit_counts = materialize(
        visits.groupBy(*group_cols, "stop_id").agg(count("*").alias("visits")),
        "visit-counts",
    )
    return with_group_totals(visit_counts, group_cols, direction_visits=F.sum("visits"))


def compute_stop_traffic(visits: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count distinct ``vehicles`` and events per group and stop. An event matched to two directions counts once."""
    events = visits.select(*group_cols, "stop_id", *PING_KEY).distinct()
    return events.groupBy(*group_cols, "stop_id").agg(
        count_distinct("vehicle").alias("vehicles"), count("*").alias("event_count")
    )


def build_stop_heat_map(visits: DataFrame, registry: DataFrame) -> DataFrame:
    """Count distinct vehicles per day and visited stop, and add the stop's name and coordinates."""
    vehicle_counts = visits.groupBy("service_date", "stop_id").agg(
        count_distinct("vehicle").alias("vehicles")
    )
    return vehicle_counts.join(registry, "stop_id").select(
        "service_date", "stop_id", "stop_name", "lat", "lon", "vehicles"
    )


def compute_route_activity(
    visits: DataFrame, paths: DataFrame, origin_only: bool = False
) -> DataFrame:
    """Compute hourly traffic from all lines at every stop on each line's contiguous routes."""
    stops = paths.groupBy(*LINE_DAY, "stop_id").agg(
        bool_or(col("step") == 0).alias("is_origin")
    )
    if origin_only:
        stops = stops.filter("is_origin")
    traffic = stops.join(
        compute_stop_traffic(visits, ["service_date", "hour_of_day"]),
        ["service_date", "stop_id"],
    )
    return traffic.select(
        *LINE_DAY, "stop_id", "hour_of_day", "is_origin", "vehicles", "event_count"
    )


def compute_segment_usage(visits: DataFrame, segments: DataFrame) -> DataFrame:
    """Count the distinct vehicles and lines using each segment per day, based on visits to its first stop."""
    departures = visits.select(
        *ROUTE, col("stop_id").alias("from_stop"), "vehicle"
    ).distinct()
    distinct_segments = segments.select(*ROUTE, "from_stop", "to_stop").distinct()
    return (
        departures.join(distinct_segments, [*ROUTE, "from_stop"])
        .groupBy("service_date", "from_stop", "to_stop")
        .agg(
            count_distinct("vehicle").alias("vehicles"),
            count_distinct("line_code").alias("line_count"),
        )
    )


def find_coverage_gaps(
    registry: DataFrame, visits: DataFrame, stop_zones: DataFrame
) -> DataFrame:
    """Return one row per stop and coverage ``gap``: no visits, no neighbourhood or no section."""
    visited_stops = visits.select("stop_id").distinct().withColumn("visited", lit(True))
    gap_cols = {
        "no_visit": "visited",
        "no_neighbourhood": "neighbourhood_id",
        "no_section": "section_id",
    }
    gaps = array_compact(
        array(*(when(col(column).isNull(), gap) for gap, column in gap_cols.items()))
    )
    enriched_stops = registry.join(visited_stops, "stop_id", "left").join(
        stop_zones, "stop_id", "left"
    )
    return enriched_stops.select("stop_id", explode(gaps).alias("gap"), "stop_name")


def sessionize_stop_visits(
    visits: DataFrame, session_gap_s: int = ARRIVAL_GAP_SECONDS
) -> DataFrame:
    """Return one row per session of a vehicle at a stop, with its first (``ts``) and last (``left_ts``) visit times.

    A visit more than ``session_gap_s`` after the vehicle's previous visit to that stop starts a new session.
    """
    visit_window = Window.partitionBy("vehicle", *_ROUTE_STOP).orderBy("ts")
    is_same_session = (
        seconds_between(lag("ts").over(visit_window), "ts") <= session_gap_s
    )
    # Shuffle a vehicle's timestamps at a stop as one row. Each set is bounded by the 86,400 seconds in a day.
    return (
        visits.groupBy("vehicle", *_ROUTE_STOP)
        .agg(collect_set("ts").alias("times"))
        .select(*_ROUTE_STOP, "vehicle", explode("times").alias("ts"))
        .withColumn("begins", ~is_same_session.eqNullSafe(True))
        .withColumn(
            "stay",
            count_if("begins").over(
                visit_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*_ROUTE_STOP, "vehicle", "stay")
        .agg(F.min("ts").alias("ts"), F.max("ts").alias("left_ts"))
        .drop("stay")
    )


def compute_dwell_times(arrivals: DataFrame) -> DataFrame:
    """Compute the session count and the mean and max dwell time in seconds per day, stop and arrival hour."""
    dwell_s = seconds_between("ts", "left_ts")
    return arrivals.groupBy(
        "service_date", "stop_id", hour("ts").alias("hour_of_day")
    ).agg(
        count("*").alias("stays"),
        avg(dwell_s).alias("mean_dwell_s"),
        F.max(dwell_s).alias("max_dwell_s"),
    )


def segment_travel_times(
    arrivals: DataFrame, segments: DataFrame, max_gap_s: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Summarize departure-to-arrival travel times per day, departure hour and segment.

    A run is a pair of consecutive stop sessions of a vehicle at the two ends of a segment in its direction,
    more than 0 and at most ``max_gap_s`` seconds apart.
    """
    lag_cols = {"from_stop": "stop_id", "departed_ts": "left_ts"}
    runs = (
        with_previous(
            arrivals, ["vehicle", *ROUTE], ["ts", "stop_id"], hour("ts"), lag_cols
        )
        .withColumns(
            {"to_stop": col("stop_id"), "seconds": seconds_between("departed_ts", "ts")}
        )
        .filter(col("seconds").between(1, max_gap_s))
        .join(segments, [*ROUTE, "from_stop", "to_stop"], "left_semi")
    )
    group_cols = ["service_date", "hour_of_day", "from_stop", "to_stop"]
    runs = materialize(
        runs.withColumn("hour_of_day", hour("departed_ts")).select(
            *group_cols, "seconds"
        ),
        "runs",
    )
    travel_stats = runs.groupBy(group_cols).agg(
        count("*").alias("runs"),
        F.min("seconds").alias("min_travel_s"),
        avg("seconds").alias("mean_travel_s"),
        F.max("seconds").alias("max_travel_s"),
    )
    return travel_stats.join(
        column_quantile(runs, {"median_s": "seconds"}, 0.5, group_cols), group_cols
    )


def bus_bunching(
    arrivals: DataFrame, threshold_ratio: float = BUNCHING_THRESHOLD_RATIO
) -> DataFrame:
    """Compute headway statistics and the number of bunched arrivals per day, line, direction and stop.

    A bus is bunched if it follows a different vehicle by less than ``threshold_ratio`` times the median
    headway. Arrivals are pre-aggregated per second: the first bus in each second follows the last bus at
    the previous timestamp, and the rest have zero headway. This leaves at most 86,400 rows to sort per
    stop, and a few hundred distinct headways for the median, since they sum to less than a day.
    """
    arrivals_per_second = arrivals.groupBy(*_ROUTE_STOP, "ts").agg(
        count("*").alias("buses"),
        F.min("vehicle").alias("first_bus"),
        F.max("vehicle").alias("last_bus"),
    )
    stop_window = Window.partitionBy("stop_id", *ROUTE)
    ordered_window = stop_window.orderBy("ts")
    first_arrival = struct(
        seconds_between(lag("ts").over(ordered_window), "ts").alias("headway_s"),
        (lag("last_bus").over(ordered_window) != col("first_bus")).alias(
            "follows_other"
        ),
        lit(1).cast("long").alias("buses"),
    )
    remaining_arrivals = struct(
        lit(0).cast("long").alias("headway_s"),
        lit(True).alias("follows_other"),
        (col("buses") - 1).alias("buses"),
    )
    headways = (
        arrivals_per_second.withColumn("leading", first_arrival)
        .select(*_ROUTE_STOP, inline(array("leading", remaining_arrivals)))
        .filter(col("buses") > 0)
        .withColumn(
            "median_s", percentile("headway_s", 0.5, col("buses")).over(stop_window)
        )
    )
    is_bunched = col("follows_other") & (
        col("headway_s") < threshold_ratio * col("median_s")
    )
    return headways.groupBy(*_ROUTE_STOP).agg(
        F.sum("buses").alias("arrivals"),
        F.min("headway_s").alias("min_headway_s"),
        F.max("median_s").alias("median_headway_s"),
        F.sum(when(is_bunched, col("buses")).otherwise(0)).alias("bunched"),
    )


def build_daily_vehicle_sketches(
    visits: DataFrame, lg_config_k: int = SKETCH_BITS
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the visiting vehicles per stop and day."""
    return visits.groupBy("service_date", "stop_id").agg(
        hll_sketch_agg("vehicle", lg_config_k).alias("sketch")
    )


def estimate_vehicles_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct vehicles at each stop per month and per year by merging daily sketches."""
    date_str = col("service_date").cast("string")
    period_sketches = sketches.withColumn(
        "period", explode(array(date_str.substr(1, 7), date_str.substr(1, 4)))
    )
    return period_sketches.groupBy("stop_id", "period").agg(
        count("*").alias("visit_days"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("vehicles"),
    )
