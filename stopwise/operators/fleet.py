"""Fleet reports: active vehicle counts, reporting frequency and speed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hour,
    lit,
    nullifzero,
    percentile_approx,
    rint,
    struct,
    try_divide,
    when,
)

from stopwise.functions.clock import Day, as_date, seconds_between
from stopwise.functions.hexgrid import HexGrid
from stopwise.operators.hexes import CELL
from stopwise.operators.lines import get_line_names
from stopwise.operators.network import LINE_DAY
from stopwise.operators.ordering import (
    top_k,
    union_all,
    with_group_totals,
    with_row_number,
)
from stopwise.operators.pings import STOPPED, TRACK, time_slot
from stopwise.operators.spatial import as_centres, distance_join
from stopwise.operators.statistics import column_quantile
from stopwise.operators.zones import join_containing_zones
from stopwise.workspace import materialize

AREA_RADIUS_M = 1_500.0
SPEED_QUANTILES = {"p50_kmh": 0.5, "p90_kmh": 0.9, "p99_kmh": 0.99}


def vehicle_registry(events: DataFrame, trips: DataFrame) -> DataFrame:
    """Return every vehicle that has a stop event or a scheduled trip, with the earliest date of either."""

    def to_vehicle_records(df: DataFrame, was_seen: bool) -> DataFrame:
        return df.select(
            "vehicle",
            lit(was_seen).alias("was_seen"),
            lit(not was_seen).alias("was_scheduled"),
            col("service_date").alias("first_date"),
        )

    return merge_vehicle_records(
        to_vehicle_records(events, was_seen=True).unionByName(
            to_vehicle_records(trips, was_seen=False)
        )
    )


def merge_vehicle_records(records: DataFrame) -> DataFrame:
    """Merge records with the vehicle registry schema into one row per vehicle."""
    return records.groupBy("vehicle").agg(
        bool_or("was_seen").alias("was_seen"),
        bool_or("was_scheduled").alias("was_scheduled"),
        F.min("first_date").alias("first_date"),
    )


def count_pings_per_vehicle(pings: DataFrame, lines: DataFrame) -> DataFrame:
    """Count distinct ping timestamps per day, line and vehicle, for lines that appear in ``lines`` on any date."""
    ping_counts = pings.groupBy(*LINE_DAY, "vehicle").agg(
        count_distinct("ts").alias("ping_times")
    )
    return ping_counts.join(
        lines.select("line_code").distinct(), "line_code", "left_semi"
    ).select(*ping_counts.columns)


def find_ping_count_extremes(ping_counts: DataFrame) -> DataFrame:
    """Return the tracks with the ``most`` and ``fewest`` distinct ping timestamps per day. Scans the input twice."""
    sort_orders = {"most": desc("ping_times"), "fewest": asc("ping_times")}
    return union_all(
        [
            top_k(
                ping_counts, [sort_order, "line_code", "vehicle"], 1, ["service_date"]
            ).select(*TRACK, lit(extreme).alias("extreme"))
            for extreme, sort_order in sort_orders.items()
        ]
    )


def build_vehicle_trace(
    pings: DataFrame, lines: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Return the deduplicated pings of ``tracks``, ranked by ``recency``, with the time since the previous ping."""
    keys = tracks.columns
    track_pings = materialize(
        pings.join(tracks, TRACK).select(*keys, "ts", "lat", "lon").distinct(), "traces"
    )
    ranked_pings = with_row_number(
        track_pings, keys, [desc("ts"), "lat", "lon"], "recency", -time_slot()
    )
    previous_pings = ranked_pings.select(
        *keys, (col("recency") - 1).alias("recency"), col("ts").alias("older_ts")
    )
    return (
        ranked_pings.join(previous_pings, [*keys, "recency"], "left")
        .join(get_line_names(lines, ["line_code"]), "line_code", "left")
        .withColumns(
            {
                "recency": col("recency").cast("int"),
                "gap_s": seconds_between("older_ts", "ts"),
            }
        )
        .drop("older_ts")
    )


def summarize_fleet(events: DataFrame, moves: DataFrame) -> DataFrame:
    """Return daily counts of vehicles with a stop event and with a move, plus the unweighted mean move speed."""
    vehicle_counts = events.groupBy("service_date").agg(
        count_distinct("vehicle").alias("vehicles")
    )
    move_stats = moves.groupBy("service_date").agg(
        count_distinct("vehicle").alias("moved_vehicles"),
        avg("speed_kmh").alias("mean_speed_kmh"),
    )
    return vehicle_counts.join(move_stats, "service_date", "left").fillna(
        0, ["moved_vehicles"]
    )


def summarize_motion_by_hour(processed_pings: DataFrame) -> DataFrame:
    """Return ping and vehicle counts, stopped ping share and speed (total distance over time) per line and hour."""
    has_elapsed_time = col("delta_s") > 0
    return processed_pings.groupBy("line_code", hour("ts").alias("hour_of_day")).agg(
        count("*").alias("pings"),
        count_distinct("vehicle").alias("vehicles"),
        avg((col("status") == STOPPED).cast("double")).alias("stopped_share"),
        try_divide(
            3.6 * F.sum(when(has_elapsed_time, col("delta_m"))), F.sum("delta_s")
        ).alias("travel_speed_kmh"),
    )


def vehicle_days(
    processed_pings: DataFrame,
    visits: DataFrame,
    scheduled_trips: DataFrame,
    observed_trips: DataFrame,
) -> DataFrame:
    """Summarize pings, distance, stop events, visited stops and trips for each track that reported or was scheduled."""
    ping_stats = processed_pings.groupBy(TRACK).agg(
        count("*").alias("pings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        (F.sum("delta_m") / 1000).alias("km"),
        count_if(col("status") == STOPPED).alias("event_count"),
    )
    report = ping_stats.join(
        scheduled_trips.groupBy(TRACK).agg(count("*").alias("trips_scheduled")),
        TRACK,
        "full",
    )
    metric_dfs = [
        column_quantile(processed_pings, {"median_gap_s": "delta_s"}, 0.5, TRACK),
        visits.groupBy(TRACK).agg(count_distinct("stop_id").alias("stops_visited")),
        observed_trips.groupBy(TRACK).agg(
            count("*").alias("trips_observed"),
            avg("minutes").alias("mean_trip_minutes"),
        ),
    ]
    for metric_df in metric_dfs:
        report = report.join(metric_df, TRACK, "left")
    zero_fill_cols = [
        "km",
        "event_count",
        "stops_visited",
        "trips_scheduled",
        "trips_observed",
    ]
    output_cols = [
        *reversed(TRACK),
        "pings",
        "first_ts",
        "last_ts",
        "median_gap_s",
        *zero_fill_cols,
        "mean_trip_minutes",
    ]
    return report.fillna(0, ["pings", *zero_fill_cols]).select(output_cols)


def count_vehicles_per_line(events: DataFrame) -> DataFrame:
    """Count distinct vehicles per line and day.

    The first ping of every track is a stop event, so typed pings and stop events give the same result.
    """
    return events.groupBy(*LINE_DAY).agg(count_distinct("vehicle").alias("vehicles"))


def fleet_change(
    events: DataFrame, before: Day, after: Day, min_fleet: int = 5
) -> DataFrame:
    """Compare vehicle counts on two days for lines that had at least ``min_fleet``. Lines absent later get nulls."""
    comparison = _compare_vehicle_counts(
        _filter_by_dates(events, before, after), "line_code", before, after
    )
    eligible_lines = comparison.filter(col("vehicles_before") >= min_fleet)
    return _with_vehicles_lost(
        eligible_lines.withColumn("vehicles_after", nullifzero("vehicles_after"))
    )


def compare_fleet_by_zone(
    events: DataFrame, zones: DataFrame, before: Day, after: Day
) -> DataFrame:
    """Compare the number of vehicles that stopped in each valid parsed zone on two days, defaulting to 0."""
    stop_events = _filter_by_dates(events, before, after).select(
        "service_date", "vehicle", "lon", "lat"
    )
    comparison = _compare_vehicle_counts(
        join_containing_zones(stop_events, zones), "zone_id", before, after
    )
    zone_counts = (
        zones.filter("is_valid")
        .select("zone_id", "zone_name")
        .join(comparison, "zone_id", "left")
    )
    return _with_vehicles_lost(
        zone_counts.fillna(0, ["vehicles_before", "vehicles_after"])
    )


def count_stop_events(events: DataFrame) -> DataFrame:
    """Count stop events per day, line and vehicle, and add the daily total."""
    event_counts = materialize(
        events.groupBy(*LINE_DAY, "vehicle").agg(count("*").alias("event_count")),
        "event-counts",
    )
    return with_group_totals(
        event_counts, ["service_date"], day_events=F.sum("event_count")
    )


def area_traffic(
    moves: DataFrame, centres: DataFrame, key: str, radius_m: float = AREA_RADIUS_M
) -> DataFrame:
    """Count moves starting strictly within ``radius_m`` per centre, day and hour, with vehicle count and mean speed.

    The mean speed is computed exactly and rounded half to even. ``day_vehicles`` is the distinct
    vehicle count for the whole day.
    """
    start_points = moves.withColumnsRenamed({"start_lon": "lon", "start_lat": "lat"})
    area_day_keys = [key, "service_date"]
    speed_hundredths = rint(col("speed_kmh") * 100).cast("long")
    vehicle_stats = (
        distance_join(start_points, as_centres(centres, key), radius_m)
        .groupBy(*area_day_keys, hour("start_ts").alias("hour_of_day"), "vehicle")
        .agg(
            count("*").alias("moves"),
            count("speed_kmh").alias("speeds"),
            F.sum(speed_hundredths).alias("sum"),
        )
    )
    vehicle_stats = materialize(vehicle_stats, "area-traffic")
    mean_speed = try_divide(F.sum("sum"), F.sum("speeds") * 100)
    hourly_stats = vehicle_stats.groupBy(*area_day_keys, "hour_of_day").agg(
        F.sum("moves").alias("moves"),
        count("*").alias("vehicles"),
        rint(mean_speed).cast("long").alias("mean_speed_kmh"),
    )
    return hourly_stats.join(
        vehicle_stats.groupBy(*area_day_keys).agg(
            count_distinct("vehicle").alias("day_vehicles")
        ),
        area_day_keys,
    )


def build_speed_heat_map(moves: DataFrame, grid: HexGrid) -> DataFrame:
    """Return the move count, vehicle count and mean speed per day and starting hex cell, excluding null speeds."""
    moves_with_cell = grid.with_cell(
        moves.filter(col("speed_kmh").isNotNull()), "start_lon", "start_lat"
    )
    return moves_with_cell.groupBy("service_date", *CELL).agg(
        count("*").alias("moves"),
        count_distinct("vehicle").alias("vehicles"),
        avg("speed_kmh").alias("mean_speed_kmh"),
    )


def approx_speed_quantiles(
    processed_pings: DataFrame,
    quantiles: Mapping[str, float] = SPEED_QUANTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate speed quantiles per line and hour of the day using mergeable sketches.

    The rank of each estimate is off by at most ``rank_error`` times the ``speeds`` count.
    """
    estimates = percentile_approx(
        "speed_kmh", list(quantiles.values()), int(1 / rank_error)
    )
    speed_stats = (
        processed_pings.filter(col("speed_kmh").isNotNull())
        .groupBy("line_code", hour("ts").alias("hour_of_day"))
        .agg(count("*").alias("speeds"), estimates.alias("estimates"))
    )
    quantile_cols = {
        name: col("estimates")[index] for index, name in enumerate(quantiles)
    }
    return speed_stats.withColumns(quantile_cols).drop("estimates")


def compute_line_activity(
    pings: DataFrame, count_expr: Column | None = None
) -> DataFrame:
    """Count pings and distinct vehicles per line and clock hour. Pass ``count_expr`` for pre-aggregated input."""
    hour_start = col("service_date").cast("timestamp_ntz") + hour("ts").cast(
        "interval hour"
    )
    return pings.groupBy(*LINE_DAY, hour_start.alias("hour_start")).agg(
        (count("*") if count_expr is None else count_expr).alias("pings"),
        count_distinct("vehicle").alias("vehicles"),
    )


def get_latest_positions(pings: DataFrame) -> DataFrame:
    """Return each vehicle's latest ping and ``first_ts``, breaking ties by greatest latitude, longitude and line.

    Accepts pings, optionally unioned with earlier output of this function. Duplicates do not affect the result.
    """
    first_ts = coalesce("first_ts", "ts") if "first_ts" in pings.columns else col("ts")
    latest = pings.groupBy("vehicle").agg(
        F.max(struct("ts", "lat", "lon", "line_code")).alias("last"),
        F.min(first_ts).alias("first_ts"),
    )
    return latest.select(
        "vehicle", "last.line_code", "last.ts", "last.lat", "last.lon", "first_ts"
    )


def _filter_by_dates(df: DataFrame, *days: Day) -> DataFrame:
    return df.filter(col("service_date").isin([as_date(day) for day in days]))


def _compare_vehicle_counts(
    df: DataFrame, key: str, before: Day, after: Day
) -> DataFrame:
    distinct_vehicles = df.select(key, "service_date", "vehicle").distinct()
    return distinct_vehicles.groupBy(key).agg(
        count_if(col("service_date") == as_date(before)).alias("vehicles_before"),
        count_if(col("service_date") == as_date(after)).alias("vehicles_after"),
    )


def _with_vehicles_lost(comparison: DataFrame) -> DataFrame:
    return comparison.withColumn(
        "vehicles_lost", col("vehicles_before") - col("vehicles_after")
    )
