"""Matching stop events to the timetable and to bus stops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from stopwise.functions.clock import (
    SECONDS_PER_DAY,
    scheduled_minute_of_day,
    second_of_day,
)
from stopwise.functions.columns import with_columns_no_pushdown
from stopwise.operators.network import ROUTE
from stopwise.operators.pings import (
    PING_COLUMNS,
    PING_KEY,
    SLOT_SECONDS,
    TRACK,
    TRACK_SLOT,
    join_by_track_slot,
    slot_of,
    time_slot,
    with_slot,
)
from stopwise.operators.spatial import (
    CUBE_COLUMNS,
    as_centres,
    distance_join,
    metres_to_centre,
)
from stopwise.operators.timetable import TRIP_KEY

VISIT_RADIUS_M = 60.0
STOPS_AT_RADIUS_M = 10.0
TRIP_SLACK_SECONDS = 300


def with_scheduled_direction(events: DataFrame, trips: DataFrame) -> DataFrame:
    """Return one row per event and ``direction`` in which its vehicle is scheduled to run at that time.

    A trip includes its start minute and excludes its end minute. The minutes are aggregated into
    one bitmask per track, direction and time slot, so overlapping trips never cause join fan-out.
    Events that still have their ``slot`` are not shuffled.
    """
    minute_in_slot = (second_of_day("ts") % SLOT_SECONDS / 60).cast("int")
    matched_events = join_by_track_slot(
        with_slot(events), _build_scheduled_minute_masks(trips)
    ).filter(bit_get("minutes", minute_in_slot) == 1)
    return matched_events.select(*events.columns, "direction")


def snap_events_to_stops(
    directed_events: DataFrame,
    stops: DataFrame,
    radius_m: float = VISIT_RADIUS_M,
    slots: DataFrame | None = None,
) -> DataFrame:
    """Return one *visit* per event, direction and stop of that direction strictly within ``radius_m``.

    Every stop in range is kept, not only the nearest. A stop listed at several positions is deduplicated
    to its minimum distance. If ``slots`` gives the time slots in which each track runs in each direction,
    the stops are joined to those slots, and events that still have their ``slot`` are not shuffled.
    """
    centres = as_centres(stops, *ROUTE, "stop_id").distinct()
    if slots is None:
        matches = distance_join(
            directed_events,
            centres,
            radius_m,
            on=ROUTE,
            split_crowded=False,
            keep_cube=True,
        )
    else:
        matches = _distance_join_in_slots(directed_events, centres, radius_m, slots)
    # Each event has one cube and one slot. Adding them to the grouping key lets Spark aggregate without a shuffle.
    partition_cols = [
        name for name in (*CUBE_COLUMNS, "slot") if name in matches.columns
    ]
    grouped_matches = matches.groupBy(
        *PING_COLUMNS, "direction", "stop_id", "hour_of_day", *partition_cols
    )
    return grouped_matches.agg(F.min("metres").alias("distance_m")).drop(
        *partition_cols
    )


def stop_visits(
    events: DataFrame,
    trips: DataFrame,
    stops: DataFrame,
    radius_m: float = VISIT_RADIUS_M,
    few_stops: bool = False,
) -> DataFrame:
    """Match stop events to their scheduled direction, then to the nearby stops of that direction.

    Set ``few_stops`` when each direction has only a few stops, such as its endpoints, to shuffle the
    stops instead of the events. The result is the same.
    """
    slots = _build_scheduled_minute_masks(trips) if few_stops else None
    return snap_events_to_stops(
        with_scheduled_direction(events, trips), stops, radius_m, slots
    )


def build_stops_at_edges(
    events: DataFrame, registry: DataFrame, radius_m: float = STOPS_AT_RADIUS_M
) -> DataFrame:
    """Pair each stop event with every bus stop at most ``radius_m`` away, regardless of line or timetable."""
    matches = distance_join(
        events.select(*PING_KEY),
        as_centres(registry, "stop_id"),
        radius_m,
        inclusive=True,
    )
    return matches.select(*PING_KEY, "stop_id", "metres")


def match_events_to_trips(
    events: DataFrame, trips: DataFrame, slack_s: int = 0, closed: bool = False
) -> DataFrame:
    """Range join each event to every trip of the same track whose time interval contains it.

    The interval is padded by ``slack_s`` on both sides, clamped to the day, and includes its end only if
    ``closed`` is true. Trips are exploded into time slots, so each event joins only trips close to it in time.
    """
    start_second = greatest(
        scheduled_minute_of_day("start_time") * 60 - slack_s, lit(0)
    )
    end_second = least(
        scheduled_minute_of_day("end_time") * 60 + slack_s - (0 if closed else 1),
        lit(SECONDS_PER_DAY - 1),
    )
    slots = sequence(slot_of(col("_opens")), slot_of(col("_closes")))
    intervals = (
        trips.withColumns({"_opens": start_second, "_closes": end_second})
        .filter(col("_opens") <= col("_closes"))
        .withColumn("_slot", explode(slots))
    )
    candidates = events.withColumn("_slot", time_slot()).join(
        intervals, [*TRACK, "_slot"]
    )
    return candidates.filter(
        second_of_day("ts").between(col("_opens"), col("_closes"))
    ).drop("_slot", "_opens", "_closes")


def count_events_per_trip(
    events: DataFrame, trips: DataFrame, slack_s: int = TRIP_SLACK_SECONDS
) -> DataFrame:
    """Count the stop events during each scheduled trip, with and without slack.

    Trips with no events have counts of 0. Before the join, events are pre-aggregated per second and
    trips are deduplicated by time interval. ``trips`` is read twice.
    """
    interval_key = [*TRACK, "start_time", "end_time"]
    events_per_second = events.groupBy(*TRACK, "ts").agg(count("*").alias("events"))
    event_second = second_of_day("ts")
    in_strict_interval = (
        event_second >= scheduled_minute_of_day("start_time") * 60
    ) & (event_second < scheduled_minute_of_day("end_time") * 60)
    event_stats = (
        match_events_to_trips(
            events_per_second,
            trips.select(*interval_key).distinct(),
            slack_s,
            closed=True,
        )
        .groupBy(*interval_key)
        .agg(
            F.sum("events").alias("event_count"),
            F.sum(when(in_strict_interval, col("events"))).alias("strict_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    trips_with_counts = trips.join(event_stats, interval_key, "left").fillna(
        0, ["event_count", "strict_count"]
    )
    return trips_with_counts.select(
        *TRIP_KEY, "end_time", "event_count", "strict_count", "first_ts", "last_ts"
    )


def _build_scheduled_minute_masks(trips: DataFrame) -> DataFrame:
    """Build a bitmask of the ``minutes`` covered by scheduled trips per track, direction and time slot."""
    start_minute = scheduled_minute_of_day("start_time")
    end_minute = scheduled_minute_of_day("end_time")
    slots = sequence(slot_of(start_minute * 60), slot_of(end_minute * 60 - 1))
    minutes_per_slot = SLOT_SECONDS // 60

    def build_mask_before(minute: Column) -> Column:
        offset = least(
            greatest(minute - col("slot") * minutes_per_slot, lit(0)),
            lit(minutes_per_slot),
        )
        return call_function("shiftleft", lit(1).cast("long"), offset) - 1

    return (
        trips.filter(start_minute < end_minute)
        .withColumn("slot", explode(slots))
        .groupBy(*TRACK_SLOT, "direction")
        .agg(
            bit_or(
                build_mask_before(end_minute) - build_mask_before(start_minute)
            ).alias("minutes")
        )
    )


def _distance_join_in_slots(
    directed_events: DataFrame, centres: DataFrame, radius_m: float, slots: DataFrame
) -> DataFrame:
    """Join events to their direction's ``centres`` strictly within ``radius_m``, using one array of stops per slot."""
    stop_struct = struct("stop_id", "centre_lon", "centre_lat")
    route_stops = centres.groupBy(*ROUTE).agg(collect_list(stop_struct).alias("_stops"))
    slot_stops = slots.join(route_stops, ROUTE).select(
        *TRACK_SLOT, col("direction").alias("_direction"), "_stops"
    )
    # Comparing directions in a filter would make direction a join key and force a shuffle of the events.
    direction_stops = when(col("_direction") == col("direction"), col("_stops"))
    pairs = join_by_track_slot(with_slot(directed_events), slot_stops).select(
        *directed_events.columns, inline(direction_stops)
    )
    return with_columns_no_pushdown(pairs, metres=metres_to_centre()).filter(
        col("metres") < radius_m
    )
