"""Observed vehicle trips, reconstructed from visits and moves.

Visits and moves are reduced to one row per track and second before sorting, so no group exceeds
86,400 rows, regardless of how often a vehicle reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_min,
    array_prepend,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    hour,
    inline,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from stopwise.functions.clock import (
    timestamp_at_second,
    scheduled_minute_of_day,
    second_of_day,
    seconds_between,
)
from stopwise.functions.columns import with_columns_no_pushdown
from stopwise.operators.moves import CROSS_SLOT_ID, with_move_slot
from stopwise.operators.network import LINE_DAY, ROUTE
from stopwise.operators.ordering import top_k
from stopwise.operators.pings import TRACK, join_by_track_slot, time_slot

MIN_TRIP_KM = 1.0

RUN_KEY = [*ROUTE, "vehicle"]


def get_endpoint_stops(endpoints: DataFrame) -> DataFrame:
    """Return the origin and destination ``stop_id`` of each direction as rows, flagged with ``is_origin``."""
    terminals = array(
        struct(col("origin_stop").alias("stop_id"), lit(True).alias("is_origin")),
        struct(col("destination_stop").alias("stop_id"), lit(False).alias("is_origin")),
    )
    return endpoints.select(*ROUTE, inline(terminals)).distinct()


def build_origin_destination_pairs(
    visits: DataFrame, endpoints: DataFrame
) -> DataFrame:
    """Pair each visit of a vehicle to a direction's origin with its next visit to the destination.

    The visits' own direction is ignored, because a terminal ends one direction and starts the next.
    A track's timestamps are shuffled as one array and paired within that row. Spark sizes tasks by
    these packed rows, so sorting the exploded timestamps would spill.
    """
    # Encode each visit as second * 2 + is_origin, so an origin sorts after a destination in the same second.
    encoded_times = transform(
        "seconds", lambda second: second * 2 + col("is_origin").cast("int")
    )
    endpoint_visits = (
        visits.groupBy(*TRACK, "stop_id")
        .agg(collect_set(second_of_day("ts")).alias("seconds"))
        .join(get_endpoint_stops(endpoints), [*LINE_DAY, "stop_id"])
        .repartition(*TRACK)
        .groupBy(*RUN_KEY)
        .agg(
            sort_array(array_distinct(flatten(collect_list(encoded_times)))).alias(
                "marks"
            )
        )
    )

    def decode_timestamp(encoded_col: str) -> Column:
        return timestamp_at_second("service_date", shiftright(encoded_col, 1))

    arrivals = _extract_arrivals(endpoint_visits).withColumn(
        "end_ts", decode_timestamp("arrival")
    )
    pairs = arrivals.select(*RUN_KEY, "end_ts", explode("origins").alias("origin"))
    return pairs.select(
        *RUN_KEY, decode_timestamp("origin").alias("start_ts"), "end_ts"
    )


def pair_trip_events(visits: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return one candidate trip per destination arrival, starting at the earliest origin visit paired with it."""
    pairs = build_origin_destination_pairs(visits, endpoints)
    return pairs.groupBy(*RUN_KEY, "end_ts").agg(F.min("start_ts").alias("start_ts"))


def aggregate_contiguous_moves(
    intervals: DataFrame, moves: DataFrame, **aggregates: Column
) -> DataFrame:
    """Return the intervals fully covered by contiguous moves, with ``seconds`` and ``aggregates`` of those moves.

    Move timestamps are renamed to ``left_ts`` and ``reached_ts``. No path traversal is needed: a track's
    moves never overlap, so they cover an interval if and only if their durations sum to its length.
    Intervals are exploded into time slots, so each move joins only nearby intervals. Moves that still have
    their ``slot`` are not shuffled. The few that cross a slot boundary join all intervals of their track.
    """
    slots = array_append(
        sequence(time_slot("start_ts"), time_slot("end_ts")), CROSS_SLOT_ID
    )
    slotted_moves = with_move_slot(moves).withColumnsRenamed(
        {"start_ts": "left_ts", "end_ts": "reached_ts"}
    )
    in_interval = (col("left_ts") >= col("start_ts")) & (
        col("reached_ts") <= col("end_ts")
    )
    matched_moves = join_by_track_slot(
        slotted_moves, intervals.withColumn("slot", explode(slots))
    ).filter(in_interval)
    totals = matched_moves.groupBy(*intervals.columns).agg(
        F.sum("seconds").alias("seconds"),
        *(column.alias(name) for name, column in aggregates.items()),
    )
    return totals.filter(col("seconds") == seconds_between("start_ts", "end_ts"))


def observed_trips(
    candidate_trips: DataFrame, moves: DataFrame, min_km: float | None = MIN_TRIP_KM
) -> DataFrame:
    """Compute the duration, distance and mean speed of contiguous candidate trips longer than ``min_km``."""
    trips = aggregate_contiguous_moves(
        candidate_trips,
        moves,
        metres=F.sum("metres"),
        speed_kmh=avg("speed_kmh"),
        event_count=count("*") + 1,
    )
    if min_km is not None:
        trips = trips.filter(col("metres") > min_km * 1000)
    minutes = (col("seconds") / 60).alias("minutes")
    km = (col("metres") / 1000).alias("km")
    return trips.select(
        *RUN_KEY, "start_ts", "end_ts", minutes, km, "speed_kmh", "event_count"
    )


def fastest_paths(
    visits: DataFrame, endpoints: DataFrame, moves: DataFrame
) -> DataFrame:
    """Return the fastest contiguous origin-to-destination path within each clock hour, one row per stop event.

    Ties are broken by earliest start, then smallest vehicle ID. Moves form a linear chain, so the only
    candidate for each destination arrival is the path from the latest preceding origin visit.
    """
    pairs = (
        build_origin_destination_pairs(visits, endpoints)
        .groupBy(*RUN_KEY, "end_ts")
        .agg(F.max("start_ts").alias("start_ts"))
    )
    same_hour_pairs = pairs.filter(hour("start_ts") == hour("end_ts"))
    # A path stays within one hour, so it has at most 3,600 nodes.
    paths = aggregate_contiguous_moves(
        same_hour_pairs, moves, reached=sort_array(collect_list("reached_ts"))
    )
    hourly_paths = paths.withColumn("hour_of_day", hour("start_ts"))
    fastest = top_k(
        hourly_paths, ["seconds", "start_ts", "vehicle"], 1, [*ROUTE, "hour_of_day"]
    )
    nodes = fastest.select(
        "*", posexplode(array_prepend("reached", col("start_ts"))).alias("step", "ts")
    )
    cost = seconds_between("start_ts", "ts").alias("cost_s")
    return nodes.select(*ROUTE, "hour_of_day", "step", "vehicle", "ts", cost)


def schedule_adherence(observed: DataFrame, scheduled: DataFrame) -> DataFrame:
    """Match each observed trip to its vehicle's nearest scheduled arrival and compute the delay.

    Ties go to the earlier arrival. ``due_ts`` and ``delay_s`` are null if there is no scheduled trip.
    """
    # Each set is bounded by the 1,440 minutes in a day.
    scheduled_arrivals = scheduled.groupBy(*RUN_KEY).agg(
        collect_set(scheduled_minute_of_day("end_time") * 60).alias("due_seconds")
    )

    def build_sort_key(scheduled_second: Column) -> Column:
        return struct(
            F.abs(scheduled_second - second_of_day("end_ts")).alias("gap"),
            scheduled_second.alias("second"),
        )

    nearest_second = array_min(transform("due_seconds", build_sort_key))["second"]
    return (
        observed.join(scheduled_arrivals, RUN_KEY, "left")
        .select(
            *RUN_KEY,
            "start_ts",
            "end_ts",
            timestamp_at_second("service_date", nearest_second).alias("due_ts"),
        )
        .withColumn("delay_s", seconds_between("due_ts", "end_ts"))
    )


def _extract_arrivals(endpoint_visits: DataFrame) -> DataFrame:
    """Extract each ``arrival`` from the sorted ``marks``: the first destination visit after consecutive ``origins``."""

    def is_transition(index: Column) -> Column:
        return get("marks", index) % 2 != zeroifnull(get("marks", index - 1)) % 2

    # Transitions alternate: even ones start a sequence of origin visits, odd ones are the following destination.
    def build_arrival(visit_index: Column, transition_index: Column) -> Column:
        start_index = get("turns", transition_index - 1)
        origins = F.slice("marks", start_index + 1, visit_index - start_index)
        return when(
            transition_index % 2 == 1,
            struct(
                origins.alias("origins"), get("marks", visit_index).alias("arrival")
            ),
        )

    with_transitions = with_columns_no_pushdown(
        endpoint_visits,
        turns=F.filter(sequence(lit(0), size("marks") - 1), is_transition),
    )
    return with_transitions.select(
        *RUN_KEY, inline(array_compact(transform("turns", build_arrival)))
    )
