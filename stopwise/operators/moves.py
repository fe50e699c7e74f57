"""Aggregate vehicle pings into moves between consecutive stop events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from stopwise.functions.clock import timestamp_at_second, second_of_day
from stopwise.operators.pings import STOPPED, VEHICLE_SLOT, time_slot, with_slot

MAX_GAP_SECONDS = 1_200
# Sentinel ``slot`` for a move that starts and ends in different time slots. A track has at most one per slot.
CROSS_SLOT_ID = -1

_MOVE_KEY = ["service_date", "line_code", "vehicle", "start_ts", "end_ts"]
_MEASURES = ["seconds", "metres", "speed_kmh"]
_VEHICLE_DAY = ["vehicle", "service_date"]


def build_stop_to_stop_moves(pings: DataFrame, include_start: bool = True) -> DataFrame:
    """Compute the seconds, metres and mean speed from each stop event to the vehicle's next one that day.

    The next event may be on another line, but only pings of the starting line are measured. Both bounds are
    inclusive, so a boundary ping belongs to two moves; ``include_start=False`` assigns it only to the move
    that it ends. Speed is the mean ping speed rounded to two decimals, not distance over time.
    """
    return _merge_partial_moves(pings, include_start).select(*_MOVE_KEY, *_MEASURES)


def moved_to_edges(
    pings: DataFrame,
    max_gap_s: int = MAX_GAP_SECONDS,
    keep_slot: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Return moves of at most ``max_gap_s`` that end at a stop event on the same line, with their start position.

    ``tasks`` sets the number of aggregation partitions. With ``keep_slot``, Spark can reuse that partitioning.
    """
    moves = _merge_partial_moves(pings, include_start=True, tasks=tasks)
    valid_moves = moves.filter(col("ends_on_line") & (col("seconds") <= max_gap_s))
    edges = valid_moves.select(
        *_MOVE_KEY, "start_lat", "start_lon", *_MEASURES, col("own_slot").alias("slot")
    )
    return edges if keep_slot else edges.drop("slot")


def with_move_slot(moves: DataFrame) -> DataFrame:
    """Add ``slot`` if it is missing: the time slot containing the whole move, or ``CROSS_SLOT_ID``."""
    slot = when(
        time_slot("start_ts") == time_slot("end_ts"), time_slot("start_ts")
    ).otherwise(CROSS_SLOT_ID)
    return moves if "slot" in moves.columns else moves.withColumn("slot", slot)


def _merge_partial_moves(
    pings: DataFrame, include_start: bool, tasks: int | None = None
) -> DataFrame:
    """Merge the partial aggregates of each move. This avoids a range join and scans ``pings`` only once.

    A move within one time slot has a single partial and stays keyed by that slot. Only partials that cross a slot
    boundary (at most two per slot and line) are grouped per vehicle and day to fill in their missing bounds.
    """
    is_complete = col("start_s").isNotNull() & col("end_s").isNotNull()
    slot_window = Window.partitionBy(*_VEHICLE_DAY, "own_slot").orderBy("slot")
    prev_stop_s = F.max("start_s").over(
        slot_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    next_stop_s = F.min("end_s").over(
        slot_window.rangeBetween(1, Window.unboundedFollowing)
    )
    move_slot = when(is_complete, col("slot")).otherwise(CROSS_SLOT_ID)
    partial_moves = _aggregate_partial_moves(pings, include_start).withColumn(
        "own_slot", move_slot
    )
    if tasks:
        partial_moves = partial_moves.repartition(tasks, *_VEHICLE_DAY, "own_slot")
    bounds = {
        "start_s": coalesce("start_s", prev_stop_s),
        "end_s": coalesce("end_s", next_stop_s),
    }
    partial_moves = partial_moves.withColumns(bounds).filter(is_complete)
    totals = partial_moves.groupBy(
        *_VEHICLE_DAY, "own_slot", "line_code", "start_s", "end_s"
    ).agg(
        *(
            F.max(name).alias(name)
            for name in ("starts_on_line", "ends_on_line", "start_lat", "start_lon")
        ),
        coalesce(F.sum("metres"), lit(0.0)).alias("metres"),
        F.round(try_divide(F.sum("speed_sum"), F.sum("speeds")), 2).alias("speed_kmh"),
    )
    return totals.filter("starts_on_line").withColumns(
        {
            "start_ts": timestamp_at_second("service_date", "start_s"),
            "end_ts": timestamp_at_second("service_date", "end_s"),
            "seconds": (col("end_s") - col("start_s")).cast("long"),
        }
    )


def _aggregate_partial_moves(pings: DataFrame, include_start: bool) -> DataFrame:
    """Assign each ping to the one or two moves containing it and aggregate per slot. Out-of-slot bounds are null."""
    ping_s = col("second")
    current_move = struct(
        col("halt_so_far").alias("start_s"), col("halt_after").alias("end_s")
    )
    prev_move = struct(col("halt_before_that").alias("start_s"), ping_s.alias("end_s"))
    containing_moves = when(
        col("halt_so_far") == ping_s, array(current_move, prev_move)
    ).otherwise(array(current_move))
    exploded_pings = _with_adjacent_stop_times(pings).select(
        "*", inline(containing_moves)
    )
    is_move_start = col("first_event") & ping_s.eqNullSafe(col("start_s"))
    is_included = lit(include_start) | ~ping_s.eqNullSafe(col("start_s"))
    return exploded_pings.groupBy(*VEHICLE_SLOT, "line_code", "start_s", "end_s").agg(
        bool_or(is_move_start).alias("starts_on_line"),
        bool_or(col("first_event") & ping_s.eqNullSafe(col("end_s"))).alias(
            "ends_on_line"
        ),
        F.max(when(is_move_start, col("lat"))).alias("start_lat"),
        F.max(when(is_move_start, col("lon"))).alias("start_lon"),
        F.sum(when(is_included, col("delta_m"))).alias("metres"),
        F.sum(when(is_included, col("speed_kmh"))).alias("speed_sum"),
        count(when(is_included, col("speed_kmh"))).alias("speeds"),
    )


def _with_adjacent_stop_times(pings: DataFrame) -> DataFrame:
    """Add each ping's adjacent stop times within its slot: seconds in which the vehicle had a stop event on any line.

    These are the latest stop time at or before the ping, the one before that, and the first one after the ping.
    ``first_event`` flags the stop event with the smallest (lat, lon) per line and second.
    """
    ping_s = col("second")
    is_stopped = col("stopped")
    stop_s = when(is_stopped, ping_s)
    slotted_pings = with_slot(pings).withColumns(
        {"second": second_of_day("ts"), "stopped": col("status") == STOPPED}
    )

    # Stop events sort first within a second, so the first row shows whether that second has a stop event.
    slot_window = Window.partitionBy(*VEHICLE_SLOT).orderBy(
        ping_s, is_stopped.desc(), "line_code", "lat", "lon"
    )
    preceding_window = slot_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = slot_window.rowsBetween(Window.unboundedPreceding, 0)
    is_new_second = ~lag(ping_s).over(slot_window).eqNullSafe(ping_s)
    is_new_line = lag("line_code").over(slot_window) != col("line_code")
    flagged_pings = slotted_pings.withColumns(
        {
            "new_halt": when(is_new_second, stop_s),
            "first_event": is_stopped & (is_new_second | is_new_line),
            "earlier_halt": F.max(stop_s).over(preceding_window),
        }
    )
    return flagged_pings.withColumns(
        {
            "halt_so_far": coalesce(stop_s, "earlier_halt"),
            "halt_before_that": F.max(
                when(col("new_halt").isNotNull(), col("earlier_halt"))
            ).over(running_window),
            "halt_after": expr("lead(new_halt) IGNORE NULLS").over(slot_window),
        }
    )
