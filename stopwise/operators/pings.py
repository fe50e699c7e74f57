"""Parse raw GPS records into typed pings, and derive speeds and stop events."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    extract,
    hour,
    lag,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from stopwise.functions.clock import (
    parse_ping_time,
    second_of_day,
    seconds_between,
    time_text,
)
from stopwise.functions.columns import with_columns_no_pushdown, filled
from stopwise.functions.geo import haversine_m, is_valid_gps_fix, parse_plain_decimal

PING_KEY = ["line_code", "vehicle", "ts", "lat", "lon"]
PING_COLUMNS = ["service_date", *PING_KEY]

# A track is the sequence of pings for one vehicle, line and service date.
TRACK = ["vehicle", "line_code", "service_date"]
TRACK_ORDER = ["ts", "lat", "lon"]

MOVING, STOPPED = "MOVING", "STOPPED"
MOVING_THRESHOLD_KMH = 15.0

# Tracks are sorted within time slots of this length to avoid skew when many units share a vehicle ID.
SLOT_SECONDS = 900
# Speeds, moves and position chains are computed within these groups, so partitioning by them avoids further shuffles.
VEHICLE_SLOT = ["vehicle", "service_date", "slot"]
TRACK_SLOT = [*VEHICLE_SLOT, "line_code"]
# Number of pings a task can sort in memory. Spark sizes tasks by compressed bytes and would assign several times more.
PINGS_PER_TASK = 500_000


def slot_of(second: Column) -> Column:
    """Return the slot index for a second of the day."""
    return (second / SLOT_SECONDS).cast("int")


def time_slot(ts_col: str = "ts") -> Column:
    """Return the time-of-day slot index for ``ts_col``."""
    return slot_of(second_of_day(ts_col))


def with_slot(pings: DataFrame) -> DataFrame:
    """Add ``slot`` only if it is missing, since Spark tracks partitioning through the existing column."""
    # A non-nullable slot stops joins from inferring null filters, which would prevent shuffle reuse.
    return (
        pings
        if "slot" in pings.columns
        else pings.withColumn("slot", zeroifnull(time_slot()))
    )


def validate_pings(raw_pings: DataFrame) -> DataFrame:
    """Add parsed ``ts``, ``fix_lat`` and ``fix_lon``, and a ``problem`` error code that is null for valid rows."""
    parsed = with_columns_no_pushdown(
        raw_pings,
        ts=parse_ping_time("ping_time"),
        fix_lat=parse_plain_decimal("lat"),
        fix_lon=parse_plain_decimal("lon"),
    )
    error_code = (
        when(~filled("line_code"), "no_line")
        .when(~filled("vehicle"), "no_vehicle")
        .when(col("ts").isNull(), "bad_time")
        .when(~is_valid_gps_fix("fix_lon", "fix_lat").eqNullSafe(True), "bad_position")
    )
    return parsed.withColumn("problem", error_code)


def select_valid_pings(validated: DataFrame) -> DataFrame:
    """Return the valid, typed rows of ``validate_pings``. ``service_date`` comes from ``ts``, not the file date."""
    typed_cols = {
        "service_date": col("ts").cast("date"),
        "lat": col("fix_lat"),
        "lon": col("fix_lon"),
    }
    # The second predicate is redundant, but joins would infer it for only some scans, preventing shuffle reuse.
    return _complete(
        validated.filter(
            col("problem").isNull() & filled("line_code", "vehicle")
        ).withColumns(typed_cols)
    )


def summarize_ping_quality(validated: DataFrame) -> DataFrame:
    """Count ``validate_pings`` rows per file date and ``verdict``: ``valid``, ``other_day`` or the error code."""
    date_status = when(
        col("ts").cast("date") == col("service_date"), "valid"
    ).otherwise("other_day")
    grouped = validated.groupBy(
        "service_date", coalesce("problem", date_status).alias("verdict")
    )
    # Each date has only one row per verdict here, so the window partitions are tiny.
    share = count("*") / F.sum(count("*")).over(Window.partitionBy("service_date"))
    return grouped.agg(count("*").alias("row_count"), share.alias("share"))


def normalize_pings(raw_pings: DataFrame) -> DataFrame:
    """Parse pings, keeping those with a line, a vehicle, and a valid timestamp and position. Supports streaming."""
    return select_valid_pings(validate_pings(raw_pings))


def dedup_pings(pings: DataFrame) -> DataFrame:
    """Drop duplicate pings, which would otherwise make a vehicle appear stationary."""
    return pings.select(*PING_COLUMNS).distinct()


def compute_ping_kinematics(pings: DataFrame, tasks: int | None = None) -> DataFrame:
    """Deduplicate pings and add ``slot``, the previous ping in the track and the ``with_speed`` columns.

    Pings are shuffled once, into ``tasks`` partitions by ``VEHICLE_SLOT``, and deduplicated as each slot is sorted.
    The first ping in a slot gets its predecessor from a per-slot aggregate. If a ping may have millions of duplicates,
    apply ``dedup_pings`` first: its partial aggregation reduces them before they reach a single task.
    """
    slotted = with_slot(_complete(pings))
    slotted = (
        slotted.repartition(tasks, *VEHICLE_SLOT)
        if tasks
        else slotted.repartition(*VEHICLE_SLOT)
    )
    ping = struct(*TRACK_ORDER)
    prev_cols = [f"prev_{name}" for name in TRACK_ORDER]
    slot_window = Window.partitionBy(*TRACK_SLOT).orderBy(*TRACK_ORDER)
    lagged = slotted.withColumns(
        {f"prev_{name}": lag(name).over(slot_window) for name in TRACK_ORDER}
    )
    deduped = lagged.filter(
        ~reduce(
            and_, (col(name).eqNullSafe(col(f"prev_{name}")) for name in TRACK_ORDER)
        )
    )
    carryover = slotted.groupBy(*TRACK_SLOT).agg(
        lag(F.max(ping)).over(_track_slot_window()).alias("_carried")
    )
    prev_exprs = (
        coalesce(prev, col("_carried")[name]).alias(prev)
        for prev, name in zip(prev_cols, TRACK_ORDER)
    )
    return with_speed(
        _with_carryover(deduped, carryover).select(*slotted.columns, *prev_exprs)
    )


def with_speed(pings: DataFrame) -> DataFrame:
    """Add elapsed seconds, metres and km/h since the previous ping. Speed is null for pings in the same second."""
    return (
        pings.withColumn("delta_s", seconds_between("prev_ts", "ts"))
        .withColumn("delta_m", haversine_m("prev_lon", "prev_lat", "lon", "lat"))
        .withColumn("speed_kmh", try_divide(3.6 * col("delta_m"), col("delta_s")))
    )


def classify_motion(
    kinematics: DataFrame, threshold_kmh: float = MOVING_THRESHOLD_KMH
) -> DataFrame:
    """Add ``status``: ``MOVING`` if speed exceeds ``threshold_kmh``, otherwise ``STOPPED`` (including null speed)."""
    return kinematics.withColumn(
        "status", when(col("speed_kmh") > threshold_kmh, MOVING).otherwise(STOPPED)
    )


def process_pings(
    pings: DataFrame,
    threshold_kmh: float = MOVING_THRESHOLD_KMH,
    tasks: int | None = None,
) -> DataFrame:
    """Deduplicate typed pings and add their slot, speed and motion status."""
    return classify_motion(compute_ping_kinematics(pings, tasks), threshold_kmh)


def stop_events(processed_pings: DataFrame, keep_slot: bool = False) -> DataFrame:
    """Return one event per ping from a stationary or slow-moving vehicle. Consecutive events are not merged.

    ``keep_slot`` preserves the partitioning, so ``join_by_track_slot`` does not reshuffle the events.
    """
    events = with_slot(processed_pings.filter(col("status") == STOPPED)).select(
        *PING_COLUMNS,
        hour("ts").alias("hour_of_day"),
        time_text("ts").alias("event_time"),
        "slot",
    )
    return events if keep_slot else events.drop("slot")


def join_by_track_slot(
    df: DataFrame, slot_values: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``TRACK_SLOT`` without reshuffling ``df`` if it is already partitioned by ``VEHICLE_SLOT``.

    ``line_code`` is matched with a non-equi condition, since making it a join key would trigger another shuffle.
    """
    right_names = {name: f"_its_{name}" for name in TRACK_SLOT}
    same_slot = [col(name) == col(right_names[name]) for name in VEHICLE_SLOT]
    same_line = array_contains(array(right_names["line_code"]), col("line_code"))
    joined = df.join(
        slot_values.withColumnsRenamed(right_names).hint("merge"),
        [*same_slot, same_line],
        how,
    )
    return joined.drop(*right_names.values())


def build_position_chain(processed_pings: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive pings in a track, with a 1-based ``step``. Scans the input twice."""
    pairs = with_slot(processed_pings).filter(col("prev_ts").isNotNull())
    step_offset = F.sum(count("*")).over(_track_slot_window()) - count("*")
    numbered = pairs.withColumn(
        "step", row_number().over(Window.partitionBy(*TRACK_SLOT).orderBy(*TRACK_ORDER))
    )
    return _with_carryover(
        numbered, pairs.groupBy(*TRACK_SLOT).agg(step_offset.alias("_carried"))
    ).select(
        "service_date",
        "line_code",
        "vehicle",
        (col("_carried") + col("step")).cast("int").alias("step"),
        *(col(f"prev_{name}").alias(f"from_{name}") for name in TRACK_ORDER),
        *(col(name).alias(f"to_{name}") for name in TRACK_ORDER),
        col("delta_s").alias("seconds"),
        col("delta_m").alias("metres"),
    )


def filter_time_slice(
    df: DataFrame,
    years: Sequence[int] | None = None,
    months: Sequence[int] | None = None,
    days: Sequence[int] | None = None,
    hours: Sequence[int] | None = None,
    lines: Sequence[str] | None = None,
) -> DataFrame:
    """Filter by year, month, day, hour and line. ``None`` disables the corresponding filter.

    Partition pruning applies if the table still has its ``year``, ``month`` and ``day``
    partition columns.
    """

    def get_date_part(name: str) -> Column:
        return col(name) if name in df.columns else extract(lit(name), "service_date")

    filters = [
        (get_date_part("year"), years),
        (get_date_part("month"), months),
        (get_date_part("day"), days),
        (col("hour_of_day") if "hour_of_day" in df.columns else hour("ts"), hours),
        (col("line_code"), lines),
    ]
    for column, allowed_values in filters:
        if allowed_values is not None:
            df = df.filter(column.isin(list(allowed_values)))
    return df


def filter_tracks(
    df: DataFrame,
    lines: Sequence[str] | None = None,
    vehicles: Sequence[str] | None = None,
) -> DataFrame:
    """Filter by line and vehicle. A filter is skipped if it is ``None`` or its column is missing."""
    for name, allowed_values in (("line_code", lines), ("vehicle", vehicles)):
        if allowed_values is not None and name in df.columns:
            df = df.filter(col(name).isin(list(allowed_values)))
    return df


def _complete(pings: DataFrame) -> DataFrame:
    """Drop rows with nulls (valid pings have none), so later joins do not infer filters that prevent shuffle reuse."""
    return pings.select(*PING_COLUMNS).filter(
        reduce(and_, (col(name).isNotNull() for name in PING_COLUMNS))
    )


def _track_slot_window() -> WindowSpec:
    return Window.partitionBy(*TRACK).orderBy("slot")


def _with_carryover(df: DataFrame, carryover: DataFrame) -> DataFrame:
    """Add the ``_carried`` value for each row's track slot, without reshuffling ``df``."""
    return join_by_track_slot(df, carryover, "left")
