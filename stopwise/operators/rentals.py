"""Analysis of round trips: bike rentals that start and end at the same station."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    nullifzero,
    struct,
    zeroifnull,
)

from stopwise.operators.ordering import union_snapshots, with_group_totals
from stopwise.operators.statistics import compute_heat_map_weights

# Riders who rent on someone else's account. There are too few to report on.
EXCLUDED_USER_TYPES = ("Dependent",)

# A bike returned within this time counts as re-docked rather than ridden.
REDOCK_THRESHOLD_SECONDS = 180


class HistogramSpec(NamedTuple):
    """Histogram definition: a filter predicate on rentals (``keep``) and the number of ``bins``."""

    keep: Column
    bins: int


def is_round_trip() -> Column:
    """Return whether a rental starts and ends at the same station, or null if either station is null."""
    return col("from_station_id") == col("to_station_id")


def exclude_user_types(
    rentals: DataFrame, excluded_types: Sequence[str] = EXCLUDED_USER_TYPES
) -> DataFrame:
    """Drop rentals whose user type exactly matches one of ``excluded_types``. Null user types are kept."""
    return rentals.filter(
        col("user_type").isNull() | ~col("user_type").isin(list(excluded_types))
    )


def merge_station_lists(stations: DataFrame) -> DataFrame:
    """Deduplicate the quarterly station lists, keeping each station's first row from its earliest file."""
    return union_snapshots([stations], ["station_id"], ["file_name", "row_no"]).drop(
        "file_name", "row_no"
    )


def compute_round_trip_share(
    rentals: DataFrame, group_col: str = "user_type"
) -> DataFrame:
    """Compute trip counts, round-trip counts and their ratio per non-null ``group_col``, alongside overall values."""
    counts = rentals.groupBy(group_col).agg(
        count("*").alias("trips"), count_if(is_round_trip()).alias("round_trips")
    )
    shares = counts.withColumn("share", col("round_trips") / col("trips"))
    with_totals = with_group_totals(
        shares, (), all_trips=F.sum("trips"), all_round_trips=F.sum("round_trips")
    )
    return with_totals.withColumn(
        "all_share", col("all_round_trips") / col("all_trips")
    ).filter(col(group_col).isNotNull())


def build_duration_histogram(
    rentals: DataFrame, specs: Mapping[str, HistogramSpec], group_col: str = "user_type"
) -> DataFrame:
    """Count rentals per spec and non-null ``group_col`` in equal-width bins spanning the filtered duration range."""
    spec_structs = (
        struct(
            lit(name).alias("cut"),
            lit(spec.bins).alias("bins"),
            spec.keep.alias("kept"),
        )
        for name, spec in specs.items()
    )
    durations = (
        rentals.filter(col("trip_seconds").isNotNull() & col(group_col).isNotNull())
        .select(group_col, "trip_seconds", inline(array(*spec_structs)))
        .filter("kept")
        .groupBy("cut", "bins", group_col, "trip_seconds")
        .agg(count("*").alias("trips"))
    )
    seconds = col("trip_seconds")
    with_bounds = with_group_totals(
        durations,
        ["cut", group_col],
        low=F.min(seconds),
        span=F.max(seconds) - F.min(seconds),
    )
    raw_bin_no = call_function(
        "div", col("bins") * (seconds - col("low")), nullifzero("span")
    )
    bin_no = least(zeroifnull(raw_bin_no), col("bins") - 1).cast("int")

    def bin_edge_to_minutes(edge_index: Column) -> Column:
        return (col("low") + edge_index * col("span") / col("bins")) / 60

    binned = with_bounds.groupBy(
        "cut", group_col, "bins", "low", "span", bin_no.alias("bin_no")
    )
    return binned.agg(F.sum("trips").alias("trips")).select(
        "cut",
        group_col,
        "bin_no",
        bin_edge_to_minutes(col("bin_no")).alias("from_minutes"),
        bin_edge_to_minutes(col("bin_no") + 1).alias("to_minutes"),
        "trips",
    )


def count_station_round_trips(
    stations: DataFrame, rentals: DataFrame, type_cols: Mapping[str, str] | None = None
) -> DataFrame:
    """Count ``round_trips`` for every station that is in ``stations`` or has at least one round trip.

    ``type_cols`` maps the names of additional count columns to the user type each one counts.
    """
    type_cols = type_cols or {}
    counts = (
        rentals.filter(is_round_trip())
        .groupBy(col("from_station_id").alias("station_id"))
        .agg(
            count("*").alias("round_trips"),
            *(
                count_if(col("user_type") == user_type).alias(name)
                for name, user_type in type_cols.items()
            ),
        )
    )
    return stations.join(counts, "station_id", "full").fillna(
        0, ["round_trips", *type_cols]
    )


def build_station_heat_map(station_lists: DataFrame, rentals: DataFrame) -> DataFrame:
    """Weight each station by its round-trip count, excluding re-docks, and include counts per user type."""
    valid_rentals = exclude_user_types(rentals).filter(
        col("trip_seconds") > REDOCK_THRESHOLD_SECONDS
    )
    type_cols = {"customer_trips": "Customer", "subscriber_trips": "Subscriber"}
    return compute_heat_map_weights(
        count_station_round_trips(
            merge_station_lists(station_lists), valid_rentals, type_cols
        ),
        "round_trips",
    )
