"""Build the version history (SCD Type 2) of lines, directions and bus stops from daily snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    first,
    lag,
    lead,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
    when,
)

from stopwise.functions.columns import filled
from stopwise.functions.geo import with_parsed_coordinates
from stopwise.operators.network import (
    LINE_ATTRIBUTES,
    STOP_ATTRIBUTES,
    get_route_points,
)
from stopwise.operators.ordering import union_all

_ITEM_KEY = ["item_id", "direction"]


def network_history(bus_lines: DataFrame, line_points: DataFrame) -> DataFrame:
    """Return one row per item and run of consecutive snapshots in which it has the same ``state``.

    The state is the item's distinct records, each serialized as JSON. ``ended_by`` is ``changed`` if the item differs
    in the next snapshot, ``removed`` if it is absent from it, and null if there is no next snapshot yet.
    """
    no_direction = lit("")
    route_points = get_route_points(line_points)
    inputs_by_kind = {
        "line": (
            _build_daily_states(bus_lines, "line_code", no_direction, LINE_ATTRIBUTES),
            bus_lines,
        ),
        "stop": (
            _build_daily_states(
                with_parsed_coordinates(line_points),
                "stop_id",
                no_direction,
                STOP_ATTRIBUTES,
            ),
            line_points,
        ),
        "direction": (
            _build_daily_states(
                route_points, "line_code", col("direction"), ["seq", "stop_id"]
            ),
            line_points,
        ),
    }
    return union_all(
        [
            _build_versions(*inputs).select(lit(kind).alias("kind"), "*")
            for kind, inputs in inputs_by_kind.items()
        ]
    )


def _build_daily_states(
    snapshots: DataFrame, id_col: str, direction: Column, tracked_cols: Sequence[str]
) -> DataFrame:
    keyed_df = snapshots.filter(filled(id_col)).withColumns(
        {"item_id": col(id_col), "direction": direction}
    )
    state = sort_array(collect_list(to_json(struct(*tracked_cols)))).alias("state")
    return (
        keyed_df.select(*_ITEM_KEY, "service_date", *tracked_cols)
        .distinct()
        .groupBy(*_ITEM_KEY, "service_date")
        .agg(state)
    )


def _build_versions(states: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Collapse consecutive equal states into versions. Each window partition has at most one row per snapshot date."""
    day = col("service_date")
    dates = (
        snapshots.select(day)
        .distinct()
        .withColumn("next_date", lead(day).over(Window.orderBy(day)))
    )
    item_window = Window.partitionBy(*_ITEM_KEY).orderBy(day)
    is_unchanged = (lag("next_date").over(item_window) == day) & (
        lag("state").over(item_window) == col("state")
    )
    in_next_snapshot = lead(day).over(item_window) == col("next_date")
    flagged_df = states.join(dates, "service_date").withColumns(
        {
            "opens": ~is_unchanged.eqNullSafe(True),
            "ended_by": when(in_next_snapshot, "changed").when(
                col("next_date").isNotNull(), "removed"
            ),
        }
    )
    by_version = flagged_df.withColumn(
        "version", count_if("opens").over(item_window).cast("int")
    ).groupBy(*_ITEM_KEY, "version")
    return by_version.agg(
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        max_by("ended_by", day).alias("ended_by"),
        first("state").alias("state"),
    )
