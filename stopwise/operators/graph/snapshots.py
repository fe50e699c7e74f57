"""Temporal snapshots of the stop network, weighted by hourly stop events, and the hub reports built on them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    size,
    sort_array,
    when,
    zeroifnull,
)

from stopwise.operators.graph.rank import temporal_pagerank
from stopwise.operators.ordering import top_k
from stopwise.operators.pings import PING_KEY
from stopwise.operators.traffic import compute_stop_traffic
from stopwise.workspace import materialize

HOUR = ["service_date", "hour_of_day"]
SERVICE_HOURS = range(6, 24)
PEAKS = {"morning": (7, 9), "midday": (12, 14)}

# Round scores before comparing them so that floating-point summation order cannot break ties.
SCORE_DECIMALS = 9


def to_stop_vertices(registry: DataFrame) -> DataFrame:
    """Convert the stop registry to the vertex schema used by the graph algorithms."""
    return registry.withColumnRenamed("stop_id", "id")


def to_stop_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert stop-to-stop edges to the edge schema used by the graph algorithms, keeping ``extra_columns``."""
    return edges.select(
        col("from_stop").alias("src"), col("to_stop").alias("dst"), *extra_columns
    )


def build_snapshot_graph(
    visits: DataFrame, next_stop: DataFrame, slice_columns: Sequence[str] = tuple(HOUR)
) -> DataFrame:
    """Build the stop network for each time slice, weighting each stop pair by the events at its origin stop.

    ``weight`` is the event count across all lines times the number of parallel edges. ``same_line_weight``
    counts only the events of each edge's own line, so it reflects where the buses actually went.
    """
    origin_keys = [*slice_columns, "from_stop"]
    events = (
        visits.withColumnRenamed("stop_id", "from_stop")
        .select(*origin_keys, *PING_KEY)
        .distinct()
    )
    line_event_counts = materialize(
        events.groupBy(*origin_keys, "line_code").agg(count("*").alias("events")),
        "stop-events",
    )
    line_edge_counts = next_stop.groupBy("from_stop", "to_stop", "line_code").agg(
        count("*").alias("edges")
    )

    event_totals = line_event_counts.groupBy(*origin_keys).agg(
        F.sum("events").alias("event_count")
    )
    edge_totals = line_edge_counts.groupBy("from_stop", "to_stop").agg(
        F.sum("edges").alias("edge_count")
    )
    same_line_weights = (
        line_event_counts.join(line_edge_counts, ["from_stop", "line_code"])
        .groupBy(*origin_keys, "to_stop")
        .agg(F.sum(col("events") * col("edges")).alias("same_line"))
    )
    return (
        event_totals.join(edge_totals, "from_stop")
        .join(same_line_weights, [*origin_keys, "to_stop"], "left")
        .select(
            *origin_keys,
            "to_stop",
            "event_count",
            "edge_count",
            (col("event_count") * col("edge_count")).alias("weight"),
            zeroifnull("same_line").alias("same_line_weight"),
        )
    )


def compute_hourly_degree(
    snapshot: DataFrame, stops: DataFrame, hours: Iterable[int] = SERVICE_HOURS
) -> DataFrame:
    """Compute the weighted out-degree of each of ``stops`` per day and hour. Hours with no visits are omitted."""
    out_edges = snapshot.filter(col("hour_of_day").isin(list(hours))).withColumnRenamed(
        "from_stop", "stop_id"
    )
    selected_edges = out_edges.join(stops.select("stop_id", "stop_name"), "stop_id")
    return selected_edges.groupBy("stop_id", *HOUR, "stop_name").agg(
        F.sum("weight").alias("centrality")
    )


def compute_snapshot_ranks(
    snapshot: DataFrame,
    slice_columns: Sequence[str] = tuple(HOUR),
    same_line: bool = False,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` per slice and stop, using ``same_line_weight`` if ``same_line`` is set."""
    weight = F.sum("same_line_weight" if same_line else "weight").alias("weight")
    edges = to_stop_edges(
        snapshot.groupBy(*slice_columns, "from_stop", "to_stop").agg(weight),
        *slice_columns,
        "weight",
    )
    return temporal_pagerank(
        materialize(edges, "slices"), slice_columns
    ).withColumnRenamed("id", "stop_id")


def filter_peak_hours(
    df: DataFrame, peaks: Mapping[str, tuple[int, int]] = PEAKS
) -> DataFrame:
    """Keep rows whose ``hour_of_day`` is in one of the inclusive ``peaks`` ranges, adding its name as ``peak``."""
    peak_labels = (
        when(col("hour_of_day").between(start, end), name)
        for name, (start, end) in peaks.items()
    )
    return df.withColumn("peak", coalesce(*peak_labels)).filter(col("peak").isNotNull())


def get_top_hubs(
    ranks: DataFrame, registry: DataFrame, k: int, slice_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` stops by score, overall or per slice, with their ``hub_rank`` and name."""
    hubs = top_k(
        ranks,
        [desc(F.round("score", SCORE_DECIMALS)), "stop_id"],
        k,
        slice_columns,
        "hub_rank",
    )
    return hubs.join(registry, "stop_id").select(
        *slice_columns, "stop_id", "hub_rank", "stop_name", "score"
    )


def get_hub_lines(
    ranks: DataFrame, next_stop: DataFrame, registry: DataFrame, k: int = 15
) -> DataFrame:
    """Return the top ``k`` stops with their inbound lines."""
    hubs = get_top_hubs(ranks, registry, k)
    inbound_lines = next_stop.select(col("to_stop").alias("stop_id"), "line_code")
    by_hub = hubs.join(inbound_lines, "stop_id", "left").groupBy(*hubs.columns)
    hubs_with_lines = by_hub.agg(
        sort_array(collect_set("line_code")).alias("line_codes")
    )
    return hubs_with_lines.withColumn("line_count", size("line_codes").cast("long"))


def build_hub_report(
    ranks: DataFrame,
    visits: DataFrame,
    next_stop: DataFrame,
    registry: DataFrame,
    slice_columns: Sequence[str],
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` stops per slice, with their outbound line count and per-slice vehicle and event counts."""
    hubs = get_top_hubs(ranks, registry, k, slice_columns)
    by_origin = next_stop.groupBy(col("from_stop").alias("stop_id"))
    count_columns = ["line_count", "vehicles", "event_count"]
    return (
        hubs.join(
            by_origin.agg(count_distinct("line_code").alias("line_count")),
            "stop_id",
            "left",
        )
        .join(
            compute_stop_traffic(visits, slice_columns),
            [*slice_columns, "stop_id"],
            "left",
        )
        .fillna(0, count_columns)
        .select(*hubs.columns, *count_columns)
    )
