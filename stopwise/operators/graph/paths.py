"""Shortest-path and earliest-arrival searches. Both iterate until convergence."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from stopwise.operators.graph.links import HOPS_PER_JOB, both_ways, connected_pieces
from stopwise.operators.graph.nearby import search_nearby
from stopwise.operators.ordering import salted_join
from stopwise.operators.pings import TRACK
from stopwise.operators.spatial import TIE_TOLERANCE_M
from stopwise.workspace import IterationCheckpoint, materialize

WALK_SECONDS_PER_METRE = 0.72

_RELAXATIONS_PER_JOB = 3


def compute_shortest_distances(
    edges: DataFrame, pairs: DataFrame, directed: bool = False, area: str = "source"
) -> DataFrame:
    """Return the ``pairs`` whose ``target`` is reachable from their ``source``, with the shortest-path ``cost``.

    ``edges`` must have a non-negative ``length``. A search runs in a single task if its local subgraph fits, and is
    distributed across the cluster otherwise. ``area`` names a column of ``pairs`` that groups nearby sources so that
    they share a subgraph. It does not affect the result.
    """
    targets = pairs.withColumn("_area", col(area)).withColumnRenamed("source", "search")
    sources = targets.select("search", col("search").alias("source")).distinct()
    steps, candidate_targets = _prepare_search_inputs(edges, sources, targets, directed)
    costs = search_nearby(
        steps, candidate_targets.select("search", "id", col("_area").alias("area"))
    )
    if not (
        unresolved := materialize(
            candidate_targets.join(costs, ["search", "id"], "left_anti"),
            "route-targets",
        )
    ).isEmpty():
        costs = costs.union(
            _run_bellman_ford(steps, sources, unresolved, tolerance=None).select(
                *costs.columns
            )
        )
    reachable = candidate_targets.join(costs.dropna(), ["search", "id"])
    return reachable.withColumnRenamed("search", "source").select(
        *pairs.columns, "cost"
    )


def find_nearest_sources(
    edges: DataFrame,
    sources: DataFrame,
    targets: DataFrame,
    directed: bool = False,
    tolerance: float = 0.0,
) -> DataFrame:
    """Return the nearest ``source`` and its ``cost`` for each reachable ``target`` of a ``search``, including ties.

    Each vertex keeps only its nearest sources per search, which avoids materializing all
    source-target pairs.
    """
    steps, candidate_targets = _prepare_search_inputs(edges, sources, targets, directed)
    costs = _run_bellman_ford(steps, sources, candidate_targets, tolerance)
    return candidate_targets.join(costs, ["search", "id"]).select(
        *targets.columns, "source", "cost"
    )


def compute_network_distance(
    stops: DataFrame,
    places: DataFrame,
    next_stop: DataFrame,
    walks: DataFrame,
    directed: bool = False,
) -> DataFrame:
    """Compute the shortest ride-and-walk ``metres`` from each bus stop to every place with the same ``section_id``.

    Paths may leave the section and pass through other places. With ``directed``, bus edges follow the direction
    of travel and walking edges only lead from a stop to a place. Unreachable pairs are omitted.
    """
    join_inputs = stops.select("stop_id", "section_id"), places.select(
        "place_id", "section_id"
    )
    pairs = salted_join(*join_inputs, "section_id", "stop_id")
    vertex_pairs = pairs.withColumns({"source": _place_vertex_id(), "target": _stop()})
    distances = compute_shortest_distances(
        _build_reversed_edges(next_stop, walks),
        vertex_pairs,
        directed,
        area="section_id",
    )
    return distances.select(
        "stop_id", "place_id", "section_id", col("cost").alias("metres")
    )


def find_nearest_poi_by_network(
    stops: DataFrame,
    places: DataFrame,
    next_stop: DataFrame,
    walks: DataFrame,
    directed: bool = False,
) -> DataFrame:
    """Return each bus stop's minimum ``compute_network_distance``, including ties, without computing all pairs."""
    search_key = col("section_id").alias("search")
    sources = places.select(search_key, _place_vertex_id().alias("source"), "place_id")
    targets = stops.select(search_key, _stop().alias("target"), "stop_id")
    nearest = find_nearest_sources(
        _build_reversed_edges(next_stop, walks),
        sources,
        targets,
        directed,
        TIE_TOLERANCE_M,
    )
    return nearest.join(sources, ["search", "source"]).select(
        "stop_id", "place_id", col("cost").alias("metres")
    )


def compute_earliest_arrivals(visits: DataFrame, departures: DataFrame) -> DataFrame:
    """Compute the earliest ``arrival_ts`` per day at every stop reachable via the observed bus visits.

    ``departures`` holds ``service_date``, ``stop_id`` and the ``arrival_ts`` at which the rider starts
    waiting. A rider can board at any visit from then on and alight at any strictly later visit on the same
    track. Each iteration adds one ride, starting only from the stops improved by the previous iteration.

    Visits are aggregated into one row per track and stop. Visits after a boarding only need to be processed once,
    so they are pruned to shrink the joins in later iterations.
    """
    stop_day_keys = ["service_date", "stop_id"]

    def find_earliest_time(wanted: Callable[[Column], Column]) -> Column:
        return array_min(F.filter("times", wanted))

    arrivals_checkpoint = IterationCheckpoint("arrivals")
    times_checkpoint = IterationCheckpoint("calls", compact=True)
    # The size of each collected set is bounded by the 86,400 seconds in a day.
    stop_times = times_checkpoint.save(
        visits.groupBy(*TRACK, "stop_id").agg(
            sort_array(collect_set("ts")).alias("times")
        )
    )
    arrivals = arrivals_checkpoint.save(
        departures.select(*stop_day_keys, "arrival_ts", lit(True).alias("improved"))
    )
    while not (frontier := arrivals.filter("improved")).isEmpty():
        boarding_ts = F.min(
            find_earliest_time(lambda ts: ts >= col("arrival_ts"))
        ).alias("boarded_ts")
        boardings = (
            stop_times.join(frontier, stop_day_keys)
            .groupBy(*TRACK)
            .agg(boarding_ts)
            .dropna(subset=["boarded_ts"])
        )
        alighting_ts = find_earliest_time(lambda ts: ts > col("boarded_ts")).alias("ts")
        remaining_times = F.filter(
            "times", lambda ts: isnull("boarded_ts") | (ts <= col("boarded_ts"))
        ).alias("times")
        updated_times = times_checkpoint.save(
            stop_times.join(boardings, TRACK, "left").select(
                *TRACK, "stop_id", alighting_ts, remaining_times
            )
        )
        candidates = updated_times.dropna(subset=["ts"]).select(*stop_day_keys, "ts")
        stop_times = updated_times.filter(size("times") > 0)
        previous = arrivals.select(
            *stop_day_keys,
            col("arrival_ts").alias("ts"),
            col("arrival_ts").alias("known_ts"),
        )
        grouped = candidates.unionByName(previous, allowMissingColumns=True).groupBy(
            *stop_day_keys
        )
        is_improved = ~F.min("ts").eqNullSafe(F.min("known_ts"))
        arrivals = arrivals_checkpoint.save(
            grouped.agg(F.min("ts").alias("arrival_ts"), is_improved.alias("improved"))
        )
    return arrivals.drop("improved")


def find_nearest_places_by_time(
    rides: DataFrame, walks: DataFrame, slice_cols: list[str]
) -> DataFrame:
    """Find the place reached fastest by any number of rides and a final walk, per slice and stop of ``rides``.

    ``rides`` has from_stop, to_stop and ``seconds``. Returns place_id (ties go to the smallest ID), travel_s, and
    walk_only_s for walking directly; each is null if no such route exists. Waits and transfers have zero cost.
    All slices are searched together, backwards from the places, keeping only the best journey per stop.
    Only newly improved journeys are extended, so a few long journeys do not force the rest to be recomputed.
    """
    stop_keys = ["stop_id", *slice_cols]
    rides = materialize(
        rides.select(
            *slice_cols, "from_stop", col("to_stop").alias("stop_id"), "seconds"
        ),
        "rides",
    )
    stops = rides.select(
        *slice_cols, explode(array("from_stop", "stop_id")).alias("stop_id")
    ).distinct()
    stops = materialize(stops, "ride-stops")

    walk_s = F.round(WALK_SECONDS_PER_METRE * col("metres")).alias("travel_s")
    best_walks = materialize(
        walks.groupBy("stop_id").agg(F.min(struct(walk_s, "place_id")).alias("best")),
        "walks",
    )
    checkpoint = IterationCheckpoint("journeys")
    journeys = checkpoint.save(
        stops.join(best_walks, "stop_id").withColumn("improved", lit(True))
    )
    while not (frontier := journeys.filter("improved")).isEmpty():
        current_best = journeys.select(*stop_keys, "best").toDF(
            "from_stop", *slice_cols, "to_beat"
        )
        rides_with_best = rides.join(current_best, ["from_stop", *slice_cols], "left")
        frontier = _select_best_journeys(
            _relax_journeys(frontier, rides_with_best, slice_cols).filter("improved"),
            stop_keys,
        )
        for _ in range(HOPS_PER_JOB - 1):
            frontier = _select_best_journeys(
                _relax_journeys(frontier, rides_with_best, slice_cols), stop_keys
            )
        journeys = checkpoint.save(
            _select_best_journeys(
                journeys.withColumn("improved", lit(False)).unionByName(frontier),
                stop_keys,
            )
        )
    walk_only = best_walks.select(
        "stop_id", col("best.travel_s").cast("long").alias("walk_only_s")
    )
    nearest = stops.join(journeys, stop_keys, "left").join(walk_only, "stop_id", "left")
    return nearest.select(
        *slice_cols, "stop_id", "best.place_id", "best.travel_s", "walk_only_s"
    )


def _relax_journeys(
    journeys: DataFrame, rides: DataFrame, slice_cols: list[str]
) -> DataFrame:
    """Keep existing journeys and extend improved ones backwards by one ride where the result beats ``to_beat``."""
    candidate = struct(
        (col("best.travel_s") + col("seconds")).alias("travel_s"), "best.place_id"
    )
    existing = struct("stop_id", "best", lit(False).alias("improved"))
    extended = struct(
        col("from_stop").alias("stop_id"),
        candidate.alias("best"),
        lit(True).alias("improved"),
    )
    should_extend = (
        col("improved")
        & isnotnull("from_stop")
        & (isnull("to_beat") | (candidate < col("to_beat")))
    )
    # Use journeys as the hash join build side: one small row per stop and slice partitions evenly.
    joined = journeys.hint("shuffle_hash").join(rides, ["stop_id", *slice_cols], "left")
    return joined.select(
        *slice_cols,
        inline(
            when(should_extend, array(existing, extended)).otherwise(array(existing))
        ),
    )


def _select_best_journeys(journeys: DataFrame, stop: list[str]) -> DataFrame:
    """Select the best journey per ``stop`` key. A tie with an existing journey is not marked as ``improved``."""
    return (
        journeys.groupBy(stop)
        .agg(F.min(struct("best", "improved")).alias("first"))
        .select(*stop, "first.*")
    )


def _stop(column: str = "stop_id") -> Column:
    return concat(lit("stop "), column)


def _place_vertex_id() -> Column:
    return concat(lit("place "), col("place_id").cast("string"))


def _build_reversed_edges(next_stop: DataFrame, walks: DataFrame) -> DataFrame:
    """Reverse the ride and walk edges so that searches can start from places, which are fewer than stops."""
    rides = next_stop.select(_stop("to_stop"), _stop("from_stop"), "metres")
    return rides.union(walks.select(_place_vertex_id(), _stop(), "metres")).toDF(
        "src", "dst", "length"
    )


def _prepare_search_inputs(
    edges: DataFrame, sources: DataFrame, targets: DataFrame, directed: bool
) -> tuple[DataFrame, DataFrame]:
    """Materialize the outgoing edges per vertex ``id`` and the targets sharing a component with one of their sources."""
    vertices = edges.select(explode(array("src", "dst")).alias("id")).union(
        sources.select("source")
    )
    self_loops = vertices.select("id", col("id").alias("dst"), lit(0.0).alias("length"))
    out_edges = (edges if directed else both_ways(edges)).select(
        col("src").alias("id"), "dst", "length"
    )
    steps = (
        out_edges.unionByName(self_loops)
        .groupBy("id", "dst")
        .agg(F.min("length").alias("length"))
    )
    steps = materialize(steps.withColumn("improved", lit(True)), "route-steps")

    # A target in another connected component is unreachable and would prevent its search from getting a cost bound.
    components = connected_pieces(
        steps.select("id").distinct(), steps.select(col("id").alias("src"), "dst")
    )
    source_components = sources.select("search", col("source").alias("id")).join(
        components, "id"
    )
    target_components = targets.withColumn("id", col("target")).join(components, "id")
    return steps, materialize(
        target_components.join(source_components, ["search", "piece"], "left_semi"),
        "route-targets",
    )


def _run_bellman_ford(
    steps: DataFrame, sources: DataFrame, wanted: DataFrame, tolerance: float | None
) -> DataFrame:
    """Run Bellman-Ford for all searches together, propagating only newly improved costs.

    Once a search has reached all its targets in ``wanted``, the farthest one sets a cost bound (``horizon``)
    and longer paths are pruned. This keeps searches for nearby targets local in a large graph.
    """
    seeds = sources.select("search", "source", col("source").alias("id"))
    infinity = lit(float("inf"))
    checkpoint = IterationCheckpoint("route-costs")
    costs = seeds.join(wanted, "search", "left_semi").withColumns(
        {"cost": lit(0.0), "improved": lit(True), "horizon": infinity}
    )
    while True:
        for _ in range(_RELAXATIONS_PER_JOB):
            costs = _relax(costs, steps, tolerance)
        costs = checkpoint.save(costs.drop("horizon"))
        if costs.filter("improved").isEmpty():
            return costs
        max_cost = F.max(coalesce("cost", infinity)) + (tolerance or 0.0)
        cost_bounds = (
            wanted.join(costs, ["search", "id"], "left")
            .groupBy("search")
            .agg(max_cost.alias("horizon"))
        )
        costs = costs.join(cost_bounds, "search")


def _relax(costs: DataFrame, steps: DataFrame, tolerance: float | None) -> DataFrame:
    """Run one round of edge relaxation. Unimproved costs match no edge and pass through the left join unchanged."""
    next_vertex = coalesce("dst", "id")
    candidate_cost = col("cost") + zeroifnull("length")
    previous_cost = F.min(when(next_vertex == col("id"), candidate_cost))
    relaxed = (
        costs.join(steps, ["id", "improved"], "left")
        .filter(candidate_cost <= col("horizon"))
        .groupBy("search", "source", "horizon", next_vertex.alias("id"))
        .agg(
            F.min(candidate_cost).alias("cost"),
            (~F.min(candidate_cost).eqNullSafe(previous_cost)).alias("improved"),
        )
    )
    if tolerance is None:
        return relaxed
    excess_cost = col("cost") - F.min("cost").over(Window.partitionBy("id", "search"))
    return (
        relaxed.withColumn("behind", excess_cost)
        .filter(col("behind") <= tolerance)
        .drop("behind")
    )
