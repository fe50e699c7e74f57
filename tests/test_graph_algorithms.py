import random
from datetime import date, datetime
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import expr

from stopwise.operators.graph import (
    betweenness,
    closeness,
    communities,
    paths,
    rank,
    snapshots,
)
from tests import brute_force
from tests.comparing import sorted_tuples


@pytest.fixture
def graph(table):
    def build(vertices, edges):
        return table("id string", [(vertex,) for vertex in vertices]), table(
            "src string, dst string", edges
        )

    return build


def random_multigraph(seed=4):
    """Build two disconnected subgraphs and an isolated vertex, with parallel edges and self-loops."""
    rng = random.Random(seed)
    large = [f"v{n}" for n in range(14)]
    small = ["x", "y", "z"]
    edges = [(rng.choice(large), rng.choice(large)) for _ in range(34)]
    edges += [("x", "y"), ("y", "z"), ("x", "y"), ("z", "z")]
    return [*large, *small, "alone"], edges


def street_grid(size, seed=6):
    """Build a mostly bidirectional grid graph with row-major vertex IDs and some edges dropped at random."""
    rng = random.Random(seed)
    ids = {
        (row, column): f"{row:02}-{column:02}"
        for row, column in product(range(size), repeat=2)
    }
    offsets = [(0, 1), (1, 0), (0, -1), (-1, 0)]
    edges = [
        (ids[r, c], ids.get((r + dr, c + dc)))
        for r, c in ids
        for dr, dc in offsets
        if rng.random() < 0.8
    ]
    return list(ids.values()), [edge for edge in edges if edge[1]]


def test_temporal_pagerank_slices_are_independent(table):
    edges = table(
        "hour int, src string, dst string, weight long",
        [(1, "a", "b", 3), (1, "a", "c", 1), (2, "b", "a", 0)],
    )
    scores = {
        (hour, vertex): score
        for hour, vertex, score in sorted_tuples(
            rank.temporal_pagerank(edges, ["hour"], 2)
        )
    }
    expected = {(1, "a"): 0, (1, "b"): 0.75, (1, "c"): 0.25, (2, "a"): 0, (2, "b"): 0}
    assert scores == pytest.approx(
        {key: 0.15 + 0.1275 * share for key, share in expected.items()}
    )


def test_snapshot_weight_is_events_times_parallel_edges(table):
    day = date(2019, 5, 2)
    visits = table(
        "service_date date, hour_of_day int, stop_id string, line_code string, "
        "vehicle string, ts int, lat int, lon int",
        [
            (day, 7, "a", line, "V", second, 0, 0)
            for line, second in [("1", 1), ("1", 1), ("1", 2), ("9", 3)]
        ],
    )
    edges = table(
        "line_code string, from_stop string, to_stop string",
        [("1", "a", "b"), ("2", "a", "b")],
    )
    assert sorted_tuples(snapshots.build_snapshot_graph(visits, edges)) == [
        (day, 7, "a", "b", 3, 2, 6, 2)
    ]


@pytest.mark.parametrize("tile_size", [1_000, 4])
def test_betweenness_is_independent_of_tile_size(graph, tile_size):
    result = betweenness.betweenness(*graph(*random_multigraph()), tile_size=tile_size)
    assert dict(sorted_tuples(result)) == pytest.approx(
        brute_force.betweenness(*random_multigraph())
    )


@pytest.mark.parametrize("tile_size, tiles_per_region", [(1_000, 1), (16, 3)])
def test_chain_contraction_preserves_betweenness(
    graph, monkeypatch, tile_size, tiles_per_region
):
    monkeypatch.setattr(betweenness, "_TILES_PER_REGION", tiles_per_region)
    rng, (vertices, base_edges) = random.Random(3), random_multigraph()
    # Replace edges with random-length chains, so some are parallel and some are loops. Add two disconnected cycles.
    routes = [
        [src, *(f"{src}-{i}-{n}" for n in range(rng.randrange(5))), dst]
        for i, (src, dst) in enumerate(base_edges)
    ]
    routes += [
        ["r1", "r2", "r3", "r4", "r1"],
        ["s1", "s2", "s1"],
        ["v1", "v1-loop", "v1"],
        ["t1", "t2", "t3"],
    ]
    edges = [edge for route in routes for edge in pairwise(route)]
    vertices = sorted(set(vertices).union(*routes))
    result = betweenness.betweenness(*graph(vertices, edges), tile_size=tile_size)
    assert dict(sorted_tuples(result)) == pytest.approx(
        brute_force.betweenness(vertices, edges)
    )


def test_betweenness_skips_converged_tiles_and_processes_each_message_once(
    spark, graph, monkeypatch
):
    search_counts = [spark.sparkContext.accumulator(0) for _ in range(5)]
    original = betweenness.until_quiet

    def count_searches(df, static_df, step, state):
        return original(
            df,
            static_df,
            lambda rows: search_counts[rows["tile"][0].as_py()].add(1) or step(rows),
            state,
        )

    monkeypatch.setattr(betweenness, "until_quiet", count_searches)
    monkeypatch.setattr("stopwise.operators.graph.searches.until_quiet", count_searches)
    monkeypatch.setattr(betweenness, "_TILES_PER_REGION", 1)
    # The first tile is a separate component. A directed path spans the other four.
    result = betweenness.betweenness(
        *graph("abcdefghijklmn", [("a", "b"), *pairwise("cdefghijklmn")]), tile_size=3
    )
    assert [value for _, value in sorted_tuples(result)] == [
        0,
        0,
        *(position * (11 - position) for position in range(12)),
    ]
    forward = [1, 1, 2, 3, 4]
    backward = [1, 2, 2, 2, 1]
    assert [acc.value for acc in search_counts] == [
        sum(steps) for steps in zip(forward, backward, strict=True)
    ]


def test_betweenness_accumulates_across_batches_and_waves(graph, monkeypatch):
    monkeypatch.setattr(betweenness, "SOURCES_PER_BATCH", 5)
    monkeypatch.setattr(betweenness, "_BATCHES_PER_WAVE", 3)
    assert dict(
        sorted_tuples(betweenness.betweenness(*graph(*random_multigraph())))
    ) == pytest.approx(brute_force.betweenness(*random_multigraph()))


def test_approx_betweenness_is_independent_of_tile_size(graph):
    untiled, tiled = (
        betweenness.approx_betweenness(
            *graph(*random_multigraph()), 0.8, tile_size=size
        )
        for size in (1_000, 8)
    )
    assert dict(sorted_tuples(untiled)) == pytest.approx(dict(sorted_tuples(tiled)))
    assert dict(sorted_tuples(untiled)) != pytest.approx(
        brute_force.betweenness(*random_multigraph())
    )


def test_approx_betweenness_is_within_tolerance_on_large_graph(graph):
    network = graph(*street_grid(50))
    exact, estimate = (
        dict(sorted_tuples(algorithm(*network)))
        for algorithm in (betweenness.betweenness, betweenness.approx_betweenness)
    )
    assert sum(
        abs(estimate[vertex] - value) for vertex, value in exact.items()
    ) <= 0.2 * sum(exact.values())
    assert all(estimate[vertex] == 0 for vertex, value in exact.items() if value == 0)


def test_closeness_is_exact_and_approx_harmonic_is_accurate_and_deterministic(graph):
    rng = random.Random(8)
    vertices = [f"v{n}" for n in range(900)]
    edges = [(rng.choice(vertices), rng.choice(vertices)) for _ in range(1_500)]
    expected = brute_force.closeness(vertices, edges)
    vertices_df, edges_df = graph(vertices, edges)
    for vertex, *metrics in closeness.closeness(
        vertices_df, edges_df, members_per_wave=200
    ).collect():
        assert metrics == pytest.approx(expected[vertex])
    estimate = dict(sorted_tuples(closeness.approx_harmonic(vertices_df, edges_df)))
    assert estimate == pytest.approx(
        {vertex: values[3] for vertex, values in expected.items()}, rel=0.1
    )
    assert estimate == dict(
        sorted_tuples(closeness.approx_harmonic(*graph(vertices[::-1], edges[::-1])))
    )


def test_edgeless_graph_has_zero_centrality_and_singleton_communities(graph):
    network = graph("ab", [])
    assert (
        sorted_tuples(closeness.harmonic(*network))
        == sorted_tuples(betweenness.betweenness(*network))
        == [("a", 0), ("b", 0)]
    )
    assert sorted_tuples(communities.louvain(*network)) == [
        ("a", "a", ["a"]),
        ("b", "b", ["b"]),
    ]


def test_louvain_splits_bridged_triangles_into_two_communities(graph):
    edges = [tuple(pair) for pair in ("ab", "bc", "ca", "de", "ef", "fd", "cd", "gg")]
    result = communities.louvain(*graph("abcdefg", edges))
    assert dict(sorted_tuples(result, "id", "community")) == dict(
        zip("abcdefg", "aaadddg")
    )


@pytest.mark.parametrize("tile_size", [10_000, 100])
def test_louvain_is_independent_of_id_order(graph, tile_size):
    vertices = [f"{n:04}" for n in range(1_200)]
    edges = list(zip(vertices[:600], vertices[600:], strict=True))
    result = communities.louvain(*graph(vertices, edges), tile_size=tile_size)
    assert dict(sorted_tuples(result, "id", "community")) == dict(
        zip(vertices, vertices[:600] * 2, strict=True)
    )


def test_louvain_reevaluates_only_boundary_nodes_and_neighbours_of_moved_nodes(
    graph, monkeypatch
):
    active_sets, original = [], communities._wishes

    def record_active_nodes(active, *args):
        active_sets.append({row.node for row in active.collect()})
        return original(active, *args)

    monkeypatch.setattr(communities, "_wishes", record_active_nodes)
    # The tiles are a-d and e-i, which separates d from the rest of its triangle.
    edges = [
        tuple(pair) for pair in ("ab", "bc", "ca", "de", "ef", "fd", "gh", "hi", "ig")
    ]
    result = communities.louvain(*graph("abcdefghi", edges), tile_size=5)
    assert dict(sorted_tuples(result, "id", "community")) == dict(
        zip("abcdefghi", "aaadddggg")
    )
    assert active_sets == [set("def"), set("ef")]


@pytest.mark.parametrize(
    "tile_size, locality", [(10_000, "id"), (150, "id"), (150, "hash(id)")]
)
def test_louvain_levels_are_nested_and_modularity_is_close_to_sequential(
    graph, tile_size, locality
):
    vertices, edges = street_grid(24)
    levels = dict(
        sorted_tuples(
            communities.louvain(*graph(vertices, edges), expr(locality), tile_size),
            "id",
            "levels",
        )
    )
    assignments = [
        dict(zip(levels, labels)) for labels in zip(*levels.values(), strict=True)
    ]
    for finer, coarser in zip(assignments, assignments[1:]):
        assert all(coarser[vertex] == coarser[label] for vertex, label in finer.items())
        assert brute_force.modularity(coarser, edges) > brute_force.modularity(
            finer, edges
        )
    assert all(
        label <= vertex and level[label] == label
        for level in assignments
        for vertex, label in level.items()
    )
    sequential_modularity = brute_force.modularity(
        brute_force.sequential_louvain(vertices, edges), edges
    )
    assert (
        brute_force.modularity(assignments[-1], edges) >= 0.95 * sequential_modularity
    )


@pytest.mark.parametrize("directed", [False, True])
def test_shortest_distances_prefer_lower_cost_over_fewer_hops(table, directed):
    rng = random.Random(9)
    vertices, pairs = random_multigraph()
    detour = [f"d{n}" for n in range(9)]
    edges = [(*pair, float(rng.choice([0, 5, 20, 90]))) for pair in pairs] + [
        ("v0", "v1", 50.0)
    ]
    edges += [(*pair, 0.1) for pair in zip(["v0", *detour], [*detour, "v1"])]
    directed_edges = (
        edges
        if directed
        else edges + [(dst, src, length) for src, dst, length in edges]
    )
    queries = [("v0", "v1"), *product(["v3", "x", "z", "alone"], vertices[1::2])]
    costs = {
        source: brute_force.shortest_path_costs(source, directed_edges)
        for source, _ in queries
    }
    expected = {
        (source, target): costs[source][target]
        for source, target in queries
        if target in costs[source]
    }
    result = paths.compute_shortest_distances(
        table("src string, dst string, length double", edges),
        table("source string, target string", queries),
        directed,
    )
    assert {
        (source, target): cost for source, target, cost in sorted_tuples(result)
    } == pytest.approx(expected)


def test_nearest_poi_by_network_is_in_same_section_and_keeps_ties(table):
    stops = table(
        "stop_id string, section_id long",
        [("a", 1), ("b", 1), ("c", 2), ("cut off", 1), ("nowhere", None)],
    )
    pois = table(
        "place_id long, section_id long",
        [(10, 1), (11, 1), (12, 1), (20, 2), (30, None)],
    )
    ride_edges = table(
        "from_stop string, to_stop string, metres double",
        [("a", "b", 100.0), ("b", "c", 100.0)],
    )
    walk_edges = [
        ("a", 10, 50.0),
        ("a", 11, 50.0005),
        ("a", 12, 50.002),
        ("b", 20, 1.0),
        ("nowhere", 30, 1.0),
    ]
    network = (
        stops,
        pois,
        ride_edges,
        table("stop_id string, place_id long, metres double", walk_edges),
    )
    undirected = paths.find_nearest_poi_by_network(*network)
    assert sorted_tuples(undirected, "stop_id", "place_id") == [
        ("a", 10),
        ("a", 11),
        ("b", 10),
        ("b", 11),
        ("c", 20),
    ]
    assert sorted_tuples(
        paths.find_nearest_poi_by_network(*network, directed=True)
    ) == [("a", 10, 50.0), ("a", 11, 50.0005)]


def test_earliest_arrivals_allow_zero_wait_transfers_but_not_missed_connections(table):
    day = date(2019, 5, 2)

    def make_ts(minute):
        return datetime(2019, 5, 2, 7, minute)

    stop_times = {
        "first": [("hub", 0), ("twin", 0), ("a", 10)],
        "missed": [("a", 9), ("b", 11)],
        "caught": [("a", 10), ("b", 20)],
        "slow": [("hub", 1), ("b", 50), ("c", 55)],
    }
    visits = table(
        "service_date date, line_code string, vehicle string, stop_id string, ts timestamp_ntz",
        [
            (day, "L", vehicle, stop, make_ts(minute))
            for vehicle, stops in stop_times.items()
            for stop, minute in stops
        ],
    )
    origins = table(
        "service_date date, stop_id string, arrival_ts timestamp_ntz",
        [(day, "hub", make_ts(0))],
    )
    result = paths.compute_earliest_arrivals(visits, origins)
    assert dict(sorted_tuples(result, "stop_id", "arrival_ts")) == {
        "hub": make_ts(0),
        "a": make_ts(10),
        "b": make_ts(20),
        "c": make_ts(55),
    }
