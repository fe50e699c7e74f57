"""Test graph partitioning at cut vertices and distance aggregation across the resulting parts."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopwise.operators.graph import blocks, closeness, hop_counts
from tests import brute_force
from tests.comparing import sorted_tuples

SIDE = 5


def town(start_id):
    """Return the edges of a square grid graph with vertex IDs starting at ``start_id``."""
    ids = {cell: start_id + i for i, cell in enumerate(product(range(SIDE), repeat=2))}
    return [
        (ids[r, c], ids[neighbor])
        for r, c in ids
        for neighbor in ((r + 1, c), (r, c + 1))
        if neighbor in ids
    ]


def make_road_network():
    """Return the edges of three chained grids with dead ends, a cycle with a spur, and an isolated edge.

    A path connects the first two grids, and the last two share a corner vertex.
    """
    paths = [
        [25, *range(30, 41)],
        [13, 26, 27],
        [13, 28],
        [13, 29],
        [*range(100, 130), 100],
        [110, 130],
        [140, 141],
    ]
    edges = [tuple(sorted(edge)) for path in paths for edge in pairwise(path)]
    return [*town(1), *town(40), *town(64), *edges]


def reference_blocks(edges):
    """Find biconnected components by brute force: adjacent edges share one if their other endpoints stay connected without the common vertex."""
    same_block_pairs = [
        (edge_a, edge_b)
        for edge_a, edge_b in combinations(edges, 2)
        for shared in set(edge_a) & set(edge_b)
        if sum(edge_b) - shared
        in reachable(
            sum(edge_a) - shared, [edge for edge in edges if shared not in edge]
        )
    ]
    return {frozenset(reachable(edge, same_block_pairs)) for edge in edges}


def reachable(source, edges):
    return brute_force.bfs_hops_and_path_counts(
        source, brute_force.build_adjacency(edges, both_ways=True)
    )[0]


def group_into_sets(rows):
    parts = defaultdict(set)
    for tail, head, part in rows:
        parts[part].add((tail, head))
    return set(map(frozenset, parts.values()))


def assert_forest_of_whole_blocks(parts, edges):
    assert sorted(edge for part in parts for edge in part) == sorted(edges)
    assert all(
        any(block <= part for part in parts) for block in reference_blocks(edges)
    )
    vertex_sets = [{vertex for edge in part for vertex in edge} for part in parts]
    assert all(
        reachable(min(ids), list(part)).keys() == ids
        for ids, part in zip(vertex_sets, parts, strict=True)
    )
    vertices = set().union(*vertex_sets)
    components = {min(reachable(vertex, edges)) for vertex in vertices}
    assert sum(len(ids) - 1 for ids in vertex_sets) == len(vertices) - len(components)


@pytest.fixture
def split(table):
    def split_edges(edges, part_size, region_size):
        parts_df = blocks.split_at_cut_vertices(
            table("tail long, head long", edges), part_size, region_size
        )
        return group_into_sets(sorted_tuples(parts_df, "tail", "head", "part"))

    return split_edges


@pytest.fixture
def network(table):
    def build_graph(edges, isolated=()):
        vertices = sorted({*isolated, *(vertex for edge in edges for vertex in edge)})
        return vertices, (
            table("id long", zip(vertices)),
            table("src long, dst long", edges),
        )

    return build_graph


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(list(combinations(range(12), 2))),
        min_size=1,
        max_size=16,
        unique=True,
    ),
    st.integers(0, 16),
    st.sampled_from([0, 3, 100]),
)
def test_merging_two_region_outlines_recovers_blocks_of_any_graph(
    edges, split_index, part_size
):
    rows = [
        {"tail": tail, "head": head, "size": 1, "link": i}
        for i, (tail, head) in enumerate(edges)
    ]
    boundary_vertices = set().union(*edges[:split_index]) & set().union(
        *edges[split_index:]
    )
    boundary_rows = [{"tail": vertex, "head": None} for vertex in boundary_vertices]
    first_pass = [
        row
        for region in (rows[:split_index], rows[split_index:])
        for row in blocks._split_region(region + boundary_rows, part_size)
    ]
    outlines = [
        row | {"link": len(edges) + i}
        for i, row in enumerate(first_pass)
        if "part" not in row
    ]
    part_map = {
        row.get("stands_for"): row["part"]
        for row in blocks._split_region(outlines, part_size)
    }
    parts = group_into_sets(
        (row["tail"], row["head"], part_map.get(row["part"], row["part"]))
        for row in first_pass
        if "part" in row
    )
    assert_forest_of_whole_blocks(parts, edges)
    assert part_size or parts == reference_blocks(edges)


def test_split_finds_cross_region_blocks_and_merges_small_blocks(split):
    parts = split(make_road_network(), part_size=15, region_size=45)
    assert_forest_of_whole_blocks(parts, make_road_network())
    assert {frozenset(town(start_id)) for start_id in (1, 40, 64)} <= parts
    assert len(parts) < len(reference_blocks(make_road_network())) / 2


def test_irreducible_outlines_are_not_split(split):
    clique_edges = [
        edge
        for start_id in (0, 10)
        for edge in combinations(range(start_id, start_id + 6), 2)
    ]
    assert split(clique_edges, part_size=1, region_size=2) == reference_blocks(
        clique_edges
    )


@pytest.mark.parametrize("tile_size, members_per_wave", [(1_000, 1_000), (38, 28)])
def test_closeness_across_parts_matches_brute_force(
    network, monkeypatch, tile_size, members_per_wave
):
    monkeypatch.setattr(hop_counts, "SOURCES_PER_BATCH", 16)
    vertices, graph = network(
        [*make_road_network(), (2, 1), (7, 7), (150, 150)], isolated=[200]
    )
    expected = brute_force.closeness(vertices, make_road_network())
    result_df = closeness.closeness(
        *graph, members_per_wave=members_per_wave, tile_size=tile_size
    )
    assert {
        vertex: pytest.approx(tuple(values))
        for vertex, *values in sorted_tuples(result_df)
    } == expected


def test_eccentricity_spans_cycles_sharing_a_cut_vertex(network):
    cycles = [
        [0, *range(start_id, start_id + size), 0]
        for start_id, size in ((10, 7), (20, 8), (30, 9))
    ]
    edges = [edge for cycle in cycles for edge in pairwise(cycle)]
    vertices, graph = network(edges, isolated=[99])
    hops_by_source = {vertex: reachable(vertex, edges) for vertex in vertices}
    expected = [
        (vertex, len(hops) - 1, max(hops.values()))
        for vertex, hops in hops_by_source.items()
    ]
    assert (
        sorted(sorted_tuples(closeness.eccentricity(*graph, tile_size=12))) == expected
    )


def test_searches_stay_within_their_block(network, monkeypatch):
    tiles_reached = []
    original_search_from = hop_counts.search_from

    def spy_search_from(*args):
        settled_df = original_search_from(*args)
        tiles_reached.extend(
            Counter(batch for batch, in sorted_tuples(settled_df, "batch")).values()
        )
        return settled_df

    monkeypatch.setattr(hop_counts, "search_from", spy_search_from)
    monkeypatch.setattr(hop_counts, "SOURCES_PER_BATCH", 32)
    # Attach another grid at each vertex of the central grid, forming one connected component of eleven tiles.
    rng, edges = random.Random(5), town(0)
    for cut_vertex in range(SIDE**2):
        start_id = 100 * (cut_vertex + 1)
        shared = start_id + rng.randrange(SIDE**2)
        edges += [
            tuple(cut_vertex if vertex == shared else vertex for vertex in edge)
            for edge in town(start_id)
        ]
    vertices, graph = network(edges)
    actual = sorted_tuples(closeness.closeness(*graph, tile_size=64))
    assert {
        vertex: pytest.approx(tuple(values)) for vertex, *values in actual
    } == brute_force.closeness(vertices, edges)
    assert max(tiles_reached) <= 2


def test_closeness_of_empty_graph_returns_no_rows(network):
    assert sorted_tuples(closeness.closeness(*network([])[1])) == []
