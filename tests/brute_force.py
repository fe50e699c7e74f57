"""Brute-force reference implementations for validating the distributed algorithms."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping
from fractions import Fraction


def metres(lon1: float, lat1: float, lon2: float, lat2: float) -> float:
    """Return the great-circle distance in metres: the central angle times the Earth's radius."""

    def to_unit_vector(lon: float, lat: float) -> tuple[float, float, float]:
        lon, lat = math.radians(lon), math.radians(lat)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    a = to_unit_vector(lon1, lat1)
    b = to_unit_vector(lon2, lat2)
    return (
        6_371_000
        * 2
        * math.atan2(math.dist(a, b), math.dist(a, [-component for component in b]))
    )


def is_inside(
    lon: float, lat: float, rings: Iterable[list[tuple[float, float]]]
) -> bool:
    """Check whether a point is in a polygon using ray casting with exact arithmetic."""
    x, y = Fraction(lon), Fraction(lat)
    crossings = 0
    for ring in rings:
        for start, end in zip(ring, ring[1:]):
            if (start[1] > lat) != (end[1] > lat):
                x1, y1, x2, y2 = map(Fraction, (*start, *end))
                crossings += x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    return crossings % 2 == 1


def build_adjacency(
    edges: Iterable[tuple], both_ways: bool = False
) -> dict[Hashable, set]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        if both_ways:
            adjacency[dst].add(src)
    return adjacency


def bfs_hops_and_path_counts(
    source: Hashable, adjacency: Mapping[Hashable, set]
) -> tuple[dict, Counter]:
    hops = {source: 0}
    path_counts = Counter({source: 1})
    queue = [source]
    for vertex in queue:
        for neighbour in adjacency.get(vertex, ()):
            if neighbour not in hops:
                hops[neighbour] = hops[vertex] + 1
                queue.append(neighbour)
            if hops[neighbour] == hops[vertex] + 1:
                path_counts[neighbour] += path_counts[vertex]
    return hops, path_counts


def betweenness(vertices: list, edges: list[tuple]) -> dict:
    """Compute betweenness centrality: the fraction of shortest paths through a vertex, summed over all pairs."""
    adjacency = build_adjacency(edges)
    bfs_results = {
        source: bfs_hops_and_path_counts(source, adjacency) for source in vertices
    }
    centrality = dict.fromkeys(vertices, 0.0)
    for source, (hops, path_counts) in bfs_results.items():
        for via in hops.keys() - {source}:
            via_hops, via_path_counts = bfs_results[via]
            for target in via_hops.keys() - {source, via}:
                if hops[via] + via_hops[target] == hops[target]:
                    centrality[via] += (
                        path_counts[via] * via_path_counts[target] / path_counts[target]
                    )
    return centrality


def closeness(vertices: list, edges: list[tuple]) -> dict:
    """Return the reachable vertex count, total hops, closeness and harmonic centrality for each vertex."""
    adjacency = build_adjacency(edges, both_ways=True)
    result = {}
    for vertex in vertices:
        hops = [
            count
            for count in bfs_hops_and_path_counts(vertex, adjacency)[0].values()
            if count
        ]
        harmonic = sum(1 / count for count in hops) / max(len(vertices) - 1, 1)
        result[vertex] = (len(hops), sum(hops), len(hops) / max(sum(hops), 1), harmonic)
    return result


def shortest_path_costs(source: Hashable, edges: list[tuple]) -> dict:
    cost, changed = {source: 0.0}, True
    while changed:
        changed = False
        for src, dst, weight in edges:
            if src in cost and cost[src] + weight < cost.get(dst, math.inf):
                cost[dst], changed = cost[src] + weight, True
    return cost


def modularity(community: Mapping, edges: list[tuple]) -> float:
    community_edges = [
        (community[src], community[dst]) for src, dst in edges if src != dst
    ]
    volume = Counter(endpoint for edge in community_edges for endpoint in edge)
    internal_fraction = sum(src == dst for src, dst in community_edges) / len(
        community_edges
    )
    return internal_fraction - sum(
        (degree / (2 * len(community_edges))) ** 2 for degree in volume.values()
    )


def sequential_louvain(vertices: list, edges: list[tuple]) -> dict:
    non_loop_edges = [(src, dst) for src, dst in edges if src != dst]
    node_by_vertex = {vertex: vertex for vertex in vertices}
    while True:
        adjacency = defaultdict(list)
        for src, dst in non_loop_edges:
            adjacency[node_by_vertex[src]].append(node_by_vertex[dst])
            adjacency[node_by_vertex[dst]].append(node_by_vertex[src])
        community = {node: node for node in node_by_vertex.values()}
        volume = {node: len(adjacency[node]) for node in community}
        moved = True
        while moved:
            moved = False
            for node in sorted(community):
                volume[community[node]] -= len(adjacency[node])
                edge_counts = Counter(
                    community[neighbour]
                    for neighbour in adjacency[node]
                    if neighbour != node
                )
                candidates = [community[node], *sorted(edge_counts)]
                gains = [
                    edge_counts[c] * 2 * len(non_loop_edges)
                    - len(adjacency[node]) * volume[c]
                    for c in candidates
                ]
                best = candidates[gains.index(max(gains))]
                moved |= best != community[node]
                community[node] = best
                volume[best] += len(adjacency[node])
        if len(set(community.values())) == len(community):
            return node_by_vertex
        node_by_vertex = {
            vertex: community[node] for vertex, node in node_by_vertex.items()
        }


def earliest_arrivals(visits: list[dict], hub: str, start_time) -> dict:
    """Compute the earliest arrival at each stop reachable from ``hub`` by relaxing bus connections until convergence."""
    tracks = defaultdict(list)
    for visit in visits:
        tracks[visit["line_code"], visit["vehicle"]].append(
            (visit["ts"], visit["stop_id"])
        )
    arrivals, changed = {hub: start_time}, True
    while changed:
        changed = False
        for stop_times in tracks.values():
            boarding_ts = min(
                (
                    ts
                    for ts, stop in stop_times
                    if stop in arrivals and ts >= arrivals[stop]
                ),
                default=None,
            )
            for ts, stop in stop_times:
                if (
                    boarding_ts
                    and ts > boarding_ts
                    and (stop not in arrivals or ts < arrivals[stop])
                ):
                    arrivals[stop], changed = ts, True
    return arrivals
