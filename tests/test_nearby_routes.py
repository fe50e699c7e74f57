"""Test shortest paths on synthetic graphs: shuffle cost, and that search limits do not affect distances."""

import pytest

from stopwise.operators.graph import nearby, paths
from tests import brute_force
from tests.comparing import sorted_tuples

EDGES_SCHEMA = "src long, dst long, length double"


def test_long_path_is_solved_without_distributed_relaxation(table, monkeypatch):
    relax_calls, original = [], paths._relax
    monkeypatch.setattr(
        paths, "_relax", lambda *args: relax_calls.append(1) or original(*args)
    )
    edges = table(EDGES_SCHEMA, [(stop, stop + 1, 1.0) for stop in range(20)])
    result = paths.compute_shortest_distances(
        edges, table("source long, target long", [(0, 20), (5, 5)])
    )
    assert sorted_tuples(result) == [(0, 20, 20.0), (5, 5, 0.0)]
    assert not relax_calls


def test_falls_back_to_distributed_search_when_task_edge_limit_is_exceeded(
    table, monkeypatch
):
    monkeypatch.setattr(nearby, "LINKS_PER_TEAM", 6)
    edges = [
        (0, 4, 9.0),
        (0, 1, 1.0),
        (1, 2, 0.0),
        (2, 3, 1.0),
        (3, 4, 1.0),
        (10, 11, 2.0),
        (12, 11, 1.0),
    ]
    pairs = table(
        "source long, target long", [(0, 4), (0, 4), (10, 11), (10, 12), (10, 0)]
    )
    result = paths.compute_shortest_distances(
        table(EDGES_SCHEMA, edges), pairs, directed=True
    )
    assert sorted_tuples(result) == [
        (0, 4, brute_force.shortest_path_costs(0, edges)[4])
    ] * 2 + [(10, 11, 2.0)]
