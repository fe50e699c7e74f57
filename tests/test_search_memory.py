"""Tests for per-task memory usage in graph searches, using synthetic graphs with long-range edges."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from stopwise.operators.graph import (
    betweenness,
    closeness,
    hop_counts,
    searches,
    tile_search,
)
from stopwise.operators.graph.supersteps import FIXED, MAIL, MEMORY, RESULT
from tests import brute_force
from tests.comparing import sorted_tuples

MEGABYTE = 1 << 20


def circulant_edges(size):
    offsets = [1, size // 29, size // 7]
    return sorted(
        {
            (src, (src + sign * offset) % size)
            for src in range(size)
            for offset in offsets
            for sign in (1, -1)
        }
    )


def make_task_rows(size, num_sources, role):
    """Build the input rows for one batch, with the whole ``circulant_edges`` graph in a single tile."""
    edges = [
        {"tail": src, "head": dst, "length": 1, "chain": src}
        for src, dst in circulant_edges(size)
    ]
    initial_offers = [
        (tile_search.OFFER, source, 1, source, 0, 0, 1.0)
        for source in range(num_sources)
    ]
    messages = [
        dict(zip(tile_search.MESSAGE_FIELDS, offer, strict=True))
        for offer in initial_offers
    ]
    columns = {
        "role": [role, FIXED],
        "messages": [messages, None],
        "links": [None, edges],
    }
    behind_column = pa.nulls(
        2, pa.list_(pa.struct(dict.fromkeys(["vertex", "hops", "reached"], pa.int64())))
    )
    return pa.table(
        {"batch": [0, 0], "tile": [0, 0], **columns, "behind": behind_column}
    )


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture
def two_tiles(table, monkeypatch):
    """Run an algorithm on tiles with a large boundary; return its rows and the maximum messages retained per task."""

    def run(module, algorithm):
        message_counts = []
        original_search_from = module.search_from

        def spy_search_from(*args):
            settled_df = original_search_from(*args)
            message_counts.extend(
                size for size, in settled_df.selectExpr("size(messages)").collect()
            )
            return settled_df

        monkeypatch.setattr(module, "search_from", spy_search_from)
        monkeypatch.setattr(searches, "MESSAGES_PER_TASK", 1_000)
        graph = table("id long", [(stop,) for stop in range(62)]), table(
            "src long, dst long", circulant_edges(62)
        )
        return sorted_tuples(algorithm(*graph, tile_size=32)), max(message_counts)

    return run


def test_large_tile_boundary_reduces_approx_betweenness_batch_size(two_tiles):
    actual, max_messages = two_tiles(betweenness, betweenness.approx_betweenness)
    assert dict(actual) == pytest.approx(
        brute_force.betweenness(list(range(62)), circulant_edges(62))
    )
    assert max_messages <= 1_100


def test_backward_step_memory_is_bounded_with_many_sources():
    rows = make_task_rows(4_000, 500, MAIL)
    output, peak_bytes = measure_peak_memory(
        lambda: tile_search.backward_step(4_096, False, rows)
    )
    (messages,) = [
        row["messages"] for row in output.to_pylist() if row["role"] == RESULT
    ]
    assert [
        message["amount"]
        for message in messages
        if message["kind"] == tile_search.REACHES
    ] == [4_000] * 500
    assert peak_bytes < 64 * MEGABYTE


def test_hop_histogram_memory_is_bounded_with_many_sources():
    rows = make_task_rows(4_000, 500, MEMORY)
    histograms, peak_bytes = measure_peak_memory(
        lambda: hop_counts._compute_hop_histograms(4_096, rows)
    )
    assert (
        np.bincount(histograms["vertex"], histograms["reached"]).tolist()
        == [3_999] * 500
    )
    assert peak_bytes < 32 * MEGABYTE


def test_large_tile_boundary_reduces_eccentricity_batch_size(two_tiles):
    actual, max_messages = two_tiles(hop_counts, closeness.eccentricity)
    max_hops = max(
        brute_force.shortest_path_costs(
            0, [(*edge, 1) for edge in circulant_edges(62)]
        ).values()
    )
    assert actual == [(stop, 61, max_hops) for stop in range(62)]
    assert max_messages <= 1_100


def test_eccentricity_keeps_one_row_per_source_regardless_of_diameter(
    table, monkeypatch
):
    row_counts, original_visit = [], hop_counts.visit

    def spy_visit(*args):
        df = original_visit(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(hop_counts, "visit", spy_visit)
    ring_df = table(
        "src long, dst long", [(stop, (stop + 1) % 400) for stop in range(400)]
    )
    result_df = closeness.eccentricity(
        table("id long", [(stop,) for stop in range(400)]), ring_df
    )
    assert sorted_tuples(result_df) == [(stop, 399, 200) for stop in range(400)]
    assert sum(row_counts) == 400
