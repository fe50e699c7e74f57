"""Unnormalised betweenness centrality for directed, unweighted graphs (Brandes, 2001).

Betweenness sums the contributions of one shortest-path search per source. Chains are contracted first, so only
junctions are searched and the remaining scores are derived by counting. Junctions are partitioned into fixed-size
tiles and sources into batches, and each task searches one tile for one batch. Searches propagate across tiles until
convergence, then one backward pass accumulates dependencies. Tiling affects the superstep count, never the result.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from stopwise.functions.columns import ColumnOrName
from stopwise.operators.graph import tile_search
from stopwise.operators.graph.chains import contract_chains
from stopwise.operators.graph.links import connected_pieces, numbered, simple_links
from stopwise.operators.graph.searches import (
    SOURCES_PER_BATCH,
    TILE_SIZE,
    choose_batch_size,
    build_edge_tiles,
    search_from,
    as_unit_length_edges,
)
from stopwise.operators.graph.supersteps import MAIL, until_quiet
from stopwise.operators.graph.tile_search import backward_step
from stopwise.operators.ordering import top_k, union_all, with_group_totals
from stopwise.workspace import IterationCheckpoint, materialize

DEFAULT_ERROR = 0.12
FAILURE_PROBABILITY = 0.1

_TILES_PER_REGION = 16
_MAX_REGION_SIZE = 65_536
# Batches run in waves of this size to limit the number of messages in flight.
_BATCHES_PER_WAVE = 64
_TOTALS = {
    "credit": tile_search.CREDIT,
    "reaches": tile_search.REACHES,
    "reached_by": tile_search.REACHED_BY,
    "cyclic": tile_search.CYCLIC,
}


def betweenness(
    vertices: DataFrame,
    edges: DataFrame,
    locality: ColumnOrName = "id",
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Compute the fraction of shortest paths through each vertex, summed over all ordered pairs of other vertices.

    Tiles are contiguous ranges of ``locality``, which should sort likely neighbours together, as ``z_order`` does.
    """
    vertex_index = numbered(vertices, locality)
    region_size = min(_TILES_PER_REGION * tile_size, _MAX_REGION_SIZE)
    members, contracted_edges = contract_chains(
        vertex_index, _index_edges(edges, vertex_index), region_size
    )
    totals = _run_searches(
        contracted_edges,
        members.select("vertex", "weight").dropna(),
        tile_size,
        by_position=False,
    )
    head_reachability = totals.select("vertex", "reaches").toDF("head", "onward")
    members_with_ids = members.withColumn("head", coalesce("head", "vertex")).join(
        vertex_index.toDF("id", "number"), "number"
    )
    member_stats = members_with_ids.join(totals, "vertex").join(
        head_reachability, "head"
    )
    return member_stats.select(
        "id", (col("credit") + zeroifnull(_count_chain_pairs())).alias("betweenness")
    )


def approx_betweenness(
    vertices: DataFrame,
    edges: DataFrame,
    error: float = DEFAULT_ERROR,
    locality: ColumnOrName = "id",
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Compute an unbiased estimate of ``betweenness`` from a hash-based sample of each connected component.

    The sample size follows Hoeffding's bound: with probability at least ``1 - FAILURE_PROBABILITY``, no estimate is
    off by more than ``error`` times the maximum contribution of one sample. Typical errors are far smaller.

    Searches run both from and to each sampled vertex. A path's contribution to a vertex scales linearly with its
    position on the path, to avoid overestimating vertices near a sample (Geisberger, Sanders and Schultes, 2008).
    """
    vertex_index = numbered(vertices, locality)
    sample_size = math.ceil(
        math.log(2 * max(1, vertex_index.count()) / FAILURE_PROBABILITY)
        / (2 * error**2)
    )
    components = materialize(
        connected_pieces(vertices, edges).join(vertex_index, "id"), "pieces"
    )
    sampled_vertices = top_k(components, [xxhash64("id"), "id"], sample_size, ["piece"])
    # Reverse searches run on a transposed copy of the graph with negated vertex indices.
    indexed_edges = _index_edges(edges, vertex_index)
    edges_with_transpose = indexed_edges.union(
        indexed_edges.select(-col("head"), -col("tail"))
    )
    sources = materialize(
        sampled_vertices.select(
            explode(array("vertex", -col("vertex"))).alias("vertex")
        ),
        "sources",
    )
    scale_factors = with_group_totals(
        components, ["piece"], scale=greatest(count("*") / sample_size, lit(1.0))
    )
    # Skip chain contraction because a path's contribution depends on where it starts and ends.
    totals = _run_searches(
        as_unit_length_edges(edges_with_transpose),
        sources.withColumn("weight", lit(1)),
        tile_size,
        by_position=True,
    )
    estimate = zeroifnull("credit") * col("scale")
    return scale_factors.join(totals, "vertex", "left").select(
        "id", estimate.alias("betweenness")
    )


def _index_edges(edges: DataFrame, vertex_index: DataFrame) -> DataFrame:
    with_tail = simple_links(edges).join(vertex_index.toDF("src", "tail"), "src")
    return with_tail.join(vertex_index.toDF("dst", "head"), "dst").select(
        "tail", "head"
    )


def _count_chain_pairs() -> Column:
    """Count the pairs routed through a chain member with an endpoint in that chain. All their paths use the member.

    If the chain lies on a cycle, a member also reaches its predecessors by wrapping around the cycle.
    """
    num_before = col("position") - 1
    num_after = col("inner") - col("position")
    same_chain_count = col("cyclic") * col("inner")
    wraparound_pairs = (
        col("cyclic")
        * (num_before * (num_before - 1) + num_after * (num_after - 1))
        / 2
    )
    return (
        num_before * (col("onward") - same_chain_count)
        + num_after * (col("reached_by") - same_chain_count)
        + num_before * num_after
        + wraparound_pairs
    )


def _run_searches(
    links: DataFrame, sources: DataFrame, tile_size: int, by_position: bool
) -> DataFrame:
    """Run shortest-path searches from ``sources`` and sum the ``_TOTALS`` metrics per ``vertex``."""
    tiles = build_edge_tiles(links, tile_size)
    num_sources = sources.count()
    num_batches = max(
        1,
        math.ceil(
            num_sources
            / choose_batch_size(tiles, tile_size, num_sources, SOURCES_PER_BATCH)
        ),
    )
    batched_sources = sources.withColumn(
        "batch", pmod(xxhash64("vertex"), lit(num_batches))
    )

    def run_backward_step(rows: pa.Table) -> pa.Table:
        return backward_step(tile_size, by_position, rows)

    checkpoint = IterationCheckpoint("searches")
    wave_totals = []
    for first_batch in range(0, num_batches, _BATCHES_PER_WAVE):
        wave_sources = batched_sources.filter(
            col("batch").between(first_batch, first_batch + _BATCHES_PER_WAVE - 1)
        )
        forward_results = search_from(wave_sources, tiles, tile_size, checkpoint)
        backward_results = until_quiet(
            forward_results.withColumn("role", lit(MAIL)),
            tiles,
            run_backward_step,
            checkpoint,
        )
        wave_totals.append(
            materialize(
                _sum_by_vertex(backward_results.select(inline("messages"))), "credits"
            )
        )
    return (
        union_all(wave_totals)
        .groupBy("vertex")
        .agg(*(F.sum(name).cast("double").alias(name) for name in _TOTALS))
    )


def _sum_by_vertex(messages: DataFrame) -> DataFrame:
    # Sum as decimals so that the totals are deterministic regardless of row order.
    amounts = {
        name: when(col("kind") == kind, col("amount")).otherwise(0)
        for name, kind in _TOTALS.items()
    }
    totals = (
        F.sum(amount.cast("decimal(36, 14)")).alias(name)
        for name, amount in amounts.items()
    )
    return messages.groupBy(F.abs("vertex").alias("vertex")).agg(*totals)
