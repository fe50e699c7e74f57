"""Hop-distance centrality measures over undirected edges, computed without an all-pairs distance table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from stopwise.functions.columns import ColumnOrName
from stopwise.operators.graph.hop_counts import compute_hop_totals
from stopwise.operators.graph.links import HOPS_PER_JOB, neighbourhoods, numbered
from stopwise.operators.graph.searches import TILE_SIZE
from stopwise.workspace import IterationCheckpoint, materialize

# Each HyperLogLog sketch has 2 ** 11 registers: 2 KB, with a standard error of 2.3%.
BALL_SKETCH_BITS = 11

SOURCES_PER_PASS = 16_384


def closeness(
    vertices: DataFrame,
    edges: DataFrame,
    locality: ColumnOrName = "id",
    members_per_wave: int = SOURCES_PER_PASS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Compute ``reached``, ``total_hops``, and ``closeness`` and ``harmonic`` centrality for each vertex.

    Closeness is the number of other vertices reached divided by total hops (Freeman, 1978). Harmonic centrality is
    the sum of inverse distances divided by the number of other vertices (Marchiori and Latora, 2000). All values
    are 0 for an isolated vertex. Edges with an endpoint missing from ``vertices`` are ignored.

    Distances are additive across cut vertices, so work and state scale with the largest block (biconnected component)
    rather than the largest connected component. ``locality`` should sort likely neighbours together, e.g. ``z_order``.
    It and the two size parameters affect only how work is partitioned, never the result. Cost is quadratic in block
    size; use ``approx_harmonic`` when that is too expensive.
    """
    totals, vertex_count = _compute_vertex_hop_totals(
        vertices, edges, locality, members_per_wave, tile_size
    )
    return totals.select(
        "id",
        "reached",
        "total_hops",
        zeroifnull(try_divide("reached", "total_hops")).alias("closeness"),
        (col("nearness") / max(1, vertex_count - 1)).alias("harmonic"),
    )


def harmonic(
    vertices: DataFrame, edges: DataFrame, locality: ColumnOrName = "id"
) -> DataFrame:
    """Compute the exact ``harmonic`` centrality of every vertex. See ``closeness``."""
    return closeness(vertices, edges, locality).select("id", "harmonic")


def eccentricity(
    vertices: DataFrame,
    edges: DataFrame,
    locality: ColumnOrName = "id",
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Compute ``reached`` and ``eccentricity`` (maximum hop distance, 0 if isolated) per vertex. See ``closeness``."""
    totals, _ = _compute_vertex_hop_totals(
        vertices, edges, locality, SOURCES_PER_PASS, tile_size, reach_only=True
    )
    return totals.select("id", "reached", col("farthest").alias("eccentricity"))


def approx_harmonic(
    vertices: DataFrame, edges: DataFrame, bits: int = BALL_SKETCH_BITS
) -> DataFrame:
    """Estimate ``harmonic`` centrality with one HyperLogLog sketch per vertex (HyperBall; Boldi and Vigna, 2013).

    A vertex's *ball* is the set of vertices within ``h`` hops. Each iteration unions it with its neighbours' balls, so
    vertices added in iteration ``h`` are at distance ``h``. An iteration scans the edges once, regardless of ball size.
    """
    balls = vertices.groupBy("id").agg(hll_sketch_agg("id", bits).alias("ball"))
    adjacency = (
        neighbourhoods(edges)
        .withColumnRenamed("src", "id")
        .withColumn("grew", lit(True))
    )
    expanded = _expand_balls(balls, materialize(adjacency, "neighbourhoods"))
    centrality = try_divide("nearness", vertices.agg(count("*") - 1).scalar())
    return (
        vertices.select("id")
        .join(expanded, "id", "left")
        .select("id", zeroifnull(centrality).alias("harmonic"))
    )


def _compute_vertex_hop_totals(
    vertices: DataFrame,
    edges: DataFrame,
    locality: ColumnOrName,
    members_per_wave: int,
    tile_size: int,
    reach_only: bool = False,
) -> tuple[DataFrame, int]:
    """Return the hop totals per ``id`` and the vertex count."""
    index = numbered(vertices, locality)
    endpoints = (
        edges.select("src", "dst")
        .join(index.toDF("src", "one"), "src")
        .join(index.toDF("dst", "other"), "dst")
    )
    undirected = (
        endpoints.filter("one != other")
        .select(least("one", "other"), greatest("one", "other"))
        .distinct()
    )
    totals = compute_hop_totals(
        undirected.toDF("tail", "head"), tile_size, members_per_wave, reach_only
    )
    return (
        index.toDF("id", "number")
        .join(totals, "number", "left")
        .fillna(0, totals.columns),
        index.count(),
    )


def _expand_balls(balls: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Expand all balls until convergence, accumulating the estimated sum of inverse distances in ``nearness``.

    Only balls that grew in the previous iteration propagate to their neighbours. The rest pass through the outer join.
    """
    # A self-union makes the sketch's estimate independent of insertion order.
    cardinality = hll_sketch_estimate(hll_union("ball", "ball"))
    metrics = {"members": cardinality, "nearness": lit(0.0)}
    receiver = coalesce("dst", "id")
    aggs = [hll_union_agg("ball").alias("ball")]
    aggs += [
        F.max(when(receiver == col("id"), col(name)).otherwise(0)).alias(name)
        for name in metrics
    ]
    # Track the hop count in a column rather than a literal so that every iteration reuses the same generated code.
    aggs.append((F.max("hop") + 1).alias("hop"))
    gain, hop = col("gain"), col("hop")
    updates = {
        "grew": gain > 0,
        "members": col("members") + gain,
        "nearness": col("nearness") + gain / hop,
    }

    balls = balls.withColumns({**metrics, "hop": lit(0), "grew": lit(True)})
    checkpoint = IterationCheckpoint("balls")
    while not balls.filter("grew").isEmpty():
        for _ in range(HOPS_PER_JOB):
            merged = (
                balls.join(adjacency, ["id", "grew"], "left")
                .groupBy(receiver.alias("id"))
                .agg(*aggs)
            )
            balls = merged.withColumn(
                "gain", greatest(cardinality - col("members"), lit(0))
            ).withColumns(updates)
        balls = checkpoint.save(balls)
    return balls
