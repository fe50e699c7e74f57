"""Compute exact hop totals from every vertex to all others, with each search confined to its own block.

The graph is split into parts at *cut vertices* (articulation points), and each part gets its own copy of those it
shares. The subgraph beyond a cut vertex is summarized by a *hop histogram*: the number of vertices at distance 1, 2,
3, and so on. A search that reaches the cut vertex after ``h`` hops adds that histogram, shifted by ``h``.

The forest of parts is traversed twice. Bottom-up, one search from each leaf's parent cut vertex (the ``stem`` column)
gives the histogram of that subtree. Top-down, the histograms of all of a part's cut vertices are available, and the
part is searched from its remaining vertices.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    inline,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from stopwise.operators.graph.blocks import EDGES_PER_REGION, split_at_cut_vertices
from stopwise.operators.graph.links import row_numbers
from stopwise.operators.graph.searches import (
    SOURCES_PER_BATCH,
    choose_batch_size,
    build_edge_tiles,
    search_from,
    as_unit_length_edges,
)
from stopwise.operators.graph.supersteps import FIXED, Step, visit
from stopwise.operators.graph.tile_search import compute_final_hops, compute_final_reach
from stopwise.operators.ordering import union_all
from stopwise.shipping import register_pickle_by_value
from stopwise.workspace import IterationCheckpoint, materialize

register_pickle_by_value(__name__)

# Adjacent small blocks are merged into one part, up to this many edges.
_EDGES_PER_PART = 4096
_RESULT_SCHEMA = "number long, vertex long, hops long, reached long, total_hops long, nearness decimal(38, 18), farthest long"


def compute_hop_totals(
    links: DataFrame, tile_size: int, members_per_wave: int, reach_only: bool = False
) -> DataFrame:
    """Compute hop totals per non-isolated vertex ``number`` from distinct undirected edges (tail, head).

    The totals are ``reached`` (other reachable vertices), ``total_hops``, ``nearness`` (sum of inverse distances) and
    ``farthest`` (maximum distance). Each part is searched from about ``members_per_wave`` source vertices per pass.

    With ``reach_only``, only ``reached`` and ``farthest`` are returned. A histogram then has one row per tile instead
    of one per distance, so task memory does not grow with the graph's diameter.
    """
    parts = split_at_cut_vertices(
        links, min(tile_size, _EDGES_PER_PART), EDGES_PER_REGION
    )
    copies = _copies(parts)
    tiles = build_edge_tiles(_build_part_edges(copies, parts), tile_size)
    batch_size = choose_batch_size(
        tiles, tile_size, min(copies.count(), members_per_wave), SOURCES_PER_BATCH
    )
    results = [
        links.sparkSession.range(0).select(
            inline(array().cast(f"array<struct<{_RESULT_SCHEMA}>>"))
        )
    ]

    def count_reached(rows: pa.Table) -> pa.Table:
        return (
            _compute_reach_counts(tile_size, rows)
            if reach_only
            else _compute_hop_histograms(tile_size, rows)
        )

    def run_searches(members: DataFrame, sources: DataFrame, waves: int) -> None:
        static_data = tiles.join(
            _compute_cut_vertex_histograms(members, union_all(results), tile_size),
            "tile",
            "left",
        )
        results.extend(
            _search_in_passes(
                sources, tiles, static_data, count_reached, tile_size, batch_size, waves
            )
        )

    layers = []
    for leaves, non_root_count, max_part_size in _peel_leaf_layers(copies):
        members = copies.join(leaves, "part").withColumn(
            "is_stem", col("vertex").eqNullSafe(col("stem"))
        )
        layers.append((members, math.ceil(max_part_size / members_per_wave)))
        if non_root_count:
            run_searches(members, members.filter("is_stem"), waves=1)
    for members, waves in reversed(layers):
        run_searches(members, members.filter("not is_stem"), waves)

    sum_aggs = (F.sum(name).alias(name) for name in ("reached", "total_hops"))
    other_aggs = F.sum("nearness").cast("double").alias("nearness"), F.max(
        "farthest"
    ).alias("farthest")
    totals = union_all(results).groupBy("number").agg(*sum_aggs, *other_aggs)
    return totals.drop("total_hops", "nearness") if reach_only else totals


def _copies(parts: DataFrame) -> DataFrame:
    """Assign a new ``vertex`` index to each (``part``, ``number``). ``copies`` counts the parts sharing that number."""
    endpoints = parts.select(
        "part", explode(array("tail", "head")).alias("number")
    ).distinct()
    with_counts = endpoints.join(
        endpoints.groupBy("number").agg(F.count("*").alias("copies")), "number"
    )
    return row_numbers(with_counts.orderBy("part", "number"), "vertex")


def _build_part_edges(copies: DataFrame, parts: DataFrame) -> DataFrame:
    vertex_lookup = copies.select("part", "number", "vertex")
    edges = parts.join(vertex_lookup.toDF("part", "tail", "one"), ["part", "tail"])
    edges = edges.join(vertex_lookup.toDF("part", "head", "other"), ["part", "head"])
    endpoints = edges.select(
        explode(array(array("one", "other"), array("other", "one"))).alias("ends")
    )
    return as_unit_length_edges(
        endpoints.select(col("ends")[0].alias("tail"), col("ends")[1].alias("head"))
    )


def _peel_leaf_layers(copies: DataFrame) -> list[tuple[DataFrame, int, int]]:
    """Iteratively remove leaf parts. Return each layer's (part, stem) rows, non-root count and maximum part size.

    The last part of a tree is its root and has a null ``stem``, unless several final parts share one cut vertex.
    """
    parts = copies.groupBy("part").agg(F.count("*").alias("size"))
    cut_vertices = copies.filter(col("copies") > 1)
    layers = []
    shared = cut_vertices
    is_leaf = zeroifnull("joints") <= 1
    while True:
        part_degrees = shared.groupBy("part").agg(
            F.count("*").alias("joints"), F.min("vertex").alias("stem")
        )
        parts = materialize(parts.join(part_degrees, "part", "left"), "parts")
        aggs = (
            F.count(when(is_leaf, col("stem"))),
            F.max(when(is_leaf, col("size"))),
            count_if(~is_leaf),
        )
        non_root_count, max_part_size, remaining_count = parts.agg(*aggs).first()
        layers.append(
            (
                parts.filter(is_leaf).select("part", "stem"),
                non_root_count,
                max_part_size or 0,
            )
        )
        if not remaining_count:
            return layers
        parts = parts.filter(~is_leaf).select("part", "size")
        remaining = cut_vertices.join(parts, "part", "left_semi")
        shared = remaining.join(
            remaining.groupBy("number").count().filter("count > 1"),
            "number",
            "left_semi",
        )


def _compute_cut_vertex_histograms(
    members: DataFrame, results: DataFrame, tile_size: int
) -> DataFrame:
    """Collect the known cut vertex histograms per tile as ``behind``, subtracting each copy's own contribution."""
    cut_vertices = members.filter(col("copies") > 1).select("number", "vertex")
    histograms = results.dropna(subset=["hops"])
    totals = cut_vertices.join(
        histograms.groupBy("number", "hops").agg(F.sum("reached").alias("reached")),
        "number",
    )
    negated_own = histograms.join(cut_vertices, "vertex", "left_semi").select(
        "vertex", "hops", -col("reached")
    )
    signed_counts = totals.select("vertex", "hops", "reached").union(negated_own)
    external = (
        signed_counts.groupBy("vertex", "hops")
        .agg(F.sum("reached").alias("reached"))
        .filter(col("reached") > 0)
    )
    by_tile = external.groupBy(floor(col("vertex") / tile_size).alias("tile"))
    return by_tile.agg(
        sort_array(collect_list(struct(*external.columns))).alias("behind")
    )


def _search_in_passes(
    sources: DataFrame,
    tiles: DataFrame,
    static_data: DataFrame,
    count: Step,
    tile_size: int,
    batch_size: int,
    waves: int,
) -> list[DataFrame]:
    """Materialize each source's totals through its own part: one row per ``hops`` for a cut vertex, otherwise one row."""
    hops, reached = col("hops"), col("reached")
    aggs = (
        F.sum(reached).alias("reached"),
        F.sum(reached * hops).alias("total_hops"),
        # Decimal sums are order-independent, so results are identical across reruns and tilings.
        F.sum(
            reached.cast("decimal(12, 0)") * (1 / hops).cast("decimal(19, 18)")
        ).alias("nearness"),
        F.max(hops).alias("farthest"),
    )
    batched = sources.withColumns(
        {"batch": floor(col("vertex") / batch_size), "weight": col("copies")}
    )
    checkpoint = IterationCheckpoint("searches")
    results = []
    for pass_index in range(waves):
        converged = search_from(
            batched.filter(col("batch") % waves == pass_index),
            tiles,
            tile_size,
            checkpoint,
        )
        histograms = visit(
            converged,
            static_data,
            count,
            "vertex long, copies long, hops long, reached long",
        )
        totals = histograms.groupBy(
            "vertex", when(col("copies") > 1, hops).alias("hops")
        ).agg(*aggs)
        results.append(
            materialize(
                sources.select("number", "vertex").join(totals, "vertex"), "hop-counts"
            )
        )
    return results


def _compute_hop_histograms(tile_size: int, rows: pa.Table) -> pa.Table:
    """Count the vertices at each distance from each source in a batch, within one tile or beyond its cut vertices."""
    vertices, searches = compute_final_hops(tile_size, rows)
    cut_vertices, hops, reached = _unpack_cut_vertex_histograms(rows)
    cut_indices = np.searchsorted(vertices, cut_vertices)

    histograms = []
    for source, copies, depth in searches:
        cut_depth = depth[cut_indices]
        counts = np.bincount(
            depth[depth > 0], minlength=max(depth.max(), 0) + hops.max(initial=0) + 1
        )
        np.add.at(counts, (cut_depth + hops)[cut_depth > 0], reached[cut_depth > 0])
        distances = np.flatnonzero(counts)
        histograms.append(
            [
                np.full_like(distances, source),
                np.full_like(distances, copies),
                distances,
                counts[distances],
            ]
        )
    return pa.table(
        list(np.hstack(histograms)), ["vertex", "copies", "hops", "reached"]
    )


def _compute_reach_counts(tile_size: int, rows: pa.Table) -> pa.Table:
    """Count reached vertices like ``_compute_hop_histograms``, but in one bin at each source's maximum distance."""
    cut_vertices, hops, reached = _unpack_cut_vertex_histograms(rows)
    results = []
    for source, copies, local_count, max_depth, cut_depth in compute_final_reach(
        tile_size, rows, cut_vertices
    ):
        mask = cut_depth > 0
        if local_count:
            results.append(
                (
                    source,
                    copies,
                    (cut_depth + hops)[mask].max(initial=max_depth),
                    local_count + reached[mask].sum(),
                )
            )
    return pa.table(
        list(np.array(results, np.int64).reshape(-1, 4).T),
        ["vertex", "copies", "hops", "reached"],
    )


def _unpack_cut_vertex_histograms(rows: pa.Table) -> list[np.ndarray]:
    histograms = (
        rows.filter(rows["role"].to_numpy() == FIXED)["behind"]
        .combine_chunks()
        .flatten()
    )
    return [histograms.field(name).to_numpy() for name in ("vertex", "hops", "reached")]
