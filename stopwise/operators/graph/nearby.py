"""Shortest paths to targets near their source, without propagating costs along every edge.

Neighbouring searches are grouped into small batches (the ``team`` column). Each task searches the outgoing edges of its
batch's *region*, which initially covers just the sources and targets. A search is bounded by the cost of its farthest
target: if no path leaves the region within that bound, no outside path can be shorter and the search is finished.
Otherwise the region expands to include the endpoints of those paths and is searched again. Regions expand by whole
vertex clusters (the ``patch`` column), so a long chain of edges does not need one iteration per hop.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    lit,
    row_number,
    xxhash64,
)

from stopwise.operators.graph.links import HOPS_PER_JOB
from stopwise.operators.ordering import union_all
from stopwise.shipping import register_pickle_by_value
from stopwise.workspace import materialize, get_parallelism

register_pickle_by_value(__name__)

SEARCHES_PER_BATCH = 16
LINKS_PER_TEAM = 500_000
MAX_EXPANSIONS = 24

# A vertex with a higher degree than this forms its own cluster.
_LOW_DEGREE_THRESHOLD = 8


def search_nearby(links: DataFrame, wanted: DataFrame) -> DataFrame:
    """Compute the minimum ``cost`` from vertex ``search`` to vertex ``id`` for searches that fit in a single task.

    ``links`` has id, dst and length, and must include a self-loop for every vertex. ``wanted`` has search, id and an
    ``area`` shared by neighbouring searches. A finished search returns all its targets, with a null cost if unreachable.
    A search that exceeds ``LINKS_PER_TEAM`` or ``MAX_EXPANSIONS`` returns no rows; the caller must fall back to a
    distributed search.
    """
    links, num_partitions = links.select(
        "id", "dst", "length"
    ).dropna(), get_parallelism(links.sparkSession)
    clusters = materialize(_cluster_vertices(links), "route-patches")
    clustered_edges = materialize(
        links.join(clusters.select("id", "patch"), "id"), "route-links", compact=True
    )
    search_index = row_number().over(Window.partitionBy("area").orderBy("search")) - 1
    areas = wanted.groupBy("search").agg(F.min("area").alias("area"))
    batches = areas.select(
        "search",
        xxhash64("area", floor(search_index / SEARCHES_PER_BATCH)).alias("team"),
    )
    pending = materialize(
        wanted.join(batches, "search").select("team", "search", "id").distinct(),
        "route-teams",
    )
    regions = pending.select("team", explode(array("search", "id")).alias("id"))
    schema = pending.withColumns(
        {"cost": lit(0.0), "finished": lit(True)}
    ).schema.toNullable()

    finished_dfs = []
    batch_window = Window.partitionBy("team")
    for _ in range(MAX_EXPANSIONS):
        region_clusters = (
            regions.join(clusters, "id")
            .repartition("team")
            .select("team", "patch", "links")
            .distinct()
        )
        within_limit = region_clusters.withColumn(
            "links", F.sum("links").over(batch_window)
        ).filter(col("links") <= LINKS_PER_TEAM)
        pairs = pending.join(within_limit, "team", "left_semi").select(
            "team", "search", "id"
        )
        region_edges = within_limit.join(clustered_edges, "patch").select(
            "team", *links.columns
        )
        by_batch = (
            pairs.unionByName(region_edges, allowMissingColumns=True)
            .repartition(num_partitions, "team")
            .groupBy("team")
        )
        results = materialize(
            by_batch.applyInArrow(_search_region, schema), "route-regions", compact=True
        )
        finished_dfs.append(results.filter("finished").select("search", "id", "cost"))
        pending = results.filter("NOT finished")
        regions = results.filter(isnull("search")).select("team", "id")
        if pending.isEmpty():
            break
    return union_all(finished_dfs)


def _cluster_vertices(links: DataFrame) -> DataFrame:
    """Return each vertex's cluster (``patch``) and the total out-degree of that cluster's vertices (``links``).

    Each low-degree vertex is labelled with the smallest id hash among the low-degree vertices within a few hops.
    """
    degrees = links.groupBy("id").agg(count("*").alias("links"))
    low_degree_edges = links.join(
        degrees.filter(col("links") <= _LOW_DEGREE_THRESHOLD), "id", "left_semi"
    )
    labels = low_degree_edges.select("id", xxhash64("id").alias("patch"))
    for _ in range(HOPS_PER_JOB):
        labels = (
            low_degree_edges.join(labels.toDF("dst", "patch"), "dst")
            .groupBy("id")
            .agg(F.min("patch").alias("patch"))
        )
    clusters = degrees.join(labels, "id", "left").withColumn(
        "patch", coalesce("patch", xxhash64("id"))
    )
    return clusters.withColumn(
        "links", F.sum("links").over(Window.partitionBy("patch"))
    )


def _search_region(rows: pa.Table) -> pa.Table:
    """Return a batch's pairs with ``cost`` and ``finished``, plus its next region as rows with a null ``search``."""
    pairs = rows.filter(pc.is_valid(rows["search"])).select(["team", "search", "id"])
    edges = rows.filter(pc.is_null(rows["search"]))
    vertex_ids = pc.unique(pa.chunked_array(edges["id"].chunks + edges["dst"].chunks))
    id_columns = edges["id"], edges["dst"], pairs["search"], pairs["id"]
    tails, heads, sources, targets = (
        pc.index_in(column, vertex_ids).to_numpy() for column in id_columns
    )
    order = np.argsort(tails)
    offsets = np.searchsorted(tails[order], np.arange(len(vertex_ids) + 1))
    heads = heads[order]
    lengths = edges["length"].to_numpy()[order]
    outside_region = np.diff(offsets) == 0

    costs = np.zeros(len(pairs))
    finished = np.zeros(len(pairs), bool)
    in_next_region = np.zeros(len(vertex_ids), bool)
    for source in np.unique(sources):
        source_mask = sources == source
        distances = _run_bellman_ford(source, offsets, heads, lengths)
        costs[source_mask] = distances[targets[source_mask]]
        within_bound = np.isfinite(distances) & (distances <= costs[source_mask].max())
        if (within_bound & outside_region).any():
            in_next_region |= within_bound
            in_next_region[targets[source_mask]] = True
        else:
            finished[source_mask] = True

    results = pairs.append_column(
        "cost", pa.array(costs, mask=np.isinf(costs) | ~finished)
    )
    next_region = pa.table(
        {
            "team": pa.repeat(pairs["team"][0], int(in_next_region.sum())),
            "id": vertex_ids.filter(in_next_region),
        }
    )
    return pa.concat_tables(
        [results.append_column("finished", pa.array(finished)), next_region],
        promote_options="default",
    )


def _run_bellman_ford(
    source: int, offsets: np.ndarray, heads: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the minimum cost to each vertex. Edges are in CSR format: those of vertex ``v`` start at ``offsets[v]``."""
    costs = np.full(len(offsets) - 1, np.inf)
    frontier = np.array([source])
    costs[source] = 0.0
    while len(frontier):
        out_degrees = offsets[frontier + 1] - offsets[frontier]
        edge_indices = np.arange(out_degrees.sum()) + np.repeat(
            offsets[frontier + 1] - out_degrees.cumsum(), out_degrees
        )
        neighbours = heads[edge_indices]
        candidate_costs = (
            np.repeat(costs[frontier], out_degrees) + lengths[edge_indices]
        )
        improved = candidate_costs < costs[neighbours]
        np.minimum.at(costs, neighbours[improved], candidate_costs[improved])
        frontier = np.unique(neighbours[improved])
    return costs
