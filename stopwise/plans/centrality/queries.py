"""Centrality and community detection queries on the stop network and its hourly snapshots."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
)

from stopwise.datasets import NETWORK_VISIT_DEPENDENCIES, Datasets
from stopwise.functions.geo import z_order
from stopwise.operators.graph import (
    betweenness,
    build,
    closeness,
    communities,
    rank,
    snapshots,
)
from stopwise.operators.ordering import mark_top_k, top_k, with_group_totals
from stopwise.workspace import materialize


def stop_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every bus stop."""
    return _run_on_stop_network(Datasets.in_folder(spark, data_dir), rank.pagerank)


def stop_article_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ArticleRank of every bus stop, which reduces the influence of stops with a low out-degree."""
    return _run_on_stop_network(Datasets.in_folder(spark, data_dir), rank.article_rank)


def visit_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of visited bus stops in the bipartite graph of stop events and their matched stops."""
    visits = Datasets.in_folder(spark, data_dir).for_matching().stop_visits
    events = visits.groupBy(build.vertex("StopEvent").id).agg(
        collect_set("stop_id").alias("stops")
    )
    # Use a surrogate key: it is much shorter than the event id, and the edges are shuffled several times.
    events = materialize(
        events.select(monotonically_increasing_id().alias("event"), "stops"),
        compact=True,
    )
    edges = events.select(
        col("event").cast("string").alias("src"), explode("stops").alias("stop_id")
    )
    edges = edges.withColumn("dst", concat(lit("stop "), "stop_id"))
    vertices = edges.select(explode(array("src", "dst")).alias("id")).distinct()
    # Events have no incoming edges and stops have no outgoing edges, so the scores converge in one iteration.
    scores = rank.pagerank(vertices, edges, iterations=1)
    return (
        edges.select(col("dst").alias("id"), "stop_id")
        .distinct()
        .join(scores, "id")
        .drop("id")
    )


def hub_lines(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the top ``k`` bus stops by PageRank and the lines that arrive at them."""
    data = Datasets.in_folder(spark, data_dir)
    return snapshots.get_hub_lines(
        _run_on_stop_network(data, rank.pagerank),
        data.next_stop_edges,
        data.stop_registry,
        k,
    )


def stop_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the betweenness centrality of every bus stop."""
    return _run_on_stop_network(
        Datasets.in_folder(spark, data_dir),
        betweenness.betweenness,
        locality=z_order("lon", "lat"),
    )


def approx_betweenness(
    spark: SparkSession, data_dir: str, error: float = betweenness.DEFAULT_ERROR
) -> DataFrame:
    """Estimate betweenness from a sample of source stops, for networks too large to search from every stop."""
    data = Datasets.in_folder(spark, data_dir)
    return _run_on_stop_network(
        data,
        betweenness.approx_betweenness,
        error=error,
        locality=z_order("lon", "lat"),
    )


def stop_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the closeness and harmonic centrality of every bus stop from hop counts."""
    return _run_on_stop_network(
        Datasets.in_folder(spark, data_dir),
        closeness.closeness,
        locality=z_order("lon", "lat"),
    )


def stop_eccentricity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bus stop's hop count to its farthest reachable stop. The minimum marks the network's centre."""
    return _run_on_stop_network(
        Datasets.in_folder(spark, data_dir),
        closeness.eccentricity,
        locality=z_order("lon", "lat"),
    )


def approx_harmonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate harmonic centrality from sketches, for networks too large for all-pairs shortest paths."""
    return _run_on_stop_network(
        Datasets.in_folder(spark, data_dir), closeness.approx_harmonic
    )


def stop_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hierarchical communities of bus stops with the Louvain algorithm."""
    return _run_on_stop_network(
        Datasets.in_folder(spark, data_dir),
        communities.louvain,
        locality=z_order("lon", "lat"),
    )


def hourly_snapshot_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-varying graph: hourly snapshots of the stop network, weighted by each hour's stop visits."""
    return Datasets.in_folder(
        spark, data_dir, keep=NETWORK_VISIT_DEPENDENCIES
    ).hourly_snapshots


def temporal_pagerank(
    spark: SparkSession, data_dir: str, same_line: bool = False
) -> DataFrame:
    """Compute the weighted PageRank of the bus stops in every hourly snapshot of the time-varying graph."""
    data = Datasets.in_folder(spark, data_dir, keep=NETWORK_VISIT_DEPENDENCIES)
    return snapshots.compute_snapshot_ranks(data.hourly_snapshots, same_line=same_line)


def peak_hub_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Report the top ``k`` bus stops of each morning and midday peak, with their lines, vehicles and visits."""
    data = Datasets.in_folder(spark, data_dir, keep=NETWORK_VISIT_DEPENDENCIES)
    snapshot_keys = ["service_date", "peak"]
    visits = materialize(snapshots.filter_peak_hours(data.stop_visits), "peak-visits")
    ranks = snapshots.compute_snapshot_ranks(
        snapshots.build_snapshot_graph(visits, data.next_stop_edges, snapshot_keys),
        snapshot_keys,
    )
    return snapshots.build_hub_report(
        ranks, visits, data.next_stop_edges, data.stop_registry, snapshot_keys, k
    )


def _run_on_stop_network(
    data: Datasets, algorithm: Callable[..., DataFrame], **options: object
) -> DataFrame:
    vertices = snapshots.to_stop_vertices(data.stop_registry)
    edges = snapshots.to_stop_edges(data.next_stop_edges)
    return algorithm(vertices, edges, **options).withColumnRenamed("id", "stop_id")
