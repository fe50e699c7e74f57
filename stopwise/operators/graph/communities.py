"""Hierarchical community detection with a parallel Louvain method (Blondel et al., 2008).

Only *active* nodes are evaluated, and moving a node reactivates its neighbours. Each level starts with local moves
inside tiles (partitions of nearby nodes), which are processed in parallel. Nodes that might gain more from a community
in another tile stay active. They are moved in global iterations that apply only non-conflicting moves, so modularity
always increases. Communities are then aggregated into the nodes of the next level, until no move improves modularity.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    expr,
    floor,
    least,
    lit,
    min_by,
    size,
    struct,
    when,
    xxhash64,
)

from stopwise.functions.columns import ColumnOrName
from stopwise.operators.graph.links import both_ways, numbered
from stopwise.shipping import register_pickle_by_value
from stopwise.workspace import IterationCheckpoint, materialize

register_pickle_by_value(__name__)

TILE_SIZE = 20_000
# A level is contracted once an iteration improves modularity by less than this.
CONVERGENCE_THRESHOLD = 0.002

_ASSIGNMENT_SCHEMA = (
    "node string, tile long, strength double, community string, active boolean"
)


def louvain(
    vertices: DataFrame,
    edges: DataFrame,
    locality: ColumnOrName = "id",
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each vertex's final ``community`` and its community at all ``levels``, finest first.

    Edges are undirected, parallel edges are summed, and self-loops are ignored. A community's label is its smallest id.
    Tiles are contiguous ranges in ``locality`` order. The more neighbours share a tile, the fewer iterations are needed.
    """
    tiles = (
        numbered(vertices, locality)
        .select("id", floor(col("vertex") / tile_size))
        .toDF("src", "tile")
    )
    symmetric = both_ways(
        edges.filter(col("src") != col("dst")).select(
            "src", "dst", lit(1.0).alias("weight")
        )
    )
    links = _sum_edge_weights(symmetric.join(tiles, "src"))
    total_strength = links.agg(F.sum("weight")).first()[0]

    members = vertices.select("id", col("id").alias("node"), array().alias("levels"))
    while (
        total_strength
        and (assignments := _optimize_modularity(links, total_strength, tile_size))
        is not None
    ):
        community_lookup = assignments.select("node", "community")
        remapped = links.drop("tile").join(
            assignments.toDF("src", "one", "tile"), "src"
        )
        remapped = remapped.join(community_lookup.toDF("dst", "other"), "dst")
        links = _sum_edge_weights(
            remapped.select("tile", "one", "other", "weight").toDF(
                "tile", "src", "dst", "weight"
            )
        )
        label = coalesce("community", "node")
        members = members.join(community_lookup, "node", "left").select(
            "id", label.alias("node"), concat("levels", array(label)).alias("levels")
        )
    levels = when(size("levels") > 0, col("levels")).otherwise(array("id"))
    return members.select("id", col("node").alias("community"), levels.alias("levels"))


def _sum_edge_weights(links: DataFrame) -> DataFrame:
    """Sum parallel edge weights. Edges belong to the tile of their ``src``; self-loops hold a node's internal weight."""
    return materialize(
        links.groupBy("tile", "src", "dst").agg(F.sum("weight").alias("weight")),
        "community-links",
    )


def _optimize_modularity(
    links: DataFrame, total_strength: float, tile_size: int
) -> DataFrame | None:
    """Return each ``node`` with its ``community`` and next-level ``tile``, or None if no move improves modularity."""

    def optimize_tile(tile_links: pa.Table) -> pa.Table:
        return _move_nodes_within_tile(tile_links, total_strength)

    def collect_stats(placed: DataFrame) -> tuple[int, int, int]:
        counts = (
            count_if(expr(condition))
            for condition in ("active", "node <> community", "node = community")
        )
        per_tile = (
            placed.groupBy("tile")
            .agg(*counts)
            .toDF("tile", "active", "moved", "communities")
        )
        return per_tile.agg(
            F.sum("active"), F.sum("moved"), F.max("communities")
        ).first()

    assignments = materialize(
        links.groupBy("tile").applyInArrow(optimize_tile, _ASSIGNMENT_SCHEMA),
        "placements",
    )
    active_count, moved_count, max_communities = collect_stats(assignments)
    if active_count:
        updated = _move_nodes_across_tiles(
            assignments,
            links.filter(col("src") != col("dst")).drop("tile"),
            total_strength,
        )
        labels = updated.groupBy("community").agg(
            F.min("node").alias("name"), min_by("tile", "node").alias("tile")
        )
        assignments = (
            updated.drop("tile")
            .join(labels, "community")
            .withColumn("community", col("name"))
        )
        _, moved_count, max_communities = collect_stats(
            assignments := materialize(assignments, "communities")
        )
    # Merge as many tiles as are guaranteed to fit within tile_size.
    next_tile = floor(col("tile") / (tile_size // max_communities))
    return (
        assignments.select("node", "community", next_tile.alias("tile"))
        if moved_count
        else None
    )


def _move_nodes_within_tile(links: pa.Table, total_strength: float) -> pa.Table:
    """Run the local moving phase within one tile, using a queue of active nodes (Traag et al., 2019).

    No other tile modifies these communities. A node never joins a community if its edge weight to it is less than
    that of one of its cross-tile edges, and it stays active if such an edge could outscore its best local option.
    """
    neighbours = defaultdict(dict)
    for src, dst, weight in sorted(
        zip(
            *(links[name].to_pylist() for name in ("src", "dst", "weight")), strict=True
        )
    ):
        neighbours[src][dst] = weight
    strength = {
        node: sum(edge_weights.values()) for node, edge_weights in neighbours.items()
    }
    community = {node: node for node in neighbours}
    volume = dict(strength)
    queue = deque(neighbours)
    queued = set(neighbours)
    is_active = {}
    while queue:
        node = queue.popleft()
        queued.remove(node)
        current, weight_to, cross_tile_weights = (
            community[node],
            Counter({community[node]: 0}),
            [-total_strength],
        )
        for nbr, weight in neighbours[node].items():
            if nbr not in community:
                cross_tile_weights.append(weight)
            elif nbr != node:
                weight_to[community[nbr]] += weight
        volume[current] -= strength[node]
        scores = {
            label: weight * total_strength - strength[node] * volume[label]
            for label, weight in weight_to.items()
        }
        best = max(scores, key=scores.get)
        is_active[node] = (
            max(cross_tile_weights) * (total_strength - strength[node]) > scores[best]
        )
        if best != current and weight_to[best] >= max(cross_tile_weights):
            community[node] = best
            reactivated = [
                nbr
                for nbr in neighbours[node]
                if community.get(nbr, best) != best and nbr not in queued
            ]
            queue.extend(reactivated)
            queued.update(reactivated)
        volume[community[node]] += strength[node]

    canonical_labels = {}
    return pa.table(
        {
            "node": list(community),
            "tile": pa.repeat(links["tile"][0], len(community)),
            "strength": list(strength.values()),
            "community": [
                canonical_labels.setdefault(label, node)
                for node, label in community.items()
            ],
            "active": list(is_active.values()),
        }
    )


def _move_nodes_across_tiles(
    placed: DataFrame, links: DataFrame, total_strength: float
) -> DataFrame:
    """Move active nodes, then their neighbours, across tiles until the modularity gain falls below the threshold."""
    assignment_checkpoint = IterationCheckpoint("placements")
    proposal_checkpoint = IterationCheckpoint("wishes")
    active = placed.filter("active").select("node")
    placed = placed.withColumn("active", lit(False))
    while True:
        moves = _resolve_move_conflicts(
            proposal_checkpoint.save(_wishes(active, placed, links, total_strength)),
            links,
        )
        placed = placed.join(moves, "node", "left").withColumn(
            "community", coalesce("target", "community")
        )
        updated = assignment_checkpoint.save(placed.drop("target"))
        placed = updated.drop("gain")
        if (
            2 * (updated.agg(F.sum("gain")).first()[0] or 0.0) / total_strength**2
            < CONVERGENCE_THRESHOLD
        ):
            return placed
        affected_links = links.join(
            updated.filter("gain > 0").select(col("node").alias("dst")),
            "dst",
            "left_semi",
        )
        active = (
            updated.filter("gain = 0")
            .select("node")
            .union(affected_links.select("src"))
        )


def _wishes(
    active: DataFrame, placed: DataFrame, links: DataFrame, total_strength: float
) -> DataFrame:
    """Propose the best ``target`` for each active node that gains by moving alone. Gains are scaled to whole numbers."""
    outgoing = links.join(active.toDF("src"), "src", "left_semi")
    outgoing = outgoing.union(active.select("node", "node", lit(0.0)))
    with_targets = outgoing.join(
        placed.select(col("node").alias("dst"), col("community").alias("target")), "dst"
    )
    target_weights = with_targets.groupBy(col("src").alias("node"), "target").sum(
        "weight"
    )
    volumes = placed.groupBy(col("community").alias("target")).agg(
        F.sum("strength").alias("volume")
    )

    is_current = col("target") == col("community")
    strength = col("strength")
    volume_without_node = col("volume") - when(is_current, strength).otherwise(0.0)
    score = col("sum(weight)") * total_strength - strength * volume_without_node
    # Use a symmetric tiebreaker so that two nodes tend to choose each other.
    tiebreaker = xxhash64("community").bitwiseXOR(xxhash64("target"))
    candidate = struct(score.alias("worth"), tiebreaker.alias("draw"), "target")
    scored = (
        target_weights.join(volumes, "target")
        .join(placed, "node")
        .groupBy("node", "community", "strength")
        .agg(
            F.max(when(is_current, score)).alias("at_home"),
            F.max(when(~is_current, candidate)).alias("best"),
        )
    )
    gain = (col("best.worth") - col("at_home")).alias("gain")
    return scored.select(
        "node", "community", "strength", "best.target", "best.draw", gain
    ).filter("gain > 0")


def _resolve_move_conflicts(proposals: DataFrame, links: DataFrame) -> DataFrame:
    """Return each move with a lower bound on its gain when applied together. Deferred moves get 0 and a null target.

    If a node targets the community that its neighbour is leaving, only the higher-gain move is applied. A move is also
    penalized for higher-ranked moves with the same target or source community. The top-ranked move is always applied.
    """
    ranked = proposals.withColumn("rank", struct("gain", "draw", "node"))
    entering = ranked.select(
        col("node").alias("src"), col("target").alias("meets"), col("rank").alias("one")
    )
    leaving = ranked.select(
        col("node").alias("dst"),
        col("community").alias("meets"),
        col("rank").alias("other"),
    )
    deferred = (
        links.join(entering, "src")
        .join(leaving, ["dst", "meets"])
        .select(least("one", "other")["node"])
    )
    preceding_strengths = [
        F.sum("strength").over(Window.partitionBy(partition_col).orderBy(desc("rank")))
        - col("strength")
        for partition_col in ("target", "community")
    ]
    eligible = ranked.join(deferred.toDF("node"), "node", "left_anti")
    adjusted = eligible.select(
        "node",
        "target",
        (col("gain") - col("strength") * sum(preceding_strengths)).alias("gain"),
    )
    return (
        proposals.select("node")
        .join(adjusted.filter("gain > 0"), "node", "left")
        .fillna(0, ["gain"])
    )
