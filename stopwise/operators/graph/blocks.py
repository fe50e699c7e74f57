"""Partition a graph at its cut vertices (articulation points), whose removal would disconnect it.

No shortest path leaves a *block* (biconnected component) and re-enters it. A *part* is either one large block or a
group of adjacent small blocks. Two parts share at most one vertex, and the parts form a forest.

Each task finds the blocks in one region of the edges (Hopcroft and Tarjan, 1973). Blocks that lead to no other
region are final. Each remaining block is replaced by its *skeleton*, a cycle through its attachment vertices, which
preserves the cut vertices (Eppstein, Galil, Italiano and Spencer, 1998). The skeletons form a much smaller graph,
which is partitioned in the same way.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    isnull,
    lit,
)

from stopwise.operators.graph.links import connected_pieces, row_numbers
from stopwise.shipping import register_pickle_by_value
from stopwise.workspace import materialize

register_pickle_by_value(__name__)

EDGES_PER_REGION = 131_072

_MIN_REDUCTION_RATIO = 0.1
_COLUMNS = ["tail", "head", "size", "stands_for", "part"]


def split_at_cut_vertices(
    edges: DataFrame, part_size: int, region_size: int = EDGES_PER_REGION
) -> DataFrame:
    """Assign a ``part`` to each undirected edge (tail, head). Vertex indices should preserve locality.

    Adjacent blocks are merged into one part while they total at most ``part_size`` edges. Each task holds at most
    ``region_size`` edges. If regions of that size no longer shrink the skeleton graph, each of its connected
    components becomes one part. This fallback may miss a cut vertex, but never splits a block.
    """
    skeleton_edges = edges.select(
        "tail", "head", lit(1).alias("size"), lit(None).cast("long").alias("stands_for")
    )
    levels, id_offset = [], 0
    while True:
        split_edges = _split_regions(skeleton_edges, id_offset, part_size, region_size)
        levels.append(split_edges.dropna(subset=["part"]))
        skeleton_edges = split_edges.filter(isnull("part")).drop("part")
        count_before, count_after = split_edges.agg(
            count("part"), count_if(isnull("part"))
        ).first()
        id_offset += count_before
        if count_after == 0:
            break
        if count_after > (1 - _MIN_REDUCTION_RATIO) * count_before:
            levels.append(_partition_by_component(skeleton_edges))
            break

    parts = levels[0].select("tail", "head", "part")
    for level in levels[1:]:
        merged = parts.join(
            level.select("stands_for", "part").toDF("part", "whole"), "part", "left"
        )
        parts = merged.select("tail", "head", coalesce("whole", "part").alias("part"))
    return parts


def _split_regions(
    edges: DataFrame, id_offset: int, part_size: int, region_size: int
) -> DataFrame:
    """Materialize the edges with their assigned ``part``, plus the new skeleton edges with a null ``part``."""

    def split(region: pa.Table) -> pa.Table:
        rows = _split_region(region.to_pylist(), part_size)
        return pa.Table.from_pylist(
            rows, pa.schema(dict.fromkeys(_COLUMNS, pa.int64()))
        )

    numbered_edges = row_numbers(edges.orderBy(*edges.columns), "link")
    region_id = floor((col("link") - 1) / region_size)
    edges_with_region = numbered_edges.withColumns(
        {"region": region_id, "link": col("link") + id_offset}
    )
    endpoints = edges_with_region.select(
        explode(array("tail", "head")).alias("tail"), "region"
    )
    shared_vertices = (
        endpoints.groupBy("tail")
        .agg(collect_set("region").alias("regions"))
        .filter(F.size("regions") > 1)
    )
    boundary_markers = shared_vertices.select(
        "tail", explode("regions").alias("region")
    )
    by_region = edges_with_region.unionByName(
        boundary_markers, allowMissingColumns=True
    ).groupBy("region")
    return materialize(
        by_region.applyInArrow(split, ", ".join(f"{name} long" for name in _COLUMNS)),
        "blocks",
    )


def _partition_by_component(skeleton_edges: DataFrame) -> DataFrame:
    """Assign one part per connected component, using negated vertex ids to avoid colliding with edge-based part ids."""
    edges = skeleton_edges.select("tail", "head").toDF("src", "dst")
    components = connected_pieces(
        edges.select(col("src").alias("id")).distinct(), edges
    )
    return materialize(
        skeleton_edges.join(
            components.select("id", -col("piece")).toDF("tail", "part"), "tail"
        ),
        "blocks",
    )


def _split_region(region: list[dict], part_size: int) -> list[dict]:
    """Assign parts to a region's edges and build their skeletons. A null head marks a vertex shared across regions."""
    boundary = {row["tail"] for row in region if row["head"] is None}
    edges = sorted(
        (row for row in region if row["head"] is not None), key=lambda row: row["link"]
    )
    discovery_time, block_by_vertex, block_roots = _find_biconnected_components(
        edges, boundary
    )
    edges_by_block = defaultdict(list)
    for edge in edges:
        edges_by_block[
            block_by_vertex[max(edge["tail"], edge["head"], key=discovery_time.get)]
        ].append(edge)

    # An exit is a block vertex that leads to the region boundary. A block without exits attaches only at its root.
    exits = defaultdict(list)
    boundary_branch_counts = Counter()
    for vertex, block in reversed(block_by_vertex.items()):
        if vertex in boundary or boundary_branch_counts[vertex]:
            exits[block].append(vertex)
        if vertex == block and exits[block]:
            boundary_branch_counts[block_roots[block]] += 1

    rows = []
    part_sizes = Counter()
    cycles = {}
    part_by_block = {}
    pendant_part_by_root = {}
    for block, root in block_roots.items():
        parent_block = block_by_vertex.get(root)
        size = sum(edge["size"] for edge in edges_by_block[block])
        if exits[block]:
            in_series = (
                root not in boundary
                and len(exits[block])
                == len(exits[parent_block])
                == boundary_branch_counts[root]
                == 1
            )
            part = part_by_block[parent_block] if in_series else None
        else:
            part = pendant_part_by_root.get(
                root, None if exits[parent_block] else part_by_block.get(parent_block)
            )
        if part is None or part_sizes[part] + size > part_size:
            part = edges_by_block[block][0]["link"]
        if exits[block]:
            cycles[part] = [cycles.get(part, [root])[0], *exits[block]]
        else:
            pendant_part_by_root[root] = part
        part_by_block[block] = part
        part_sizes[part] += size
        rows += [edge | {"part": part} for edge in edges_by_block[block]]
    return rows + [
        edge
        for part, cycle in cycles.items()
        for edge in _build_skeleton_edges(sorted(cycle), part, part_sizes[part])
    ]


def _build_skeleton_edges(cycle: list[int], part: int, size: int) -> list[dict]:
    """Build a cycle's edges. They all end up in one part, so only the first carries the replaced part's id and size."""
    path_edges = (
        [{"tail": tail, "head": head, "size": 0} for tail, head in pairwise(cycle)]
        if len(cycle) > 2
        else []
    )
    return [
        {"tail": cycle[0], "head": cycle[-1], "size": size, "stands_for": part},
        *path_edges,
    ]


def _find_biconnected_components(
    edges: list[dict], boundary: set[int]
) -> tuple[dict[int, int], dict[int, int], dict[int, int]]:
    """Find biconnected components by depth-first search, starting from a boundary vertex where possible.

    Returns each vertex's discovery time, the block it was discovered through, and each block's root vertex, all in
    DFS preorder. A block is identified by its first vertex after the root.
    """
    neighbours = defaultdict(list)
    for edge in edges:
        neighbours[edge["tail"]].append(edge["head"])
        neighbours[edge["head"]].append(edge["tail"])
    discovery_time, parents = {}, {}
    stack = [(vertex, None) for vertex in sorted(neighbours, key=boundary.__contains__)]
    while stack:
        vertex, parent = stack.pop()
        if vertex not in discovery_time:
            discovery_time[vertex] = len(discovery_time)
            if parent is not None:
                parents[vertex] = parent
            stack += [
                (neighbour, vertex)
                for neighbour in neighbours[vertex]
                if neighbour not in discovery_time
            ]

    low_link = {
        vertex: min(discovery_time[neighbour] for neighbour in adjacent)
        for vertex, adjacent in neighbours.items()
    }
    for vertex, parent in reversed(parents.items()):
        low_link[parent] = min(low_link[parent], low_link[vertex])
    block_roots = {
        vertex: parent
        for vertex, parent in parents.items()
        if low_link[vertex] >= discovery_time[parent]
    }
    block_by_vertex = {}
    for vertex, parent in parents.items():
        block_by_vertex[vertex] = (
            vertex if vertex in block_roots else block_by_vertex[parent]
        )
    return discovery_time, block_by_vertex, block_roots
