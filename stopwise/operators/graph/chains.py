"""Contract the chains of a network: paths of vertices with in-degree and out-degree 1.

Most stops in a bus network lie on such chains. Each chain is replaced by one longer edge between two *junctions*
(uncontracted vertices), so searches have fewer sources and fewer vertices to visit.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    floor,
    transform,
)

from stopwise.shipping import register_pickle_by_value
from stopwise.workspace import materialize

register_pickle_by_value(__name__)

_COLUMNS = [
    "number",
    "vertex",
    "position",
    "inner",
    "end",
    "weight",
    "tail",
    "length",
    "chain",
]


def contract_chains(
    vertex_index: DataFrame, edges: DataFrame, region_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the members and edges of the contracted graph, given indexed vertices and distinct edges (tail, head).

    Each task contracts a region of ``region_size`` consecutive indices and assigns the lowest ones to its junctions.
    Chains do not cross region boundaries.

    Member rows map the original ``number`` to a new ``vertex``, shared by all members of a chain. Junctions have a
    ``weight``: 1 plus the number of members in their incoming chains. Chain members have a 1-based ``position``, the
    chain's member count (``inner``), and the junction where it ends (``head``). Edge rows have a tail, a head, a
    ``length`` and, when the length exceeds 1, the chain's vertex in ``chain``.
    """

    def contract_group(key: tuple, region: pa.Table) -> pa.Table:
        rows = _contract_region(region.to_pylist(), key[0].as_py() * region_size)
        return pa.Table.from_pylist(
            rows, pa.schema(dict.fromkeys(_COLUMNS, pa.int64()))
        )

    endpoints = array_compact(array("tail", "head"))
    regions = array_distinct(
        transform(endpoints, lambda endpoint: floor(endpoint / region_size))
    )
    graph_rows = edges.unionByName(
        vertex_index.select(col("vertex").alias("tail")), allowMissingColumns=True
    )
    by_region = graph_rows.withColumn("region", explode(regions)).groupBy("region")
    rows = materialize(
        by_region.applyInArrow(
            contract_group, ", ".join(f"{name} long" for name in _COLUMNS)
        ),
        "chains",
    )

    head_lookup = (
        rows.dropna(subset=["weight"]).select("number", "vertex").toDF("end", "head")
    )
    with_heads = rows.join(head_lookup, "end")
    members = rows.dropna(subset=["weight"]).unionByName(
        with_heads.dropna(subset=["number"]), allowMissingColumns=True
    )
    contracted_edges = with_heads.select("tail", "head", "length", "chain").dropna()
    return (
        members.select("number", "vertex", "weight", "position", "inner", "head"),
        contracted_edges,
    )


def _contract_region(region: list[dict], start_index: int) -> list[dict]:
    """Return a region's member and edge rows. ``end`` keeps its original index, as it may be in another region."""
    local_vertices = {row["tail"] for row in region if row["head"] is None}
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for tail, head in sorted(
        (row["tail"], row["head"]) for row in region if row["head"] is not None
    ):
        successors[tail].append(head)
        predecessors[head].append(tail)
    unvisited = {
        v
        for v in local_vertices
        if len(predecessors[v]) == len(successors[v]) == 1
        and local_vertices.issuperset(predecessors[v] + successors[v])
    }

    weights = dict.fromkeys(sorted(local_vertices - unvisited), 1)
    paths = []
    for start in [*weights, *sorted(unvisited)]:
        # Vertices not reached from any junction lie on a cycle. Promote its first vertex to a junction.
        if start in unvisited:
            unvisited.remove(start)
            weights[start] = 1
        for end in successors[start] if start in weights else ():
            interior = []
            while end in unvisited:
                unvisited.remove(end)
                interior.append(end)
                (end,) = successors[end]
            paths.append((start, interior, end))
            if interior:
                weights[end] += len(interior)

    order = [*sorted(weights), *(interior[0] for _, interior, _ in paths if interior)]
    new_index = {v: start_index + offset for offset, v in enumerate(order)}
    rows = [
        {"number": v, "vertex": new_index[v], "weight": weight}
        for v, weight in weights.items()
    ]
    for start, interior, end in paths:
        chain = new_index[interior[0] if interior else start]
        rows.append(
            {
                "tail": new_index[start],
                "end": end,
                "length": len(interior) + 1,
                "chain": chain,
            }
        )
        chain_fields = {"vertex": chain, "inner": len(interior), "end": end}
        rows += [
            chain_fields | {"number": v, "position": position}
            for position, v in enumerate(interior, 1)
        ]
    return rows
