"""Property graph stored as one DataFrame per vertex label and one per edge type."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    grouping,
    inline,
    left,
    length,
    lit,
    struct,
    substr,
    substring,
    when,
)

from stopwise.functions.clock import Day, in_date_range
from stopwise.operators.graph.calendar import ID_LENGTHS
from stopwise.operators.ordering import union_all

VERTEX_COLUMNS = ["vertex_id", "first_date", "caption"]
EDGE_COLUMNS = ["src_label", "src_id", "dst_label", "dst_id", "qualifier"]
KEY_COLUMNS = ["vertex_id", *EDGE_COLUMNS]

ALL = "all"


@dataclass(frozen=True)
class Graph:
    """Vertex tables keyed by label and edge tables keyed by type.

    Each table starts with ``VERTEX_COLUMNS`` or ``EDGE_COLUMNS``, followed by its property columns. A
    vertex is identified by the composite key (label, id); ``qualifier`` distinguishes parallel edges.
    Tables that are appended to daily also have a ``service_date`` partition column.
    """

    vertices: dict[str, DataFrame] = field(default_factory=dict)
    edges: dict[str, DataFrame] = field(default_factory=dict)

    def all_vertices(self) -> DataFrame:
        """Union all vertex tables, adding a ``label`` column and dropping property columns."""
        return _union_tables(self.vertices, "label", VERTEX_COLUMNS)

    def all_edges(self) -> DataFrame:
        """Union all edge tables, adding an ``edge_type`` column and dropping property columns."""
        return _union_tables(self.edges, "edge_type", EDGE_COLUMNS)

    def tables(self) -> list[GraphTable]:
        """Return all tables in the graph, vertex tables first."""
        tables_by_kind = {"vertex": self.vertices, "edge": self.edges}
        return [
            GraphTable(kind, name, df)
            for kind, tables in tables_by_kind.items()
            for name, df in tables.items()
        ]

    def between(self, start: Day | None, end: Day | None) -> Graph:
        """Filter partitioned tables to a date range, leaving the others unchanged. A ``None`` bound is open-ended."""
        in_range = in_date_range("service_date", start, end)
        return Graph.of(
            [
                t._replace(rows=t.rows.filter(in_range)) if t.partitions else t
                for t in self.tables()
            ]
        )

    @staticmethod
    def of(tables: Sequence[GraphTable]) -> Graph:
        """Build a graph from ``tables``."""
        vertices, edges = (
            {t.name: t.rows for t in tables if t.kind == kind}
            for kind in ("vertex", "edge")
        )
        return Graph(vertices, edges)


class GraphTable(NamedTuple):
    """The table for one vertex label or edge type; ``kind`` is ``vertex`` or ``edge``."""

    kind: str
    name: str
    rows: DataFrame

    @property
    def key(self) -> list[str]:
        return ["vertex_id"] if self.kind == "vertex" else EDGE_COLUMNS

    @property
    def partitions(self) -> list[str]:
        return ["service_date"] if "service_date" in self.rows.columns else []


class Hop(NamedTuple):
    """One traversal step in a path pattern: an edge type, a direction and an optional edge filter."""

    edge_type: str
    backward: bool = False
    where: Column | None = None


def id_prefix(column: str) -> Column:
    """Strip the last five characters (``mm:ss``) from an id; for a stop event, this leaves vehicle, line and hour.

    Shuffling on this prefix co-locates rows with similar ids, so they compress much better.
    """
    return left(column, length(column) - len("mm:ss"))


def find_new_rows(
    existing: DataFrame, incoming: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``."""
    return incoming.join(
        existing.select(*key_columns), list(key_columns), "left_anti"
    ).select(*incoming.columns)


def merge_graph(existing: Graph, incoming: Graph) -> Graph:
    """Insert new vertices and edges. Existing rows are never updated."""
    merged = {(table.kind, table.name): table for table in existing.tables()}
    for table in incoming.tables():
        if target := merged.get((table.kind, table.name)):
            table = table._replace(
                rows=target.rows.unionByName(
                    find_new_rows(target.rows, table.rows, table.key)
                )
            )
        merged[table.kind, table.name] = table
    return Graph.of(list(merged.values()))


def detach_delete(
    graph: Graph, label: str | None = None, edge_type: str | None = None
) -> Graph:
    """Delete all ``label`` vertices and their incident edges, or all edges of ``edge_type``."""
    for name, tables in ((label, graph.vertices), (edge_type, graph.edges)):
        if name is not None and name not in tables:
            raise ValueError(f"{name!r} is not among {sorted(tables)}")
    not_incident = ~col("src_label").eqNullSafe(label) & ~col("dst_label").eqNullSafe(
        label
    )
    return Graph(
        {name: df.filter(lit(name != label)) for name, df in graph.vertices.items()},
        {
            name: df.filter(lit(name != edge_type) & not_incident)
            for name, df in graph.edges.items()
        },
    )


def index_edges(
    edges: DataFrame,
    vertex_index: DataFrame,
    static_index: DataFrame,
    daily_labels: Sequence[str],
) -> DataFrame:
    """Map each edge's endpoints to their vertex ``number`` as ``src`` and ``dst``, or to null if unmatched.

    ``static_index`` is the small subset of ``vertex_index`` whose labels are not in ``daily_labels``. It is joined
    first, so an edge is shuffled only for its daily endpoints, and without the string key of a static endpoint.
    """
    indexed_dfs = []
    for daily_flags in product([False, True], repeat=2):
        df = edges
        for is_daily, side in sorted(zip(daily_flags, ("src", "dst"))):
            join_keys = [f"{side}_label", f"{side}_id"]
            lookup = (
                (vertex_index if is_daily else static_index)
                .select("label", "vertex_id", "number")
                .toDF(*join_keys, side)
            )
            df = df.filter(col(join_keys[0]).isin(list(daily_labels)) == is_daily)
            # Force a sort-merge join: sorted ids compress so well that Spark would broadcast millions of them.
            df = df.join(
                lookup.hint("merge") if is_daily else lookup, join_keys, "left"
            )
        indexed_dfs.append(df.select("edge_type", "src", "dst", "qualifier"))
    return union_all(indexed_dfs)


def find_dangling_endpoints(graph: Graph) -> DataFrame:
    """Return the ``label`` and ``vertex_id`` of each edge endpoint that has no matching vertex."""
    return _find_missing_endpoints(graph.all_vertices(), graph.all_edges())


def require_no_dangling_edges(graph: Graph) -> None:
    """Raise ``ValueError`` if an edge references a vertex that is not in the graph."""
    if graph.edges:
        require_endpoints_exist(graph.all_vertices(), graph.all_edges())


def require_endpoints_exist(vertices: DataFrame, edges: DataFrame) -> None:
    """Raise ``ValueError`` if an edge references a missing vertex, given the unioned vertex and edge tables."""
    display_name = concat_ws(" ", "label", "vertex_id")
    missing_count, example = (
        _find_missing_endpoints(vertices, edges)
        .agg(count("*"), F.min(display_name))
        .first()
    )
    if missing_count:
        raise ValueError(
            f"edges dangle at {missing_count} missing vertices, such as {example}"
        )


def filter_by_edge(
    graph: Graph, label: str, edge_type: str, exists: bool = True
) -> DataFrame:
    """Return the ``label`` vertices with an incident ``edge_type`` edge, or without one if ``exists`` is false."""
    endpoints = graph.edges[edge_type].select(
        inline(array(_endpoint_struct("src"), _endpoint_struct("dst")))
    )
    endpoint_ids = (
        endpoints.filter(col("label") == label).select("vertex_id").distinct()
    )
    return graph.vertices[label].join(
        endpoint_ids, "vertex_id", "left_semi" if exists else "left_anti"
    )


def find_missing_edges(
    graph: Graph, expected: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per vertex and missing ``edge_type``, given the edge types ``expected`` for each label."""
    return union_all(
        [
            filter_by_edge(graph, label, edge_type, exists=False).select(
                lit(label).alias("label"),
                *VERTEX_COLUMNS,
                lit(edge_type).alias("edge_type"),
            )
            for label, edge_types in expected.items()
            for edge_type in edge_types
        ]
    )


def expand(
    graph: Graph, label: str, hops: Sequence[Hop | str], where: Column | None = None
) -> DataFrame:
    """Match a fixed-length path pattern, starting from the ``label`` vertices that satisfy ``where``.

    Each match has the vertex ids ``id_0`` to ``id_n`` and the edge qualifiers ``qualifier_1`` to
    ``qualifier_n``. Each hop is one equi-join.
    """
    start_vertices = (
        graph.vertices[label] if where is None else graph.vertices[label].filter(where)
    )
    matches = start_vertices.select(
        lit(label).alias("label_0"), col("vertex_id").alias("id_0")
    )
    output_columns = ["id_0"]
    for depth, hop in enumerate(
        (Hop(hop) if isinstance(hop, str) else hop for hop in hops), start=1
    ):
        edges = (
            graph.edges[hop.edge_type]
            if hop.where is None
            else graph.edges[hop.edge_type].filter(hop.where)
        )
        from_side, to_side = ("dst", "src") if hop.backward else ("src", "dst")
        join_keys = [f"label_{depth - 1}", f"id_{depth - 1}"]
        hop_columns = [f"qualifier_{depth}", f"id_{depth}"]
        hop_edges = edges.select(
            f"{from_side}_label",
            f"{from_side}_id",
            f"{to_side}_label",
            "qualifier",
            f"{to_side}_id",
        )
        matches = matches.join(
            hop_edges.toDF(*join_keys, f"label_{depth}", *hop_columns), join_keys
        )
        output_columns += hop_columns
    return matches.select(*output_columns)


def count_table_rows(graph: Graph) -> DataFrame:
    """Return the ``row_count`` of each non-empty vertex and edge table."""
    tagged_dfs = [
        t.rows.select(lit(t.kind).alias("kind"), lit(t.name).alias("dataset"))
        for t in graph.tables()
    ]
    return (
        union_all(tagged_dfs)
        .groupBy("kind", "dataset")
        .agg(count("*").alias("row_count"))
    )


def diff_graphs(
    before: DataFrame,
    after: DataFrame,
    row_counts: DataFrame,
    new_keys: DataFrame | None = None,
) -> DataFrame:
    """Count added and removed keys (``KEY_COLUMNS``) per ``kind`` and ``dataset``, joined to ``count_table_rows`` output.

    Distinct keys that are guaranteed to be new can be passed as ``new_keys`` instead, to be counted without comparison.
    """
    signed_keys = before.withColumn("sign", lit(-1)).union(
        after.withColumn("sign", lit(1))
    )
    changes = signed_keys.groupBy("kind", "dataset", *KEY_COLUMNS).agg(
        F.sum("sign").alias("sign")
    )
    if new_keys is not None:
        changes = changes.select("kind", "dataset", "sign").union(
            new_keys.select("kind", "dataset", lit(1))
        )
    change_counts = changes.groupBy("kind", "dataset").agg(
        count_if(col("sign") > 0).alias("rows_added"),
        count_if(col("sign") < 0).alias("rows_removed"),
    )
    return change_counts.join(row_counts, ["kind", "dataset"], "full").fillna(0)


def count_vertices_by_year(graph: Graph) -> DataFrame:
    """Count vertices per year and label, with ``all`` marking the totals over either dimension.

    The year is taken from ``vertex_id`` for calendar vertices and from ``first_date`` for all others.
    """
    date_string = when(col("label").isin(list(ID_LENGTHS)), col("vertex_id")).otherwise(
        col("first_date").cast("string")
    )
    vertices = graph.all_vertices().select(
        substring(date_string, 1, 4).alias("year"), col("label").alias("kind")
    )

    def label_totals(column: str) -> Column:
        return when(grouping(column) == 1, ALL).otherwise(col(column))

    counts = vertices.groupBy("year", "kind").count()
    totals = counts.cube("year", "kind").agg(
        label_totals("year").alias("period"),
        label_totals("kind").alias("label"),
        F.sum("count").alias("vertices"),
    )
    return totals.filter(col("period").isNotNull()).select(
        "period", "label", "vertices"
    )


def _union_tables(
    tables: dict[str, DataFrame], name_column: str, columns: Sequence[str]
) -> DataFrame:
    return union_all(
        [
            df.select(lit(name).alias(name_column), *columns)
            for name, df in tables.items()
        ]
    )


def _find_missing_endpoints(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Find unmatched endpoints in one aggregation; a join would sort all ids or collect them on the driver to broadcast.

    Ids that end in a time of day are shuffled as one row per ``id_prefix``, each with at most 3,600 distinct suffixes.
    """
    endpoints = edges.select(
        inline(array(_endpoint_struct("src"), _endpoint_struct("dst"))),
        lit(False).alias("stored"),
    )
    all_ids = endpoints.union(
        vertices.select("label", "vertex_id", col("vertex_id").isNotNull())
    )
    prefix = when(
        substring("vertex_id", -len(":ss"), 1) == ":", id_prefix("vertex_id")
    ).otherwise(col("vertex_id"))
    suffix = coalesce(substr("vertex_id", length("stem") + 1), lit(""))
    endpoint_suffixes, vertex_suffixes = (
        collect_set(when(col("stored") == is_stored, suffix))
        for is_stored in (False, True)
    )
    missing = (
        all_ids.withColumn("stem", prefix)
        .groupBy("stem", "label")
        .agg(array_except(endpoint_suffixes, vertex_suffixes).alias("rests"))
    )
    return missing.withColumn("rest", explode("rests")).select(
        "label", concat("stem", "rest").alias("vertex_id")
    )


def _endpoint_struct(side: str) -> Column:
    return struct(
        col(f"{side}_label").alias("label"), col(f"{side}_id").alias("vertex_id")
    )
