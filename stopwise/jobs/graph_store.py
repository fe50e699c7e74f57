"""Parquet storage for the transit graph: incremental daily imports and CSV export for bulk loading."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Container, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    make_date,
    regexp_extract,
    substring,
    when,
)

from stopwise.datasets import Datasets
from stopwise.jobs.registries import merge_next_stop_edges
from stopwise.operators import lines, places, visits
from stopwise.operators.graph import build
from stopwise.operators.graph.calendar import build_time_tree
from stopwise.operators.graph.model import (
    KEY_COLUMNS,
    Graph,
    GraphTable,
    detach_delete,
    find_new_rows,
    require_no_dangling_edges,
)
from stopwise.sources.delimited import read_csv, write_csv
from stopwise.sources.files import COMPACT_PARQUET_OPTIONS, exists, literal, glob_paths
from stopwise.sources.parquet import (
    SnapshotTable,
    collect_service_dates,
    replace_partitions,
)
from stopwise.sources.schemas import text_schema
from stopwise.workspace import materialize, run_side_by_side

FOLDERS = {"vertex": "vertices", "edge": "edges"}
EXPORT_FOLDERS = {"vertex": "vertex_csv", "edge": "edge_csv"}

_TABLE_FILE_PATTERN = r"/(vertices|edges)/([^/]+)(?:/service_date=([^/]+))?/[^/]+\z"


class GraphStore:
    """Parquet tables in ``<root>/vertices/<label>`` and ``<root>/edges/<type>``. Daily tables are date-partitioned."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def read(self) -> Graph:
        """Read all stored vertex and edge tables."""
        tables = []
        for kind, folder in FOLDERS.items():
            data_paths = glob_paths(
                self.spark, f"{self.root}/{folder}/*/{{part-*,service_date=*}}"
            )
            for path in sorted(
                {posixpath.dirname(data_path) for data_path in data_paths}
            ):
                tables.append(
                    GraphTable(
                        kind, posixpath.basename(path), self.spark.read.parquet(path)
                    )
                )
        return Graph.of(tables)

    def holds(self, day: date) -> bool:
        """Return whether any daily table has a partition for ``day``."""
        return bool(
            glob_paths(self.spark, f"{literal(self.root)}/*/*/service_date={day}")
        )

    def keys(self, days: Sequence[date], lasting: bool = True) -> DataFrame:
        """Return ``kind``, ``dataset`` and ``KEY_COLUMNS`` for ``days``, plus unpartitioned tables if ``lasting``."""
        partition_date = regexp_extract("file", _TABLE_FILE_PATTERN, 3)
        return _with_table_name(
            self._scan().filter(
                partition_date.isin([""] * lasting + [str(day) for day in days])
            )
        )

    def sizes(self) -> DataFrame:
        """Return the ``row_count`` of each non-empty table."""
        counts_per_file = _with_table_name(self._scan().groupBy("file").count())
        return counts_per_file.groupBy("kind", "dataset").agg(
            F.sum("count").alias("row_count")
        )

    def merge(self, graph: Graph) -> Graph:
        """Merge complete days into the store and return the updated tables.

        Unpartitioned tables are insert-only, so existing rows keep their original values. Daily tables overwrite
        the partitions covered by ``graph``, since a late-arriving ping can invalidate a stop event or split a move.
        The merge is idempotent and safe to retry after a failure at any point.
        """
        existing = [
            table
            for table in graph.tables()
            if table.partitions and exists(self.spark, self._path(table))
        ]
        incoming_by_table = {
            table[:2]: materialize(table.rows, "incoming") for table in existing
        }
        dates_by_table = {
            table_id: set(collect_service_dates(df))
            for table_id, df in incoming_by_table.items()
        }

        def merge_table(table: GraphTable) -> None:
            if table[:2] in incoming_by_table:
                incoming_df = incoming_by_table[table[:2]]
                replace_partitions(incoming_df, self._path(table), table.partitions)
                for day in (
                    set().union(*dates_by_table.values()) - dates_by_table[table[:2]]
                ):
                    self._empty_day(table, day)
            elif exists(self.spark, self._path(table)):
                self._write(
                    table._replace(
                        rows=find_new_rows(self._stored(table), table.rows, table.key)
                    ),
                    "append",
                )
            else:
                self._write(table, "append")

        return self._for_each(graph, merge_table)

    def replace(self, graph: Graph) -> Graph:
        """Overwrite the tables in ``graph`` and return them. ``graph`` must not read from this store."""
        return self._for_each(graph, lambda table: self._write(table, "overwrite"))

    def replace_days(self, graph: Graph, days: Sequence[date]) -> Graph:
        """Like ``replace``, but overwrite only the ``days`` partitions of daily tables.

        Partitions with no incoming rows are truncated. Rerun after a failure.
        """

        def overwrite_table(table: GraphTable) -> None:
            if not table.partitions:
                self._write(table, "overwrite")
                return
            previous_files = {day: self._files_of(table, day) for day in days}
            replace_partitions(table.rows, self._path(table), table.partitions)
            for day, files in previous_files.items():
                if files and files == self._files_of(table, day):
                    self._empty_day(table, day)

        return self._for_each(graph, overwrite_table)

    def detach_delete(
        self, label: str | None = None, edge_type: str | None = None
    ) -> Graph:
        """Delete a label's vertices and their incident edges, or an edge type, and return the remaining graph.

        Only affected tables are rewritten, edges before vertices, to avoid dangling edges. If the application
        fails while a table is being rewritten, reimport the rows that should have remained in it.
        """
        stored = self.read()
        remaining = detach_delete(stored, label, edge_type)
        incident_edges = stored.all_edges().filter(
            (col("src_label") == label) | (col("dst_label") == label)
        )
        affected = {
            edge_type,
            *(
                row.edge_type
                for row in incident_edges.select("edge_type").distinct().collect()
            ),
        }
        self.replace(
            Graph(
                edges={
                    name: materialize(remaining.edges[name], "edges")
                    for name in affected
                    if name
                }
            )
        )
        if label:
            self.replace(
                Graph({label: materialize(remaining.vertices[label], "vertices")})
            )
        return self.read()

    def _scan(self) -> DataFrame:
        """Read all tables in one scan, adding a ``file`` column. Filters on it prune files before they are opened."""
        folders = glob_paths(
            self.spark, f"{literal(self.root)}/{{{','.join(FOLDERS.values())}}}"
        )
        reader = self.spark.read.schema(text_schema(KEY_COLUMNS)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*map(literal, folders)).withColumn(
            "file", col("_metadata.file_path")
        )

    def _for_each(self, graph: Graph, write: Callable[[GraphTable], None]) -> Graph:
        def write_and_reload(table: GraphTable) -> GraphTable:
            write(table)
            return table._replace(rows=self._stored(table))

        return Graph.of(run_side_by_side(self.spark, write_and_reload, graph.tables()))

    def _write(self, table: GraphTable, mode: str) -> None:
        writer = table.rows.write.partitionBy(*table.partitions).option(
            "partitionOverwriteMode", "static"
        )
        writer.options(**COMPACT_PARQUET_OPTIONS).parquet(self._path(table), mode=mode)

    def _empty_day(self, table: GraphTable, day: date) -> None:
        empty_df = table.rows.drop(*table.partitions).limit(0)
        empty_df.write.parquet(
            f"{self._path(table)}/service_date={day}", mode="overwrite"
        )

    def _files_of(self, table: GraphTable, day: date) -> list[str]:
        return glob_paths(
            self.spark, f"{literal(self._path(table))}/service_date={day}/part-*"
        )

    def _stored(self, table: GraphTable) -> DataFrame:
        return (
            self.spark.read.schema(table.rows.schema)
            .parquet(self._path(table))
            .select(*table.rows.columns)
        )

    def _path(self, table: GraphTable) -> str:
        return f"{self.root}/{FOLDERS[table.kind]}/{table.name}"


def build_core_vertices(data: Datasets) -> build.Tables:
    """Build vertices for lines, bus stops, directions, scheduled trips, vehicles, stop events and the calendar."""
    entities = build.build_entity_vertices(
        Line=data.daily_lines,
        BusStop=data.stop_registry,
        Direction=data.route_endpoints,
        Schedule=data.scheduled_trips,
        Vehicle=data.vehicle_registry,
        StopEvent=data.stop_events,
    )
    return entities | build.build_calendar_graph(data.calendar_tree).vertices


def network_edges(data: Datasets, vertices: build.Tables) -> build.Tables:
    """Build the edges between days, lines, directions, bus stops, scheduled trips and vehicles."""
    return (
        build.build_line_edges(data.daily_lines, data.next_stop_edges, vertices)
        | build.build_direction_edges(
            data.direction_ends, data.direction_stops, vertices
        )
        | build.build_schedule_edges(data.scheduled_trips, vertices)
    )


def event_edges(data: Datasets, vertices: build.Tables) -> build.Tables:
    """Build the edges linking stop events to hours, vehicles, bus stops and other stop events."""
    return build.build_time_edges(
        data.stop_events, vertices, data.tracks
    ) | build.build_event_stop_edges(data.stop_visits, data.moved_to_edges, vertices)


def calendar_edges(_: Datasets, vertices: build.Tables) -> build.Tables:
    """Build CONTAINS and NEXT edges for all stored years, so that separately imported years are linked too."""
    year_starts = vertices["Year"].select(
        make_date("node_value", lit(1), lit(1)).alias("service_date")
    )
    years = vertices["Year"].select(col("vertex_id").alias("year"))
    edges = build.build_calendar_graph(build_time_tree(year_starts)).edges
    for endpoint_col in ("src_id", "dst_id"):
        year_matches = substring(endpoint_col, 1, 4) == col("year")
        edges = {
            name: df.join(years, year_matches, "left_semi")
            for name, df in edges.items()
        }
    return edges


class EdgeFamily(NamedTuple):
    """Edge types that are built together, and the vertex ``labels`` that they connect."""

    build: Callable[[Datasets, build.Tables], build.Tables]
    labels: tuple[str, ...]


CALENDAR = EdgeFamily(calendar_edges, ("Year", "Month", "Day", "Hour"))
NETWORK = EdgeFamily(
    network_edges, ("Day", "Line", "Direction", "BusStop", "Schedule", "Vehicle")
)
EVENTS = EdgeFamily(event_edges, ("Hour", "Line", "Vehicle", "BusStop", "StopEvent"))

# Upstream datasets shared by multiple graph tables.
SHARED_DATASETS = ("stop_events", "line_stops", "route_endpoints")


def import_vertices(
    data: Datasets, store: GraphStore, labels: Container[str] | None = None
) -> Graph:
    """Merge the vertices of ``data``, optionally filtered by ``labels``, into the store and return their tables."""
    vertices = {
        label: df
        for label, df in build_core_vertices(data).items()
        if labels is None or label in labels
    }
    return store.merge(Graph(vertices))


def import_graph(
    data: Datasets,
    store: GraphStore,
    families: Sequence[EdgeFamily] = (CALENDAR, NETWORK, EVENTS),
) -> Graph:
    """Merge the days in ``data`` into the store: first the vertices that ``families`` connect, then their edges.

    An edge is deferred until both of its endpoints are stored, and the result is checked for dangling edges.
    Reimporting a day is idempotent. Returns the stored tables covered by the import.
    """
    labels = {"BusStop", *(label for family in families for label in family.labels)}
    vertices = import_vertices(data, store, labels).vertices
    data.use("stop_registry", vertices["BusStop"].select(*data.stop_registry.columns))
    if NETWORK in families:
        _merge_network_history(data, f"{store.root}/sightings")
    edges = {
        name: df
        for family in families
        for name, df in family.build(data, vertices).items()
    }
    return _validate_edge_endpoints(
        Graph(vertices, store.merge(Graph(edges=edges)).edges), data
    )


def import_map(data: Datasets, store: GraphStore) -> Graph:
    """Merge zones, places, companies and categories into the store, along with the zone and proximity edges."""
    vertices = (
        build.build_entity_vertices(
            BusStop=data.stop_registry, StopEvent=data.stop_events
        )
        | build.build_zone_vertices(data.parsed_zones)
        | build.build_place_vertices(data.located_places)
        | build.build_dimension_vertices(
            lines.extract_dimensions(data.feed("itinerary_sections"))
        )
    )
    vertices = store.merge(Graph(vertices)).vertices
    data.use("stop_registry", vertices["BusStop"].select(*data.stop_registry.columns))
    stop_edges = build.build_zone_edges("BusStop", data.stop_zones)
    place_edges = build.build_zone_edges("Place", data.located_places)
    edges = {
        name: df.unionByName(place_edges[name]) for name, df in stop_edges.items()
    } | build.build_proximity_edges(
        places.link_terminals(data.stop_registry, data.table("places")),
        data.walk_edges,
        visits.build_stops_at_edges(data.stop_events, data.stop_registry),
    )
    return _validate_edge_endpoints(
        Graph(vertices, store.merge(Graph(edges=edges)).edges), data
    )


def export_graph(graph: Graph, folder: str, gzip_days: bool = True) -> Graph:
    """Export one folder of CSV files with headers per label and edge type, and return the graph read back from them.

    Daily tables are partitioned by date and, if ``gzip_days`` is set, written as small ``.csv.gz`` part files.
    ``vertex_csv`` and ``edge_csv`` are first overwritten with a manifest of their datasets, which clears any
    previous export. Other contents of ``folder`` are left unchanged.
    """
    tables = graph.tables()
    spark = tables[0].rows.sparkSession
    for kind, subfolder in EXPORT_FOLDERS.items():
        names = lit([table.name for table in tables if table.kind == kind]).cast(
            "array<string>"
        )
        manifest_df = spark.range(1, numPartitions=1).select(
            explode(names).alias("dataset")
        )
        write_csv(manifest_df, f"{folder}/{subfolder}", keep_other_partitions=False)

    def export_table(table: GraphTable) -> GraphTable:
        path = f"{folder}/{EXPORT_FOLDERS[table.kind]}/{table.name}"
        gzip = gzip_days and bool(table.partitions)
        write_csv(
            table.rows,
            path,
            partition_by=table.partitions,
            keep_other_partitions=False,
            gzip=gzip,
        )
        return table._replace(
            rows=read_csv(spark, path, table.rows.schema).select(*table.rows.columns)
        )

    return Graph.of(run_side_by_side(spark, export_table, tables))


def _with_table_name(df: DataFrame) -> DataFrame:
    """Replace the ``file`` column with the table ``kind`` and ``dataset`` name parsed from the path."""
    folder, name = (
        regexp_extract("file", _TABLE_FILE_PATTERN, group) for group in (1, 2)
    )
    kind = when(folder == FOLDERS["vertex"], "vertex").otherwise("edge")
    return df.withColumns({"kind": kind, "dataset": name}).drop("file")


def _merge_network_history(data: Datasets, folder: str) -> None:
    """Merge in network records from earlier imports, since coordinates for their stops may arrive late."""
    data.use(
        "next_stop_edges",
        merge_next_stop_edges(
            data.active_segments, data.stop_registry, f"{folder}/segments"
        ),
    )
    for name in ("direction_ends", "direction_stops"):
        df = getattr(data, name)
        table = SnapshotTable(df.sparkSession, f"{folder}/{name}")
        table.upsert(df, DataFrame.distinct)
        data.use(name, table.read())


def _validate_edge_endpoints(graph: Graph, data: Datasets) -> Graph:
    """Check for dangling edges, reading only the imported partitions of the daily tables."""
    imported = [
        t._replace(rows=t.rows.filter(data.in_range)) if t.partitions else t
        for t in graph.tables()
    ]
    require_no_dangling_edges(Graph.of(imported))
    return graph
