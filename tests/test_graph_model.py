from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from stopwise.datasets import Datasets
from stopwise.jobs.graph_store import (
    SHARED_DATASETS,
    GraphStore,
    export_graph,
    import_graph,
)
from stopwise.operators.graph import build, model
from stopwise.operators.graph.calendar import build_time_tree
from stopwise.operators.graph.model import Graph, Hop
from tests.comparing import assert_same_rows, sorted_tuples


@pytest.fixture
def small_graph(table):
    """Build a graph of lines 1 and 2 and vehicles 1 and 7. A line and a vehicle share ID 1."""
    df = table(
        "line_code string, vehicle string", [("1", "1"), ("1", "7"), ("2", "unknown")]
    )
    vertices = {
        "Line": build.build_vertex_table("Line", df),
        "Vehicle": build.build_vertex_table(
            "Vehicle", df.filter(col("vehicle") != "unknown")
        ),
    }
    return Graph(
        vertices,
        {
            "HAS_VEHICLE": build.build_edge_table(
                df, build.vertex("Line"), build.vertex("Vehicle"), vertices
            )
        },
    )


def test_time_tree_includes_leap_days_and_links_across_parents(table):
    tree = build_time_tree(
        table("service_date date", [(date(2019, 5, 2),), (date(2020, 1, 1),)])
    )
    nodes = {row.node_id: row for row in tree.collect()}
    assert len(nodes) == 2 + 24 + 731 + 17_544
    assert nodes["2020-02-29"][2:] == (29, "2020-02", "2020-03-01")
    assert nodes["2019-12-31 23"].next_id == "2020-01-01 00"
    assert nodes["2020"][2:] == (2020, None, None)


def test_time_tree_supports_minute_granularity(table):
    minutes = build_time_tree(
        table("service_date date", [(date(2018, 1, 1),)]), "Minute"
    ).filter(col("label") == "Minute")
    last_minute = minutes.filter(col("node_id") == "2018-11-04 00:59")
    assert sorted_tuples(last_minute) == [
        ("2018-11-04 00:59", "Minute", 59, "2018-11-04 00", "2018-11-04 01:00")
    ]


def test_time_edges_use_second_granularity_when_available(table, small_graph):
    ts = datetime(2019, 5, 2, 6, 7, 8)
    events = table(
        "service_date date, line_code string, vehicle string, ts timestamp_ntz",
        [(ts.date(), "1", "7", ts)],
    )
    time_vertices = table("vertex_id string", [("2019-05-02 06",), (str(ts),)])
    edges = build.build_time_edges(
        events, small_graph.vertices | {"Hour": time_vertices, "Second": time_vertices}
    )
    assert sorted_tuples(edges["HAPPENED_AT"], "src_id", "dst_id") == [
        (f"1|7|{ts}", str(ts))
    ]


def test_dangling_edges_are_dropped_or_fail_validation(small_graph):
    assert sorted_tuples(small_graph.all_edges(), "src_id", "dst_id") == [
        ("1", "1"),
        ("1", "7"),
    ]
    model.require_no_dangling_edges(small_graph)
    with pytest.raises(ValueError, match="dangle"):
        model.require_no_dangling_edges(
            Graph({"Line": small_graph.vertices["Line"]}, small_graph.edges)
        )


def test_detach_delete_keeps_same_id_under_other_labels(small_graph):
    assert sorted_tuples(
        model.count_table_rows(model.detach_delete(small_graph, label="Vehicle"))
    ) == [("vertex", "Line", 2)]
    assert (
        model.detach_delete(small_graph, edge_type="HAS_VEHICLE").all_vertices().count()
        == 4
    )
    with pytest.raises(ValueError, match="not among"):
        model.detach_delete(small_graph, label="Vehicles")


def test_store_delete_rewrites_only_affected_tables(spark, small_graph, tmp_path):
    store = GraphStore(spark, str(tmp_path))
    line_files = store.merge(small_graph).vertices["Line"].inputFiles()
    remaining = store.detach_delete(label="Vehicle")
    assert sorted_tuples(model.count_table_rows(remaining)) == [("vertex", "Line", 2)]
    assert remaining.vertices["Line"].inputFiles() == line_files


def test_expand_traverses_edges_in_both_directions(small_graph):
    hops = [
        Hop("HAS_VEHICLE", backward=True),
        Hop("HAS_VEHICLE", where=col("dst_id") != "7"),
    ]
    matches = model.expand(small_graph, "Vehicle", hops, where=col("vertex_id") == "7")
    assert sorted_tuples(matches, "id_0", "id_1", "id_2") == [("7", "1", "1")]
    assert model.expand(small_graph, "Vehicle", ["HAS_VEHICLE"]).isEmpty()


def test_filters_vertices_by_edge_existence(small_graph):
    assert sorted_tuples(
        model.filter_by_edge(small_graph, "Line", "HAS_VEHICLE"), "vertex_id"
    ) == [("1",)]
    assert sorted_tuples(
        model.filter_by_edge(small_graph, "Line", "HAS_VEHICLE", exists=False),
        "vertex_id",
    ) == [("2",)]


def test_merge_does_not_update_existing_vertices(spark, table, tmp_path):
    def build_graph(*rows):
        lines = table("line_code string, line_name string", rows)
        return Graph(
            {
                "Line": build.build_vertex_table(
                    "Line", lines, ["line_name"], "line_name"
                )
            }
        )

    first = build_graph(("1", "old"))
    second = build_graph(("1", "changed"), ("2", "new"))
    store = GraphStore(spark, str(tmp_path))
    store.merge(first)
    store.merge(second)
    for merged in (model.merge_graph(first, second), store.read()):
        assert sorted_tuples(merged.all_vertices(), "vertex_id", "caption") == [
            ("1", "old"),
            ("2", "new"),
        ]


def test_export_overwrites_previous_export_and_keeps_unrelated_files(
    small_graph, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    export_graph(small_graph, str(tmp_path))
    export_graph(Graph({"Line": small_graph.vertices["Line"]}), str(tmp_path))
    assert [path.name for path in tmp_path.glob("*/*") if path.is_dir()] == ["Line"]
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_overlapping_incremental_imports_build_full_graph(
    spark, awkward_dir, awkward_sql, tmp_path
):
    store = GraphStore(spark, str(tmp_path))
    for start, end in [(None, "2019-12-31"), ("2019-05-02", None)]:
        import_graph(
            Datasets.in_folder(spark, awkward_dir, start, end, SHARED_DATASETS), store
        )
    graph = store.read()
    assert_same_rows(graph.all_vertices(), awkward_sql.table("graph_vertices"))
    edges = graph.all_edges().collect()
    assert len(set(edges)) == len(edges)
    assert ("NEXT", "Hour", "2019-12-31 23", "Hour", "2020-01-01 00", "") in edges
    assert (
        graph.edges["MOVED_TO"].count() == awkward_sql.table("moved_to_edges").num_rows
    )
