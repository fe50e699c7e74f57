"""Test job shuffle and output volumes, in bytes and rows, on a synthetic fleet."""

import gzip
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, format_string, lit

from stopwise.datasets import TRIP_DEPENDENCIES, Datasets
from stopwise.jobs import graph_store
from stopwise.jobs.graph_store import GraphStore
from stopwise.operators import spatial
from stopwise.operators.graph import build, model, paths
from stopwise.operators.graph.model import Graph
from stopwise.plans.graph.queries import position_chain
from stopwise.sources.parquet import read_days, write_compacted, write_partitioned
from stopwise.workspace import materialize
from tests.comparing import sorted_tuples

VEHICLES, PINGS = 4, 40_000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write one GPS ping per second for vehicles moving slowly enough that every ping is a stop event."""
    path = tmp_path_factory.mktemp("fleet")
    second = col("id") % (PINGS // VEHICLES)
    time_parts = floor(second / 3600), floor(second / 60) % 60, second % 60
    spark.range(PINGS, numPartitions=2).select(
        lit("A").alias("line_code"),
        floor(col("id") * VEHICLES / PINGS).cast("string").alias("vehicle"),
        format_string("1.%06d", second).alias("lat"),
        format_string("2.%06d", second).alias("lon"),
        format_string("01/05/2019 %02d:%02d:%02d", *time_parts).alias("ping_time"),
        lit("2019_05_01_veiculos.json").alias("file_name"),
    ).write.parquet(str(path / "gps_pings.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def events(spark, folder):
    return materialize(Datasets.in_folder(spark, folder).stop_events)


@pytest.fixture(scope="module")
def graph(events):
    vertices = build.build_entity_vertices(Vehicle=events, StopEvent=events)
    edges = {
        "STOPPED_AT": build.build_edge_table(
            events, build.vertex("Vehicle"), build.vertex("StopEvent")
        )
    }
    return Graph.of(
        [
            table._replace(rows=materialize(table.rows))
            for table in Graph(vertices, edges).tables()
        ]
    )


def count_full_shuffles(stages):
    return sum(stage.shuffleWriteRecords() > PINGS / 2 for stage in stages)


def output_bytes_per_ping(stages):
    return sum(stage.outputBytes() for stage in stages) / PINGS


def shuffle_bytes_per_ping(stages):
    return sum(stage.shuffleWriteBytes() for stage in stages) / PINGS


def test_partitioned_write_avoids_full_shuffle(spark, events, stages_of, tmp_path):
    assert (
        count_full_shuffles(stages_of(lambda: write_partitioned(events, str(tmp_path))))
        == 0
    )
    assert read_days(spark, str(tmp_path)).count() == PINGS


def test_position_chain_shuffles_only_raw_pings(spark, folder, stages_of, tmp_path):
    assert (
        shuffle_bytes_per_ping(
            stages_of(lambda: position_chain(spark, folder, str(tmp_path)))
        )
        < 60
    )
    row_counts = sorted_tuples(
        GraphStore(spark, str(tmp_path)).sizes(), "dataset", "row_count"
    )
    assert row_counts == [("MOVES_TO", PINGS - VEHICLES), ("Position", PINGS)]


def test_daily_tables_are_exported_as_compressed_parts_with_headers(
    graph, stages_of, tmp_path
):
    stages = stages_of(lambda: graph_store.export_graph(graph, str(tmp_path)))
    assert count_full_shuffles(stages) == 0 and output_bytes_per_ping(stages) < 40
    parts = [
        gzip.decompress(part.read_bytes()).splitlines()
        for part in tmp_path.glob("edge_csv/*/*/*.csv.gz")
    ]
    assert {lines[0].decode() for lines in parts} == {",".join(model.EDGE_COLUMNS)}
    assert sum(len(lines) - 1 for lines in parts) == PINGS


def test_write_after_detach_delete_avoids_full_shuffle(
    spark, graph, stages_of, tmp_path
):
    store = GraphStore(spark, str(tmp_path))
    assert (
        count_full_shuffles(
            stages_of(lambda: store.replace(model.detach_delete(graph, "Vehicle")))
        )
        == 0
    )
    assert sorted_tuples(store.sizes(), "dataset", "row_count") == [
        ("StopEvent", PINGS)
    ]


def test_event_edge_shuffle_stays_small_with_many_partitions(
    events, configure, stages_of
):
    configure({"spark.sql.shuffle.partitions": "1000"})
    edges_df = build.build_edge_table(
        events, build.vertex("Vehicle"), build.vertex("StopEvent")
    )
    assert shuffle_bytes_per_ping(stages_of(edges_df.toArrow)) < 12


def test_compaction_to_fixed_file_count_avoids_full_shuffle(
    spark, events, stages_of, tmp_path
):
    assert (
        count_full_shuffles(
            stages_of(lambda: write_compacted(events, str(tmp_path), files=1))
        )
        == 0
    )
    assert (
        len(list(tmp_path.glob("*.parquet"))) == 1
        and spark.read.parquet(str(tmp_path)).count() == PINGS
    )


def test_earliest_arrival_iterations_do_not_reshuffle_all_visits(
    table, configure, stages_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    day = date(2019, 5, 1)
    dwell_seconds = PINGS // (2 * VEHICLES)
    timestamps = [
        datetime(2019, 5, 1, 7) + timedelta(seconds=second) for second in range(PINGS)
    ]
    # Each vehicle dwells at two consecutive stops; the second is the transfer point to the next vehicle.
    rows = [
        (str(i // (2 * dwell_seconds)), "A", day, (i // dwell_seconds + 1) // 2, ts)
        for i, ts in enumerate(timestamps)
    ]
    visits_df = table(
        "vehicle string, line_code string, service_date date, stop_id long, ts timestamp_ntz",
        rows,
    )
    origin_df = table(
        "service_date date, stop_id long, arrival_ts timestamp_ntz",
        [(day, 0, timestamps[0])],
    )
    actual = []
    stages = stages_of(
        lambda: actual.extend(
            sorted_tuples(
                paths.compute_earliest_arrivals(visits_df, origin_df),
                "stop_id",
                "arrival_ts",
            )
        )
    )
    assert actual == [
        (stop, timestamps[max(0, 2 * stop - 1) * dwell_seconds])
        for stop in range(VEHICLES + 1)
    ]
    assert count_full_shuffles(stages) == 0


def test_dangling_edge_check_does_not_collect_ids_to_driver(graph, stages_of):
    stages = stages_of(lambda: model.require_no_dangling_edges(graph))
    assert sum(stage.resultSize() for stage in stages) < 3 * PINGS


def test_rebuilding_trips_does_not_write_pings_to_disk(spark, folder, stages_of):
    datasets = Datasets.in_folder(spark, folder, keep=TRIP_DEPENDENCIES)
    assert (
        output_bytes_per_ping(stages_of(lambda: datasets.moved_to_edges.count())) == 0
    )


def test_distance_join_does_not_shuffle_projected_coordinates(
    events, table, configure, stages_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    centres_df = table("centre_lon double, centre_lat double", [(2.0, 1.0)])
    joined_df = spatial.distance_join(
        events.select("lon", "lat"), centres_df, 5_000.0, split_crowded=False
    )
    assert (
        shuffle_bytes_per_ping(stages_of(joined_df.toArrow)) < 25
        and joined_df.count() == PINGS
    )


def test_dangling_edge_check_aggregates_events_by_hour_before_shuffle(graph, stages_of):
    missing_id, actual = "A|0|2019-05-01 00:12:34", []
    vertices = graph.vertices | {
        "StopEvent": graph.vertices["StopEvent"].filter(col("vertex_id") != missing_id)
    }
    stages = stages_of(
        lambda: actual.extend(
            sorted_tuples(model.find_dangling_endpoints(Graph(vertices, graph.edges)))
        )
    )
    assert actual == [("StopEvent", missing_id)] and count_full_shuffles(stages) == 0
