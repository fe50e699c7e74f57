"""Test edge building, hub ranking and missing-edge detection on small graphs against hand-computed results."""

from datetime import date, datetime

import pytest
from stopwise.operators.graph import build, model, rank, snapshots
from tests.comparing import sorted_tuples

DAY = date(2019, 5, 1)
NEXT_YEAR = date(2020, 5, 6)
ROUTE_SCHEMA = "service_date date, line_code string, direction string"
VISIT_SCHEMA = f"{ROUTE_SCHEMA}, vehicle string, stop_id string, hour_of_day int, ts timestamp_ntz, lat double, lon double"


def at(hour, minute=0):
    return datetime(2019, 5, 1, hour, minute)


def ends(edges):
    return {
        edge_type: sorted_tuples(df, "src_id", "dst_id")
        for edge_type, df in edges.items()
    }


@pytest.fixture(scope="module")
def vertices(table):
    """Build vertex tables by label, omitting stop x and vehicle X, which some tests reference."""
    ids_by_label = {
        "Line": ["1", "2"],
        "Direction": ["1|out", "1|in"],
        "BusStop": ["a", "b", "1"],
        "Vehicle": ["V"],
    }
    schema = "vertex_id string, first_date date, caption string"
    return {
        label: table(schema, [(vertex_id, DAY, None) for vertex_id in ids])
        for label, ids in ids_by_label.items()
    }


@pytest.fixture(scope="module")
def direction_edges(table, vertices):
    endpoints = [
        (DAY, "1", "out", "a", "b"),
        (NEXT_YEAR, "1", "out", "a", "x"),
        (DAY, "1", "in", "x", "a"),
    ]
    return build.build_direction_edges(
        table(
            f"{ROUTE_SCHEMA}, origin_stop string, destination_stop string", endpoints
        ),
        table(
            f"{ROUTE_SCHEMA}, stop_id string",
            [(DAY, "1", "out", stop) for stop in "aabx"],
        ),
        vertices,
    )


@pytest.fixture(scope="module")
def registry(table):
    return table(
        "stop_id string, stop_name string",
        [("a", "Market"), ("b", "Park"), ("c", None)],
    )


@pytest.fixture(scope="module")
def next_stop(table):
    edges = [("a", "b", "2"), ("a", "b", "1"), ("c", "b", "1"), ("b", "c", "3")]
    return table("from_stop string, to_stop string, line_code string", edges)


def test_direction_edges_are_deduplicated_and_skip_unknown_stops(direction_edges):
    assert ends(direction_edges) == {
        "HAS_TRIP": [("1", "1|in"), ("1", "1|out")],
        "STARTS_ON_POINT": [("1|out", "a")],
        "ENDS_ON_POINT": [("1|in", "a"), ("1|out", "b")],
        "HAS_BUS_STOP": [("1|out", "a"), ("1|out", "b")],
    }


def test_find_missing_edges_distinguishes_stop_and_line_with_same_id(
    vertices, direction_edges
):
    required_edges = {
        "Line": ["HAS_TRIP"],
        "Direction": ["STARTS_ON_POINT", "ENDS_ON_POINT"],
        "BusStop": ["HAS_TRIP"],
    }
    missing_edges = model.find_missing_edges(
        model.Graph(vertices, direction_edges), required_edges
    )
    assert sorted_tuples(missing_edges, "label", "vertex_id", "edge_type") == [
        *(("BusStop", stop, "HAS_TRIP") for stop in "1ab"),
        ("Direction", "1|in", "STARTS_ON_POINT"),
        ("Line", "2", "HAS_TRIP"),
    ]


def test_schedule_edges_link_directions_and_known_vehicles(table, vertices):
    schema = f"{ROUTE_SCHEMA}, vehicle string, block_code string, start_time string, start_stop string"
    trips = table(
        schema,
        [
            (DAY, "1", "out", "V", "7", "06:00", "a"),
            (DAY, "1", "in", "X", "8", "06:30", "b"),
        ],
    )
    early_id = "2019-05-01|1|out|V|7|06:00|a"
    late_id = "2019-05-01|1|in|X|8|06:30|b"
    assert ends(build.build_schedule_edges(trips, vertices)) == {
        "HAS_SCHEDULE_AT": [("1|in", late_id), ("1|out", early_id)],
        "HAS_VEHICLE_SCHEDULED": [(early_id, "V")],
    }


def test_event_stop_edges_keep_min_distance_per_direction(table, vertices):
    visits = [
        ("out", "a", 30.0),
        ("out", "a", 12.0),
        ("in", "a", 40.0),
        ("out", "x", 1.0),
    ]
    rows = [
        (DAY, "1", direction, "V", stop, 6, at(6), 1.0, 1.0, metres)
        for direction, stop, metres in visits
    ]
    moves = table(
        "service_date date, line_code string, vehicle string, start_ts timestamp_ntz, end_ts timestamp_ntz, "
        "seconds long, metres double, speed_kmh double",
        [(DAY, "1", "V", at(6), at(6, 1), 60, 500.0, 30.0)],
    )
    edges = build.build_event_stop_edges(
        table(f"{VISIT_SCHEMA}, distance_m double", rows), moves, vertices
    )
    event_id = "1|V|2019-05-01 06:00:00"
    assert sorted_tuples(
        edges["EVENT_STOP"], "src_id", "dst_id", "qualifier", "distance_m"
    ) == [
        (event_id, "a", "in", 40.0),
        (event_id, "a", "out", 12.0),
    ]
    assert sorted_tuples(edges["MOVED_TO"], "src_id", "dst_id", "seconds") == [
        (event_id, "1|V|2019-05-01 06:01:00", 60)
    ]


def test_vertex_counts_derive_calendar_node_year_from_id(table):
    schema = "vertex_id string, first_date date, caption string"
    lines = table(schema, [("1", DAY, None), ("2", DAY, None), ("3", NEXT_YEAR, None)])
    graph = model.Graph(
        {"Line": lines, "Day": table(schema, [("2020-05-06", None, None)])}
    )
    assert sorted_tuples(model.count_vertices_by_year(graph)) == [
        ("2019", "Line", 2),
        ("2019", "all", 2),
        ("2020", "Day", 1),
        ("2020", "Line", 1),
        ("2020", "all", 2),
        ("all", "Day", 1),
        ("all", "Line", 3),
        ("all", "all", 4),
    ]


def test_hourly_degree_sums_outgoing_weights_in_service_hours(table, registry):
    weights = [
        (5, "a", "b", 9),
        (6, "a", "b", 2),
        (6, "a", "c", 3),
        (6, "x", "a", 7),
        (23, "b", "c", 4),
    ]
    schema = "service_date date, hour_of_day int, from_stop string, to_stop string, weight long"
    assert sorted_tuples(
        snapshots.compute_hourly_degree(
            table(schema, [(DAY, *row) for row in weights]), registry
        )
    ) == [
        ("a", DAY, 6, "Market", 5),
        ("b", DAY, 23, "Park", 4),
    ]


def test_hubs_list_incoming_lines_and_ignore_float_error_in_ties(
    table, next_stop, registry
):
    ranks = table(
        "stop_id string, score double", [("a", 0.5), ("b", 2.0), ("c", 0.5 + 1e-13)]
    )
    hubs = snapshots.get_hub_lines(ranks, next_stop, registry, k=2)
    assert sorted_tuples(hubs, "hub_rank", "stop_id", "line_codes", "line_count") == [
        (1, "b", ["1", "2"], 2),
        (2, "a", [], 0),
    ]


def test_hub_report_counts_outgoing_lines_and_stop_events_per_peak(
    table, next_stop, registry
):
    events = [
        ("out", "V", 7),
        ("in", "V", 7),
        ("out", "V", 9),
        ("out", "W", 9),
        ("out", "Z", 10),
    ]
    visits = table(
        VISIT_SCHEMA,
        [
            (DAY, "1", direction, vehicle, "a", hour, at(hour), 1.0, 1.0)
            for direction, vehicle, hour in events
        ],
    )
    scores = [
        ("morning", "a", 2.0),
        ("morning", "b", 1.0),
        ("midday", "b", 3.0),
        ("midday", "a", 1.0),
    ]
    ranks = table("peak string, stop_id string, score double", scores)
    report = snapshots.build_hub_report(
        ranks, snapshots.filter_peak_hours(visits), next_stop, registry, ["peak"], k=1
    )
    assert sorted_tuples(report) == [
        ("midday", "b", 1, "Park", 3.0, 1, 0, 0),
        ("morning", "a", 1, "Market", 2.0, 2, 2, 3),
    ]


def test_slices_with_shared_vertex_ids_are_ranked_independently(table):
    rows = [(6, "a", "b", 3), (6, "a", "c", 1), (7, "b", "a", 5)]
    ranked = rank.temporal_pagerank(
        table("hour int, src string, dst string, weight long", rows), ["hour"], 2, 0.5
    )
    assert sorted_tuples(ranked) == [
        (6, "a", 0.5),
        (6, "b", 0.6875),
        (6, "c", 0.5625),
        (7, "a", 0.75),
        (7, "b", 0.5),
    ]


def test_pagerank_iterations_avoid_sorts_and_reuse_edge_shuffle(spark, table, tmp_path):
    table(
        "node long, receiver long, share double", [(0, 1, 1.0), (1, 0, 1.0)]
    ).write.parquet(str(tmp_path / "links"))
    edges = spark.read.parquet(str(tmp_path / "links"))
    scores = table("node long, score double", [(0, 0.5), (1, 0.5)])
    for _ in range(4):
        scores = rank.propagate_scores(scores, edges, 0.5)
    assert sorted_tuples(scores) == [(0, 0.96875), (1, 0.96875)]
    plan = (
        scores._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert "Sort" not in plan and "Broadcast" not in plan
    assert plan.count("FileScan") == 1
