"""End-to-end query tests on a small synthetic town with hand-computed expected results."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from stopwise.operators import lines, rentals
from stopwise.plans.centrality.queries import visit_pagerank
from stopwise.plans.graph.queries import graph_map_edges, line_connections
from stopwise.plans.lines.queries import feed_dimensions, origin_successors
from stopwise.sources.schemas import TABLE_SCHEMAS
from tests.comparing import sorted_tuples

# Stops lie on one meridian, 1,112 m apart. Line 1 runs a, b, c and back to a; line 2 runs c, a; line 3 runs a, b.
LATS = {"a": "1.00", "b": "1.01", "c": "1.02"}
ROUTES = [
    ("1", "out", "abc"),
    ("1", "back", "ca"),
    ("2", "out", "ca"),
    ("3", "out", "ab"),
]
# Vehicle V1 has two stop events at a and one at b during its only scheduled trip.
PINGS = [
    ("1", "06:00", "a"),
    ("1", "06:01", "a"),
    ("1", "06:20", "b"),
    ("2", "07:00", "c"),
    ("3", "07:00", "b"),
]
CELL_EAST = math.sqrt(3) * 175 / 104_000
ROWS = {
    "bus_lines": [{"line_code": line} for line in "123"],
    "line_points": [
        {
            "line_code": line,
            "direction": direction,
            "seq": str(seq),
            "stop_id": stop,
            "stop_name": f"Stop {stop}",
        }
        | {"lat": LATS[stop], "lon": "1"}
        for line, direction, stops in ROUTES
        for seq, stop in enumerate(stops)
    ],
    "gps_pings": [
        {
            "line_code": line,
            "vehicle": f"V{line}",
            "ping_time": f"01/05/2019 {time}:00",
            "lat": LATS[stop],
            "lon": "1",
        }
        for line, time, stop in PINGS
    ],
    "vehicle_timetable": [
        {
            "line_code": "1",
            "vehicle": "V1",
            "block_code": "1",
            "stop_id": stop,
            "due_time": time,
        }
        for stop, time in (("a", "06:00"), ("c", "06:30"))
    ],
    "itinerary_sections": [
        {"company_code": "9", "company": name, "itinerary_id": "4"}
        for name in ("X", "X", "x")
    ],
    "zones": [
        {
            "zone_id": 5,
            "kind": "section",
            "zone_name": "S",
            "shape": "POLYGON((0 0, 2 0, 2 1.015, 0 1.015, 0 0))",
        }
    ],
    "places": [
        {"place_id": 7, "kind": "health_unit", "lat": "0.995", "lon": "1"},
        {
            "place_id": 8,
            "kind": "terminal",
            "lat": "1.02",
            "lon": "1",
            "stop_alias": "Stop c",
        },
    ],
    "map_points": [
        {"layer": "noise", "lon": q * CELL_EAST, "lat": 0.0} for q in (10, 10, 11, 13)
    ],
}


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("town")
    for name, rows in ROWS.items():
        schema = (
            StructType.fromDDL(TABLE_SCHEMAS[name])
            if isinstance(TABLE_SCHEMAS[name], str)
            else TABLE_SCHEMAS[name]
        )
        feed_rows = [row | {"file_name": "2019_05_01_feed.json"} for row in rows]
        pq.write_table(
            pa.Table.from_pylist(feed_rows, to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_feed_dimensions_keep_distinct_name_variants(spark, town):
    expected = [
        ("category", None, None),
        ("company", "9", "X"),
        ("company", "9", "x"),
        ("itinerary", "4", None),
    ]
    assert sorted_tuples(feed_dimensions(spark, town)) == expected


def test_origin_successors_include_next_stops_of_all_lines(spark, town):
    result_df = origin_successors(spark, town)
    assert sorted_tuples(
        result_df, "line_code", "origin_stop", "next_name", "edge_count", "on_own_route"
    ) == [
        ("1", "a", "Stop b", 2, True),
        ("1", "c", "Stop a", 2, True),
        ("2", "c", "Stop a", 2, True),
        ("3", "a", "Stop b", 2, True),
    ]


def test_line_connections_match_last_stops_to_origins(spark, town):
    expected = [
        ("1", "a", True, 1),
        ("1", "c", True, 1),
        ("2", "a", False, 2),
        ("3", "b", False, 0),
    ]
    assert sorted_tuples(line_connections(spark, town)) == expected


def test_visit_pagerank_propagates_rank_from_events_to_stops(spark, town):
    assert dict(sorted_tuples(visit_pagerank(spark, town))) == pytest.approx(
        {"a": 0.15 + 2 * 0.1275, "b": 0.15 + 0.1275}
    )


def test_map_edges_link_stops_to_zones_terminals_places_and_events(spark, town):
    edges = sorted_tuples(graph_map_edges(spark, town), "edge_type", "src_id", "dst_id")
    event_edges = [
        ("STOPS_AT", f"{line}|V{line}|2019-05-01 {time}:00", stop)
        for line, time, stop in PINGS
    ]
    section_edges = [("IS_IN_SECTION", src_id, "5") for src_id in "7ab"]
    assert edges == [
        *section_edges,
        ("IS_IN_TERMINAL", "c", "8"),
        *event_edges,
        ("WALK", "a", "7"),
        ("WALK", "b", "7"),
    ]


def test_round_trip_share_handles_null_user_types_and_stations(table):
    trips = [
        ("A", 1, 1),
        ("A", 1, 2),
        ("A", None, None),
        ("A", 2, 3),
        ("B", 3, 3),
        (None, 4, 4),
    ]
    shares_df = rentals.compute_round_trip_share(
        table("user_type string, from_station_id long, to_station_id long", trips)
    )
    assert sorted_tuples(shares_df) == [
        ("A", 4, 1, 0.25, 6, 3, 0.5),
        ("B", 1, 1, 1.0, 6, 3, 0.5),
    ]


def test_finds_nearby_stops_across_antimeridian_and_poles(table):
    # A thousandth of a degree is 111 m along the equator or a meridian.
    stops = [
        ("west", 179.998, 0.0),
        ("east", -179.996, 0.0),
        ("north", -170.0, 89.999),
        ("south", 77.0, -89.996),
    ]
    edges = [("1", "west", "north"), ("2", "west", "south"), ("3", "east", "south")]
    points_df = table(
        "lon double, lat double",
        [(-180.0, 0.0), (0.0, -90.0), (0.0, 0.0), (10.0, 89.998), (179.999, 0.0)],
    )
    registry_df = table(
        "stop_id string, lon double, lat double", [*stops, ("unserved", 0.0, 0.0)]
    )
    nearby_df = lines.find_nearby_served_stops(
        points_df,
        table("line_code string, from_stop string, to_stop string", edges),
        registry_df,
    )
    assert sorted_tuples(
        lines.summarize_nearby_transit(points_df, nearby_df),
        "lon",
        "lat",
        "stop_ids",
        "line_codes",
        "nearest_km",
    ) == [
        (-180.0, 0.0, ["east", "west"], ["1", "2", "3"], 0.22),
        (0.0, -90.0, ["south"], ["2", "3"], 0.44),
        (0.0, 0.0, [], [], None),
        (10.0, 89.998, ["north"], ["1"], 0.33),
        (179.999, 0.0, ["west"], ["1", "2"], 0.11),
    ]
