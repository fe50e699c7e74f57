"""Tests for reports on small inputs with hand-computed expected results."""

from datetime import date, datetime

import pytest
from stopwise.operators import fleet, history, lines, places, timetable, traffic
from stopwise.operators.graph import paths
from stopwise.operators.zones import parse_zones
from tests.comparing import sorted_tuples

DAYS = [date(2019, 5, day) for day in (1, 2, 9, 10)]
DAY = DAYS[0]
SECTIONS_SCHEMA = "service_date date, line_code string, company_code string, company string, category_code string, category string"
STAYS_SCHEMA = (
    "service_date date, line_code string, direction string, vehicle string, stop_id string, "
    "ts timestamp_ntz, left_ts timestamp_ntz"
)


def at(hour, minute=0, second=0):
    return datetime(2019, 5, 1, hour, minute, second)


def test_mean_speeds_round_half_to_even(table):
    speeds = [
        (6, "A", 12.0, 0.0),
        (6, "B", 13.0, 0.0),
        (7, "A", 13.5, 0.0),
        (7, "A", None, 0.0),
        (7, "C", 90.0, 1.0),
    ]
    moves_df = table(
        "service_date date, start_ts timestamp_ntz, vehicle string, speed_kmh double, "
        "start_lon double, start_lat double",
        [
            (DAY, at(hour), vehicle, speed, lon, 0.0)
            for hour, vehicle, speed, lon in speeds
        ],
    )
    result_df = fleet.area_traffic(
        moves_df, table("place int, lon double, lat double", [(1, 0.01, 0.0)]), "place"
    )
    assert sorted_tuples(
        result_df, "hour_of_day", "moves", "vehicles", "mean_speed_kmh", "day_vehicles"
    ) == [
        (6, 2, 2, 12, 2),
        (7, 2, 1, 14, 2),
    ]


def test_lines_are_counted_under_each_company_name_variant(table):
    rows = [
        ("1", "7", "Sol"),
        ("2", "7", "SOL"),
        ("2", "8", "Sol"),
        ("3", "8", None),
        ("4", "9", ""),
    ]
    sections_df = table(SECTIONS_SCHEMA, [(DAY, *row, "c", "Local") for row in rows])
    assert sorted_tuples(
        lines.count_lines_per_company(sections_df), "company", "line_count"
    ) == [("SOL", 2), ("Sol", 3)]
    lines_df = table(
        "service_date date, line_code string",
        [(DAY, "1"), (DAY, "1"), (DAY, "3"), (DAYS[1], "2")],
    )
    by_category_df = lines.count_lines_per_company_category(sections_df, lines_df)
    assert sorted_tuples(by_category_df, "company", "line_count") == [
        ("SOL", 1),
        ("Sol", 2),
    ]


def test_stops_per_line_counts_distinct_stops_and_uses_min_line_name(table):
    points_df = table(
        "service_date date, line_code string, stop_id string",
        [(DAY, "1", s) for s in ("a", "a", "b", "")],
    )
    lines_df = table(
        "service_date date, line_code string, line_name string",
        [(DAY, "1", "Z"), (DAY, "1", "A")],
    )
    assert sorted_tuples(
        lines.count_stops_per_line(points_df, lines_df), "line_name", "stop_count"
    ) == [("A", 2)]


def test_fleet_summary_counts_vehicles_and_averages_speeds(table):
    tracks_df = table(
        "service_date date, line_code string, vehicle string",
        [(DAY, "1", "A"), (DAY, "2", "A"), (DAY, "2", "B")],
    )
    moves_df = table(
        "service_date date, vehicle string, speed_kmh double",
        [(DAY, "A", 10.0), (DAY, "A", 30.0)],
    )
    assert sorted_tuples(fleet.summarize_fleet(tracks_df, moves_df)) == [
        (DAY, 2, 1, 20.0)
    ]
    assert sorted_tuples(
        fleet.count_vehicles_per_line(tracks_df), "line_code", "vehicles"
    ) == [("1", 1), ("2", 2)]


def test_last_leg_of_block_has_null_end(table):
    stop_times = [
        ("07:10", ""),
        ("06:50", "a"),
        ("07:10", "b"),
        ("06:50", "a"),
        ("24:10", "c"),
    ]
    timetable_df = table(
        "service_date date, line_code string, block_code string, vehicle string, due_time string, stop_id string",
        [(DAY, "1", "x", "V", *stop_time) for stop_time in stop_times],
    )
    legs_df = timetable.number_legs(timetable.build_timetable_legs(timetable_df))
    assert sorted_tuples(
        legs_df, "leg_no", "start_stop", "end_time", "end_stop", "minutes"
    ) == [
        (1, "a", "07:10", "b", 20),
        (2, "b", "07:10", None, 0),
        (3, None, None, None, None),
    ]


def test_segment_travel_time_spans_departure_to_next_arrival(table):
    stays = [(vehicle, "a", at(6, 58), at(6, 59)) for vehicle in "ABC"]
    stays += [
        (vehicle, "b", at(7, minute), at(7, 30))
        for vehicle, minute in zip("ABC", (0, 1, 5), strict=True)
    ]
    segments_df = table(
        "service_date date, line_code string, direction string, from_stop string, to_stop string",
        [(DAY, "1", "out", "a", "b")],
    )
    result_df = traffic.segment_travel_times(
        table(STAYS_SCHEMA, [(DAY, "1", "out", *stay) for stay in stays]), segments_df
    )
    assert sorted_tuples(result_df) == [(DAY, 6, "a", "b", 3, 60, 180.0, 360, 120.0)]


def test_nearest_place_by_time_is_computed_per_hour(table):
    chain = [(6, f"s{n}", f"s{n + 1}", 1.5) for n in range(9)]
    rides_df = table(
        "hour int, from_stop string, to_stop string, seconds double",
        [*chain, (7, "s0", "s1", 1.0)],
    )
    walks_df = table(
        "stop_id string, place_id long, metres double",
        [("s0", 1, 1000.0), ("s9", 3, 100.0), ("s9", 2, 100.3)],
    )
    assert sorted_tuples(
        paths.find_nearest_places_by_time(rides_df, walks_df, ["hour"]).filter(
            "stop_id < 's2'"
        )
    ) == [
        (6, "s0", 2, 85.5, 720),
        (6, "s1", 2, 84.0, None),
        (7, "s0", 1, 720.0, 720),
        (7, "s1", None, None, None),
    ]


def test_history_closes_version_when_entity_is_changed_or_removed(table):
    names = [
        ("1", 0, "A"),
        ("1", 1, "A"),
        ("1", 1, "A"),
        ("1", 2, "A"),
        ("1", 2, "a"),
        ("2", 0, None),
        ("2", 3, None),
    ]
    lines_df = table(
        "service_date date, line_code string, line_name string, category string, color string, card_only string",
        [(DAYS[day], line, name, None, None, None) for line, day, name in names],
    )
    point_rows = [(0, "1", "1.5"), (3, "2", "1.50")]
    points_df = table(
        "service_date date, line_code string, direction string, seq string, stop_id string, "
        "stop_name string, stop_type string, lat string, lon string",
        [
            (DAYS[day], "1", "out", seq, "s", "S", None, lat, "2")
            for day, seq, lat in point_rows
        ],
    )
    assert sorted_tuples(
        history.network_history(lines_df, points_df).drop("state")
    ) == [
        ("direction", "1", "out", 1, DAYS[0], DAYS[0], "changed"),
        ("direction", "1", "out", 2, DAYS[3], DAYS[3], None),
        ("line", "1", "", 1, DAYS[0], DAYS[1], "changed"),
        ("line", "1", "", 2, DAYS[2], DAYS[2], "removed"),
        ("line", "2", "", 1, DAYS[0], DAYS[0], "removed"),
        ("line", "2", "", 2, DAYS[3], DAYS[3], None),
        ("stop", "s", "", 1, DAYS[0], DAYS[3], None),
    ]


def test_distance_matrix_spreads_skewed_zone_across_partitions(table):
    stops_df = table(
        "stop_id int, zone int, lon double, lat double",
        [(n, max(0, n - 999), 0.0, 0.0) for n in range(3000)],
    )
    places_df = table(
        "place_id int, zone int, lon double, lat double",
        [(1, 0, 0.0, 0.01), (2, 0, 0.0, 0.02), (3, 5, 0.0, 0.0)],
    )
    pairs = (
        places.build_distance_matrix(stops_df, places_df, "zone")
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row[:2] for row in pairs) == [
        *((place, n) for place in (1, 2) for n in range(1000)),
        (3, 1004),
    ]
    assert max(row.metres for row in pairs) == pytest.approx(2223.9, abs=0.1)
    assert len({row.task for row in pairs if row.zone == 0}) >= 3
