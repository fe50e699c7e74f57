"""Test fleet, visit and line aggregations on small inputs against hand-computed results."""

from datetime import date, datetime

import pytest

from stopwise.operators import fleet, lines, traffic
from tests.comparing import sorted_tuples

DAY, NEXT_DAY = date(2019, 5, 1), date(2019, 5, 2)


@pytest.fixture(scope="module")
def visits(table):
    """Vehicle V has one stop event at stop a, matched to both directions. Vehicle W serves two lines."""
    rows = [
        ("1", "out", "V", "a", 6, 0),
        ("1", "in", "V", "a", 6, 0),
        ("1", "out", "V", "b", 6, 9),
    ]
    rows += [("1", "out", "W", "a", 6, 30), ("2", "out", "W", "b", 7, 0)]
    return table(
        "service_date date, line_code string, direction string, vehicle string, stop_id string, "
        "hour_of_day int, ts timestamp_ntz, lat double, lon double",
        [
            (DAY, *fields, hour, datetime(2019, 5, 1, hour, minute), 1.0, 1.0)
            for *fields, hour, minute in rows
        ],
    )


@pytest.fixture(scope="module")
def registry(table):
    """Stops b and c are separate platforms with the same stop name."""
    names = {"a": "Market", "b": "Park", "c": "Park", "d": None}
    return table(
        "stop_id string, stop_name string, lat double, lon double",
        [(*row, 1, 1) for row in names.items()],
    )


@pytest.fixture(scope="module")
def next_stop(table):
    edges = [
        ("1", "a", "b", 500),
        ("1", "a", "b", 500),
        ("1", "b", "a", 250),
        ("2", "a", "c", 750),
    ]
    return table(
        "line_code string, from_stop string, to_stop string, metres double",
        [*edges, ("2", "c", "d", 1000)],
    )


def test_hourly_direction_totals_sum_visits_across_stops(visits):
    counts_df = traffic.count_stop_visits_by_hour(visits)
    assert sorted_tuples(
        counts_df,
        "hour_of_day",
        "line_code",
        "direction",
        "stop_id",
        "visits",
        "direction_visits",
    ) == [
        (6, "1", "in", "a", 1, 1),
        (6, "1", "out", "a", 2, 3),
        (6, "1", "out", "b", 1, 3),
        (7, "2", "out", "b", 1, 1),
    ]


def test_stop_heat_map_counts_distinct_vehicles(visits, registry):
    assert sorted_tuples(
        traffic.build_stop_heat_map(visits, registry), "stop_name", "vehicles"
    ) == [("Market", 2), ("Park", 2)]


def test_route_activity_includes_other_lines_and_deduplicates_across_directions(
    table, visits
):
    stops = [(DAY, "1", "a", 0), (DAY, "1", "b", 1)]
    route_df = table(
        "service_date date, line_code string, stop_id string, step int", stops
    )
    actual = sorted_tuples(
        traffic.compute_route_activity(visits, route_df),
        "stop_id",
        "hour_of_day",
        "is_origin",
        "event_count",
    )
    assert actual == [("a", 6, True, 2), ("b", 6, False, 1), ("b", 7, False, 1)]


def test_vehicle_is_counted_on_each_line_it_serves(visits):
    assert sorted_tuples(
        fleet.count_vehicles_per_line(visits), "line_code", "vehicles"
    ) == [("1", 2), ("2", 1)]
    actual = sorted_tuples(
        fleet.count_stop_events(visits),
        "line_code",
        "vehicle",
        "event_count",
        "day_events",
    )
    assert actual == [("1", "V", 3, 5), ("1", "W", 1, 5), ("2", "W", 1, 5)]


def test_ping_counts_use_distinct_timestamps_on_listed_lines_only(table, visits):
    counts_df = fleet.count_pings_per_vehicle(
        visits, table("line_code string", [("1",), ("1",)])
    )
    assert sorted_tuples(counts_df, "line_code", "vehicle", "ping_times") == [
        ("1", "V", 2),
        ("1", "W", 1),
    ]


def test_vehicle_registry_includes_seen_and_scheduled_vehicles(table, visits):
    trips_df = table(
        "service_date date, vehicle string", [(NEXT_DAY, "W"), (NEXT_DAY, "X")]
    )
    actual = sorted_tuples(
        fleet.vehicle_registry(visits, trips_df),
        "vehicle",
        "was_seen",
        "was_scheduled",
        "first_date",
    )
    assert actual == [
        ("V", True, False, DAY),
        ("W", True, True, DAY),
        ("X", False, True, NEXT_DAY),
    ]


def test_shared_segments_are_matched_by_stop_name(next_stop, registry):
    actual = sorted_tuples(
        lines.shared_segments(next_stop, registry),
        "from_name",
        "to_name",
        "line_code",
        "line_count",
    )
    assert actual == [
        ("Market", "Park", "1", 2),
        ("Market", "Park", "2", 2),
        ("Park", "Market", "1", 1),
    ]


def test_distinct_length_deduplicates_segments_across_directions(next_stop):
    actual = sorted_tuples(
        lines.compute_line_length(next_stop),
        "line_code",
        "segments",
        "km",
        "distinct_segments",
        "distinct_km",
    )
    assert actual == [("1", 3, 1.25, 2, 0.75), ("2", 2, 1.75, 2, 1.75)]
