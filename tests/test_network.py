from datetime import date

import pytest

from stopwise.operators import lines, network, timetable
from tests.comparing import sorted_tuples

DAY, NEXT_DAY = date(2019, 5, 2), date(2019, 5, 3)
POINTS_SCHEMA = (
    "service_date date, line_code string, direction string, seq string, stop_id string, stop_name string, "
    "stop_type string, lat string, lon string"
)
LINES_SCHEMA = "service_date date, line_code string, line_name string, category string, color string, card_only string"
CALLS_SCHEMA = "service_date date, line_code string, vehicle string, block_code string, stop_id string, due_time string"


@pytest.fixture
def daily_lines(table):
    listed_lines = table(
        LINES_SCHEMA,
        [
            (day, code, "name", None, "red", "N")
            for code in ("run", "idle")
            for day in (DAY, NEXT_DAY)
        ],
    )
    reporting_lines = table(
        "service_date date, line_code string",
        [(DAY, "run"), (NEXT_DAY, "run"), (DAY, "unlisted")],
    )
    return network.flag_active_lines(listed_lines, reporting_lines)


@pytest.fixture
def route(table):
    """Return a factory that builds one direction's route points from (seq, stop) tuples."""

    def build(*points, line="run"):
        return table(
            POINTS_SCHEMA,
            [
                (DAY, line, "out", seq, stop, stop, None, "1", "1")
                for seq, stop in points
            ],
        )

    return build


def test_inactive_line_has_segments_but_no_stops_or_endpoints(daily_lines, route):
    points = route(("1", "a"), ("2", "b"), line="idle")
    assert sorted_tuples(
        network.route_segments(points, daily_lines), "from_stop", "is_active"
    ) == [("a", False)]
    assert network.line_stops(points, daily_lines).isEmpty()
    assert network.route_endpoints(points, daily_lines).isEmpty()


def test_sequence_gap_breaks_route_but_preserves_endpoints(daily_lines, route):
    points = route(
        ("1", "a"), ("02", "b"), ("4", "c"), ("10", "d"), ("s/n", "e"), ("-1", "f")
    )
    assert sorted_tuples(
        network.route_segments(points, daily_lines), "from_stop", "to_stop"
    ) == [("a", "b")]
    assert sorted_tuples(
        network.route_endpoints(points, daily_lines), "origin_stop", "destination_stop"
    ) == [("a", "d")]
    assert network.route_paths(points, daily_lines).isEmpty()


def test_duplicate_sequence_number_branches_route(daily_lines, route):
    points = route(("1", "a"), ("1", "b"), ("1", "b"), ("2", "b"))
    assert sorted_tuples(
        network.route_segments(points, daily_lines), "from_stop", "to_stop"
    ) == [("a", "b"), ("b", "b")]
    assert sorted_tuples(
        network.route_segments(points, daily_lines, drop_loops=True), "from_stop"
    ) == [("a",)]
    assert sorted_tuples(
        network.route_endpoints(points, daily_lines), "origin_stop"
    ) == [("a",), ("b",)]
    assert sorted_tuples(
        network.route_paths(points, daily_lines), "step", "stop_id"
    ) == [(0, "a"), (0, "b"), (1, "b")]


def test_stop_registry_keeps_min_values_from_first_day_with_coordinates(
    table, daily_lines
):
    rows = [
        (DAY, None, "1"),
        (DAY, "Zed", "0.00001234"),
        (DAY, "Abe", "oops"),
        (NEXT_DAY, "Aaa", "3"),
    ]
    points = table(
        POINTS_SCHEMA,
        [
            (day, "run", "out", "1", "a", name, None, lat, "-2")
            for day, name, lat in rows
        ],
    )
    registry = network.stop_registry(network.line_stops(points, daily_lines))
    assert sorted_tuples(registry, "stop_name", "first_date", "wkt") == [
        ("Zed", DAY, "POINT(-2.0 0.00001234)")
    ]


@pytest.mark.parametrize(
    "calls, expected",
    [
        ([("a", "06:50"), ("c", "07:20"), ("c", "07:20")], [("06:50", "07:20")]),
        ([("a", "06:00"), ("b", "06:10"), ("c", "06:20")], []),
        ([("a", "06:00"), ("", "06:00"), ("c", "06:20")], []),
        ([("a", "06:00"), ("b", "6:10"), ("c", "06:20")], [("06:00", "06:20")]),
        ([("a", "23:50"), ("c", "00:20")], []),
    ],
    ids=["repeat", "timing point", "call without a stop", "malformed time", "midnight"],
)
def test_scheduled_trips_require_consecutive_stop_times_at_route_endpoints(
    table, daily_lines, route, calls, expected
):
    endpoints = network.route_endpoints(
        route(("1", "a"), ("2", "b"), ("3", "c")), daily_lines
    )
    legs = timetable.build_timetable_legs(
        table(
            CALLS_SCHEMA, [(DAY, "run", "V", "1", stop, time) for stop, time in calls]
        )
    )
    assert (
        sorted_tuples(
            timetable.scheduled_trips(legs, endpoints), "start_time", "end_time"
        )
        == expected
    )


def test_split_stop_name_preserves_whitespace(table):
    names = table(
        "stop_name string", [("Rua A, 1 - Centro - Sul",), ("Praça",), ("Rua-",)]
    )
    assert sorted_tuples(
        network.split_stop_name(names), "address", "neighbourhood"
    ) == [
        ("Praça", "Praça"),
        ("Rua", ""),
        ("Rua A, 1 ", " Centro "),
    ]


def test_lines_per_stop_filters_stops_by_line(table):
    edges = table(
        "line_code string, from_stop string, to_stop string",
        [("1", "a", "b"), ("2", "b", "a")],
    )
    registry = table(
        "stop_id string, stop_name string", [("a", "Alpha"), ("b", "Beta")]
    )
    assert sorted_tuples(lines.collect_lines_per_stop(edges, registry, ["1"])) == [
        ("Alpha", ["1", "2"], 2)
    ]
