"""Tests for timetable, trace and stop operators on small inputs with hand-computed expected results."""

import math
from datetime import date, datetime

import pytest

from stopwise.operators import fleet, learning, pings, places, timetable, traffic
from stopwise.plans.fleet.queries import motion_by_hour
from tests.comparing import sorted_tuples

DAY = date(2019, 5, 1)
ROUTE_SCHEMA = "service_date date, line_code string, direction string"
PING_SCHEMA = "service_date date, line_code string, vehicle string, ts timestamp_ntz, lat double, lon double"
RAW_PING_SCHEMA = (
    "line_code string, vehicle string, lat string, lon string, ping_time string"
)
METRES_PER_DEGREE = 6_371_000 * math.pi / 180


def at(hour, minute=0, second=0):
    return datetime(2019, 5, 1, hour, minute, second)


@pytest.fixture(scope="module")
def trips(table):
    departures = [
        ("in", "V", "07:05"),
        ("out", "V", "06:10"),
        ("out", "V", "07:50"),
        ("out", "W", "06:20"),
    ]
    return table(
        f"{ROUTE_SCHEMA}, vehicle string, start_time string, end_time string, block_code string, start_stop string, "
        "end_stop string",
        [(DAY, "1", *departure, "09:00", "7", "a", "b") for departure in departures],
    )


@pytest.fixture(scope="module")
def track(table):
    """Return pings moving north in 0.01-degree steps across two time buckets, including one duplicate."""
    positions = [
        (at(6, 14), 1.0),
        (at(6, 14), 1.0),
        (at(6, 16), 1.01),
        (at(6, 17), 1.02),
    ]
    return table(PING_SCHEMA, [(DAY, "1", "V", ts, lat, 1.0) for ts, lat in positions])


def test_trips_are_numbered_per_vehicle_across_hours_and_directions(trips):
    assert sorted_tuples(
        timetable.number_vehicle_trips(trips), "vehicle", "trip_no", "start_time"
    ) == [
        ("V", 1, "06:10"),
        ("V", 2, "07:05"),
        ("V", 3, "07:50"),
        ("W", 1, "06:20"),
    ]


def test_scheduled_fleet_is_counted_per_direction(trips):
    actual = sorted_tuples(
        timetable.summarize_scheduled_fleet(trips),
        "direction",
        "vehicle",
        "trips",
        "direction_vehicles",
    )
    assert actual == [("in", "V", 1, 1), ("out", "V", 2, 2), ("out", "W", 1, 2)]


def test_published_headways_ignore_duplicate_and_malformed_times(table):
    stop_times = [
        ("a", time) for time in ("07:00", "06:00", "06:10", "06:10", "6:05", None)
    ] + [("b", "08:00")]
    schema = "service_date date, line_code string, day_code string, stop_id string, due_time string"
    service_df = timetable.summarize_published_service(
        table(schema, [(DAY, "1", "1", *row) for row in stop_times])
    )
    assert sorted_tuples(service_df.drop("service_date", "line_code", "day_code")) == [
        ("a", 3, "06:00", "07:00", 30.0, 50),
        ("b", 1, "08:00", "08:00", None, None),
    ]


def test_position_chain_links_distinct_pings_across_time_buckets(track):
    assert sorted_tuples(
        pings.build_position_chain(pings.process_pings(track)),
        "step",
        "from_lat",
        "seconds",
        "metres",
    ) == [
        (1, 1.0, 120, pytest.approx(METRES_PER_DEGREE / 100)),
        (2, 1.01, 60, pytest.approx(METRES_PER_DEGREE / 100)),
    ]


def test_vehicle_trace_ranks_latest_ping_first(table, track):
    lines_df = table(
        "service_date date, line_code string, line_name string", [(DAY, "1", "Ring")]
    )
    trace_df = fleet.build_vehicle_trace(
        track, lines_df, track.select(*pings.TRACK).distinct()
    )
    assert sorted_tuples(trace_df, "recency", "lat", "gap_s", "line_name") == [
        (1, 1.02, 60, "Ring"),
        (2, 1.01, 120, "Ring"),
        (3, 1.0, None, "Ring"),
    ]


def test_ping_quality_reports_first_failed_check_per_row(table):
    rows = [("1", "V", "1", "1", "01/05/2019 06:00:00")] * 4 + [
        ("1", "V", "1", "1", "30/04/2019 23:59:59")
    ]
    rows += [("", None, "1", "1", "never"), ("1", "V", "0", "0", "31/04/2019 06:00:00")]
    rows += [("1", "V", "0", "0", "01/05/2019 06:00:00")]
    validated_df = pings.validate_pings(
        table(f"service_date date, {RAW_PING_SCHEMA}", [(DAY, *row) for row in rows])
    )
    assert sorted_tuples(
        pings.summarize_ping_quality(validated_df), "verdict", "row_count", "share"
    ) == [
        *(
            (verdict, 1, 0.125)
            for verdict in ("bad_position", "bad_time", "no_line", "other_day")
        ),
        ("valid", 4, 0.5),
    ]


def test_motion_by_hour_computes_speed_before_time_and_radius_filters(
    spark, table, tmp_path
):
    positions = [
        ("1", "1.00", "06:59:00"),
        ("1", "1.01", "07:00:00"),
        ("1", "1.01", "07:02:00"),
    ]
    positions += [("1", "1.05", "07:09:00"), ("2", "1.01", "07:00:00")]
    rows = [
        (line, "V", lat, "1", f"01/05/2019 {time}", "2019_05_01_veiculos.json")
        for line, lat, time in positions
    ]
    table(f"{RAW_PING_SCHEMA}, file_name string", rows).write.parquet(
        str(tmp_path / "gps_pings")
    )
    motion_df = motion_by_hour(
        spark,
        str(tmp_path),
        months=[5],
        hours=[7],
        lines=["1"],
        centre=(1.0, 1.01),
        km=2,
    )
    assert sorted_tuples(motion_df) == [
        ("1", 7, 2, 1, 0.5, pytest.approx(3.6 * METRES_PER_DEGREE / 100 / 180))
    ]


def test_visit_session_ends_when_gap_exceeds_five_minutes(table):
    visits = [
        ("V", at(6)),
        ("V", at(6, 5)),
        ("V", at(6, 10, 1)),
        ("W", at(6, 59)),
        ("W", at(7)),
    ]
    schema = f"{ROUTE_SCHEMA}, stop_id string, vehicle string, ts timestamp_ntz"
    visits_df = table(schema, [(DAY, "1", "out", "a", *visit) for visit in visits])
    assert sorted_tuples(
        traffic.compute_dwell_times(traffic.sessionize_stop_visits(visits_df))
    ) == [(DAY, "a", 6, 3, 120.0, 300)]


def test_coverage_gaps_has_one_row_per_stop_and_gap_type(table):
    registry_df = table(
        "stop_id string, stop_name string",
        [("a", "Market"), ("b", "Park"), ("c", None)],
    )
    zones_df = table(
        "stop_id string, neighbourhood_id long, section_id long",
        [("a", 1, 2), ("b", None, 2)],
    )
    gaps_df = traffic.find_coverage_gaps(
        registry_df, table("stop_id string", [("a",), ("a",), ("b",)]), zones_df
    )
    assert sorted_tuples(gaps_df, "stop_id", "gap") == [
        ("b", "no_neighbourhood"),
        *(("c", gap) for gap in ("no_neighbourhood", "no_section", "no_visit")),
    ]


def test_nearest_stop_in_zone_keeps_ties_and_ignores_other_zones(table):
    location_schema = "neighbourhood_id long, lon double, lat double"
    rows = [
        ("north", 1, 1.0, 1.01),
        ("south", 1, 1.0, 0.99),
        ("far", 1, 1.0, 1.03),
        ("outside", 2, 1.0, 1.0),
    ]
    stops_df = table(f"stop_id string, {location_schema}", rows)
    places_df = table(f"place_id long, {location_schema}", [(9, 1, 1.0, 1.0)])
    assert sorted_tuples(
        places.mark_nearest_stop_in_zone(stops_df, places_df),
        "stop_id",
        "is_nearest",
        "metres",
    ) == [
        ("far", False, pytest.approx(0.03 * METRES_PER_DEGREE)),
        ("north", True, pytest.approx(0.01 * METRES_PER_DEGREE)),
        ("south", True, pytest.approx(0.01 * METRES_PER_DEGREE)),
    ]


def test_clustering_iterates_until_convergence(table):
    profiles_df = table("profile array<double>", [([1.1**step],) for step in range(40)])
    rows = learning.cluster_profiles(profiles_df, k=3, starts=1, iterations=1).collect()
    members = {
        cluster_id: [row.profile[0] for row in rows if row.cluster_no == cluster_id]
        for cluster_id in range(3)
    }
    centroids = {
        cluster_id: sum(values) / len(values) for cluster_id, values in members.items()
    }
    assert all(
        row.cluster_no
        == min(
            centroids,
            key=lambda cluster_id: abs(centroids[cluster_id] - row.profile[0]),
        )
        for row in rows
    )
