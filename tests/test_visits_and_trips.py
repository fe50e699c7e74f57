import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import explode, lit, sequence

from stopwise.functions.clock import timestamp_at_second
from stopwise.operators import fleet, learning, traffic, trips, visits
from tests.comparing import sorted_tuples

DAY = date(2019, 5, 2)
DEGREES_PER_METRE = 1 / 111_194.92664455873
LINE_KEY_SCHEMA = "service_date date, line_code string"


def at(time):
    return datetime.fromisoformat(f"{DAY} {time}")


@pytest.fixture
def events(table):
    schema = f"{LINE_KEY_SCHEMA}, vehicle string, ts timestamp_ntz, lat double, lon double, hour_of_day int"
    return lambda *times: table(
        schema, [(DAY, "A", "V", at(time), 0.0, 1.0, at(time).hour) for time in times]
    )


@pytest.fixture
def scheduled(table):
    schema = (
        f"{LINE_KEY_SCHEMA}, direction string, vehicle string, block_code string, "
        "start_time string, start_stop string, end_time string, end_stop string"
    )
    return lambda *intervals: table(
        schema,
        [(DAY, "A", "out", "V", "1", start, "a", end, "z") for start, end in intervals],
    )


@pytest.fixture
def visited(table):
    """Build a visits DataFrame from (stop, time) or (stop, time, vehicle) tuples."""
    schema = f"{LINE_KEY_SCHEMA}, direction string, stop_id string, ts timestamp_ntz, vehicle string"
    return lambda *rows: table(
        schema,
        [(DAY, "A", "out", s, at(t), bus[0] if bus else "V") for s, t, *bus in rows],
    )


@pytest.fixture
def moved(table):
    schema = f"{LINE_KEY_SCHEMA}, vehicle string, start_ts timestamp_ntz, end_ts timestamp_ntz, seconds long"

    def build_moves(*intervals):
        rows = [
            (
                DAY,
                "A",
                "V",
                at(start),
                at(end),
                (at(end) - at(start)).seconds,
                600.0,
                20.0,
            )
            for start, end in intervals
        ]
        return table(f"{schema}, metres double, speed_kmh double", rows)

    return build_moves


@pytest.fixture
def endpoints(table):
    return table(
        f"{LINE_KEY_SCHEMA}, direction string, origin_stop string, destination_stop string",
        [(DAY, "A", "out", "a", "z")],
    )


def test_trip_interval_includes_start_and_excludes_end(events, scheduled):
    events_df = events("05:59:59", "06:00:00", "06:34:59", "06:35:00")
    expected = [(at("06:00:00"),), (at("06:34:59"),)]
    assert (
        sorted_tuples(
            visits.with_scheduled_direction(events_df, scheduled(("06:00", "06:35"))),
            "ts",
        )
        == expected
    )
    assert (
        sorted_tuples(
            visits.match_events_to_trips(events_df, scheduled(("06:00", "06:35"))), "ts"
        )
        == expected
    )


def test_overlapping_and_long_trips_do_not_duplicate_events(events, scheduled):
    schedule_df = scheduled(("05:30", "08:00"), ("06:00", "07:00"), ("09:00", "09:00"))
    matched_df = visits.with_scheduled_direction(
        events("06:59:59", "07:59:59", "08:00:00", "09:00:00"), schedule_df
    )
    assert sorted_tuples(matched_df, "ts") == [(at("06:59:59"),), (at("07:59:59"),)]


def test_tolerance_is_inclusive_and_trips_without_events_are_kept(events, scheduled):
    events_df = events("05:54:59", "05:55:00", "06:10:00", "06:40:00", "06:40:01")
    counts_df = visits.count_events_per_trip(
        events_df, scheduled(("06:00", "06:35"), ("23:50", "23:59"))
    )
    assert sorted_tuples(counts_df, "start_time", "event_count", "strict_count") == [
        ("06:00", 3, 1),
        ("23:50", 0, 0),
    ]


def test_stop_visits_matches_all_in_range_stops_in_scheduled_direction(
    table, events, scheduled
):
    stop_offsets = [
        ("out", "near", 20),
        ("out", "near", 30),
        ("out", "edge", 59),
        ("out", "far", 61),
        ("back", "other", 5),
    ]
    stops_df = table(
        f"{LINE_KEY_SCHEMA}, direction string, stop_id string, lat double, lon double",
        [
            (DAY, "A", direction, stop, north_m * DEGREES_PER_METRE, 1.0)
            for direction, stop, north_m in stop_offsets
        ]
        + [(DAY, "A", "out", "nowhere", None, None)],
    )
    visits_df = visits.stop_visits(
        events("06:10:00"), scheduled(("06:00", "06:35")), stops_df
    )
    assert sorted_tuples(visits_df, "stop_id", "distance_m") == [
        ("edge", pytest.approx(59)),
        ("near", pytest.approx(20)),
    ]


def test_few_stops_strategy_matches_grid_join(table, events, scheduled):
    stop_offsets = [
        ("out", "near", 20),
        ("out", "near", 30),
        ("out", "edge", 59),
        ("out", "far", 61),
        ("back", "other", 5),
    ]
    stops_df = table(
        f"{LINE_KEY_SCHEMA}, direction string, stop_id string, lat double, lon double",
        [
            (DAY, "A", direction, stop, north_m * DEGREES_PER_METRE, 1.0)
            for direction, stop, north_m in stop_offsets * 2
        ]
        + [
            (DAY, "A", "out", "nowhere", None, None),
            (DAY, "B", "out", "other line", 0.0, 1.0),
        ],
    )
    outbound_df = scheduled(("06:00", "06:10"), ("06:02", "06:08"))
    inbound_df = scheduled(("06:09", "06:35")).withColumn("direction", lit("back"))
    schedule_df = outbound_df.union(inbound_df).union(
        outbound_df.withColumn("line_code", lit("B"))
    )
    events_df = events("06:05:00", "06:09:30", "06:12:00", "06:20:00", "06:35:00")
    result_df = visits.stop_visits(events_df, schedule_df, stops_df, few_stops=True)
    grid_df = visits.stop_visits(events_df, schedule_df, stops_df)
    assert result_df.columns == grid_df.columns and result_df.count() == 7
    assert sorted_tuples(result_df, *result_df.columns) == sorted_tuples(
        grid_df, *result_df.columns
    )


def test_trip_starts_at_first_origin_visit_and_fastest_path_at_last(
    visited, moved, endpoints
):
    visits_df = visited(("a", "06:00"), ("a", "06:01"), ("z", "06:30"), ("z", "06:31"))
    moves_df = moved(
        ("06:00", "06:01"), ("06:01", "06:16"), ("06:16", "06:30"), ("06:30", "06:31")
    )
    trips_df = trips.observed_trips(
        trips.pair_trip_events(visits_df, endpoints), moves_df
    )
    assert sorted_tuples(trips_df, "start_ts", "minutes", "km", "event_count") == [
        (at("06:00"), 30, 1.8, 4)
    ]
    assert sorted_tuples(
        trips.fastest_paths(visits_df, endpoints, moves_df), "step", "cost_s"
    ) == [(0, 0), (1, 900), (2, 1740)]


def test_each_origin_time_is_paired_with_the_first_strictly_later_destination_time(
    table, visited
):
    routes = {"out": ("ab", "z"), "back": ("z", "ab"), "ring": ("a", "a")}
    endpoints_df = table(
        f"{LINE_KEY_SCHEMA}, direction string, origin_stop string, destination_stop string",
        [
            (DAY, "A", direction, origin, dest)
            for direction, (origins, dests) in routes.items()
            for origin in origins
            for dest in dests
        ],
    )
    choice = random.Random(1).choice
    times = ["00:00:00", *(f"06:00:{second:02}" for second in range(20)), "23:59:59"]
    visit_rows = [
        (choice("abmz"), choice(times), str(bus))
        for bus in range(40)
        for _ in range(bus)
    ]
    expected = set()
    for direction, (origins, dests) in routes.items():
        for stop, start, bus in visit_rows:
            end_times = [
                time
                for dest, time, other_bus in visit_rows
                if other_bus == bus and dest in dests and time > start
            ]
            if stop in origins and end_times:
                expected.add((direction, bus, at(start), at(min(end_times))))
    pairs_df = trips.build_origin_destination_pairs(visited(*visit_rows), endpoints_df)
    assert sorted_tuples(
        pairs_df, "direction", "vehicle", "start_ts", "end_ts"
    ) == sorted(expected)


def test_pair_trip_events_does_not_spill_on_long_dwell(
    visited, endpoints, configure, stages_of
):
    configure({"spark.sql.windowExec.buffer.spill.threshold": "5000"})
    dwell_df = visited(("a", "06:00")).withColumn(
        "second", explode(sequence(lit(1), lit(20_000)))
    )
    visits_df = (
        dwell_df.withColumn("ts", timestamp_at_second("service_date", "second"))
        .drop("second")
        .union(visited(("z", "06:30")))
    )
    rows = []
    stages = stages_of(
        lambda: rows.extend(
            sorted_tuples(
                trips.pair_trip_events(visits_df, endpoints), "start_ts", "end_ts"
            )
        )
    )
    assert rows == [(at("00:00:01"), at("06:30"))]
    assert sum(stage.diskBytesSpilled() for stage in stages) == 0


def test_trips_with_gaps_or_below_min_distance_are_excluded(visited, moved, endpoints):
    pairs_df = trips.pair_trip_events(
        visited(("a", "06:00"), ("z", "06:30")), endpoints
    )
    assert trips.observed_trips(
        pairs_df, moved(("06:00", "06:10"), ("06:11", "06:30"))
    ).isEmpty()
    assert trips.observed_trips(pairs_df, moved(("06:00", "06:30"))).isEmpty()
    assert (
        trips.observed_trips(pairs_df, moved(("06:00", "06:30")), min_km=None).count()
        == 1
    )


def test_schedule_adherence_breaks_ties_by_earlier_scheduled_time(
    visited, scheduled, endpoints
):
    visits_df = visited(
        ("a", "06:00"), ("z", "06:30"), ("a", "06:00", "W"), ("z", "06:30", "W")
    )
    adherence_df = trips.schedule_adherence(
        trips.pair_trip_events(visits_df, endpoints),
        scheduled(("06:00", "06:25"), ("06:10", "06:35")),
    )
    assert sorted_tuples(adherence_df, "vehicle", "delay_s") == [
        ("V", 300),
        ("W", None),
    ]


def test_bunching_counts_short_headways_between_different_vehicles(visited):
    visit_rows = [
        ("06:00", "V"),
        ("06:04", "V"),
        ("06:20", "W"),
        ("06:40", "V"),
        ("06:40", "X"),
        ("07:00", "W"),
        ("07:01", "V"),
    ]
    report_df = traffic.bus_bunching(
        traffic.sessionize_stop_visits(
            visited(*(("a", *row) for row in visit_rows), ("z", "06:00"))
        )
    )
    assert sorted_tuples(
        report_df, "stop_id", "arrivals", "min_headway_s", "median_headway_s", "bunched"
    ) == [
        ("a", 6, 0, 1200, 2),
        ("z", 1, None, None, 0),
    ]


def test_fleet_change_is_null_for_line_missing_on_later_date(table):
    after_date = date(2020, 5, 7)
    fleet_sizes = [
        (DAY, "gone", 6),
        (DAY, "grown", 5),
        (after_date, "grown", 7),
        (DAY, "small", 4),
        (after_date, "new", 9),
    ]
    vehicles_df = table(
        f"{LINE_KEY_SCHEMA}, vehicle string",
        [(day, line, f"V{n}") for day, line, size in fleet_sizes for n in range(size)],
    )
    assert sorted_tuples(fleet.fleet_change(vehicles_df, DAY, after_date)) == [
        ("gone", 6, None, None),
        ("grown", 5, 7, -2),
    ]


def test_sketches_estimate_distinct_vehicles_across_days(spark):
    visits_df = spark.range(60_000).selectExpr(
        "date_add(DATE '2019-05-01', int(id / 20000)) AS service_date",
        "'a' AS stop_id",
        "string(id % 30000) AS vehicle",
    )
    for row in traffic.estimate_vehicles_per_period(
        traffic.build_daily_vehicle_sketches(visits_df)
    ).collect():
        assert row.visit_days == 3
        assert row.vehicles == pytest.approx(30_000, rel=0.05)


def test_prediction_uses_stop_count_for_unseen_line_and_is_null_without_training_data(
    table,
):
    schema = (
        f"{LINE_KEY_SCHEMA}, direction string, start_ts timestamp_ntz, minutes double"
    )
    stop_counts = {"A": 5, "new": 10}
    stops_df = table(
        f"{LINE_KEY_SCHEMA}, direction string, stop_id string",
        [
            (DAY, line, "out", str(n))
            for line, num_stops in stop_counts.items()
            for n in range(num_stops)
        ],
    )
    test_df = table(schema, [(DAY, "new", "out", at("09:00"), None)])
    model = learning.TripTimeModel.fit(
        table(schema, [(DAY, "A", "out", at("06:00"), 10.0)]), stops_df
    )
    assert model.predict(test_df, stops_df).first().predicted_minutes == pytest.approx(
        20
    )
    assert (
        learning.TripTimeModel.fit(table(schema, []), stops_df)
        .predict(test_df, stops_df)
        .first()
        .predicted_minutes
        is None
    )
