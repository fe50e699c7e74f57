import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, cos, count, lit, minute, sin, spark_partition_id
from stopwise.operators import fleet, moves, pings
from tests.comparing import sorted_tuples

RAW_PING_SCHEMA = (
    "line_code string, vehicle string, lat string, lon string, ping_time string"
)
TYPED_PING_SCHEMA = "service_date date, line_code string, vehicle string, ts timestamp_ntz, lat double, lon double"
DAY = date(2019, 5, 2)
DEGREES_PER_METRE = 1 / 111_194.92664455873


def at(seconds):
    return datetime(2019, 5, 2, 6) + timedelta(seconds=seconds)


@pytest.fixture
def track(table):
    """Return a factory that builds one vehicle's processed pings from (seconds, metres north[, line]) tuples."""

    def build(*points):
        rows = [
            (
                DAY,
                line[0] if line else "A",
                "V",
                at(s),
                north_m * DEGREES_PER_METRE,
                1.0,
            )
            for s, north_m, *line in points
        ]
        return pings.process_pings(table(TYPED_PING_SCHEMA, rows))

    return build


def test_validate_pings_labels_each_error_type(table):
    # The invalid values are synthetic.
    valid_row = {
        "line_code": "001",
        "vehicle": "V",
        "lat": "-20.5",
        "lon": "-30.5",
        "ping_time": "02/05/2019 06:00:00",
    }
    cases = [
        ({}, None),
        ({"lat": " -20.5 "}, None),
        ({"lat": "0", "lon": "180"}, None),
        ({"line_code": " "}, None),
    ]
    cases += [({"line_code": value}, "no_line") for value in (None, "")]
    cases += [({"vehicle": value}, "no_vehicle") for value in (None, "")]
    bad_times = [
        None,
        "",
        "31/04/2019 06:00:00",
        "29/02/2019 06:00:00",
        "2/5/2019 06:00:00",
        "02/05/2019",
    ]
    bad_times += [
        "02/05/2019 24:00:00",
        "02/05/2019 06:00:60",
        "02/05/2019 06:00:00\n",
        "2019-05-02 06:00:00",
    ]
    cases += [({"ping_time": value}, "bad_time") for value in bad_times]
    bad_latitudes = [
        None,
        "",
        "-20,5",
        "NaN",
        "1e1",
        "+20",
        "20.",
        ".5",
        "90.1",
        "-20.5\n",
        "\t-20.5",
    ]
    cases += [({"lat": value}, "bad_position") for value in bad_latitudes]
    cases += [({"lat": "-0.0", "lon": "0"}, "bad_position")]

    raw = table(
        f"{RAW_PING_SCHEMA}, case_no int",
        [
            (*(valid_row | overrides).values(), n)
            for n, (overrides, _) in enumerate(cases)
        ],
    )
    assert sorted_tuples(pings.validate_pings(raw), "case_no", "problem") == [
        (n, problem) for n, (_, problem) in enumerate(cases)
    ]


def test_deduplicates_pings_after_casting(table):
    raw = table(
        RAW_PING_SCHEMA,
        [
            ("1", "V", lat, "1", "02/05/2019 06:00:00")
            for lat in ("-20.50", "-20.5", "-0.0", "0")
        ],
    )
    assert sorted_tuples(pings.dedup_pings(pings.normalize_pings(raw)), "lat") == [
        (-20.5,),
        (0.0,),
    ]


def test_daylight_saving_gap_does_not_shift_timestamps(table):
    raw = table(
        RAW_PING_SCHEMA,
        [
            ("1", "V", "1", "1", f"04/11/2018 {time}")
            for time in ("00:30:00", "01:30:00")
        ],
    )
    processed = pings.process_pings(pings.normalize_pings(raw))
    assert sorted_tuples(pings.stop_events(processed), "hour_of_day", "event_time") == [
        (0, "00:30:00"),
        (1, "01:30:00"),
    ]
    assert sorted_tuples(
        moves.build_stop_to_stop_moves(processed), "start_ts", "seconds"
    ) == [(datetime(2018, 11, 4, 0, 30), 3600)]
    assert sorted_tuples(fleet.compute_line_activity(processed), "hour_start")[0] == (
        datetime(2018, 11, 4),
    )


def test_first_ping_and_same_second_pings_have_no_speed(track):
    assert sorted_tuples(track((0, 0), (10, 100), (10, 200)), "delta_s", "status") == [
        (None, "STOPPED"),
        (0, "STOPPED"),
        (10, "MOVING"),
    ]


def test_moving_status_requires_speed_strictly_above_threshold(table):
    speeds = table("speed_kmh double", [(None,), (15.0,), (15.01,)])
    assert sorted_tuples(pings.classify_motion(speeds)) == [
        (None, "STOPPED"),
        (15.0, "STOPPED"),
        (15.01, "MOVING"),
    ]


def test_previous_ping_is_found_across_time_buckets_and_long_gaps(track):
    seconds = [0, 899, 900, 5_000, 40_000, 40_001]
    result = sorted_tuples(track(*((second, 0) for second in seconds)), "ts", "delta_s")
    assert [gap for _, gap in result] == [None, 899, 1, 4_100, 35_000, 1]


def test_previous_ping_across_time_buckets_breaks_ties_by_max_position(track):
    processed = track((10, 9000), (899, 300), (899, 100), (899, 200), (900, 400))
    assert processed.filter(minute("ts") == 15).first().delta_m == pytest.approx(100)


@pytest.mark.parametrize(
    "include_start, second_move", [(True, (20, 130, 15.6)), (False, (20, 120, 21.6))]
)
def test_boundary_ping_counts_in_both_moves_only_with_include_start(
    track, include_start, second_move
):
    result = moves.build_stop_to_stop_moves(
        track((0, 0), (10, 10), (20, 110), (30, 130)), include_start
    )
    first, second = sorted_tuples(result, "seconds", "metres", "speed_kmh")
    assert first == pytest.approx((10, 10, 3.6))
    assert second == pytest.approx(second_move)


def test_moved_to_edges_exclude_moves_ending_on_another_line(track):
    processed = track((0, 0), (10, 100), (20, 150, "B"), (30, 150, "B"))
    assert sorted_tuples(
        moves.build_stop_to_stop_moves(processed), "line_code", "seconds"
    ) == [("A", 20), ("B", 10)]
    assert sorted_tuples(moves.moved_to_edges(processed), "line_code", "seconds") == [
        ("B", 10)
    ]


def test_edges_span_at_most_twenty_minutes(track):
    assert sorted_tuples(
        moves.moved_to_edges(track((0, 0), (1_200, 0), (2_401, 0))), "seconds"
    ) == [(1_200,)]


def test_moves_match_range_join_with_interleaved_lines_and_duplicate_timestamps(track):
    rng = random.Random(3)
    seconds = [*range(880, 920), *range(0, 9_000, 450)]
    points = [
        (s, s * 10 + rng.choice([0, 0, 7]), rng.choice("AAB"))
        for s in rng.choices(seconds, k=90)
    ]
    processed = track(*points)
    rows = processed.collect()
    events = {(row.line_code, row.ts) for row in rows if row.status == "STOPPED"}
    expected = {}
    for line, start in events:
        if end := min((ts for _, ts in events if ts > start), default=None):
            rows_in_range = [
                row for row in rows if row.line_code == line and start <= row.ts <= end
            ]
            expected[line, start, end] = sum(row.delta_m or 0 for row in rows_in_range)
    result = moves.build_stop_to_stop_moves(processed).collect()
    assert len(result) == len(expected)
    assert {
        (row.line_code, row.start_ts, row.end_ts): row.metres for row in result
    } == pytest.approx(expected)


def test_filter_time_slice_combines_predicates(table):
    timestamps = [
        datetime(2019, 5, 2, 7),
        datetime(2019, 5, 2, 9),
        datetime(2019, 6, 2, 7),
        datetime(2020, 5, 2, 7),
    ]
    df = table(
        TYPED_PING_SCHEMA,
        [(ts.date(), line, "V", ts, 1.0, 1.0) for ts in timestamps for line in "AB"],
    )
    filtered = pings.filter_time_slice(
        df, years=[2019], months=[5], days=[2], hours=[7, 8], lines=["B"]
    )
    assert sorted_tuples(filtered, "line_code", "ts") == [("B", timestamps[0])]
    assert pings.filter_time_slice(df).count() == 8
    assert pings.filter_time_slice(df, lines=[]).count() == 0


def test_skewed_vehicle_key_is_spread_across_partitions(spark):
    second = (col("id") / 2).cast("long")
    skewed_pings = spark.range(172_800).select(
        lit(DAY).alias("service_date"),
        lit("A").alias("line_code"),
        lit("V").alias("vehicle"),
        (lit(DAY).cast("timestamp_ntz") + second.cast("interval second")).alias("ts"),
        sin("id").alias("lat"),
        cos("id").alias("lon"),
    )
    by_partition = pings.compute_ping_kinematics(skewed_pings).groupBy(
        spark_partition_id()
    )
    partition_counts = by_partition.agg(count("prev_ts").alias("linked")).collect()
    assert sum(row.linked for row in partition_counts) == 172_799
    assert max(row.linked for row in partition_counts) < 172_800 * 0.6
