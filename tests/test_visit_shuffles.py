"""Shuffle volume tests for the visit and trip queries, using synthetic pings from slow-moving buses."""

import pytest
from pyspark.sql.functions import (
    col,
    floor,
    format_string,
    lit,
    lpad,
    spark_partition_id,
)

from stopwise.plans.directory import discover_queries
from stopwise.sources.parquet import read_table
from stopwise.sources.schemas import TABLE_SCHEMAS
from tests.comparing import sorted_tuples

BUSES, PINGS = 4, 12_000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a dataset where each bus pings every second from 06:00 and covers 3.3 km in 50 minutes, with stops 111 m apart."""
    path = tmp_path_factory.mktemp("line")
    row_id = col("id")

    def write_table(name, num_rows, **columns):
        columns |= {"line_code": "A", "file_name": "2019_05_01_feed.json"}
        exprs = (
            lit(columns.get(field.name)).cast(field.dataType).alias(field.name)
            for field in TABLE_SCHEMAS[name]
        )
        spark.range(num_rows, numPartitions=1).select(*exprs).write.parquet(
            str(path / f"{name}.parquet")
        )

    elapsed_s = row_id % (PINGS // BUSES)
    vehicle_id = floor(row_id * BUSES / PINGS)
    ping_time = format_string(
        "01/05/2019 06:%02d:%02d", floor(elapsed_s / 60), elapsed_s % 60
    )
    write_table(
        "gps_pings",
        PINGS,
        vehicle=vehicle_id,
        lat=format_string("1.%05d", elapsed_s),
        lon="2",
        ping_time=ping_time,
    )
    write_table("bus_lines", 1)
    stop_coords = {"lat": format_string("1.%03d", row_id), "lon": "2"}
    write_table(
        "line_points", 31, direction="out", seq=row_id, stop_id=row_id, **stop_coords
    )
    stop_times = {
        "stop_id": row_id % 2 * 30,
        "due_time": format_string("06:%02d", row_id % 2 * 50),
    }
    write_table(
        "vehicle_timetable",
        2 * BUSES,
        vehicle=floor(row_id / 2),
        block_code="1",
        **stop_times,
    )
    return str(path)


@pytest.fixture
def run(spark, folder, configure, stages_of):
    """Run a query with auto-broadcast disabled, returning the selected columns and the records shuffled per ping."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def run_and_measure(query_name, *columns, **options):
        query, rows = discover_queries()[query_name], []
        stages = stages_of(
            lambda: rows.extend(
                sorted_tuples(query(spark, folder, **options), *columns)
            )
        )
        return rows, sum(stage.shuffleWriteRecords() for stage in stages) / PINGS

    return run_and_measure


def test_bunching_shuffles_pings_once_for_speed_and_once_for_stop_join(run):
    rows, shuffle_ratio = run("bus_bunching", "arrivals", "min_headway_s")
    assert rows == [(BUSES, 0)] * 31
    assert shuffle_ratio < 2.2


def test_observed_trips_reuses_ping_shuffle_for_visits_and_moves(run):
    rows, shuffle_ratio = run("observed_trips", "minutes", "event_count")
    assert rows == [(2_947 / 60, 2_948)] * BUSES
    assert shuffle_ratio < 3.2


def test_trip_prediction_shuffles_no_more_than_observed_trips(run):
    rows, shuffle_ratio = run(
        "predict_trip_minutes",
        "minutes",
        "predicted_minutes",
        held_out_from="2019-05-01",
    )
    assert rows == [(2_947 / 60, None)] * BUSES
    assert shuffle_ratio < 3.2


def test_schedule_adherence_shuffles_no_more_than_observed_trips(run):
    rows, shuffle_ratio = run("schedule_adherence", "delay_s")
    assert rows == [(2_947 - 3_000,)] * BUSES
    assert shuffle_ratio < 3.2


def test_route_endpoint_join_does_not_reshuffle_stop_events(run):
    rows, shuffle_ratio = run("schedule_adherence", "delay_s")
    assert rows == [(2_947 - 3_000,)] * BUSES
    assert shuffle_ratio < 2.2


def test_fastest_paths_does_not_reshuffle_moves(run):
    rows, shuffle_ratio = run("fastest_paths", "vehicle", "cost_s")
    assert rows == [("0", cost_s) for cost_s in range(2_947 - 53 + 1)]
    assert shuffle_ratio < 3.2


def test_single_pagerank_iteration_has_bounded_shuffle_volume(run):
    rows, shuffle_ratio = run("visit_pagerank", "score")
    assert sum(score for score, in rows) == pytest.approx(0.15 * (31 + 0.85 * PINGS))
    assert shuffle_ratio < 10


def test_pings_are_read_in_small_partitions_without_changing_session_config(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "128m",
            "spark.sql.files.openCostInBytes": "128m",
        }
    )
    input_40mb_df = spark.range(40_000, numPartitions=1).select(
        lpad("id", 1_000, "0").alias("vehicle")
    )
    writer = input_40mb_df.write.option("parquet.block.size", 1 << 20)
    writer.parquet(str(tmp_path / "gps_pings.parquet"), compression="none")
    pings_df = read_table(spark, str(tmp_path), "gps_pings")
    partition_sizes = [
        count
        for count, in sorted_tuples(
            pings_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 20_000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "128m"
    assert (
        spark.sql(
            "SELECT count(DISTINCT vehicle) FROM {pings}", pings=pings_df
        ).first()[0]
        == 40_000
    )
