"""Check built-in queries with no SQL equivalent against brute-force results or their accuracy guarantees."""

import csv
import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from stopwise.plans.directory import discover_queries
from stopwise.plans.learning.queries import predict_trip_minutes
from stopwise.plans.plain_sql import PlainSql
from stopwise.plans.trips.queries import vehicle_day_report
from tests import brute_force
from tests.comparing import QueryPrefetcher, SqlResults


@pytest.fixture(scope="module")
def results(spark, awkward_dir):
    sql = PlainSql()
    all_queries = discover_queries()
    queries = {
        name: query
        for name, query in all_queries.items()
        if name not in sql or name == "stop_closeness"
    }
    with QueryPrefetcher(queries, spark, awkward_dir) as prefetcher:
        yield lambda name: prefetcher[name].to_pylist()


def by_stop(rows, column):
    assert len({row["stop_id"] for row in rows}) == len(rows)
    return {row["stop_id"]: row[column] for row in rows}


def test_approx_stop_vehicles_is_within_tolerance(results, awkward_sql):
    exact = {
        (row["stop_id"], row["period"]): row
        for row in awkward_sql.rows("exact_stop_vehicles")
    }
    rows = results("approx_stop_vehicles")
    assert sorted((row["stop_id"], row["period"]) for row in rows) == sorted(exact)
    for row in rows:
        expected = exact[row["stop_id"], row["period"]]
        assert row["visit_days"] == expected["visit_days"]
        assert row["vehicles"] == pytest.approx(expected["vehicles"], rel=0.05)


def test_stop_clusters_converge_with_low_inertia(results, awkward_sql):
    rows = results("cluster_stop_profiles")
    visits = awkward_sql.rows("stop_visits")
    hourly_counts = Counter(
        (visit["stop_id"], visit["hour_of_day"]) for visit in visits
    )
    assert by_stop(rows, "visits") == Counter(visit["stop_id"] for visit in visits)
    for row in rows:
        assert row["profile"] == pytest.approx(
            [hourly_counts[row["stop_id"], hour] / row["visits"] for hour in range(24)]
        )

    points = np.array([row["profile"] for row in rows])

    def compute_sq_centroid_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_reference_inertia(seed):
        initial_centroids = np.random.default_rng(seed).choice(points, 8, replace=False)
        sq_distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(100):
            sq_distances = compute_sq_centroid_distances(sq_distances.argmin(axis=1))
        return sq_distances.min(axis=1).sum()

    cluster_ids, labels = np.unique(
        [row["cluster_no"] for row in rows], return_inverse=True
    )
    assigned_sq_distances = compute_sq_centroid_distances(labels)[
        np.arange(len(points)), labels
    ]
    assert set(cluster_ids) <= set(range(8))
    assert assigned_sq_distances == pytest.approx(
        compute_sq_centroid_distances(labels).min(axis=1)
    )
    assert assigned_sq_distances.sum() <= 1.25 * min(
        map(compute_reference_inertia, range(10))
    )


def test_global_hex_index_covers_all_points_with_consistent_parents(
    results, spark, awkward_dir
):
    rows = results("global_hex_index")
    assert len(rows) == spark.read.parquet(f"{awkward_dir}/map_points.parquet").count()
    rows_by_cell = defaultdict(list)
    for row in rows:
        assert (row["cell_id"] is None) == (row["lon"] is None or row["lat"] is None)
        if row["cell_id"]:
            rows_by_cell[row["cell_id"]].append(row)
    for first, *others in rows_by_cell.values():
        for row in others:
            assert row["parent_8"] == first["parent_8"]
            assert (
                brute_force.metres(first["lon"], first["lat"], row["lon"], row["lat"])
                < 450
            )


def test_every_held_out_trip_gets_a_positive_prediction(results, awkward_sql):
    rows = results("predict_trip_minutes")
    test_trips = [
        trip
        for trip in awkward_sql.rows("observed_trips")
        if str(trip["service_date"]) >= "2020-05-07"
    ]
    assert sorted(row["minutes"] for row in rows) == pytest.approx(
        sorted(trip["minutes"] for trip in test_trips)
    )
    assert all(0 < row["predicted_minutes"] < math.inf for row in rows)


def test_trip_model_beats_median_baseline_on_held_out_days(spark, medium_dir, tmp_path):
    rows = predict_trip_minutes(spark, medium_dir, str(tmp_path)).collect()
    train_trips = [
        trip
        for trip in SqlResults(medium_dir).rows("observed_trips")
        if str(trip["service_date"]) < "2020-05-07"
    ]
    baseline = statistics.median(trip["minutes"] for trip in train_trips)
    model_mae = statistics.mean(
        abs(row.minutes - row.predicted_minutes) for row in rows
    )
    baseline_mae = statistics.mean(abs(row.minutes - baseline) for row in rows)
    assert model_mae <= 0.9 * baseline_mae

    (metrics,) = csv.DictReader(next(tmp_path.glob("*.csv")).read_text().splitlines())
    assert float(metrics["model_error_minutes"]) == pytest.approx(model_mae)
    assert float(metrics["constant_error_minutes"]) == pytest.approx(baseline_mae)


def test_health_access_matches_hourly_shortest_paths(results, awkward_sql):
    walks = [
        (w["stop_id"], w["place_id"], math.floor(0.72 * w["metres"] + 0.5))
        for w in awkward_sql.rows("walk_edges")
    ]
    edges_by_hour = defaultdict(list)
    for row in awkward_sql.rows("segment_travel_times"):
        edges_by_hour[row["service_date"], row["hour_of_day"]].append(
            (row["from_stop"], row["to_stop"], row["median_s"])
        )
    expected = {}
    for date_hour, edges in edges_by_hour.items():
        for stop in {vertex for edge in edges for vertex in edge[:2]}:
            costs = brute_force.shortest_path_costs(stop, edges)
            journeys = [
                (costs[last_stop] + seconds, place)
                for last_stop, place, seconds in walks
                if last_stop in costs
            ]
            expected[*date_hour, stop] = min(journeys, default=(None, None))
    rows = results("health_access_by_hour")
    assert (
        rows
        and {
            tuple(row.values())[:3]: (row["travel_s"], row["place_id"]) for row in rows
        }
        == expected
    )
