"""Tests for physical plan properties that determine whether a job scales."""

import re
from datetime import date, datetime

import pytest

from stopwise.datasets import Datasets
from stopwise.operators import places, visits
from stopwise.operators.graph import build
from stopwise.plans.lines.queries import split_stop_names
from stopwise.sources.parquet import read_days
from stopwise.workspace import materialize
from tests.comparing import assert_same_rows

SLOW_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)


@pytest.fixture(scope="module")
def data(spark, small_dir):
    return Datasets.in_folder(spark, small_dir)


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_temporal_spatial_and_name_joins_are_equi_joins_without_python_udfs(data, plan):
    joined_dfs = [
        data.stop_moves,
        data.stop_visits,
        data.stop_zones,
        data.walk_edges,
        visits.count_events_per_trip(data.stop_events, data.scheduled_trips),
        places.link_terminals(data.stop_registry, data.table("places")),
        places.find_nearest_poi(
            data.stop_registry,
            places.parse_places(data.table("places"), places.HEALTH_UNIT),
        ),
    ]
    assert [SLOW_OPERATORS.findall(plan(df)) for df in joined_dfs] == [[]] * len(
        joined_dfs
    )


def test_moved_to_edges_scans_pings_once(data, plan):
    data.moved_to_edges.collect()
    final_plan, _, _ = plan(data.moved_to_edges).partition("== Initial Plan ==")
    assert final_plan.count("Scan parquet") == 1


def test_stop_moves_sorts_pings_once(data, capsys):
    data.stop_moves.collect()
    data.stop_moves.explain()
    final_plan, _, _ = capsys.readouterr().out.partition("== Initial Plan ==")
    assert len(re.findall(r"Sort \[.*\bts#", final_plan)) == 1
    assert final_plan.count("ReusedExchange") == final_plan.count("Join") == 1
    assert "Union" not in final_plan


def test_stop_event_vertices_are_built_without_sort(table, plan):
    ts = datetime(2019, 5, 1, 6)
    # The first three rows share a vertex ID, although their lines and vehicles differ.
    rows = [
        ("a|b", "c", 1.0, 2.0),
        ("a", "b|c", 1.0, 2.0),
        ("a", "b|c", 2.0, 1.0),
        ("é", "\U0001f68c", 3.0, 5.0),
    ]
    rows += [
        ("é", "\U0001f68c", 3.0, 4.0),
        ("x|y", "z", 1.0, 1.0),
        ("x", "y|z", 1.0, 2.0),
    ]
    schema = "line_code string, vehicle string, lat double, lon double, ts timestamp_ntz, service_date date"
    events_df = table(schema, [(*row, ts, ts.date()) for row in rows])
    vertices_df = build.build_entity_vertices(StopEvent=events_df)["StopEvent"]
    assert "Sort" not in plan(vertices_df)
    assert_same_rows(
        vertices_df, build.build_vertex_table("StopEvent", events_df, ["lat", "lon"])
    )


def test_pings_are_filtered_by_date_before_parsing(spark, small_dir, plan):
    plan_text = plan(
        Datasets.in_folder(spark, small_dir, "2019-05-01", "2019-05-01").valid_pings
    )
    assert plan_text.index("2019-05-01") < plan_text.index(") Generate")
