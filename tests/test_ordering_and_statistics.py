import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, floor, lag, lit, row_number

from stopwise.operators import ordering, rentals, statistics
from stopwise.operators.rentals import HistogramSpec
from tests.comparing import assert_same_rows, sorted_tuples

RENTALS_SCHEMA = (
    "from_station_id long, to_station_id long, user_type string, trip_seconds long"
)


@pytest.fixture(scope="module")
def skewed(table):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaaabc"), position, rng.choice([None, 1, 1, 2, rng.randrange(99)]))
        for position in range(400)
    ]
    return table(
        "key string, place int, value int",
        [*rows, ("single", 0, 5), ("empty", 0, None)],
    )


def test_with_previous_matches_window_lag(skewed):
    result = ordering.with_previous(
        skewed, ["key"], ["place"], floor(col("place") / 7), {"before": "value"}
    )
    assert_same_rows(
        result,
        skewed.withColumn(
            "before", lag("value").over(Window.partitionBy("key").orderBy("place"))
        ),
    )


@pytest.mark.parametrize("block_rows", [None, 7])
def test_with_row_number_matches_window_row_number(skewed, block_rows):
    block = block_rows and floor(col("place") / block_rows)
    expected = (
        row_number().over(Window.partitionBy("key").orderBy("place")).cast("long")
    )
    assert_same_rows(
        ordering.with_row_number(skewed, ["key"], ["place"], "n", block),
        skewed.withColumn("n", expected),
    )


def test_exact_quantiles_match_linear_interpolation(skewed):
    probabilities = {"least": 0.0, "p25": 0.25, "p95": 0.95, "most": 1.0}
    non_null_rows = skewed.dropna().collect()
    result = statistics.exact_quantiles(
        skewed, ["key"], "value", probabilities
    ).collect()
    assert sorted(row.key for row in result) == ["a", "b", "c", "single"]
    for key, *quantiles in result:
        group_values = [row.value for row in non_null_rows if row.key == key]
        assert quantiles == pytest.approx(
            np.quantile(group_values, list(probabilities.values()))
        )


def test_top_k_breaks_ties_by_key(table):
    df = table("id string, score int", [("b", 1), ("a", 1), ("c", 2), ("d", 0)])
    assert sorted_tuples(ordering.top_k(df, [desc("score"), "id"], 2), "id") == [
        ("a",),
        ("c",),
    ]
    marked = ordering.mark_top_k(
        df, ["id"], {"high": [desc("score")], "low": ["score"]}, 2
    )
    assert sorted_tuples(marked, "id", "high", "low") == [
        ("a", True, True),
        ("b", False, False),
        ("c", True, False),
        ("d", False, True),
    ]


def test_union_snapshots_keeps_earliest_record_even_with_nulls(table):
    first = table("id int, name string", [(1, None)])
    second = table("id int, name string", [(1, "late"), (2, "new")])
    assert sorted_tuples(ordering.union_snapshots([first, second], ["id"])) == [
        (1, None),
        (2, "new"),
    ]
    assert ordering.union_snapshots([first, second]).count() == 3


def test_profile_handles_ties_and_all_null_columns(table):
    df = table(
        "n long, none long, word string, blank string",
        [(4, None, "b", None), (None, None, "a", None)],
    )
    stats = {row.column_name: row for row in statistics.profile(df).collect()}
    assert stats["n"][1:5] == (1, 4.0, None, 4.0)
    assert stats["word"][-3:] == (2, "a", 1)
    assert stats["none"][1:] == stats["blank"][1:] == (0, *[None] * 10)


def test_profile_lists_columns_of_empty_table(table):
    stats = statistics.profile(table("n long, word string", []))
    assert sorted_tuples(stats, "column_name", "value_count") == [("n", 0), ("word", 0)]


def test_histogram_includes_max_duration_in_last_bin(table):
    trips = table(
        RENTALS_SCHEMA,
        [
            (1, 1, "A", 60),
            (1, 1, "A", 119),
            (1, 1, "A", 180),
            (1, 1, "B", 90),
            (1, 1, None, 90),
        ],
    )
    histogram = rentals.build_duration_histogram(
        trips, {"all": HistogramSpec(lit(True), bins=2)}
    )
    assert sorted_tuples(histogram.drop("cut")) == [
        ("A", 0, 1, 2, 2),
        ("A", 1, 2, 3, 1),
        ("B", 0, 1.5, 1.5, 1),
    ]


def test_station_heat_map_includes_unused_and_unlisted_stations(table):
    stations = table(
        "station_id long, station_name string, lat double, lon double, row_no int, file_name string",
        [
            (1, "renamed", 9.0, 9.0, 1, "q4"),
            (1, "first", 1.0, 2.0, 7, "q3"),
            (2, "unused", 3.0, None, 8, "q3"),
        ],
    )
    included = [
        (1, 1, "Customer", 181),
        (1, 1, None, 999),
        (1, 1, "Subscriber", 999),
        (3, 3, "Customer", 999),
    ]
    excluded = [
        (1, 1, "Customer", 180),
        (1, 1, "Dependent", 999),
        (1, 2, "Customer", 999),
        (None, None, "Customer", 999),
    ]
    assert sorted_tuples(
        rentals.build_station_heat_map(
            stations, table(RENTALS_SCHEMA, included + excluded)
        )
    ) == [
        (1, "first", 1.0, 2.0, 3, 1, 1, 0.75, 2.0, 2.0),
        (2, "unused", 3.0, None, 0, 0, 0, 0.0, 2.0, 2.0),
        (3, None, None, None, 1, 1, 0, 0.25, 2.0, 2.0),
    ]
