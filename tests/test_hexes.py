import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    degrees,
    greatest,
    lit,
    pmod,
    radians,
    sin,
)
from stopwise.operators import global_hexes
from tests.comparing import sorted_tuples

CELLS_SCHEMA = "q long, r long, value double"


@pytest.mark.parametrize(
    "lat, lon, resolution, cell",
    [
        (37.3615593, -122.0553238, 7, "87283472bffffff"),
        (37.7752702151959, -122.418307270836, 9, "8928308280fffff"),
        (40.689167, -74.044444, 10, "8a2a1072b59ffff"),
        (0.0, 0.0, 9, "89754e64993ffff"),
        (0.0, 0.0, 0, "8075fffffffffff"),
        (55.71290588, 37.79506683, 15, f"{644325524701193974:x}"),
    ],
)
def test_global_cells_match_known_h3_ids(table, lat, lon, resolution, cell):
    result = global_hexes.with_global_cell(
        table("lon double, lat double", [(lon, lat)]), resolution
    )
    assert result.select(global_hexes.cell_to_string("cell")).first()[0] == cell


def test_parent_cell_keeps_leading_digits(table):
    parent = global_hexes.cell_to_string(global_hexes.parent_cell("cell", 5))
    assert (
        table("cell long", [(0x87283472BFFFFFF,)]).select(parent).first()[0]
        == "85283473fffffff"
    )


@pytest.mark.parametrize("resolution", [1, 2])
def test_global_cells_tile_the_sphere_without_seams(spark, resolution):
    num_points = 200_000
    spiral_points = spark.range(num_points).select(
        degrees(asin(2 * (col("id") + 0.5) / num_points - 1)).alias("lat"),
        (pmod(col("id") * 137.50776405003785, lit(360.0)) - 180).alias("lon"),
    )
    lon, lat = radians("lon"), radians("lat")
    axes = [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)]
    width = greatest(*(F.max(axis) - F.min(axis) for axis in axes))
    cells = (
        global_hexes.with_global_cell(spiral_points, resolution)
        .groupBy("cell")
        .agg(width.alias("width"))
        .collect()
    )
    assert len(cells) == 2 + 120 * 7**resolution
    assert max(cell.width for cell in cells) < 0.45 / 7 ** (resolution / 2)
