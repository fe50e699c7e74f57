"""Noise reports on resolution 9 hexagons, and population density on resolution 10 hexagons and their parents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stopwise.operators import global_hexes
from stopwise.operators.zones import parse_zones
from stopwise.sources.parquet import read_table
from stopwise.workspace import materialize


def global_hex_index(
    spark: SparkSession, data_dir: str, resolution: int = 9, parents: int = 3
) -> DataFrame:
    """Add the global H3 cell id and parent cell ids to every map point. The ids are null without coordinates."""
    points = read_table(spark, data_dir, "map_points")
    parent_resolutions = range(resolution - 1, max(resolution - parents, 0) - 1, -1)
    cells = {"cell_id": "cell"} | {
        f"parent_{level}": global_hexes.parent_cell("cell", level)
        for level in parent_resolutions
    }
    cell_strings = {
        name: global_hexes.cell_to_string(cell) for name, cell in cells.items()
    }
    return (
        global_hexes.with_global_cell(points, resolution)
        .withColumns(cell_strings)
        .drop("cell")
    )


def _read_noise_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "map_points").filter(col("layer") == "noise")
