"""Distance and nearest-neighbour joins that compare only nearby rows, at any latitude and across the antimeridian."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    shiftleft,
    shiftright,
    sqrt,
)

from stopwise.functions.columns import with_columns_no_pushdown
from stopwise.functions.geo import EARTH_RADIUS_M, cartesian_m, haversine_m
from stopwise.operators.ordering import join_crowded
from stopwise.workspace import materialize

# Distances that differ by no more than this count as a tie.
TIE_TOLERANCE_M = 0.001

_AXES = ("x", "y", "z")
CUBE_COLUMNS = [f"_cell_{axis}" for axis in _AXES]
_CUBE_SIZE_IN_RADII = 4
_ROUNDING_MARGIN_M = 0.001

# Search tree for nearest_join: leaf cells are 8 m cubes, and cells are eight times wider at each level above.
_LEAF_SIZE_M = 8
_BITS_PER_LEVEL = 3
_TREE_DEPTH = math.ceil(math.log2(2 * EARTH_RADIUS_M / _LEAF_SIZE_M) / _BITS_PER_LEVEL)


def as_centres(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``columns`` and the coordinates as ``centre_lon`` and ``centre_lat``, dropping rows with either null."""
    with_coords = df.filter(col("lon").isNotNull() & col("lat").isNotNull())
    return with_coords.select(
        *columns, col("lon").alias("centre_lon"), col("lat").alias("centre_lat")
    )


def metres_to_centre() -> Column:
    """Return the haversine distance in metres from (``lon``, ``lat``) to (``centre_lon``, ``centre_lat``)."""
    return haversine_m("lon", "lat", "centre_lon", "centre_lat")


def distance_join(
    points: DataFrame,
    centres: DataFrame,
    radius_m: float,
    on: Sequence[str] = (),
    inclusive: bool = False,
    split_crowded: bool = True,
    keep_cube: bool = False,
) -> DataFrame:
    """Return all point-centre pairs less than ``radius_m`` apart, with their distance in ``metres``.

    ``points`` must have ``lon`` and ``lat``; ``centres`` comes from ``as_centres``. ``on`` lists additional
    equi-join keys, and ``inclusive`` also keeps pairs exactly ``radius_m`` apart.

    Space is divided into a 3D grid of cells a few radii wide. Each point maps to one cell and each centre is
    replicated to the cells its radius can overlap (at most eight), so pass the smaller table as ``centres``.
    Candidate pairs are prefiltered by latitude before the haversine distance is computed.

    With ``split_crowded``, the points are materialized and counted first, and skewed cells, such as one containing
    a terminal, are salted across tasks. Disable it if ``on`` already distributes the points evenly enough.
    ``keep_cube`` adds each point's ``CUBE_COLUMNS``, by which the pairs are then partitioned.
    """
    buffer_m = radius_m + _ROUNDING_MARGIN_M
    cell_size = _CUBE_SIZE_IN_RADII * buffer_m
    point_cells = with_columns_no_pushdown(
        points,
        **{f"_{axis}": coord for axis, coord in cartesian_m("lon", "lat").items()},
    )
    centre_cells = with_columns_no_pushdown(
        centres,
        **{
            f"_centre_{axis}": coord
            for axis, coord in cartesian_m("centre_lon", "centre_lat").items()
        },
    )
    for axis, cell_col in zip(_AXES, CUBE_COLUMNS):
        point = col(f"_{axis}")
        centre = col(f"_centre_{axis}")
        cell_range = sequence(
            floor((centre - buffer_m) / cell_size),
            floor((centre + buffer_m) / cell_size),
        )
        point_cells = point_cells.withColumn(cell_col, floor(point / cell_size))
        centre_cells = centre_cells.withColumn(cell_col, explode(cell_range))
    join_fn = join_crowded if split_crowded else DataFrame.join
    # Cartesian coordinates compress poorly, so drop them before the shuffle and keep only the cell indices.
    pairs = join_fn(
        point_cells.select(*points.columns, *CUBE_COLUMNS),
        centre_cells.select(*centres.columns, *CUBE_COLUMNS),
        [*on, *CUBE_COLUMNS],
    )
    pairs = pairs.filter(
        F.abs(col("lat") - col("centre_lat")) <= math.degrees(buffer_m / EARTH_RADIUS_M)
    )
    output_cols = dict.fromkeys(
        points.columns + centres.columns + (CUBE_COLUMNS if keep_cube else [])
    )
    with_distance = with_columns_no_pushdown(
        pairs.select(*output_cols), metres=metres_to_centre()
    )
    return with_distance.filter(
        col("metres") <= radius_m if inclusive else col("metres") < radius_m
    )


def nearest_join(
    points: DataFrame, centres: DataFrame, tolerance_m: float = TIE_TOLERANCE_M
) -> DataFrame:
    """Join each point to its nearest centre at any distance, including ties within ``tolerance_m``.

    The centres are indexed as a tree of bounding boxes. All points traverse it together, one join per level,
    and each prunes the boxes whose minimum distance exceeds another box's maximum distance. A point is
    therefore compared with a few dozen boxes per level, regardless of location. Both inputs are scanned twice.
    """
    centre_coords = centres.select("centre_lon", "centre_lat").distinct()
    centre_coords = materialize(
        centre_coords.withColumns(cartesian_m("centre_lon", "centre_lat")), "sites"
    )
    query_points = (
        points.select("lon", "lat").distinct().withColumns(cartesian_m("lon", "lat"))
    )
    candidates = with_columns_no_pushdown(query_points, cube=_cube_id(_TREE_DEPTH))

    low_deltas, high_deltas = (
        [col(f"{bound}_{axis}") - col(axis) for axis in _AXES]
        for bound in ("low", "high")
    )
    min_distance = _length(
        [greatest(low, -high, lit(0.0)) for low, high in zip(low_deltas, high_deltas)]
    )
    max_distance = _length(
        [greatest(-low, high) for low, high in zip(low_deltas, high_deltas)]
    )
    upper_bound = (
        F.min(max_distance).over(Window.partitionBy("lon", "lat"))
        + tolerance_m
        + _ROUNDING_MARGIN_M
    )
    for level in reversed(range(_TREE_DEPTH)):
        boxes = centre_coords.groupBy(
            _cube_id(level + 1).alias("cube"), _cube_id(level).alias("inner_cube")
        ).agg(
            *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
        )
        candidates = (
            candidates.join(boxes, "cube")
            .withColumn("limit", upper_bound)
            .filter(min_distance <= col("limit"))
            .select("lon", "lat", *_AXES, col("inner_cube").alias("cube"))
        )

    leaves = centre_coords.select(_cube_id(0).alias("cube"), "centre_lon", "centre_lat")
    nearest = (
        candidates.join(leaves, "cube")
        .withColumn("metres", metres_to_centre())
        .withColumn("least", F.min("metres").over(Window.partitionBy("lon", "lat")))
        .filter(col("metres") - col("least") <= tolerance_m)
        .select("lon", "lat", "centre_lon", "centre_lat", "metres")
    )
    matched = points.join(nearest, ["lon", "lat"]).join(
        centres, ["centre_lon", "centre_lat"]
    )
    return matched.select(*points.columns, *centres.columns, "metres")


def _cube_id(level: int) -> Column:
    """Return the bit-packed ID of the search tree cell containing (``x``, ``y``, ``z``) at ``level``."""
    cell_id = lit(0).cast("long")
    for axis in _AXES:
        cell_index = shiftright(
            floor((col(axis) + EARTH_RADIUS_M) / _LEAF_SIZE_M), level * _BITS_PER_LEVEL
        )
        cell_id = shiftleft(cell_id, _TREE_DEPTH * _BITS_PER_LEVEL).bitwiseOR(
            cell_index
        )
    return cell_id


def _length(components: Sequence[Column]) -> Column:
    return sqrt(sum(F.pow(component, 2) for component in components))
