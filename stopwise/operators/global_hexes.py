"""Global hexagonal cell ids in the H3 format used by mapping tools, computed with column expressions only.

A position is projected onto the nearest face of an icosahedron and snapped to a hexagonal lattice
with points ``a + b * OMEGA``. Each coarser lattice keeps one point in seven (aperture 7), and a point's
offset from its parent gives one digit of the id. The ancestor at resolution 0 is one of 122 base cells.
"""

from __future__ import annotations

import cmath
import math
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    call_function,
    coalesce,
    col,
    conv,
    get,
    lit,
    rint,
    shiftleft,
    struct,
    substring,
    translate,
    when,
    zip_with,
)

from stopwise.functions.columns import (
    ColumnOrName,
    as_column,
    with_columns_no_pushdown,
    all_finite,
)
from stopwise.functions.geo import cartesian_m
from stopwise.functions.hexgrid import with_nearest_centre

MAX_RESOLUTION = 15

# The published orientation of the H3 grid. Each entry holds the latitude and longitude of a face's centre
# and the bearing of its first axis, in radians.
FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)

# The home face of each base cell, whose axes define the cell's digits. Base cells are numbered north to south.
HOME_FACES = (
    1,
    2,
    1,
    2,
    0,
    1,
    1,
    2,
    0,
    2,
    1,
    1,
    3,
    3,
    11,
    4,
    0,
    6,
    0,
    2,
    7,
    2,
    0,
    6,
    10,
    6,
    3,
    11,
    4,
    3,
    0,
    4,
    5,
    0,
    7,
    11,
    7,
    10,
    12,
    6,
    7,
    4,
    3,
    3,
    4,
    6,
    11,
    8,
    5,
    14,
    5,
    12,
    10,
    4,
    12,
    7,
    11,
    10,
    13,
    10,
    11,
    9,
    8,
    6,
    8,
    9,
    14,
    5,
    16,
    8,
    5,
    12,
    7,
    12,
    10,
    9,
    13,
    16,
    15,
    15,
    16,
    14,
    13,
    5,
    8,
    14,
    9,
    14,
    17,
    12,
    16,
    17,
    15,
    16,
    9,
    15,
    13,
    8,
    13,
    17,
    19,
    14,
    19,
    17,
    13,
    17,
    16,
    9,
    15,
    15,
    18,
    18,
    19,
    17,
    19,
    18,
    18,
    19,
    19,
    18,
    19,
    18,
)

# Direction digits for offsets at 0, 60, ... 300 degrees. The twelve pentagons have no children at 240 degrees.
# PENTAGON_SECTORS lists their five sectors in multiples of 60 degrees, anticlockwise from the home face.
DIGITS = "462315"
PENTAGON_SECTORS = (3, 5, 0, 1, 2)

OMEGA = cmath.rect(1, 2 * math.pi / 3)
_CORNERS = tuple(2 * OMEGA**rotation for rotation in range(3))
_BASE_SPACING = (3 - math.sqrt(5)) / 2


def with_global_cell(
    points: DataFrame, resolution: int, output_col: str = "cell"
) -> DataFrame:
    """Add the numeric id of the cell containing ``lon``, ``lat``, or null if the coordinates are invalid.

    The ids are tested for global coverage and against a few known values, but not against the H3 library.
    Validate a sample against that library before exchanging ids with other tools.
    """
    if not 0 <= resolution <= MAX_RESOLUTION:
        raise ValueError(f"the resolution must lie between 0 and {MAX_RESOLUTION}")
    positions = points.select(struct(*points.columns).alias("point"), "lon", "lat")
    base_coords = _ascend_to_base_cell(
        _project_to_lattice(positions, resolution), resolution
    )
    # The lookup table always has 320 rows, so it is safe to broadcast.
    with_base_cell = base_coords.join(
        broadcast(points.sparkSession.createDataFrame(_build_base_cell_lookup())),
        ["face", "a", "b"],
        "left",
    )
    face_digits = conv(col("steps").cast("long"), 10, 8)
    digit_mapping = get("spellings", substring(face_digits, 1, 1).cast("int"))
    digits = conv(
        call_function("translate", face_digits, lit(DIGITS), digit_mapping), 8, 10
    ).cast("long")
    cell = parent_cell((1 << 59) + shiftleft("base", 45) + digits, resolution)
    has_valid_coords = (F.abs("point.lat") <= 90) & (F.abs("point.lon") <= 180)
    return with_base_cell.select(
        "point.*", when(has_valid_coords, cell).alias(output_col)
    )


def parent_cell(cell: ColumnOrName, resolution: int) -> Column:
    """Return the ancestor of a cell at a coarser ``resolution``."""
    unused_digits_mask = (1 << 3 * (MAX_RESOLUTION - resolution)) - 1
    return (
        as_column(cell)
        .bitwiseAND(~(15 << 52))
        .bitwiseOR(resolution << 52 | unused_digits_mask)
    )


def cell_to_string(cell: ColumnOrName) -> Column:
    """Format a cell id as a standard H3 hexadecimal string, such as ``8928308280fffff``."""
    return translate(F.hex(cell), "ABCDEF", "abcdef")


def _project_to_lattice(points: DataFrame, resolution: int) -> DataFrame:
    """Add the nearest ``face`` and the nearest lattice point ``a``, ``b`` on that face."""
    lon, lat = (
        coalesce(when(all_finite(name), col(name)), lit(0.0)) for name in ("lon", "lat")
    )
    position = cartesian_m(lon, lat)

    # Higher-order functions force a codegen boundary. A single generated method would be too large to compile.
    def dot_with_face_vector(vectors: np.ndarray) -> Column:
        products = zip_with(
            array(*position), get(lit(vectors.tolist()), "face"), lambda a, b: a * b
        )
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    centres, face_axes = _compute_face_frames()
    centre_dot_products = (
        sum(col(axis) * component for axis, component in zip(position, centre))
        for centre in centres.tolist()
    )
    with_face = with_columns_no_pushdown(
        points.withColumns(position).withColumn("heights", array(*centre_dot_products)),
        height=array_max("heights"),
        face=array_position("heights", array_max("heights")).cast("int") - 1,
    )
    scaled_axes = (
        face_axes
        / _BASE_SPACING
        * 7 ** (resolution // 2)
        * (2 - OMEGA) ** (resolution & 1)
    )
    east, north = (
        dot_with_face_vector(axes) / col("height")
        for axes in (scaled_axes.real, scaled_axes.imag / OMEGA.imag)
    )
    q, r = (coalesce(name, lit(0.0)) for name in ("q", "r"))
    return with_nearest_centre(with_face, east, north).withColumns({"a": q + r, "b": r})


def _ascend_to_base_cell(df: DataFrame, resolution: int) -> DataFrame:
    """Replace ``a``, ``b`` with their resolution 0 ancestor and encode the path from it in ``steps`` as octal digits."""
    a, b, parent_a, parent_b = map(col, ("a", "b", "up_a", "up_b"))
    df = df.withColumn("steps", lit(0.0))
    for level in range(resolution, 0, -1):
        # Parent coordinates map to child coordinates by a factor of 2 - OMEGA at odd levels and 3 + OMEGA at even ones.
        m, n = (2, -1) if level & 1 else (3, 1)
        parent_cols = {
            "up_a": rint((a * (m - n) + b * n) * (1 / 7)),
            "up_b": rint((b * m - a * n) * (1 / 7)),
        }
        offset_a = a - (parent_a * m - parent_b * n)
        offset_b = b - (parent_a * n + parent_b * (m - n))
        # Modulo 7, this equals the DIGITS entry for the offset's direction, or 0 for the centre child.
        raw_digit = 4 * offset_a + 2 * offset_b
        digit = when(raw_digit < 0, raw_digit + 7).otherwise(raw_digit)
        updated_steps = col("steps") + digit * 8.0 ** (MAX_RESOLUTION - level)
        df = df.withColumns(parent_cols).withColumns(
            {"a": parent_a, "b": parent_b, "steps": updated_steps}
        )
    return df


@cache
def _compute_face_frames() -> tuple[np.ndarray, np.ndarray]:
    """Return each face's centre as a unit vector, and its two axes as the real and imaginary parts of one vector."""
    lat, lon, bearing = np.array(FACES).T
    centres = np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )
    east = np.stack([-np.sin(lon), np.cos(lon), np.zeros_like(lon)], axis=1)
    first_axis = (
        np.cos(bearing)[:, None] * np.cross(centres, east)
        + np.sin(bearing)[:, None] * east
    )
    return centres, first_axis + 1j * np.cross(centres, first_axis)


@cache
def _build_base_cell_lookup() -> pa.Table:
    """Map each face and resolution 0 lattice point on or adjacent to it to a base cell and its digit mappings.

    Digits are rotated from the face's axes to those of the cell's home face. ``spellings`` holds the rotated
    ``DIGITS``, indexed by the leading non-zero digit. The rotation depends on that digit only for pentagons.
    """
    centres, face_axes = _compute_face_frames()
    lattice = {(a, b): a + b * OMEGA for a, b in product(range(-2, 3), repeat=2)}
    face_points = [point for point in lattice.values() if abs(point) < 1.5] + list(
        _CORNERS
    )
    faces = range(len(FACES))

    def to_unit_vector(face: int, point: complex) -> np.ndarray:
        vector = (
            centres[face] + _BASE_SPACING * (face_axes[face] * point.conjugate()).real
        )
        return vector / np.linalg.norm(vector)

    vectors_by_z = {
        round(to_unit_vector(*face_point)[2], 7): to_unit_vector(*face_point)
        for face_point in product(faces, face_points)
    }
    base_cell_centres = np.array(
        [vectors_by_z[z] for z in sorted(vectors_by_z, reverse=True)]
    )

    def find_base_cell(face: int, point: complex) -> int:
        return int(np.argmax(base_cell_centres @ to_unit_vector(face, point)))

    def to_sector(vector: complex) -> int:
        return round(cmath.phase(vector) * 3 / math.pi) % 6

    corners = [
        {find_base_cell(face, corner): corner for corner in _CORNERS} for face in faces
    ]

    def get_hexagon_rotations(face: int, home_face: int) -> list[int]:
        cell_a, cell_b, *_ = corners[face].keys() & corners[home_face].keys()
        return [
            to_sector(
                (corners[home_face][cell_a] - corners[home_face][cell_b])
                / (corners[face][cell_a] - corners[face][cell_b])
            )
        ] * 6

    def get_pentagon_rotations(face: int, home_face: int, base_cell: int) -> list[int]:
        axis = base_cell_centres[base_cell]
        start, end = (
            centres[face_id] - axis * (centres[face_id] @ axis)
            for face_id in (home_face, face)
        )
        face_offset = round(
            math.atan2(np.cross(start, end) @ axis, start @ end) * 5 / (2 * math.pi)
        )
        inward_sector = to_sector(-corners[face][base_cell])
        return [
            (
                PENTAGON_SECTORS[
                    (face_offset + (sector - inward_sector + 3) % 6 - 3) % 5
                ]
                - sector
            )
            % 6
            for sector in range(6)
        ]

    rows = []
    for face, ((a, b), point) in product(faces, lattice.items()):
        base_cell = find_base_cell(face, point)
        is_pentagon = any(cmath.isclose(point, corner) for corner in _CORNERS)
        if is_pentagon or abs(point) < 1.9:
            home_face = HOME_FACES[base_cell]
            rotations = (
                get_pentagon_rotations(face, home_face, base_cell)
                if is_pentagon
                else get_hexagon_rotations(face, home_face)
            )
            rotated_digits = {
                leading_digit: DIGITS[rotation:] + DIGITS[:rotation]
                for leading_digit, rotation in zip(DIGITS, rotations)
            }
            digit_mappings = [
                rotated_digits.get(str(leading_digit), DIGITS)
                for leading_digit in range(7)
            ]
            rows.append(
                {
                    "face": face,
                    "a": float(a),
                    "b": float(b),
                    "base": base_cell,
                    "spellings": digit_mappings,
                }
            )
    return pa.Table.from_pylist(rows)
