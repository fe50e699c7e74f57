import math
import random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from stopwise.functions.geo import haversine_m, within_radius, wkt_point
from stopwise.operators import labels, places, spatial, zones
from stopwise.sources.parquet import read_table
from tests import brute_force
from tests.comparing import assert_same_rows, sorted_tuples

POINTS_SCHEMA = "id int, lon double, lat double"
ZONES_SCHEMA = "zone_id long, kind string, zone_name string, shape string"

# Edge cases for lat/lon grids: the antimeridian, both poles, and high latitudes.
EDGE_CASE_LOCATIONS = [
    (-30.4, -20.4, 0.03),
    (180.0, 10.0, 0.03),
    (0.0, 90.0, 180.0),
    (50.0, -89.99, 180.0),
    (20.0, 80.0, 0.2),
]


def random_points(seed, points_per_location):
    rng = random.Random(seed)
    coords = [
        (
            (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
            max(-90.0, min(90.0, lat + rng.uniform(-0.03, 0.03))),
        )
        for lon, lat, lon_spread in EDGE_CASE_LOCATIONS
        for _ in range(points_per_location)
    ]
    return [(point_id, *coord) for point_id, coord in enumerate(coords)]


def wkt(*rings):
    return (
        "POLYGON ("
        + ", ".join(
            "(" + ", ".join(f"{x} {y}" for x, y in ring) + ")" for ring in rings
        )
        + ")"
    )


def square(x, y, side):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]


def test_haversine_distance_and_within_radius(table):
    points_df = table(
        POINTS_SCHEMA, [(1, 0.0, 1.0), (2, 180.0, 0.0), (3, None, 1.0), (4, 0.0, 0.004)]
    )
    origin = lit(0.0)
    result_df = points_df.select(
        "id",
        haversine_m(origin, origin, "lon", "lat"),
        within_radius("lon", "lat", (0.0, 0.0)),
    )
    assert [row[1] for row in sorted_tuples(result_df)] == pytest.approx(
        [111_194.93, math.pi * 6_371_000, None, 444.7797]
    )
    assert [row[2] for row in sorted_tuples(result_df)] == [False, False, None, True]


def test_wkt_point_avoids_scientific_notation(table):
    points_df = table(POINTS_SCHEMA, [(1, -1.25e-7, 5e-4), (2, -30.5, 20.0)])
    assert [
        text
        for _, text in sorted_tuples(points_df.select("id", wkt_point("lon", "lat")))
    ] == [
        "POINT(-0.000000125 0.00050)",
        "POINT(-30.5 20.0)",
    ]


@pytest.mark.parametrize("radius_m", [300, 2_000])
def test_distance_join_matches_brute_force_at_edge_case_locations(table, radius_m):
    points = random_points(1, 60)
    centres = random_points(2, 30)
    expected = [
        (p, c)
        for p, *point in points
        for c, *centre in centres
        if brute_force.metres(*point, *centre) < radius_m
    ]
    null_points = [(-1, None, None)]
    centres_df = spatial.as_centres(
        table(POINTS_SCHEMA, centres + null_points), col("id").alias("centre")
    )
    result_df = spatial.distance_join(
        table(POINTS_SCHEMA, points + null_points), centres_df, radius_m
    )
    assert sorted_tuples(result_df, "id", "centre") == expected


def test_nearest_join_has_no_distance_limit_and_keeps_ties(table):
    points = random_points(3, 20) + [
        (1000, 149.6, 20.4),
        (1001, 0.0, 0.0),
        (1002, 100.0, 0.0),
    ]
    centres = random_points(4, 25) + [
        (1000, 100.0, 0.5),
        (1001, 100.0, 0.5),
        (1002, 100.0, -0.5),
    ]
    expected = []
    for point_id, *point in points:
        distances = {
            centre_id: brute_force.metres(*point, *centre)
            for centre_id, *centre in centres
        }
        expected += [
            (point_id, centre_id)
            for centre_id, dist in distances.items()
            if dist - min(distances.values()) <= 0.001
        ]
    result_df = spatial.nearest_join(
        table(POINTS_SCHEMA, points),
        spatial.as_centres(table(POINTS_SCHEMA, centres), col("id").alias("c")),
    )
    assert sorted_tuples(result_df, "id", "c") == expected


def test_only_well_formed_closed_polygons_are_valid(table):
    # The malformed geometries are synthetic test data.
    ring = "(0 0, 1 0, 1 1, 0 0)"
    json_ring = "[[0, 0], [1, 0], [1, 1], [0, 0]]"
    valid = [
        f"POLYGON({ring})",
        "POLYGON ( ( 0 0 ,1e0 0,1 1,0.0 0 ) ) ",
        f"MULTIPOLYGON (({ring}, {ring}), ({ring}))",
    ]
    valid += [f'{{"coordinates": [{json_ring}], "type": "Polygon"}}']
    valid += [f'{{"type": "MultiPolygon", "coordinates": [[{json_ring}]]}}']
    invalid = [
        None,
        "",
        "POLYGON EMPTY",
        "POLYGON ()",
        f"POLYGON({ring}",
        f"POLYGON({ring}))",
        f"polygon({ring})",
    ]
    invalid += [
        "POLYGON((0 0, 1 0, 0 0))",
        "POLYGON((0 0, 1 0, 1 1, 0 1))",
        "POLYGON((0 0, 1, 1 1, 0 0))",
    ]
    invalid += [
        f"MULTIPOLYGON({ring})",
        f"POLYGON(({ring}))",
        f"LINESTRING{ring}",
        valid[3][:-1],
        valid[3] + "x",
    ]
    invalid += [
        f'{{"type": "LineString", "coordinates": [{json_ring}]}}',
        '{"type": "Polygon", "coordinates": []}',
    ]
    zones_df = zones.parse_zones(
        table(
            ZONES_SCHEMA,
            [(n, "tract", "z", shape) for n, shape in enumerate(valid + invalid)],
        )
    )
    stats = [
        row[1:]
        for row in sorted_tuples(
            zones_df, "zone_id", "is_valid", "polygons", "holes", "points"
        )
    ]
    triangle = (True, 1, 0, 4)
    assert stats == [triangle, triangle, (True, 2, 1, 12), triangle, triangle] + [
        (False, None, None, None)
    ] * len(invalid)


def test_zone_join_excludes_holes_and_assigns_shared_boundary_to_one_zone(table):
    shapes = [
        wkt(square(0, 0, 4), square(1, 1, 2)),
        wkt(square(4, 0, 4)),
        wkt(square(0, 4, 4)),
    ]
    zones_df = zones.parse_zones(
        table(
            ZONES_SCHEMA, [(n, "section", "z", shape) for n, shape in enumerate(shapes)]
        )
    )
    points_df = table(
        POINTS_SCHEMA,
        [
            (1, 0.5, 0.5),
            (2, 2.0, 2.0),
            (3, 4.0, 2.0),
            (4, 2.0, 4.0),
            (5, 8.0, 2.0),
            (6, None, None),
        ],
    )
    assert sorted_tuples(
        zones.join_containing_zones(points_df, zones_df), "id", "zone_id"
    ) == [(1, 0), (3, 1), (4, 2)]


def test_zone_join_matches_ray_casting_across_sizes_and_vertex_counts(table):
    rng = random.Random(5)

    def make_star_ring(radius, num_vertices):
        angles = [2 * math.pi * i / num_vertices for i in range(num_vertices)]
        radii = [radius * rng.uniform(0.3, 1) for _ in angles]
        ring = [
            (-30 + r * math.cos(angle), -20 + r * math.sin(angle))
            for angle, r in zip(angles, radii)
        ]
        return [*ring, ring[0]]

    sizes = [(0.0002, 7), (0.01, 2_000), (0.02, 12), (1.0, 40), (60.0, 9)]
    rings = [make_star_ring(*size) for size in sizes]
    coords = [
        (-30 + rng.gauss(0, r / 2), -20 + rng.gauss(0, r / 2))
        for r, _ in sizes
        for _ in range(60)
    ]
    expected = [
        (p, z)
        for p, coord in enumerate(coords)
        for z, ring in enumerate(rings)
        if brute_force.is_inside(*coord, [ring])
    ]
    zones_df = zones.parse_zones(
        table(
            ZONES_SCHEMA,
            [(n, "section", "z", wkt(ring)) for n, ring in enumerate(rings)],
        )
    )
    points_df = table(
        POINTS_SCHEMA, [(point_id, *coord) for point_id, coord in enumerate(coords)]
    )
    assert (
        sorted_tuples(zones.join_containing_zones(points_df, zones_df), "id", "zone_id")
        == expected
    )


def test_zones_and_places_match_reference_sql(spark, awkward_dir, awkward_sql):
    zones_df = zones.parse_zones(read_table(spark, awkward_dir, "zones"))
    expected_zones = awkward_sql.table("checked_zones")
    assert_same_rows(zones_df.select(*expected_zones.column_names), expected_zones)
    located_df = places.locate_places(
        read_table(spark, awkward_dir, "places"), zones_df
    )
    assert_same_rows(located_df, awkward_sql.table("located_places"))


def test_terminal_aliases_match_as_literal_substrings(table):
    names = [
        "Terminal Port?o Sul - Terminal Port?o",
        "Terminal Portão",
        "terminal port?o",
        None,
        "",
        "x😀",
    ]
    stops_df = table(
        "stop_id string, stop_name string",
        [(str(n), name) for n, name in enumerate(names)],
    )
    aliases = ["Terminal Port?o", "Terminal Port?o Sul", "", None, "😀"]
    terminals_df = table(
        "place_id long, kind string, place_name string, stop_alias string",
        [(n, "terminal", "T", alias) for n, alias in enumerate(aliases)]
        + [(9, "health_unit", "U", "Terminal")],
    )
    assert sorted_tuples(
        places.link_terminals(stops_df, terminals_df), "stop_id", "place_id"
    ) == [("0", 0), ("0", 1), ("5", 4)]


def test_label_repair_requires_a_unique_match(table):
    # The corrupted names are synthetic test data.
    official_df = table(
        "name string",
        [(f"REGIONAL {name}",) for name in ("PORTÃO", "PORTÃO", "SUL", "SAL")],
    )
    raw_labels = [" port�o ", "S�L", "Portao", None, "REGIONAL SUL", ""]
    repaired_df = labels.repair_labels(
        table("id int, label string", enumerate(raw_labels)), "label", official_df
    )
    assert [
        row[1:]
        for row in sorted_tuples(repaired_df, "id", "candidates", "repaired_name")
    ] == [
        (1, "REGIONAL PORTÃO"),
        (2, "S�L"),
        (0, "Portao"),
        (0, None),
        (1, "REGIONAL SUL"),
        (0, ""),
    ]


def test_recode_labels_applies_rules_in_step_order(table):
    labels_df = table(
        "area string, label string",
        [("a", "old"), ("b", "old"), ("c", "fine"), ("d", None), (None, None)],
    )
    name_rules = [(1, "name", "old", None, "new")] * 2 + [
        (1, "name", "old", None, "newer"),
        (1, "name", "new", None, "x"),
    ]
    area_rules = [
        (2, "both", "new", "b", "special"),
        (2, "area", None, "c", "fine"),
        (2, "area", None, "d", "given"),
    ]
    rules_df = table(
        "step int, kind string, old_name string, only_in string, new_name string",
        area_rules + name_rules,
    )
    assert sorted_tuples(
        labels.recode_labels(labels_df, "label", rules_df, "area")
    ) == [
        (None, None, None),
        ("a", "new", "name"),
        ("b", "special", "both"),
        ("c", "fine", None),
        ("d", "given", "area"),
    ]


def test_distance_join_spreads_skewed_stop_across_partitions(spark, table, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    stop = when(col("id") % 3 == 0, 0).otherwise(col("id") % 400 + 1)
    events_df = spark.range(30_000).select(
        "id", stop.alias("near"), (stop / 100).alias("lon"), lit(1.0).alias("lat")
    )
    stops_df = table(
        "stop long, lon double, lat double",
        [(stop_id, stop_id / 100, 1.0) for stop_id in range(401)],
    )
    pairs_df = spatial.distance_join(
        events_df, spatial.as_centres(stops_df, "stop"), 10
    )
    result_pdf = pairs_df.withColumn("task", spark_partition_id()).toPandas()
    assert (
        sorted(result_pdf["id"]) == list(range(30_000))
        and (result_pdf["stop"] == result_pdf["near"]).all()
    )
    assert (
        result_pdf[result_pdf["stop"] == 0]["task"].nunique() >= 3
        and result_pdf["task"].value_counts().max() < 7_500
    )
