"""Match bus stops to places of interest: health units and terminals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    length,
    lit,
    sequence,
    substring,
    trim,
)

from stopwise.functions.columns import filled
from stopwise.functions.geo import with_parsed_coordinates
from stopwise.operators.ordering import mark_group_min, salted_join, with_single_row
from stopwise.operators.spatial import (
    TIE_TOLERANCE_M,
    as_centres,
    distance_join,
    metres_to_centre,
    nearest_join,
)
from stopwise.operators.zones import AREA_COLUMNS, assign_zone
from stopwise.workspace import materialize

HEALTH_UNIT, TERMINAL = "health_unit", "terminal"

WALK_RADIUS_M = 2_000.0


def parse_places(places: DataFrame, kind: str) -> DataFrame:
    """Filter places by ``kind`` and parse their coordinates. Unparseable coordinates become null."""
    return with_parsed_coordinates(places.filter(col("kind") == kind))


def locate_places(places: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean the manually maintained place list and add area names from the parsed zones containing each place.

    Falls back to the stored area name if no zone contains the place.
    """
    parsed = with_parsed_coordinates(places)
    cleaned = parsed.select(
        "place_id",
        "kind",
        trim("place_name").alias("place_name"),
        trim("address").alias("address"),
        "lat",
        "lon",
        *(trim(name).alias(f"stored_{name}") for _, name in AREA_COLUMNS.values()),
    )
    enriched = cleaned.join(assign_zone(parsed, zones, "place_id"), "place_id")
    for _, name in AREA_COLUMNS.values():
        enriched = enriched.withColumn(name, coalesce(name, f"stored_{name}")).drop(
            f"stored_{name}"
        )
    return enriched


def link_terminals(stops: DataFrame, places: DataFrame) -> DataFrame:
    """Match each stop to every terminal whose ``stop_alias`` is a literal substring of the stop name.

    Names are exploded into character n-grams for each alias length, then equi-joined to the aliases.
    The cost scales with the number of distinct alias lengths rather than the number of terminals.
    """
    terminals = places.filter((col("kind") == TERMINAL) & filled("stop_alias")).select(
        "place_id", col("place_name").alias("terminal_name"), "stop_alias"
    )
    alias_lengths = terminals.agg(collect_set(length("stop_alias")).alias("widths"))
    ngrams = (
        with_single_row(stops.select("stop_name").distinct(), alias_lengths)
        .select("stop_name", explode_outer("widths").alias("width"))
        .filter(col("width") <= length("stop_name"))
        .withColumn(
            "start", explode(sequence(lit(1), length("stop_name") - col("width") + 1))
        )
        .select(
            "stop_name",
            substring("stop_name", col("start"), col("width")).alias("stop_alias"),
        )
    )
    matches = (
        ngrams.join(terminals, "stop_alias", "left_semi")
        .distinct()
        .join(terminals, "stop_alias")
    )
    return stops.join(matches, "stop_name").select(
        "stop_id", "place_id", "stop_name", "terminal_name"
    )


def walk_edges(
    stops: DataFrame, places: DataFrame, radius_m: float = WALK_RADIUS_M
) -> DataFrame:
    """Return all stop-place pairs within walking distance (strictly less than ``radius_m``)."""
    pairs = distance_join(
        stops.select("stop_id", "lon", "lat"), as_centres(places, "place_id"), radius_m
    )
    return pairs.select("stop_id", "place_id", "metres")


def build_distance_matrix(
    stops: DataFrame, places: DataFrame, zone_col: str = "neighbourhood_id"
) -> DataFrame:
    """Compute the distance from each place to every bus stop in the same zone.

    A zone is required by design. To match across zones, use ``distance_join`` or ``nearest_join``.
    """
    stop_coords = stops.select("stop_id", zone_col, "lon", "lat")
    pairs = salted_join(
        stop_coords, as_centres(places, "place_id", zone_col), zone_col, "stop_id"
    )
    return pairs.select(
        "place_id", "stop_id", zone_col, metres_to_centre().alias("metres")
    )


def mark_nearest_stop_in_zone(
    stops: DataFrame, places: DataFrame, zone_col: str = "neighbourhood_id"
) -> DataFrame:
    """Return ``build_distance_matrix`` with ``is_nearest`` flagging each place's nearest stop, including ties."""
    pairs = materialize(build_distance_matrix(stops, places, zone_col), "zone-pairs")
    return mark_group_min(pairs, ["place_id"], "metres", "is_nearest", TIE_TOLERANCE_M)


def find_nearest_poi(stops: DataFrame, places: DataFrame) -> DataFrame:
    """Add the ``place_id`` and distance in ``metres`` of each stop's nearest place. Ties are kept."""
    return nearest_join(stops, as_centres(places, "place_id")).select(
        *stops.columns, "place_id", "metres"
    )


def select_nearest_per_group(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the pairs with the minimum ``metres`` per group, including ties. Rows with a null key are dropped."""
    return (
        mark_group_min(pairs, keys, "metres", "_closest", TIE_TOLERANCE_M)
        .filter("_closest")
        .drop("_closest")
    )
