"""Builds a copy of the input tables with synthetic data quality issues for edge case tests."""

from __future__ import annotations

import random
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stopwise.sources.schemas import TABLE_SCHEMAS

NON_NULL_COLUMNS = {
    "file_name",
    "archive_path",
    "payload",
    "place_id",
    "zone_id",
    "zone_name",
    "kind",
    "layer",
}
NON_NULL_COLUMNS |= {"station_id", "row_no", "trip_id"}
DUPLICATE_FREE_TABLES = {"feed_archives", "places", "zones", "bike_stations"}

# Suffixes that expose trimming, escaping and encoding bugs in CSV, JSON or SQL round trips.
EDGE_CASE_SUFFIXES = [" ", ' "x", y', "; z", "\\", "\n2", "\r\n3", "é😀", "\t", "\\N"]


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Copy the tables, adding nulls, duplicates, special characters and skew (a third of vehicles share one ID)."""
    rng = random.Random(7)
    for name in TABLE_SCHEMAS:
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = [_inject_nulls(row, rng) for row in source_table.to_pylist()]
        if name not in DUPLICATE_FREE_TABLES:
            rows += rng.sample(rows, len(rows) // 20)
        if name == "gps_pings":
            rows += [row | {"line_code": "001"} for row in rng.sample(rows, 100)]
            rows += [
                row | {"lon": row["lon"] + "9"}
                for row in rng.sample(rows, 100)
                if row["lon"]
            ]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            target_dir / f"{name}.parquet",
        )


def _inject_nulls(row: dict, rng: random.Random) -> dict:
    for column in ("vehicle", "direction", "stop_name", "line_name", "place_name"):
        if value := row.get(column):
            value_hash = zlib.crc32(value.encode())
            if column == "vehicle" and value_hash % 3 == 0:
                row[column] = "SHARED"
            elif value_hash % 4 == 1:
                row[column] += EDGE_CASE_SUFFIXES[value_hash % len(EDGE_CASE_SUFFIXES)]
    return {
        name: None if name not in NON_NULL_COLUMNS and rng.random() < 0.004 else value
        for name, value in row.items()
    }
