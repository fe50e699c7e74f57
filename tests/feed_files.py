"""Helpers for writing small feed files for the job and streaming tests."""

from __future__ import annotations

import json
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from stopwise.sources.schemas import FEEDS


def make_ping(
    ping_time: str, lat: str = "1.0", vehicle: str = "V", line_code: str = "001"
) -> dict:
    return {
        "COD_LINHA": line_code,
        "VEIC": vehicle,
        "LAT": lat,
        "LON": "1.0",
        "DTHR": ping_time,
    }


def write_feed_file(output_dir: Path, file_name: str, *records: dict) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    (output_dir / file_name).write_text(
        "".join(json.dumps(record) + "\n" for record in records)
    )
    return str(output_dir / file_name)


def write_raw_feeds(data_dir: str, raw_dir: Path) -> None:
    """Export the feed tables in ``data_dir`` as JSON Lines in the source layout: ``YYYY-MM/<feed>/<file>``."""
    for feed in FEEDS:
        records_by_file = defaultdict(list)
        for row in pq.read_table(f"{data_dir}/{feed.table}.parquet").to_pylist():
            records_by_file[row["file_name"]].append(
                {key: row[column] for column, key in feed.columns.items()}
            )
        for file_name, records in records_by_file.items():
            write_feed_file(
                raw_dir / file_name[:7].replace("_", "-") / feed.name.lower(),
                file_name,
                *records,
            )
