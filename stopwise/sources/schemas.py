"""Schemas for all inputs: the six daily feeds and the supplementary datasets."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StringType, StructField, StructType


def text_schema(names: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in names])


@dataclass(frozen=True)
class Feed:
    """A daily feed definition. All values are strings to preserve leading zeros in codes such as ``001``.

    ``name`` identifies the feed in file names and ``table`` is its target table. ``columns`` maps
    each column to its source JSON key; ``optional`` does the same for columns present in only some
    deliveries. Archives must contain ``archive_keys`` if set, otherwise the keys of all ``columns``.
    """

    name: str
    table: str
    columns: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)
    archive_keys: tuple[str, ...] = ()

    @property
    def published_keys(self) -> dict[str, str]:
        """Mapping of column names to source JSON keys, including optional columns."""
        return {**self.columns, **self.optional}


# Feed names and JSON keys are in Portuguese to match the source feeds.
BUS_LINES = Feed(
    "linhas",
    "bus_lines",
    {
        "line_code": "COD",
        "line_name": "NOME",
        "category": "CATEGORIA_SERVICO",
        "color": "NOME_COR",
        "card_only": "SOMENTE_CARTAO",
    },
)
LINE_POINTS = Feed(
    "pontosLinha",
    "line_points",
    {
        "line_code": "COD",
        "direction": "SENTIDO",
        "seq": "SEQ",
        "stop_id": "NUM",
        "stop_name": "NOME",
        "stop_type": "TIPO",
        "lat": "LAT",
        "lon": "LON",
        "stop_group": "GRUPO",
        "itinerary_id": "ITINERARY_ID",
    },
)
LINE_TIMETABLE = Feed(
    "tabelaLinha",
    "line_timetable",
    {
        "line_code": "COD",
        "day_code": "DIA",
        "due_time": "HORA",
        "stop_id": "NUM",
        "stop_name": "PONTO",
        "block_code": "TABELA",
        "adapt": "ADAPT",
    },
)
VEHICLE_TIMETABLE = Feed(
    "tabelaVeiculo",
    "vehicle_timetable",
    {
        "line_code": "COD_LINHA",
        "line_name": "NOME_LINHA",
        "vehicle": "VEICULO",
        "block_code": "TABELA",
        "stop_id": "COD_PONTO",
        "due_time": "HORARIO",
    },
)
ITINERARY_SECTIONS = Feed(
    "trechosItinerarios",
    "itinerary_sections",
    {
        "line_code": "COD_LINHA",
        "line_name": "NOME_LINHA",
        "category_code": "COD_CATEGORIA",
        "category": "NOME_CATEGORIA",
        "company_code": "COD_EMPRESA",
        "company": "NOME_EMPRESA",
        "itinerary_id": "COD_ITINERARIO",
        "itinerary": "NOME_ITINERARIO",
        "from_stop": "COD_PTO_TRECHO_A",
        "to_stop": "COD_PTO_TRECHO_B",
        "from_seq": "SEQ_PONTO_TRECHO_A",
        "to_seq": "SEQ_PONTO_TRECHO_B",
        "length_m": "EXTENSAO_TRECHO_A_ATE_B",
        "stop_name": "STOP_NAME",
        "special_stop": "PTO_ESPECIAL",
        "section_type": "TIPO_TRECHO",
    },
    optional={
        "stop_id": "STOP_CODE",
        "timing_stop": "COD_PTO_PARADA_TH",
        "timing_stop_name": "NOME_PTO_PARADA_TH",
        "timing_seq": "SEQ_PTO_ITI_TH",
        "stop_short_name": "NOME_PTO_ABREVIADO",
    },
    archive_keys=(
        "COD_LINHA",
        "NOME_LINHA",
        "COD_CATEGORIA",
        "NOME_CATEGORIA",
        "COD_EMPRESA",
        "NOME_EMPRESA",
        "COD_ITINERARIO",
        "NOME_ITINERARIO",
        "STOP_CODE",
        "STOP_NAME",
    ),
)
GPS_PINGS = Feed(
    "veiculos",
    "gps_pings",
    {
        "line_code": "COD_LINHA",
        "vehicle": "VEIC",
        "lat": "LAT",
        "lon": "LON",
        "ping_time": "DTHR",
    },
)

NETWORK_FEEDS = (
    BUS_LINES,
    LINE_POINTS,
    LINE_TIMETABLE,
    VEHICLE_TIMETABLE,
    ITINERARY_SECTIONS,
)
FEEDS = (*NETWORK_FEEDS, GPS_PINGS)

PLACES_SCHEMA = (
    "place_id bigint, kind string, category string, place_name string, lat string, lon string, elevation string, "
    "address string, neighbourhood string, section_name string, stop_alias string"
)
ZONES_SCHEMA = "zone_id bigint, kind string, zone_name string, section_name string, shape string, density double"

# Source column headers in the city's place and zone datasets, by kind.
PUBLISHED_PLACE_HEADERS = {
    "health_unit": {
        "category": "categoria",
        "place_name": "nome",
        "lat": "latitude",
        "lon": "longitude",
        "elevation": "elevacao",
        "address": "endereco",
        "neighbourhood": "bairro",
        "section_name": "distrito",
    },
    "terminal": {
        "lon": "LONGITUDE",
        "lat": "LATITUDE",
        "place_name": "NOME_MAPA",
        "neighbourhood": "BAIRRO",
        "section_name": "REGIONAL",
    },
}
PUBLISHED_ZONE_HEADERS = {
    "section": {"shape": "WKT", "zone_name": "NOME"},
    "neighbourhood": {
        "shape": "WKT",
        "zone_name": "NOME",
        "section_name": "NM_REGIONAL",
    },
}

BIKE_STATIONS_SCHEMA = (
    "station_id bigint, station_name string, lat double, lon double, row_no int"
)
BIKE_TRIPS_SCHEMA = "trip_id bigint, from_station_id bigint, to_station_id bigint, user_type string, trip_seconds bigint"

# Schemas of the input Parquet tables. For rows ingested from files, ``file_name`` is the source file.
TABLE_SCHEMAS = {
    **{feed.table: text_schema([*feed.columns, "file_name"]) for feed in FEEDS},
    "feed_archives": "archive_path string, payload binary",
    "places": PLACES_SCHEMA,
    "zones": ZONES_SCHEMA,
    "map_points": "layer string, lon double, lat double, elevation double",
    "bike_stations": f"{BIKE_STATIONS_SCHEMA}, file_name string",
    "bike_trips": f"{BIKE_TRIPS_SCHEMA}, file_name string",
}


def get_feed(name: str) -> Feed:
    """Look up a feed by its source name or table name."""
    for feed in FEEDS:
        if name in (feed.name, feed.table):
            return feed
    raise ValueError(
        f"unknown feed {name!r}; choose from {[feed.table for feed in FEEDS]}"
    )
