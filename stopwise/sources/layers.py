"""Readers for geospatial layers and reference datasets in common interchange formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    map_from_arrays,
    raise_error,
    startswith,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stopwise.functions.columns import all_finite, named
from stopwise.functions.jsontext import parse_complete_json
from stopwise.sources import schemas
from stopwise.sources.delimited import read_csv, read_csv_files, read_text_columns
from stopwise.sources.files import Paths, to_path_list
from stopwise.sources.json_split import split_json

NO_DATA_ELEVATION = -1000.0

# Common geometry column names in CSV files, in lowercase.
SHAPE_HEADERS = ("wkt", "shape", "geometry", "geom", "the_geom")

_FEATURE_SCHEMA = (
    "struct<type: string, properties: map<string, string>, geometry: string>"
)


def read_layer(
    spark: SparkSession,
    paths: Paths,
    file_format: str,
    geometry_col: str | None = None,
    sep: str = ",",
) -> DataFrame:
    """Read a polygon layer's features as a ``properties`` string map and a ``shape`` geometry string.

    ``csv`` expects a header row and WKT in ``geometry_col`` or one of ``SHAPE_HEADERS``. ``geojson`` expects one
    FeatureCollection per file and is split by byte range; a malformed file fails the job with its path in the error.
    ``geojsonl`` expects one Feature per line. Geometries that do not match the layer's format become null.
    """
    if file_format == "csv":
        return _to_wkt_features(read_text_columns(spark, paths, sep), geometry_col)
    if file_format == "geojsonl":
        features_df = spark.read.json(
            to_path_list(paths), StructType.fromDDL(_FEATURE_SCHEMA)
        )
    elif file_format == "geojson":
        collection = parse_complete_json(
            "text", f"struct<features: array<{_FEATURE_SCHEMA}>>"
        )
        parse_error = raise_error(
            concat("path", lit(" is no complete FeatureCollection"))
        )
        documents_df = split_json(spark, paths, '{"features":[', "]}")
        features_df = documents_df.select(
            inline(coalesce(collection, parse_error)["features"])
        )
    else:
        raise ValueError(
            f"unknown zone format {file_format!r}; choose csv, geojson or geojsonl"
        )
    geometry = when(startswith("geometry", lit("{")), col("geometry"))
    return features_df.dropna(how="all", subset=["properties", "geometry"]).select(
        "properties", geometry.alias("shape")
    )


def read_zones(spark: SparkSession, paths: Paths, file_format: str) -> DataFrame:
    """Read a polygon layer into the ``zones`` schema. Property names must match the column names."""
    if file_format == "csv":
        return read_csv(spark, paths, schemas.ZONES_SCHEMA)
    schema = StructType.fromDDL(schemas.ZONES_SCHEMA)
    typed_cols = {
        field.name: col("properties")[field.name].try_cast(field.dataType)
        for field in schema
    }
    return (
        read_layer(spark, paths, file_format)
        .withColumns(typed_cols | {"shape": col("shape")})
        .select(schema.names)
    )


def read_xyz(
    spark: SparkSession, paths: Paths, nodata_threshold: float = NO_DATA_ELEVATION
) -> DataFrame:
    """Read an XYZ raster (``lon lat elevation``), keeping finite values strictly above ``nodata_threshold``."""
    cells_df = spark.read.csv(
        to_path_list(paths), "lon double, lat double, elevation double", sep=" "
    )
    return cells_df.filter(
        all_finite("lon", "lat", "elevation") & (col("elevation") > nodata_threshold)
    )


def read_points(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read point reports from CSV with a header row and the columns ``lon`` and ``lat``."""
    return read_csv(spark, paths, "lon double, lat double", multi_line=False)


def read_places(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read health units and terminals from CSV with a header row."""
    return read_csv(spark, paths, schemas.PLACES_SCHEMA)


def read_published_list(spark: SparkSession, paths: Paths, kind: str) -> DataFrame:
    """Read published health units, terminals, sections or neighbourhoods into the ``places`` or ``zones`` schema.

    Columns are mapped by header name. The sources have no IDs, so each distinct row is hashed into a surrogate key.
    """
    headers = (schemas.PUBLISHED_PLACE_HEADERS | schemas.PUBLISHED_ZONE_HEADERS)[kind]
    id_field, *fields = StructType.fromDDL(
        schemas.PLACES_SCHEMA
        if kind in schemas.PUBLISHED_PLACE_HEADERS
        else schemas.ZONES_SCHEMA
    )
    column_mapping = {"kind": lit(kind)} | {
        column: col(header) for column, header in headers.items()
    }
    raw_df = spark.read.csv(
        to_path_list(paths), header=True, escape='"', multiLine=True
    )
    typed_df = raw_df.select(
        *(
            column_mapping.get(field.name, lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in fields
        )
    )
    return typed_df.distinct().select(
        xxhash64(to_json(struct(*typed_df.columns))).alias(id_field.name), "*"
    )


def read_bike_stations(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read quarterly station lists from CSV with a header row. File paths must sort by quarter."""
    return read_csv_files(spark, paths, schemas.BIKE_STATIONS_SCHEMA)


def read_bike_trips(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read quarterly bike rentals from CSV with a header row."""
    return read_csv_files(spark, paths, schemas.BIKE_TRIPS_SCHEMA, multi_line=False)


def _to_wkt_features(df: DataFrame, geometry_col: str | None) -> DataFrame:
    geometry_col = geometry_col or next(
        (name for name in df.columns if name.lower() in SHAPE_HEADERS), None
    )
    if geometry_col not in df.columns:
        raise ValueError(f"name the column with the shape among {df.columns}")
    property_cols = [name for name in df.columns if name != geometry_col]
    geometry = named(geometry_col)
    properties = map_from_arrays(
        lit(property_cols), array(*map(named, property_cols))
    ).cast("map<string, string>")
    return df.select(
        properties.alias("properties"),
        when(~geometry.contains("{"), geometry).alias("shape"),
    )
