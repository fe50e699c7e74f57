"""Queries on line operators, routes, and shared stops and segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit

from stopwise.datasets import Datasets
from stopwise.functions.columns import filled
from stopwise.operators import history, lines, network
from stopwise.operators.ordering import mark_top_k
from stopwise.sources.delimited import write_and_read_csv, write_csv
from stopwise.sources.parquet import write_compacted
from stopwise.sources.parquet import read_table
from stopwise.workspace import new_scratch_path


def feed_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the codes and names of companies, categories and itineraries from the itinerary feed."""
    return lines.extract_dimensions(read_table(spark, data_dir, "itinerary_sections"))


def lines_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines each company operates per day, in total and by service category."""
    data = Datasets.in_folder(spark, data_dir)
    sections = data.feed("itinerary_sections")
    company_counts = lines.count_lines_per_company(sections).withColumns(
        {"scope": lit("company"), "category": lit("")}
    )
    category_counts = lines.count_lines_per_company_category(
        sections, data.feed("bus_lines")
    )
    line_counts = company_counts.unionByName(
        category_counts.withColumn("scope", lit("category"))
    )
    return line_counts.select(
        "scope", "service_date", "company", "category", "line_count"
    )


def stops_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bus stops per line and day, flagging each day's top twenty lines."""
    data = Datasets.in_folder(spark, data_dir)
    stop_counts = lines.count_stops_per_line(
        data.feed("line_points"), data.feed("bus_lines")
    )
    return mark_top_k(
        stop_counts,
        ["line_code"],
        {"in_top20": [desc("stop_count")]},
        20,
        ["service_date"],
    )


def split_stop_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every distinct name of each bus stop into its address and neighbourhood."""
    named_stops = read_table(spark, data_dir, "line_points").filter(
        filled("stop_id") & col("stop_name").isNotNull()
    )
    return network.split_stop_name(
        named_stops.select("stop_id", "stop_name").distinct()
    )


def shared_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the lines that run on each segment between two stop names, and write the result as CSV."""
    data = Datasets.in_folder(spark, data_dir)
    segments = lines.shared_segments(data.next_stop_edges, data.stop_registry)
    return write_and_read_csv(
        segments, out_dir or new_scratch_path(spark, "shared-segments")
    )


def lines_per_stop(
    spark: SparkSession, data_dir: str, line_codes: Sequence[str] | None = None
) -> DataFrame:
    """List the lines that serve each stop name, optionally only for names that ``line_codes`` depart from."""
    data = Datasets.in_folder(spark, data_dir)
    return lines.collect_lines_per_stop(
        data.next_stop_edges, data.stop_registry, line_codes
    )


def line_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's length in kilometres and its segment count, across all directions."""
    return lines.compute_line_length(
        Datasets.in_folder(spark, data_dir).plan("next_stop_edges")
    )


def lines_near_stops(
    spark: SparkSession, data_dir: str, radius_m: float = lines.NEAR_RADIUS_M
) -> DataFrame:
    """Find the stops within ``radius_m`` of each bus stop, and the lines that depart from them."""
    data = Datasets.in_folder(spark, data_dir)
    centres = data.stop_registry.withColumnRenamed("stop_id", "centre_stop")
    return lines.find_nearby_lines(
        centres, "centre_stop", data.next_stop_edges, data.stop_registry, radius_m
    )


def route_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop sequence from origin to destination for every direction that has no gaps."""
    return Datasets.in_folder(spark, data_dir).route_paths


def origin_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stops that directly follow each direction's origin on any line."""
    data = Datasets.in_folder(spark, data_dir)
    return lines.find_origin_successors(
        data.route_endpoints, data.next_stop_edges, data.stop_registry
    )


def transit_near_points(
    spark: SparkSession,
    data_dir: str,
    centres: DataFrame | Sequence[float] | None = None,
    radius_m: float = lines.NEAR_RADIUS_M,
    out_dir: str | None = None,
) -> DataFrame:
    """Find the bus stops and lines within ``radius_m`` of the given coordinates.

    ``centres`` is a (longitude, latitude) pair or a DataFrame of them, and defaults to the noise reports. If
    ``out_dir`` is set, every stop and line near each centre is also written as CSV with its distance.
    """
    data = Datasets.in_folder(spark, data_dir)
    if centres is None:
        centres = data.table("map_points").filter(col("layer") == "noise")
    elif not isinstance(centres, DataFrame):
        centres = (
            spark.range(1)
            .select(*(lit(float(degrees)) for degrees in centres))
            .toDF("lon", "lat")
        )
    points = (
        centres.select("lon", "lat")
        .filter((F.abs("lon") <= 180) & (F.abs("lat") <= 90))
        .distinct()
    )
    nearby_stops = lines.find_nearby_served_stops(
        points, data.next_stop_edges, data.stop_registry, radius_m
    )
    if out_dir:
        write_csv(
            nearby_stops.withColumn("line_code", explode("line_codes")).drop(
                "line_codes"
            ),
            out_dir,
        )
    return lines.summarize_nearby_transit(points, nearby_stops)


def network_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the validity period of each line, direction and stop version. The stored table also has their values."""
    data = Datasets.in_folder(spark, data_dir)
    path = out_dir or new_scratch_path(spark, "network-history")
    versions = history.network_history(data.feed("bus_lines"), data.feed("line_points"))
    write_compacted(versions, path)
    return spark.read.schema(versions.schema).parquet(path).drop("state")
