"""Queries for missing feed deliveries, SQL over catalog tables, and database round trips of a feed."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.datasets import Datasets
from stopwise.functions.clock import Day
from stopwise.jobs.slices import HOURLY_MOTION_SQL, run_slice_query
from stopwise.sources.catalog import register_table
from stopwise.sources.parquet import read_table, write_partitioned
from stopwise.sources.schemas import FEEDS, get_feed
from stopwise.workspace import materialize, new_scratch_path


def catalog_slice_query(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] = (2019, 2020),
    months: Sequence[int] = (5,),
    days: Sequence[int] = (2, 7),
    hours: Sequence[int] = (7, 8, 9),
    lines: Sequence[str] | None = None,
    query: str = HOURLY_MOTION_SQL,
) -> DataFrame:
    """Write pings and lines partitioned by day, register them in the catalog, and run SQL over a time slice."""
    out_dir = out_dir or new_scratch_path(spark, "catalog")
    data = Datasets.in_folder(spark, data_dir)
    tables = {
        "pings_table": data.processed_pings,
        "lines_table": data.feed("bus_lines"),
    }
    table_names = {key: f"{key}_{uuid.uuid4().hex}" for key in tables}
    try:
        for key, df in tables.items():
            write_partitioned(df, f"{out_dir}/{key}")
            register_table(spark, table_names[key], f"{out_dir}/{key}", df.schema)
        return run_slice_query(
            spark,
            f"{out_dir}/answer",
            years,
            months,
            days,
            hours,
            lines,
            query,
            **table_names,
        )
    finally:
        for name in table_names.values():
            spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
