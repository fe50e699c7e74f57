"""Bike rental queries: summary statistics and round-trip frequency and duration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stopwise.operators import rentals, statistics
from stopwise.operators.rentals import HistogramSpec
from stopwise.sources.parquet import read_table


def round_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of rentals that are round trips, per rider type and overall."""
    return rentals.compute_round_trip_share(
        rentals.exclude_user_types(read_table(spark, data_dir, "bike_trips"))
    )


def round_trip_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build round-trip duration histograms per rider type: below p95, under 30 minutes, and 3 to 30 minutes."""
    trips = rentals.exclude_user_types(
        read_table(spark, data_dir, "bike_trips")
    ).filter(rentals.is_round_trip())
    seconds = col("trip_seconds")
    specs = {
        "below_p95": HistogramSpec(seconds < col("p95"), bins=10),
        "below_30": HistogramSpec(seconds < 30 * 60, bins=20),
        "from_3_to_30": HistogramSpec(
            (seconds > rentals.REDOCK_THRESHOLD_SECONDS) & (seconds < 30 * 60), bins=20
        ),
    }
    return rentals.build_duration_histogram(
        statistics.with_column_quantile(trips, {"p95": "trip_seconds"}, 0.95), specs
    )


def bike_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of ``bike_trips``: counts, dispersion, exact quartiles and most frequent values."""
    return statistics.profile(read_table(spark, data_dir, "bike_trips"))
