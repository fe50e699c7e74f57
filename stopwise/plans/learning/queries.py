"""Trip duration prediction and clustering of bus stops by hourly traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stopwise.datasets import TRIP_DEPENDENCIES, Datasets
from stopwise.functions.clock import Day, as_date
from stopwise.operators import learning
from stopwise.operators.trips import RUN_KEY
from stopwise.sources.delimited import write_csv
from stopwise.sources.parquet import write_compacted
from stopwise.workspace import materialize, new_scratch_path


def predict_trip_minutes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    held_out_from: Day = "2020-05-07",
) -> DataFrame:
    """Train on trips before ``held_out_from`` and predict the durations of trips on or after that date.

    Error metrics for the model and a constant baseline are written to ``out_dir`` as CSV.
    """
    data = Datasets.in_folder(
        spark, data_dir, keep=[*TRIP_DEPENDENCIES, "line_stops"]
    ).for_matching()
    trips = materialize(
        data.observed_trips.select(*RUN_KEY, "start_ts", "minutes"),
        "trip-minutes",
        compact=True,
    )
    is_held_out = col("service_date") >= as_date(held_out_from)
    model = learning.TripTimeModel.fit(trips.filter(~is_held_out), data.line_stops)
    predictions = materialize(
        model.predict(trips.filter(is_held_out), data.line_stops), "predictions"
    )
    errors = learning.prediction_errors(predictions, trips.filter(~is_held_out))
    write_csv(errors, out_dir or new_scratch_path(spark, "prediction-errors"))
    return predictions


def cluster_stop_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 8
) -> DataFrame:
    """Group the bus stops into ``k`` clusters by their hourly traffic profiles.

    The size and the mean profile of each cluster are written to ``out_dir``.
    """
    visits = Datasets.in_folder(spark, data_dir).for_matching().stop_visits
    clustered_stops = learning.cluster_profiles(learning.build_stop_profiles(visits), k)
    write_compacted(
        learning.summarize_clusters(clustered_stops),
        out_dir or new_scratch_path(spark, "clusters"),
    )
    return clustered_stops
