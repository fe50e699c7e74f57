"""Models for predicting trip duration and clustering bus stops by hourly visit profile."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_distinct, exp, lit, log, when

from stopwise.operators.network import ROUTE
from stopwise.operators.ordering import with_single_row
from stopwise.operators.statistics import column_quantile
from stopwise.workspace import materialize, run_side_by_side

# Grouping keys of the trip duration effects, in fitting order. The empty key is the network-wide baseline.
EFFECTS = ((), ("line_code",), ("hour_of_day",), ("line_code", "direction"))

# An effect fitted on n trips is shrunk by n / (n + PRIOR_TRIPS), so a few outliers cannot dominate it.
PRIOR_TRIPS = 2

HOURS = range(24)


@dataclass(frozen=True)
class TripTimeModel:
    """Multiplicative model of minutes per route stop, with one fitted factor per entry of ``EFFECTS``.

    Each factor is the median residual of the preceding factors, which suits an absolute error loss and is
    robust to outliers such as long delays. A line or hour unseen in training gets a factor of 1, so a new
    line is predicted from its number of stops.
    """

    factors: tuple[DataFrame, ...]

    @classmethod
    def fit(cls, trips: DataFrame, line_stops: DataFrame) -> TripTimeModel:
        """Fit the model to observed ``trips``."""
        training_df = _with_features(trips, line_stops).withColumn(
            "rest", log(col("minutes") / col("route_stops"))
        )
        training_df = materialize(training_df, "training")
        factors = []
        for keys in EFFECTS:
            factors.append(materialize(_fit_median_effect(training_df, keys), "factor"))
            training_df = (
                _with_effect(training_df, factors[-1])
                .withColumn("rest", col("rest") - col("effect"))
                .drop("effect")
            )
        return cls(tuple(factors))

    def predict(self, trips: DataFrame, line_stops: DataFrame) -> DataFrame:
        """Add ``predicted_minutes`` from each trip's route and ``start_ts``; null if the training set was empty."""
        df = _with_features(trips, line_stops).withColumn(
            "predicted_minutes", col("route_stops")
        )
        for factor in self.factors:
            scaled_minutes = col("predicted_minutes") * exp("effect")
            df = (
                _with_effect(df, factor)
                .withColumn("predicted_minutes", scaled_minutes)
                .drop("effect")
            )
        return df.select(*trips.columns, "predicted_minutes")


def prediction_errors(predictions: DataFrame, training_df: DataFrame) -> DataFrame:
    """Return one row with the mean absolute errors of the model and of a baseline predicting the training median."""
    baseline_df = with_single_row(
        predictions, column_quantile(training_df, {"constant": "minutes"}, 0.5)
    )
    return baseline_df.agg(
        F.count("*").alias("trips"),
        avg(F.abs(col("minutes") - col("predicted_minutes"))).alias(
            "model_error_minutes"
        ),
        avg(F.abs(col("minutes") - col("constant"))).alias("constant_error_minutes"),
    )


def build_stop_profiles(visits: DataFrame) -> DataFrame:
    """Return each stop's total ``visits`` and its ``profile``: the fraction of visits in each hour of the day."""
    hourly_visits = visits.groupBy("stop_id", "hour_of_day").agg(
        F.count("*").alias("visits")
    )
    hourly_counts = (
        F.sum(when(col("hour_of_day") == hour, col("visits")).otherwise(0))
        for hour in HOURS
    )
    profile = array(*(count / F.sum("visits") for count in hourly_counts))
    return hourly_visits.groupBy("stop_id").agg(
        F.sum("visits").alias("visits"), profile.alias("profile")
    )


def cluster_profiles(
    profiles: DataFrame, k: int = 8, starts: int = 4, iterations: int = 300
) -> DataFrame:
    """Add ``cluster_no`` from the lowest-cost k-means model among ``starts`` seeded runs.

    A run that reaches the ``iterations`` limit is retried with a higher limit until it converges.
    """
    features_df = materialize(profiles, "profiles").withColumn(
        "features", array_to_vector("profile")
    )
    if features_df.isEmpty():
        return features_df.drop("features").withColumn("cluster_no", lit(0))

    def fit_until_converged(seed: int, max_iter: int = iterations) -> KMeansModel:
        model = KMeans(
            k=k, seed=seed, maxIter=max_iter, tol=1e-9, predictionCol="cluster_no"
        ).fit(features_df)
        return (
            model
            if model.summary.numIter < max_iter
            else fit_until_converged(seed, 4 * max_iter)
        )

    models = run_side_by_side(profiles.sparkSession, fit_until_converged, range(starts))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def summarize_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return the number of ``stops`` and the ``mean_profile`` of each cluster."""
    mean_profile = array(*(avg(col("profile")[hour]) for hour in HOURS))
    return clustered_df.groupBy("cluster_no").agg(
        F.count("*").alias("stops"), mean_profile.alias("mean_profile")
    )


def _with_features(trips: DataFrame, line_stops: DataFrame) -> DataFrame:
    stop_counts = line_stops.groupBy(*ROUTE).agg(
        count_distinct("stop_id").alias("route_stops")
    )
    return (
        trips.join(stop_counts, ROUTE, "left")
        .fillna(1, ["route_stops"])
        .withColumn("hour_of_day", F.hour("start_ts"))
    )


def _fit_median_effect(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    medians = column_quantile(df, {"effect": "rest"}, 0.5, keys)
    if not keys:
        return medians
    shrinkage_df = df.groupBy(*keys).agg(
        (F.count("*") / (F.count("*") + PRIOR_TRIPS)).alias("trust")
    )
    return medians.join(shrinkage_df, list(keys)).select(
        *keys, (col("effect") * col("trust")).alias("effect")
    )


def _with_effect(df: DataFrame, factor: DataFrame) -> DataFrame:
    join_keys = [name for name in factor.columns if name != "effect"]
    return (
        df.join(factor, join_keys, "left").fillna(0.0, ["effect"])
        if join_keys
        else with_single_row(df, factor)
    )
