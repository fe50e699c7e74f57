"""Exact descriptive statistics, computed without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    floor,
    lit,
    min_by,
    nullifzero,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from stopwise.operators.ordering import (
    union_all,
    with_group_totals,
    with_running_total,
    with_single_row,
)
from stopwise.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

PROFILE_COLUMNS = {
    "column_name": "string",
    "value_count": "long",
    **dict.fromkeys(
        ["mean_value", "std_value", "min_value", *QUARTILES, "max_value"], "double"
    ),
    "distinct_count": "long",
    "top_value": "string",
    "top_count": "long",
}


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute the named quantiles of ``value_col`` for each non-null group key, ignoring null values.

    Quantiles are linearly interpolated at position ``p * (n - 1)`` of the sorted values. Spark's
    ``percentile`` returns the same result but holds every distinct value of a group in one task's memory.
    This implementation counts the distinct values and then ranks them across the cluster.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("_copies"))
    )
    cumulative_counts = with_running_total(
        value_counts, group_cols, [value_col], "_copies", "_through", final="_n"
    )

    def interpolate_quantile(probability: float) -> Column:
        position = lit(Decimal(str(probability))) * (col("_n") - 1)
        lower = F.min(when(col("_through") > floor(position), col(value_col))).cast(
            "double"
        )
        upper = F.min(when(col("_through") > ceil(position), col(value_col))).cast(
            "double"
        )
        weight = F.max(position - floor(position)).cast("double")
        return when(lower == upper, lower).otherwise(lower + (upper - lower) * weight)

    return cumulative_counts.groupBy(*group_cols).agg(
        *(interpolate_quantile(p).alias(name) for name, p in probabilities.items())
    )


def column_quantile(
    df: DataFrame,
    columns: Mapping[str, str],
    probability: float,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute one quantile of several columns, globally or per group. ``columns`` maps output to source names."""
    unpivoted = _unpivot_columns(df, group_cols, list(columns.values()), "double")
    quantiles = exact_quantiles(
        unpivoted, [*group_cols, "column_name"], "value", {"quantile": probability}
    )
    return quantiles.groupBy(*group_cols).agg(
        *(
            F.max(when(col("column_name") == source, col("quantile"))).alias(name)
            for name, source in columns.items()
        )
    )


def with_column_quantile(
    df: DataFrame,
    columns: Mapping[str, str],
    probability: float,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the result of ``column_quantile`` to every row."""
    quantiles = column_quantile(df, columns, probability, group_cols)
    return (
        df.join(quantiles, list(group_cols), "left")
        if group_cols
        else with_single_row(df, quantiles)
    )


def compute_heat_map_weights(
    points: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    normalize: bool = True,
) -> DataFrame:
    """Add each point's heat map ``weight`` and the median coordinates to centre the map on.

    The weight is the point's share of the ``value_col`` total (null if the total is 0), or the raw value
    when ``normalize`` is false. Each ``group_cols`` group is a separate map.
    """
    with_centre = with_column_quantile(
        materialize(points, "heat"),
        {"centre_lat": "lat", "centre_lon": "lon"},
        0.5,
        group_cols,
    )
    weight = (
        try_divide(value_col, "_total") if normalize else col(value_col).cast("double")
    )
    with_totals = with_group_totals(with_centre, group_cols, _total=F.sum(value_col))
    return with_totals.select(
        *points.columns, weight.alias("weight"), "centre_lat", "centre_lon"
    )


def profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row of summary statistics per column, ignoring nulls.

    Numeric columns get the mean, sample standard deviation, min, max and exact quartiles. Other columns
    are cast to string and get the distinct count and mode, with ties broken by the smallest value.
    """
    columns = list(columns or df.columns)
    numeric_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    text_cols = [name for name in columns if name not in numeric_cols]
    # Append an all-null row so that even empty input yields a result per column. It affects no statistic.
    df = df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
    profiles = []
    if numeric_cols:
        profiles.append(
            _profile_numeric_values(_unpivot_columns(df, (), numeric_cols, "double"))
        )
    if text_cols:
        profiles.append(
            _profile_text_values(_unpivot_columns(df, (), text_cols, "string"))
        )

    def align_schema(stats: DataFrame) -> DataFrame:
        missing_cols = {
            name: lit(None).cast(dtype)
            for name, dtype in PROFILE_COLUMNS.items()
            if name not in stats.columns
        }
        return stats.withColumns(missing_cols).select(*PROFILE_COLUMNS)

    return union_all([align_schema(stats) for stats in profiles])


def _unpivot_columns(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str], data_type: str
) -> DataFrame:
    cast_df = df.select(*id_cols, *(col(name).cast(data_type) for name in value_cols))
    return cast_df.unpivot(list(id_cols), list(value_cols), "column_name", "value")


def _profile_numeric_values(unpivoted: DataFrame) -> DataFrame:
    stats = unpivoted.groupBy("column_name").agg(
        count("value").alias("value_count"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return stats.join(
        exact_quantiles(unpivoted, ["column_name"], "value", QUARTILES),
        "column_name",
        "left",
    )


def _profile_text_values(unpivoted: DataFrame) -> DataFrame:
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        count("value").alias("copies")
    )
    return value_counts.groupBy("column_name").agg(
        F.sum("copies").alias("value_count"),
        nullifzero(count("value")).alias("distinct_count"),
        min_by("value", struct(-col("copies"), "value")).alias("top_value"),
        nullifzero(F.max("copies")).alias("top_count"),
    )
