"""Build the time tree (years, months, days, hours) that indexes the time-varying graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    explode,
    expr,
    extract,
    last_day,
    lit,
    make_date,
    sequence,
    substring,
    when,
    year,
)

from stopwise.functions.columns import ColumnOrName, as_column
from stopwise.operators.ordering import union_all
from stopwise.workspace import get_parallelism

# Id length per label, from coarsest to finest: 2020, 2020-02, 2020-02-29, 2020-02-29 07 and so on.
ID_LENGTHS = {"Year": 4, "Month": 7, "Day": 10, "Hour": 13, "Minute": 16, "Second": 19}


def calendar_id(label: str, time_col: ColumnOrName) -> Column:
    """Return the id of the calendar node at level ``label`` that contains a date or timestamp."""
    return substring(
        as_column(time_col).cast("timestamp_ntz").cast("string"), 1, ID_LENGTHS[label]
    )


def build_time_tree(days: DataFrame, depth: str = "Hour") -> DataFrame:
    """Generate calendar nodes down to ``depth``, covering in full each year spanned by ``days.service_date``.

    ``parent_id`` is the containing node. ``next_id`` is the next node with the same label, even
    across parent boundaries, and is null at the end of the calendar.
    """
    bounds = days.agg(
        year(F.min("service_date")).alias("first_year"),
        year(F.max("service_date")).alias("last_year"),
    )
    years = bounds.select(
        "last_year", explode(sequence("first_year", "last_year")).alias("year")
    )
    nodes = years.select(
        "last_year",
        make_date("year", lit(1), lit(1)).cast("timestamp_ntz").alias("start"),
    )
    days_in_month = dayofmonth(last_day(col("start").cast("date")))
    child_counts = {
        "Month": lit(12),
        "Day": days_in_month,
        "Hour": lit(24),
        "Minute": lit(60),
        "Second": lit(60),
    }

    labels = list(ID_LENGTHS)
    levels = []
    for parent, label in zip([None, *labels], labels[: labels.index(depth) + 1]):
        step = expr(f"INTERVAL 1 {label}")
        if label == "Minute":
            nodes = nodes.repartition(get_parallelism(days.sparkSession))
        if parent:
            with_offsets = nodes.withColumn(
                "place", explode(sequence(lit(0), child_counts[label] - 1))
            )
            nodes = with_offsets.select(
                "last_year", (col("start") + step * col("place")).alias("start")
            )
        next_start = col("start") + step
        levels.append(
            nodes.select(
                calendar_id(label, "start").alias("node_id"),
                lit(label).alias("label"),
                extract(lit(label), "start").cast("int").alias("node_value"),
                (
                    calendar_id(parent, "start") if parent else lit(None).cast("string")
                ).alias("parent_id"),
                when(
                    year(next_start) <= col("last_year"), calendar_id(label, next_start)
                ).alias("next_id"),
            )
        )
    return union_all(levels)
