"""Run SQL queries on the registered tables, filtered by date and hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stopwise.sources.catalog import run_sql
from stopwise.sources.delimited import write_and_read_csv

HOURLY_MOTION_SQL = """
WITH motion AS (
    SELECT service_date, hour(ts) AS hour_of_day, line_code, status,
           count(*) AS pings, count(DISTINCT vehicle) AS vehicles, avg(speed_kmh) AS mean_speed_kmh
    FROM IDENTIFIER(:pings_table)
    WHERE array_contains(:years, year) AND array_contains(:months, month) AND array_contains(:days, day)
      AND array_contains(:hours, hour(ts)) AND (:all_lines OR array_contains(:lines, line_code))
    GROUP BY ALL
), names AS (
    SELECT service_date, line_code, min(line_name) AS line_name
    FROM IDENTIFIER(:lines_table)
    WHERE array_contains(:years, year) AND array_contains(:months, month) AND array_contains(:days, day)
    GROUP BY ALL
)
SELECT service_date, hour_of_day, line_code, status, line_name, pings, vehicles, mean_speed_kmh
FROM motion LEFT JOIN names USING (service_date, line_code)
"""


def run_slice_query(
    spark: SparkSession,
    out_path: str,
    years: Sequence[int],
    months: Sequence[int] = range(1, 13),
    days: Sequence[int] = range(1, 32),
    hours: Sequence[int] = range(24),
    lines: Sequence[str] | None = None,
    query: str = HOURLY_MOTION_SQL,
    pings_table: str = "processed_pings",
    lines_table: str = "bus_lines",
) -> DataFrame:
    """Run ``query`` for the selected dates and hours, write the result as CSV with a header, and return it.

    The filters and table names are bound as named SQL parameters, and ``:all_lines`` is true when ``lines`` is
    None. The query's predicates on ``year``, ``month`` and ``day`` determine which partitions are read.
    """
    filters = {
        "years": years,
        "months": months,
        "days": days,
        "hours": hours,
        "lines": lines or (),
    }
    result_df = run_sql(
        spark,
        query,
        **{name: list(values) for name, values in filters.items()},
        all_lines=lines is None,
        pings_table=pings_table,
        lines_table=lines_table,
    )
    return write_and_read_csv(result_df, out_path)
