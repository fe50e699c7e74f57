"""Reconciliation metrics computed on the loaded tables to verify that no rows or characters were lost."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    inline,
    length,
    lit,
    lower,
    map_from_entries,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from stopwise.operators.ordering import union_all
from stopwise.sources.schemas import FEEDS, Feed

FILE_DATE_PARTS = ["file_year", "file_month", "file_day"]

# Fields shared by several feeds, mapped to their candidate source keys in order of precedence.
COMMON_FIELDS = {
    "line_code": ["COD", "COD_LINHA"],
    "vehicle": ["VEIC", "VEICULO"],
    "stop_id": ["NUM", "COD_PONTO", "STOP_CODE"],
    "caption": ["NOME", "PONTO", "NOME_LINHA"],
    "time_text": ["DTHR", "HORA", "HORARIO"],
    "lat": ["LAT"],
    "lon": ["LON"],
}


def compute_load_stats(feed: Feed, df: DataFrame) -> DataFrame:
    """Count the rows, distinct lines, null values and characters in a feed's table per service date."""
    return df.groupBy(lit(feed.table).alias("feed"), "service_date").agg(
        count("*").alias("row_count"),
        count_distinct("line_code").alias("line_count"),
        F.sum(sum(col(name).isNull().cast("int") for name in feed.columns)).alias(
            "null_cells"
        ),
        F.sum(
            sum(zeroifnull(length(name)).cast("long") for name in feed.columns)
        ).alias("text_chars"),
    )


def compute_content_stats(
    feed: Feed, df: DataFrame, service_dates: Sequence[date]
) -> DataFrame:
    """Return the row count, lowercased ``extra_keys`` and total character count for each of ``service_dates``."""
    values = concat(array(*feed.published_keys), "extra.value")
    keys = transform("extra.key", lambda key: lower(key))
    row_stats = df.select(
        "service_date",
        keys.alias("keys"),
        length(array_join(values, "")).alias("chars"),
    )
    date_spine = df.sparkSession.range(1).select(
        explode(lit(list(service_dates)).cast("array<date>")).alias("service_date")
    )
    with_all_dates = row_stats.unionByName(date_spine, allowMissingColumns=True)
    return with_all_dates.groupBy(lit(feed.table).alias("feed"), "service_date").agg(
        count("chars").alias("row_count"),
        sort_array(array_distinct(flatten(collect_set("keys")))).alias("extra_keys"),
        zeroifnull(F.sum("chars")).alias("text_chars"),
    )


def compute_compaction_stats(feed: Feed, df: DataFrame) -> DataFrame:
    """Count the total and distinct rows in a feed's compacted table per file date."""
    duplicate_counts = df.groupBy(*FILE_DATE_PARTS, *feed.published_keys).agg(
        count("*").alias("copies")
    )
    return duplicate_counts.groupBy(
        lit(feed.table).alias("feed"), *FILE_DATE_PARTS
    ).agg(F.sum("copies").alias("row_count"), count("*").alias("distinct_rows"))


def extract_common_fields(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all archived feeds, selecting ``depot``, ``feed``, ``service_date`` and the common fields.

    Each field takes the first non-null value among its candidate keys, even if that key is unusual for the feed.
    """

    def select_common_fields(feed: Feed) -> DataFrame:
        columns_by_key = {
            key: col(column) for column, key in feed.published_keys.items()
        }
        fields = (
            coalesce(
                *(columns_by_key.get(key, col("extra")[key]) for key in keys)
            ).alias(name)
            for name, keys in COMMON_FIELDS.items()
        )
        df = tables[feed.table].withColumn("extra", map_from_entries("extra"))
        return df.select("depot", lit(feed.name).alias("feed"), "service_date", *fields)

    return union_all([select_common_fields(feed) for feed in FEEDS])


def compute_key_usage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the daily record count and the non-null and distinct value counts per archived feed, date and key.

    Keys declared in the archive schema are always included. Other keys appear only on dates when they have a value.
    """

    def unpivot_feed(feed: Feed) -> DataFrame:
        keys = feed.published_keys.items()
        published_entries = (
            struct(lit(key).alias("key"), col(name).alias("value"))
            for name, key in keys
        )
        key_values = tables[feed.table].select(
            "service_date", inline(concat(array(*published_entries), "extra"))
        )
        is_declared = col("key").isin(*(feed.archive_keys or feed.columns.values()))
        labelled = key_values.withColumns(
            {"feed": lit(feed.name), "key_name": col("key"), "is_declared": is_declared}
        )
        return labelled.filter(is_declared | col("value").isNotNull())

    # Every record yields one row per declared key, so the maximum count across keys is the daily record count.
    record_count = F.max(count("*")).over(Window.partitionBy("feed", "service_date"))
    return (
        union_all([unpivot_feed(feed) for feed in FEEDS])
        .groupBy("feed", "service_date", "key_name", "is_declared")
        .agg(
            record_count.alias("record_count"),
            count("value").alias("filled"),
            count_distinct("value").alias("distinct_values"),
        )
    )
