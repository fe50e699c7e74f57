"""Join and deduplication helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    explode,
    get,
    lead,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from stopwise.functions.columns import nulls_last_sort_key
from stopwise.workspace import materialize, get_parallelism

# Id filters up to this size (8 MB) use a broadcast join. Larger ones use a shuffle join.
MAX_BROADCAST_IDS = 1_000_000
_RANGES_PER_TASK = 32


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def filter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose id is in the single-column DataFrame ``ids`` (left semi join)."""
    return _join_ids(rows, materialize(ids, "ids"), "left_semi")


def exclude_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose id is not in the single-column DataFrame ``ids`` (left anti join)."""
    return _join_ids(rows, materialize(ids, "ids"), "left_anti")


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Keep one row per ``key``, for operators whose output identifies rows by it.

    Rows with a null id are dropped. Among duplicates, the row whose ``content`` sorts first (nulls last)
    is kept. Only the id column and the rows with duplicate ids are shuffled.
    """
    non_null_df = rows.filter(col(key).isNotNull())
    duplicate_ids = (
        non_null_df.select(key)
        .groupBy(key)
        .count()
        .filter(col("count") > 1)
        .select(key)
    )
    if duplicate_ids.isEmpty():
        return non_null_df
    duplicate_ids = materialize(duplicate_ids, "repeated-ids")
    row_struct = struct("*")
    ranked_df = _join_ids(non_null_df, duplicate_ids, "left_semi").select(
        key,
        row_struct.alias("row"),
        struct(nulls_last_sort_key(content), to_json(row_struct)).alias("rank"),
    )
    deduplicated_df = (
        ranked_df.groupBy(key).agg(min_by("row", "rank").alias("row")).select("row.*")
    )
    return _join_ids(non_null_df, duplicate_ids, "left_anti").union(deduplicated_df)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join ``rows``, which may be skewed on ``key``, to a ``lookup_df`` with few rows per key.

    A salt hashed from ``salt_by`` distributes each key across all tasks, and lookup rows are replicated only
    for the salts that occur with their key. ``rows`` is scanned twice, so it should be materialized.
    """
    salted_df = rows.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(4 * get_parallelism(rows.sparkSession)))
    )
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def with_next_row(documents: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add each of ``columns`` as ``next_<name>`` from the next smaller doc_id. The smallest id wraps to the largest.

    Ids sampled by hash are the inclusive upper bounds of range partitions that are sorted independently. Only
    boundary rows are replicated, each into the next range, so every row is shuffled about once.
    """
    ids = documents.select(col("doc_id").cast("long"))
    sampled_rows = (
        ids.orderBy(xxhash64("doc_id"))
        .limit(_RANGES_PER_TASK * get_parallelism(documents.sparkSession))
        .collect()
    )
    bounds = sorted(
        {row.doc_id for row in sampled_rows}
        | {ids.agg(F.max("doc_id")).first()[0] or 0}
    )
    bounds_array = lit(np.array(bounds, np.int64))
    range_index = aggregate(
        lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))]),
        lit(0),
        lambda acc, step: when(
            get(bounds_array, acc + step - 1) < col("doc_id"), acc + step
        ).otherwise(acc),
    )
    range_offsets = when(
        get(bounds_array, col("_own")) == col("doc_id"), lit([0, 1])
    ).otherwise(lit([0]))
    bucketed_df = documents.withColumn("_own", range_index).withColumn(
        "_lent", explode(range_offsets)
    )
    window = Window.partitionBy((col("_own") + col("_lent")) % len(bounds)).orderBy(
        "_lent", desc("doc_id")
    )
    lead_columns = {f"next_{name}": lead(name).over(window) for name in columns}
    return (
        bucketed_df.withColumns(lead_columns)
        .filter(col("_lent") == 0)
        .drop("_own", "_lent")
    )


def _join_ids(rows: DataFrame, materialized_ids: DataFrame, how: str) -> DataFrame:
    (key,) = materialized_ids.columns
    ids = (
        broadcast(materialized_ids)
        if materialized_ids.count() <= MAX_BROADCAST_IDS
        else materialized_ids
    )
    return rows.join(ids, rows[key] == ids[key], how)
