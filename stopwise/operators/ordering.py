"""Order-dependent operations that stay parallel under key skew.

A plain window sorts all rows of a key in one task. These helpers split each key into *buckets*, process
each bucket independently, and combine only one or two rows per bucket. A bucket expression must be
non-decreasing in the sort order, such as the 15-minute interval of rows ordered by time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from stopwise.functions.columns import ColumnOrName, nulls_last_sort_key
from stopwise.workspace import materialize, get_parallelism

Order = Sequence[ColumnOrName]

# Minimum row count that justifies the overhead of a separate task.
_MIN_PARTITION_SIZE = 1_500
# Bloom filter size in 64-bit words, independent of the number of keys.
_FILTER_WORDS = 1 << 18


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    bucket: Column,
    columns: Mapping[str, str],
) -> DataFrame:
    """Add the previous row's values, partitioned by ``keys``. ``columns`` maps output names to source columns."""
    bucket_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    lagged = df.withColumn("_block", bucket).select(
        "*",
        *(
            lag(source).over(bucket_window).alias(name)
            for name, source in columns.items()
        ),
        lag("_block").over(bucket_window).isNull().alias("_opens"),
        lead("_block").over(bucket_window).isNull().alias("_closes"),
    )
    bucket_first_rows = (
        lagged.filter(col("_opens") | col("_closes"))
        .withColumns(
            {name: lag(source).over(key_window) for name, source in columns.items()}
        )
        .filter("_opens")
    )
    return (
        lagged.filter(~col("_opens"))
        .unionByName(bucket_first_rows)
        .drop("_block", "_opens", "_closes")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_col: ColumnOrName,
    output_col: str,
    bucket: Column | None = None,
    final: str | None = None,
) -> DataFrame:
    """Add the inclusive running total of ``value_col`` per non-null ``keys``, and the group total as ``final`` if set.

    ``df`` is scanned twice. Without a ``bucket`` expression, range partitioning produces buckets of
    roughly equal size, and the result is materialized so that both scans see the same buckets.
    """
    if bucket is None:
        partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", spark_partition_id()
        )
        bucketed = materialize(partitioned, "ordered")
    else:
        bucketed = df.withColumn("_block", bucket)
    bucket_total = F.sum(value_col)
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = bucketed.groupBy(*keys, "_block").agg(
        zeroifnull(F.sum(bucket_total).over(preceding_window)).alias("_offset"),
        F.sum(bucket_total).over(key_window).alias("_final"),
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [(col("_offset") + bucket_total.over(running_window)).alias(output_col)]
    if final:
        totals.append(col("_final").alias(final))
    return bucketed.join(offsets, [*keys, "_block"]).select(*df.columns, *totals)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    bucket: Column | None = None,
) -> DataFrame:
    """Add a 1-based row number within each key."""
    return with_running_total(df, keys, order_by, lit(1), output_col, bucket)


def top_k(
    df: DataFrame,
    order_by: Order,
    k: int = 10,
    group_by: Sequence[str] = (),
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, overall or per group, with their rank in ``rank_col`` if set.

    Spark keeps at most ``k`` rows per group in each task before the shuffle. End ``order_by`` with a
    unique key to break ties deterministically.
    """
    if not group_by and rank_col is None:
        return df.orderBy(*order_by).limit(k)
    ranked = df.withColumn(
        "_rank", row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    top_rows = ranked.filter(col("_rank") <= k)
    return (
        top_rows.withColumnRenamed("_rank", rank_col)
        if rank_col
        else top_rows.drop("_rank")
    )


def mark_top_k(
    df: DataFrame,
    keys: Sequence[str],
    flag_orders: Mapping[str, Order],
    k: int = 10,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add one flag per entry of ``flag_orders``, true for the first ``k`` rows in that order. All rows are kept.

    ``keys`` uniquely identifies a row within its group and breaks ties.
    """
    materialized = flagged = materialize(df, "ranked")
    for name, order_by in flag_orders.items():
        top_rows = top_k(materialized, [*order_by, *keys], k, group_by).select(
            *group_by, *keys, lit(True).alias(name)
        )
        flagged = flagged.join(top_rows, [*group_by, *keys], "left")
    return flagged.select(
        *df.columns, *(col(name).isNotNull().alias(name) for name in flag_orders)
    )


def select_min_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the ``order_by`` values of each key's minimum row (nulls last), plus any ``aggregates``."""
    agg_exprs = [column.alias(name) for name, column in aggregates.items()]
    min_rows = df.groupBy(*keys).agg(
        F.min(nulls_last_sort_key(*order_by)).alias("_row"), *agg_exprs
    )
    return min_rows.select(
        *keys, *(col("_row")[name].alias(name) for name in order_by), *aggregates
    )


def select_min_numeric_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Compute ``select_min_row`` using only hash aggregation. ``order_by`` columns must be numeric and non-null.

    Taking the minimum of a struct requires a sort, so this aggregates one column at a time, from last to first,
    within a single shuffle.
    """
    df = df.repartition(*keys)
    for index in reversed(range(len(order_by))):
        agg_exprs = (
            min_by(name, order_by[index]).alias(name) for name in order_by[index:]
        )
        df = df.groupBy(*keys, *order_by[:index]).agg(*agg_exprs)
    return df


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, scanning ``df`` twice. Rows with a null key are dropped.

    Unlike a window, this uses partial aggregation in each task and lets Spark split skewed join keys.
    Without keys, the global aggregates are added through a scalar subquery.
    """
    agg_exprs = [column.alias(name) for name, column in aggregates.items()]
    if not keys:
        return with_single_row(df, df.agg(*agg_exprs))
    return df.join(df.groupBy(*keys).agg(*agg_exprs), list(keys)).select(
        *df.columns, *aggregates
    )


def salted_join(
    many: DataFrame,
    few: DataFrame,
    join_key: str,
    salt_by: str,
    rows_per_salt: int = 128,
) -> DataFrame:
    """Salt a high-fan-out join of two small tables, so that a hot key's output is produced by many tasks.

    Spark detects skew from a join's input size and would not split it. Each key of ``many`` is salted by hashing
    ``salt_by``, with a salt count proportional to its size, and the rows of ``few`` are replicated for each salt.
    """
    salt_counts = many.groupBy(join_key).agg(
        ceil(count("*") / rows_per_salt).alias("_salts")
    )
    salted = many.join(salt_counts, join_key).withColumn(
        "_salt", pmod(xxhash64(salt_by), "_salts")
    )
    replicated = few.join(salt_counts, join_key).withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    )
    partitioned = salted.repartition(
        get_parallelism(many.sparkSession), join_key, "_salt"
    )
    return partitioned.join(replicated.drop("_salts"), [join_key, "_salt"]).drop(
        "_salt", "_salts"
    )


def join_crowded(many: DataFrame, few: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``, salting each skewed key in proportion to its row count in ``many``.

    The target size per salt is half the average rows per task, and at least ``_MIN_PARTITION_SIZE``. At most two keys
    per task are therefore salted, which bounds the broadcast list of skewed keys, and only their rows in ``few`` are
    replicated. ``many`` is materialized first, which also assigns its row IDs.
    """
    spark = many.sparkSession
    indexed = many.dropna(subset=list(keys)).withColumn(
        "_part", monotonically_increasing_id()
    )
    indexed = materialize(indexed, "many", compact=True)
    rows_per_salt = max(
        _MIN_PARTITION_SIZE, indexed.count() // (2 * get_parallelism(spark))
    )
    skewed = (
        indexed.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_salt).alias("_parts"))
        .filter(col("_parts") > 1)
    )
    if not (skewed_arrow := skewed.toArrow()):
        return indexed.drop("_part").join(few, list(keys))
    salt_counts = broadcast(spark.createDataFrame(skewed_arrow, skewed.schema))
    num_salts = coalesce("_parts", lit(1))
    salted = indexed.join(salt_counts, list(keys), "left").withColumn(
        "_part", pmod(xxhash64("_part"), num_salts)
    )
    replicated = few.join(salt_counts, list(keys), "left").withColumn(
        "_part", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_parts")
        .join(replicated.drop("_parts"), [*keys, "_part"])
        .drop("_part")
    )


def bloom_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join on all columns of ``keys`` using a Bloom filter, without shuffling ``df``. May keep false positives.

    Each key sets one bit in the filter, whose fixed size bounds the broadcast. Column types must match on both sides.
    """
    return _join_bloom_filter(df, keys, "left_semi")


def bloom_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that ``bloom_semi_join`` filters out."""
    return _join_bloom_filter(df, keys, "left_anti")


def _join_bloom_filter(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_hash = xxhash64(*keys.columns)
    word_idx = pmod(shiftright(key_hash, 6), lit(_FILTER_WORDS))
    bit_idx = pmod(key_hash, lit(64)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_idx)
    bloom_filter = keys.groupBy(word_idx.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        broadcast(bloom_filter),
        (word_idx == col("_word")) & (bit_get("_bits", bit_idx) == 1),
        how,
    )


def with_single_row(df: DataFrame, single_row: DataFrame) -> DataFrame:
    """Add the columns of ``single_row`` (at most one row) to every row of ``df``, or nulls if it is empty."""
    with_struct = df.withColumn(
        "_single", single_row.select(struct(*single_row.columns)).scalar()
    )
    return with_struct.select(*df.columns, "_single.*")


def mark_group_min(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    tolerance: float = 0.0,
) -> DataFrame:
    """Flag the rows whose ``value_col`` is within ``tolerance`` of the group minimum, including ties."""
    with_min = with_group_totals(df, keys, _least=F.min(value_col))
    return with_min.withColumn(
        output_col, col(value_col) - col("_least") <= tolerance
    ).drop("_least")


def union_snapshots(
    snapshots: Sequence[DataFrame],
    keys: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Union snapshots of a table.

    If ``keys`` is given, deduplicate on it, keeping the first row by ``order_by`` from the earliest snapshot.
    """
    if not keys:
        return union_all(snapshots)
    columns = snapshots[0].columns
    unioned = union_all(
        [df.withColumn("_snapshot", lit(index)) for index, df in enumerate(snapshots)]
    )
    other_cols = [name for name in columns if name not in (*keys, *order_by)]
    return select_min_row(unioned, keys, ["_snapshot", *order_by, *other_cols]).select(
        *columns
    )
