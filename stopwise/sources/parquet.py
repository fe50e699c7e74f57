"""Parquet I/O for input, date-partitioned, compacted and snapshot tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stopwise.functions.clock import Day
from stopwise.sources.daily import DAY_PARTITIONS, DailyTable
from stopwise.sources.files import (
    COMPACT_PARQUET_OPTIONS,
    exists,
    write_marker,
    glob_paths,
)
from stopwise.sources.schemas import TABLE_SCHEMAS

# Pings are 10x larger in memory than on disk. Shuffling a default 128 MB input partition spills all of it.
BYTES_PER_TASK = {"gps_pings": 16 << 20}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, falling back to job output at ``<data_dir>/<name>``.

    For tables in ``BYTES_PER_TASK``, input partitions are capped at that size where row groups allow.
    """
    path = f"{data_dir}/{name}.parquet"
    if not exists(spark, path):
        path = f"{data_dir}/{name}"
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    if name in BYTES_PER_TASK:
        df = _with_max_partition_bytes(df, path, BYTES_PER_TASK[name])
    return df.drop(*DAY_PARTITIONS)


def write_partitioned(df: DataFrame, path: str, days: Iterable[Day] = ()) -> None:
    """Overwrite the ``DailyTable`` partitions present in ``df`` and clear any others listed in ``days``.

    Rows are written without a shuffle, which keeps related rows together and improves compression.
    """
    DailyTable(df.sparkSession, path).replace(df, days, regroup=False)


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, overwriting only the partitions it contains."""
    writer = df.write.options(**COMPACT_PARQUET_OPTIONS).partitionBy(*partition_cols)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")


def read_days(
    spark: SparkSession,
    path: str,
    start: Day | None = None,
    end: Day | None = None,
    days: Iterable[Day] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read ``write_partitioned`` output, scanning only partitions in both the date range and ``days``.

    Pass ``schema`` to allow reading a table that has no partitions yet.
    """
    return DailyTable(spark, path, schema).read(start, end, days)


def collect_service_dates(df: DataFrame) -> list[Day]:
    """Return the sorted, distinct non-null ``service_date`` values. Safe to collect: at most one row per day."""
    return sorted(
        row.service_date
        for row in df.select("service_date").dropna().distinct().collect()
    )


def write_compacted(df: DataFrame, path: str, files: int | None = None) -> None:
    """Overwrite an unpartitioned table with at most ``files`` files, or let Spark choose the count by data size.

    Setting ``files`` avoids a shuffle but limits upstream parallelism, so ``df`` should already be materialized.
    """
    compacted_df = df.coalesce(files) if files else df.hint("rebalance")
    compacted_df.write.options(**COMPACT_PARQUET_OPTIONS).option(
        "maxRecordsPerFile", 0
    ).parquet(path, mode="overwrite")


class SnapshotTable:
    """A crash-safe table with one row per key, fully rewritten on each update.

    Versions alternate between two directories, and a marker is written only once a version is complete. The
    version being read is therefore never the one being written. Concurrent writers are not supported.
    """

    _MARKER = "_VERSION_"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def exists(self) -> bool:
        """Return whether a complete version exists."""
        return self._version() is not None

    def read(self) -> DataFrame:
        """Read the latest complete version."""
        version = self._version()
        if version is None:
            raise FileNotFoundError(f"nothing has been written to {self._path}")
        return self._spark.read.parquet(self._folder(version))

    def upsert(self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Upsert ``df``. ``merge_fn`` reduces the union of existing and new rows to one row per key."""
        version = self._version()
        merged_df = df if version is None else merge_fn(self.read().unionByName(df))
        version = 0 if version is None else version + 1
        merged_df.write.parquet(self._folder(version), mode="overwrite")
        write_marker(self._spark, f"{self._folder(version)}/{self._MARKER}{version}")

    def _version(self) -> int | None:
        markers = glob_paths(self._spark, f"{self._path}/*/{self._MARKER}*")
        return max(
            (int(marker.rpartition(self._MARKER)[2]) for marker in markers),
            default=None,
        )

    def _folder(self, version: int) -> str:
        return f"{self._path}/{'odd' if version & 1 else 'even'}"


def _with_max_partition_bytes(df: DataFrame, path: str, max_bytes: int) -> DataFrame:
    """Reload ``df`` from ``path`` in partitions of at most ``max_bytes``, without changing its session config.

    ``maxPartitionBytes`` is a session setting with no per-read option. The files are therefore read in a
    cloned session, and a union with an empty DataFrame binds the result back to the caller's session.
    """
    spark = df.sparkSession
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() <= max_bytes:
        return df
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set("spark.sql.files.maxPartitionBytes", str(max_bytes))
    return df.limit(0).unionByName(
        DataFrame(cloned_session.read().schema(df._jdf.schema()).parquet(path), spark)
    )
