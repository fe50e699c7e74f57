"""Helpers for materializing intermediate tables on shared storage and parallelizing work.

Reused results and the state of iterative algorithms are written to the checkpoint directory as
Parquet. A materialized table survives executor loss, truncates lineage, and gives Spark accurate
size statistics, so it is broadcast only when it is actually small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stopwise.sources.files import COMPACT_PARQUET_OPTIONS, resolve_hadoop_path

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 6


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stopwise-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, purpose: str = "table", compact: bool = False
) -> DataFrame:
    """Write ``rows`` to Parquet and read it back. The files are deleted when the application exits.

    Setting ``compact`` reduces disk usage but takes slightly longer.
    """
    return _write_scratch(rows, new_scratch_path(rows.sparkSession, purpose), compact)


class IterationCheckpoint:
    """Checkpoints the state of an iterative algorithm to Parquet, retaining only the latest checkpoint."""

    def __init__(self, purpose: str, compact: bool = False) -> None:
        self._purpose = purpose
        self._compact = compact
        self._folder: str | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows``. DataFrames returned by earlier calls become unreadable."""
        previous_dir, self._folder = self._folder, new_scratch_path(
            rows.sparkSession, self._purpose
        )
        checkpoint_df = _write_scratch(rows, self._folder, self._compact)
        if previous_dir:
            filesystem, path = resolve_hadoop_path(rows.sparkSession, previous_dir)
            filesystem.delete(path, True)
            filesystem.cancelDeleteOnExit(path)
        return checkpoint_df


def run_side_by_side(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently, so small jobs share the cluster."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for small but compute-heavy inputs that Spark would otherwise coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _write_scratch(rows: DataFrame, output_dir: str, compact: bool) -> DataFrame:
    spark = rows.sparkSession
    writer = rows.write.options(**COMPACT_PARQUET_OPTIONS) if compact else rows.write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        output_dir
    )
    filesystem, path = resolve_hadoop_path(spark, output_dir)
    filesystem.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(output_dir)
