"""File system utilities that resolve paths through Spark's Hadoop configuration."""

from __future__ import annotations

import re
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

Paths = str | Sequence[str]

WRITERS_PER_DAY = 8

# For tables that scale with ping volume. Parquet v2 delta-encodes timestamps and IDs.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
# For text output at the same scale. Gzip is not splittable, so files must stay small.
GZIP_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 100_000,
}


def to_path_list(paths: Paths) -> list[str]:
    """Normalize one or more paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def to_uri(spark: SparkSession, path: str, encoded: bool = True) -> str:
    """Return a fully qualified URI that resolves the same on every node. Use ``encoded=False`` for Spark APIs."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    qualified_path = filesystem.makeQualified(hadoop_path)
    return (
        qualified_path.toUri().toASCIIString() if encoded else qualified_path.toString()
    )


def literal(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat all paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def move(spark: SparkSession, path: str, target_path: str) -> None:
    """Move a file or directory to ``target_path``, which must not already exist."""
    filesystem, target = resolve_hadoop_path(spark, target_path)
    filesystem.mkdirs(target.getParent())
    if not filesystem.rename(resolve_hadoop_path(spark, path)[1], target):
        raise OSError(f"cannot move {path} to {target_path}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories matching a glob ``pattern``."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a step is complete."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def repartition_for_write(
    df: DataFrame, partition_cols: Sequence[str], num_writers: int = WRITERS_PER_DAY
) -> DataFrame:
    """Rebalance rows by output partition to avoid small or oversized files.

    Each partition is salted across ``num_writers`` tasks. AQE coalesces the small ones and splits the large ones.
    """
    if not partition_cols:
        return df
    salted_df = df.withColumn("_salt", pmod(F.hash(*df.columns), lit(num_writers)))
    return salted_df.hint("rebalance", *partition_cols, "_salt").drop("_salt")
