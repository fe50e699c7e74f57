"""CSV I/O with headers that preserves quotes, surrounding whitespace, line breaks, and empty strings versus nulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import StructType

from stopwise.sources.files import GZIP_WRITE_OPTIONS, Paths, to_path_list

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Nulls are written as empty fields and empty strings as "". Spark reads both as null unless
# nullValue is set to a sentinel; unquoted empty fields are then still read as null.
_NULL_SENTINEL = "\x00null\x00"


def read_csv(
    spark: SparkSession,
    paths: Paths,
    schema: StructType | str,
    sep: str = ",",
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a header row, mapping columns to ``schema`` by position.

    Files that may contain quoted line breaks are not splittable, so each is read by a single task.
    Disable ``multi_line`` for very large files that have none.
    """
    return _csv_reader(spark, schema, multi_line).csv(to_path_list(paths), sep=sep)


def read_csv_files(
    spark: SparkSession, paths: Paths, schema: StructType | str, multi_line: bool = True
) -> DataFrame:
    """Like ``read_csv``, but read ``paths`` recursively and add each row's source path as ``file_name``.

    A directory of Spark part files is treated as a single file.
    """
    df = _csv_reader(spark, schema, multi_line).csv(
        to_path_list(paths), recursiveFileLookup=True
    )
    return df.withColumn(
        "file_name", regexp_replace("_metadata.file_path", r"/part-\d+-[^/]*\z", "")
    )


def read_text_columns(spark: SparkSession, paths: Paths, sep: str = ",") -> DataFrame:
    """Read all columns named in the CSV header as strings, preserving leading zeros in codes."""
    return spark.read.csv(
        to_path_list(paths),
        sep=sep,
        nullValue=_NULL_SENTINEL,
        multiLine=True,
        **_DIALECT,
    )


def write_csv(
    rows: DataFrame,
    path: str,
    sep: str = ",",
    partition_by: Sequence[str] = (),
    files: int | None = None,
    keep_other_partitions: bool = True,
    gzip: bool = False,
) -> None:
    """Overwrite ``path`` with CSV files that include a header row. ``files`` optionally caps the file count.

    With ``partition_by``, the output is partitioned, and by default only the partitions in ``rows`` are overwritten.
    With ``gzip``, each file is split into small compressed parts, each with its own header.
    """
    rows = rows.repartition(files) if files else rows
    overwrite_mode = "dynamic" if keep_other_partitions else "static"
    writer = rows.write.options(
        **_DIALECT,
        **(GZIP_WRITE_OPTIONS if gzip else {}),
        sep=sep,
        partitionOverwriteMode=overwrite_mode,
    )
    writer.partitionBy(*partition_by).csv(path, mode="overwrite")


def write_and_read_csv(
    rows: DataFrame, path: str, sep: str = ",", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` with ``write_csv``, then read back the entire output directory."""
    write_csv(rows, path, sep, partition_by)
    return read_csv(rows.sparkSession, path, rows.schema, sep).select(*rows.columns)


def _csv_reader(
    spark: SparkSession, schema: StructType | str, multi_line: bool
) -> DataFrameReader:
    return spark.read.schema(schema).options(
        **_DIALECT, nullValue=_NULL_SENTINEL, multiLine=multi_line
    )
