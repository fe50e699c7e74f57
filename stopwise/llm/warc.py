"""The ``warc`` Spark data source, which reads and writes web archives on any file system that pyarrow supports."""

from __future__ import annotations

import io
import operator
import os
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stopwise.functions.columns import with_columns_no_pushdown
from stopwise.llm.warc_records import encode_record, read_header_fields, iter_records
from stopwise.shipping import register_pickle_by_value
from stopwise.sources.files import to_uri

register_pickle_by_value(__name__)

# Maps column names to WARC header names. Predicates on these columns are pushed down.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_PUSHDOWN_COLUMNS = (*HEADER_COLUMNS, "file", "content_length")
_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        *((name, pa.string()) for name in HEADER_COLUMNS),
        ("content_length", pa.int64()),
        ("headers", _FIELDS_TYPE),
        ("http_status", pa.int32()),
        ("http_headers", _FIELDS_TYPE),
        ("payload", pa.binary()),
    ]
)
_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}
_BATCH_BYTES = 4 << 20
# Estimated cost of opening a file, expressed in bytes read.
_FILE_OPEN_COST_BYTES = 1 << 20


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format with a session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession, path: str, where: Column | None = None, payloads: bool = True
) -> DataFrame:
    """Read the records matching ``where`` from one archive or from all .warc and .warc.gz files under a directory.

    Predicates on ``HEADER_COLUMNS``, file and content_length are evaluated before a record's block is read.
    ``headers`` holds all WARC headers by lowercase name; missing headers are null. An HTTP block is split into
    http_status, http_headers and the raw payload; any other block is returned as the payload. If ``payloads``
    is false, blocks are not read and those three columns are null.

    An empty directory or file yields no rows. A corrupt archive fails the job with its path in the error, so
    records are never silently dropped.
    """
    register(spark)
    options = {
        "payloads": payloads,
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    records_df = spark.read.format("warc").options(**options).load(to_uri(spark, path))
    filtered_df = records_df if where is None else records_df.filter(where)
    # Spark 4.1 keeps one set of pushed filters per loaded table, so different filters on the same table would
    # interfere with each other. Block pushdown of any downstream filter.
    return with_columns_no_pushdown(
        filtered_df, **{name: col(name) for name in _PUSHDOWN_COLUMNS}
    )


def write_warc(
    df: DataFrame,
    path: str,
    max_file_bytes: int = 256 << 20,
    compression_level: int = 1,
) -> None:
    """Append one record per (headers, block) row to a directory of archives. Nulls are treated as empty.

    Tasks write to a hidden staging directory, and only files from successful attempts are committed.
    """
    register(df.sparkSession)
    writer = df.select("headers", "block").write.format("warc").mode("append")
    writer.save(
        to_uri(df.sparkSession, path),
        maxFileBytes=max_file_bytes,
        compressionLevel=compression_level,
    )


class WarcSource(source.DataSource):
    """Read options: payloads, maxPartitionBytes, minPartitions. Write options: maxFileBytes, compressionLevel.

    Reload the source for each filter, or use ``read_warc``, whose result is safe to reuse with different filters.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        ddl_types = {
            pa.int32(): "int",
            pa.int64(): "long",
            _FIELDS_TYPE: "map<string, string>",
        }
        return ", ".join(
            f"`{field.name}` {ddl_types.get(field.type, field.type)}"
            for field in _RECORD_SCHEMA
        )

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are only ever added to; write to a new folder instead"
            )
        return WarcWriter(self.options)


class WarcReader(source.DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self._path = options["path"]
        self._payloads = options.get("payloads", "true").lower() == "true"
        self._max_partition_bytes = int(options.get("maxPartitionBytes", 128 << 20))
        self._min_partitions = int(options.get("minPartitions", 1))
        self._filters: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        self._filters = [
            predicate for predicate in filters if _can_push_down(predicate)
        ]
        return [predicate for predicate in filters if not _can_push_down(predicate)]

    def partitions(self) -> list[source.InputPartition]:
        """Bin-pack files into partitions, largest first. Files stay whole because gzip is not splittable."""
        costs = sorted(
            (
                (file.size + _FILE_OPEN_COST_BYTES, file.path)
                for file in _list_archives(self._path)
            ),
            reverse=True,
        )
        target_bytes = min(
            self._max_partition_bytes,
            sum(cost for cost, _ in costs) / self._min_partitions,
        )
        file_groups: list[list[str]] = [[]]
        partition_bytes = 0
        for cost, path in costs:
            if partition_bytes and partition_bytes + cost > target_bytes:
                file_groups.append([])
                partition_bytes = 0
            file_groups[-1].append(path)
            partition_bytes += cost
        return [source.InputPartition(paths) for paths in file_groups]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = _resolve_filesystem(self._path)
        buffer, buffered_bytes = [], 0
        for path in partition.value:
            for row in self._rows(filesystem, path):
                buffer.append(row)
                buffered_bytes += 1024 + len(row.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    def _rows(self, filesystem: fs.FileSystem, path: str) -> Iterator[dict]:
        with io.BufferedReader(filesystem.open_input_file(path), 1 << 20) as file:
            try:
                for headers, stream in iter_records(file):
                    row = {
                        column: headers.get(name)
                        for column, name in HEADER_COLUMNS.items()
                    }
                    row |= {
                        "file": path,
                        "content_length": int(headers["content-length"]),
                        "headers": headers,
                    }
                    if all(
                        _evaluate_filter(predicate, row) for predicate in self._filters
                    ):
                        yield (
                            row | _decode_block(row, stream) if self._payloads else row
                        )
            except (EOFError, OSError, ValueError, zlib.error) as error:
                raise ValueError(f"cannot read {path}: {error}") from error


@dataclass
class WarcCommitMessage(source.WriterCommitMessage):
    names: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]) -> None:
        self._path = options["path"]
        self._max_file_bytes = int(options.get("maxFileBytes", 256 << 20))
        self._level = int(options.get("compressionLevel", 1))
        self._staging = f"_staging-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, _, staging_dir = self._folders()
        gzip_members = (
            encode_record(row["headers"] or (), row["block"] or b"", self._level)
            for batch in iterator
            for start in range(0, batch.num_rows, 256)
            for row in batch.slice(start, 256).to_pylist()
        )
        file_names = []
        while member := next(gzip_members, None):
            file_names.append(f"{uuid.uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                f"{staging_dir}/{file_names[-1]}", compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(member)
                while bytes_written < self._max_file_bytes and (
                    member := next(gzip_members, None)
                ):
                    bytes_written += file.write(member)
        return WarcCommitMessage(file_names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir, staging_dir = self._folders()
        for name in (name for message in messages for name in message.names):
            filesystem.move(f"{staging_dir}/{name}", f"{output_dir}/{name}")
        filesystem.delete_dir(staging_dir)

    def abort(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, _, staging_dir = self._folders()
        filesystem.delete_dir(staging_dir)

    def _folders(self) -> tuple[fs.FileSystem, str, str]:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(f"{output_dir}/{self._staging}")
        return filesystem, output_dir, f"{output_dir}/{self._staging}"


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if ":/" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _list_archives(path: str) -> list[fs.FileInfo]:
    filesystem, root = _resolve_filesystem(path)
    if (info := filesystem.get_file_info(root)).is_file:
        return [info]
    return [
        file
        for file in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if file.is_file
        and file.path.endswith((".warc", ".warc.gz"))
        and not any(
            name.startswith("_staging-")
            for name in posixpath.relpath(file.path, root).split("/")
        )
    ]


def _can_push_down(predicate: source.Filter) -> bool:
    if isinstance(predicate, source.Not):
        return _can_push_down(predicate.child)
    is_supported = isinstance(
        predicate,
        (
            *_COMPARISONS,
            source.In,
            source.EqualNullSafe,
            source.IsNull,
            source.IsNotNull,
        ),
    )
    return is_supported and predicate.attribute in [
        (name,) for name in _PUSHDOWN_COLUMNS
    ]


def _evaluate_filter(predicate: source.Filter, row: dict) -> bool | None:
    """Evaluate a predicate on a row using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, source.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, source.IsNull | source.IsNotNull):
        return (value is None) == isinstance(predicate, source.IsNull)
    if isinstance(predicate, source.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    if isinstance(predicate, source.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)


def _decode_block(row: dict, stream: BinaryIO) -> dict:
    block = stream.read(row["content_length"])
    if len(block) < row["content_length"]:
        raise EOFError("a record is cut short")
    if not (row["content_type"] or "").lower().startswith("application/http"):
        return {"payload": block}
    message = io.BytesIO(block)
    status = b"".join(message.readline().split()[1:2])
    return {
        "http_status": int(status) if len(status) == 3 and status.isdigit() else None,
        "http_headers": read_header_fields(message),
        "payload": message.read(),
    }
