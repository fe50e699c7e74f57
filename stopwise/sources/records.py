"""Split JSON feed files into records and parse them strictly.

Input starting with ``[`` is treated as a single, possibly multiline array and yields no records if it is
malformed. Any other input is treated as JSON Lines. Both formats are streamed, never fully loaded into memory.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    flatten,
    from_json,
    lit,
    map_entries,
    size,
    transform,
    when,
)

from stopwise.functions.columns import with_columns_no_pushdown
from stopwise.functions.jsontext import parse_complete_json
from stopwise.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

BROKEN_ARRAY = "broken_array"
BROKEN_RECORD = "broken_record"

# (error code or None, record text or error details)
RawRecord = tuple[str | None, str | None]

CHUNK_BYTES = 1 << 20
_RECORDS_PER_BATCH = 4096
_DELIMITER_PATTERN = re.compile(r"[ \t\r\n]*(.?)[ \t\r\n]*", re.DOTALL)
# Upper bound on the length of a number, literal or escape sequence truncated at a chunk boundary.
_MAX_TRUNCATED_TOKEN_LENGTH = 16


def open_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve ``uri`` to a PyArrow file system and path for use on executors."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def split_files_into_records(
    files_df: DataFrame, read_records: Callable[[str], Iterable[RawRecord]]
) -> DataFrame:
    """Split each file in ``files_df`` (``uri``, ``path``) into raw records (``path``, ``problem``, ``text``)."""

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            records = iter(read_records(file["uri"]))
            while batch_records := list(islice(records, _RECORDS_PER_BATCH)):
                columns = [
                    [file["path"]] * len(batch_records),
                    *zip(*batch_records, strict=True),
                ]
                yield pa.record_batch(
                    [pa.array(column, pa.string()) for column in columns],
                    ["path", "problem", "text"],
                )

    return files_df.select("uri", "path").mapInArrow(
        read_partition, "path string, problem string, text string"
    )


def iter_raw_records(
    open_stream: Callable[[], AbstractContextManager[BinaryIO]],
) -> Iterator[RawRecord]:
    """Yield the raw records of one input. Arrays are read twice, so they are fully validated before yielding."""
    with open_stream() as stream:
        if not stream.peek(1).startswith(b"["):
            yield from ((None, line.decode().removesuffix("\n")) for line in stream)
            return
        try:
            for _ in iter_array_elements(stream):
                pass
        except (ValueError, RecursionError) as error:
            yield BROKEN_ARRAY, str(error)
            return
    with open_stream() as stream:
        yield from ((None, element) for element in iter_array_elements(stream))


def iter_array_elements(
    stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[str]:
    """Yield the raw text of each JSON array element. Raise ``ValueError`` on reaching malformed input."""
    decode_utf8 = codecs.getincrementaldecoder("utf-8")().decode
    decode_json = json.JSONDecoder().raw_decode
    buffer = ""
    offset = 0
    delimiter = decode_utf8(stream.read(1))
    last_chunk = True
    while delimiter != "]":
        try:
            next_token = _DELIMITER_PATTERN.match(buffer, offset)
            start = end = next_token.start(1)
            if (delimiter, next_token[1]) != ("[", "]"):
                end = decode_json(buffer, start)[1]
                next_token = _DELIMITER_PATTERN.match(buffer, end)
            if next_token[1] not in (",", "]"):
                raise json.JSONDecodeError(
                    "Expecting ',' or ']'", buffer, next_token.start(1)
                )
        except json.JSONDecodeError as error:
            may_be_truncated = len(
                buffer
            ) - error.pos < _MAX_TRUNCATED_TOKEN_LENGTH or error.msg.startswith(
                "Unterminated string"
            )
            if not (last_chunk and may_be_truncated):
                raise ValueError(
                    f"{error.msg}: {buffer[error.pos : error.pos + 200]}"
                ) from None
            last_chunk = stream.read(chunk_bytes)
            buffer, offset = (
                buffer[offset:] + decode_utf8(last_chunk, not last_chunk),
                0,
            )
            continue
        if end > start:
            yield buffer[start:end]
        delimiter = next_token[1]
        offset = next_token.end()
    if buffer[offset:] or any(
        chunk.strip(b" \t\r\n") for chunk in iter(lambda: stream.read(chunk_bytes), b"")
    ):
        raise ValueError("Text after the end of the array")


def parse_records(raw_df: DataFrame, record_schema: str) -> DataFrame:
    """Parse non-blank rows into ``record``, setting ``problem`` if the text is not one complete JSON object."""
    non_blank_df = raw_df.filter(col("problem").isNotNull() | col("text").rlike(r"\S"))
    record = when(col("problem").isNull(), parse_complete_json("text", record_schema))
    error_code = when(col("record").isNull(), coalesce("problem", lit(BROKEN_RECORD)))
    return with_columns_no_pushdown(non_blank_df, record=record).withColumn(
        "problem", error_code
    )


def extract_undeclared_fields(
    declared_fields: Sequence[str], include_fields: Sequence[str] | None = None
) -> Column:
    """Extract the non-null (key, value) pairs in a record's ``text`` whose keys are not in ``declared_fields``.

    ``include_fields`` optionally restricts the result to those keys. For duplicate keys, the last value is used.
    """

    def should_extract(entry: Column) -> Column:
        is_undeclared = ~entry["key"].isin(list(declared_fields))
        return (
            is_undeclared
            if include_fields is None
            else is_undeclared & entry["key"].isin(list(include_fields))
        )

    def deduplicate_entries(entries: Column) -> Column:
        def is_last_and_not_null(entry: Column, index: Column) -> Column:
            later_keys = F.slice(entries["key"], index + 2, size(entries))
            return entry["value"].isNotNull() & ~array_contains(
                later_keys, entry["key"]
            )

        return F.filter(entries, is_last_and_not_null)

    undeclared_entries = F.filter(
        map_entries(from_json("text", "map<string, string>")), should_extract
    )
    return flatten(transform(array(undeclared_entries), deduplicate_entries))
