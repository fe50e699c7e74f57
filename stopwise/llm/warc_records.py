"""Encode and parse WARC records (ISO 28500). Headers are read first so that skipped blocks are never decoded."""

from __future__ import annotations

import gzip
import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

from stopwise.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header whose "sl" extra field holds the member's compressed and uncompressed sizes, as written by wget.
_SIZED_HEADER = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_HEADER_BYTES = len(_SIZED_HEADER) + 8
_MAX_LINE_BYTES = 1 << 24


def encode_record(
    headers: Iterable[tuple[str, str | None]], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a gzip member with a size header. Null headers are omitted and multiline ones flattened."""
    fields = [
        " ".join(f"{name}: {value}".splitlines())
        for name, value in headers
        if value is not None
    ]
    record = (
        "\r\n".join(
            ["WARC/1.1", *fields, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )
    size = len(record) & 0xFFFFFFFF
    body = zlib.compress(record, compression_level)[2:-4] + struct.pack(
        "<II", zlib.crc32(record), size
    )
    return _SIZED_HEADER + struct.pack("<II", _HEADER_BYTES + len(body), size) + body


def iter_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], BinaryIO]]:
    """Yield each record's headers and a stream positioned at its block. The caller may leave the block unread.

    Unread blocks are skipped by seeking in uncompressed files and in gzip members with a size header. In other
    gzip files, a block must be decompressed to find its end, but is never held in memory.
    """
    end = file.seek(0, io.SEEK_END)
    start = file.seek(0)
    while _has_size_header(head := file.read(_HEADER_BYTES)):
        (size,) = struct.unpack_from("<I", head, len(_SIZED_HEADER))
        if not _HEADER_BYTES < size <= end - start:
            raise EOFError("a record is cut short")
        member = io.BufferedReader(_GzipMemberReader(file, size - _HEADER_BYTES), 512)
        if headers := _read_record_headers(member):
            yield headers, member
        start = file.seek(start + size)

    file.seek(start)
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb") if head.startswith(_GZIP_MAGIC) else file
    )
    while headers := _read_record_headers(stream):
        block_end = stream.tell() + int(headers["content-length"])
        yield headers, stream
        stream.seek(block_end)
        if not stream.read(1):
            raise EOFError("a record is cut short")


def read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the first blank line, keyed by lowercase name. Repeated headers are joined with commas."""
    fields: dict[str, str] = {}
    name = None
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode("utf-8", "replace")
    ):
        if name and line[0] in " \t":
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = (part.strip() for part in line.partition(":"))
            name = name.lower()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _read_record_headers(stream: BinaryIO) -> dict[str, str] | None:
    while (line := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    if not line:
        return None
    headers = read_header_fields(stream) if line.startswith(b"WARC/") else {}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError(f"no WARC record with a length starts at {line[:40]!r}")
    return headers


def _has_size_header(head: bytes) -> bool:
    return (
        len(head) == _HEADER_BYTES
        and head[:4] == _SIZED_HEADER[:4]
        and head[10:16] == _SIZED_HEADER[10:]
    )


class _GzipMemberReader(io.RawIOBase):
    """Stream that lazily decompresses the next ``size`` bytes of a file."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        self._file, self._left = file, size
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail
            if not compressed:
                compressed = self._file.read(min(self._left, 1 << 16))
                self._left -= len(compressed)
            data = self._inflater.decompress(compressed, len(buffer))
            if not (data or compressed or self._inflater.eof):
                raise EOFError("a record is cut short")
        buffer[: len(data)] = data
        return len(data)
