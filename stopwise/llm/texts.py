"""Vectorized text processing on flat arrays, used by operators inside Spark tasks.

A task holds one chunk of texts at a time, so its memory usage scales with the chunk size or the longest text,
not the partition size. To ensure this, the operators lower the session's Arrow batch size limits.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopwise.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 1 << 20
# Estimated size of a row excluding its text. Caps the number of rows in a chunk of very short texts.
_ROW_OVERHEAD_BYTES = 256
_BATCH_LIMITS = {"maxBytesPerBatch": 8 << 20, "maxRecordsPerBatch": 2048}

SPACE = ord(" ")
_WHITESPACE_BYTES = b"\t\n\v\f\r"

# Byte translation tables for word splitting: any byte mapped to a space is a delimiter.
PRESERVE_CASE = bytes.maketrans(_WHITESPACE_BYTES, b" " * len(_WHITESPACE_BYTES))
LOWER_CASE = PRESERVE_CASE.lower()


def make_translation_table(word_chars: str) -> bytes:
    """Build a translation table that maps every ASCII character not in ``word_chars`` to a space."""
    return bytes(
        byte if byte > 127 or chr(byte) in word_chars else SPACE for byte in range(256)
    )


LETTERS = make_translation_table(string.ascii_lowercase)
LETTERS_AND_DIGITS = make_translation_table(string.ascii_lowercase + string.digits)


class RaggedArray(NamedTuple):
    """One variable-length segment per text: the values of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray | pa.Array
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def slices_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split into consecutive slices whose total weight, excluding the first element, is less than ``limit``."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(weights, dtype=np.int64) // limit, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    ]


def chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield the row slice and texts of each chunk of about ``chunk_bytes``. Nulls become empty strings."""
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    for row_slice in slices_by_weight(row_sizes, chunk_bytes):
        yield row_slice, texts[row_slice].fill_null("")


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with batches small enough for long texts."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator, streaming input and output about one chunk at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffered_bytes += _ROW_OVERHEAD_BYTES + sum(
                len(value)
                for value in row.values()
                if isinstance(value, (str, bytes, list))
            )
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return map_batches(df, process_partition, schema)


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` chunk by chunk in an Arrow UDF, returning a column with one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for _, chunk in chunks(texts, chunk_bytes)]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(process_batch, return_type)(text_col)


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text. ``texts`` must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, binary.offset * 8)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def translate_bytes(data: np.ndarray, translation_table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(translation_table), np.uint8)


def normalize_case_and_symbols(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace non-ASCII characters other than letters, marks and digits with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )


def space_delimited_words(texts: pa.Array, translation_table: bytes) -> RaggedArray:
    """Translate each text's bytes and normalize whitespace to exactly one space after every word."""
    raw = utf8_bytes(texts)
    data = translate_bytes(
        np.insert(raw.values, raw.offsets[1:], SPACE), translation_table
    )
    offsets = raw.offsets + np.arange(len(raw.offsets))
    is_extra_space = data == SPACE
    is_extra_space[1:] &= data[:-1] == SPACE
    return RaggedArray(
        data[~is_extra_space],
        offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets),
    )


def word_bounds(delimited_words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of the words and the word offsets of the texts."""
    bounds = np.concatenate([[0], np.flatnonzero(delimited_words.values == SPACE) + 1])
    return bounds, np.searchsorted(bounds, delimited_words.offsets)


def word_array(delimited_words: RaggedArray) -> RaggedArray:
    """Return the words as binary values, each including its trailing space."""
    bounds, offsets = word_bounds(delimited_words)
    return RaggedArray(binary_array(delimited_words.values, bounds), offsets)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of ``values``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the eight-byte window starting at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a bijective mixing function on unsigned 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def word_hashes(delimited_words: RaggedArray) -> RaggedArray:
    """Compute a 64-bit hash per word by summing the hashes of its eight-byte blocks, each salted by position."""
    bounds, offsets = word_bounds(delimited_words)
    lengths = np.diff(bounds) - 1
    block_counts = (lengths + 7) // 8
    block_offsets = 8 * concat_ranges(np.zeros_like(block_counts), block_counts)
    remaining = (np.repeat(lengths, block_counts) - block_offsets).astype(np.uint64)
    blocks = sliding_uint64(delimited_words.values)[
        np.repeat(bounds[:-1], block_counts) + block_offsets
    ]
    blocks <<= np.uint64(64) - np.uint64(8) * np.minimum(remaining, np.uint64(8))
    return RaggedArray(
        np.add.reduceat(
            splitmix64(blocks ^ splitmix64(remaining)),
            sizes_to_offsets(block_counts)[:-1],
        ),
        offsets,
    )


def pattern_hashes(hashes: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """For each position, combine the values at the relative ``offsets`` into one hash, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(max(offsets), np.uint64)])
    factors = splitmix64(np.array(offsets, np.uint64)) | np.uint64(1)
    combined = np.zeros(len(hashes), np.uint64)
    for offset, factor in zip(offsets, factors, strict=True):
        combined += padded[offset : offset + len(hashes)] * factor
    return combined


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower Arrow batch limits the user has not set. Default batches hold tens of MB of text, copied several times."""
    for name, limit in _BATCH_LIMITS.items():
        conf_key = f"spark.sql.execution.arrow.{name}"
        if spark.conf.get(conf_key, None) is None:
            spark.conf.set(conf_key, limit)
