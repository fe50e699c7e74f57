"""Compact locality-sensitive text fingerprints, based on TLSH (Oliver, Cheng and Chen, 2013).

Byte triplets from a five-byte sliding window are hashed into buckets. The fingerprint encodes the quartile
of each bucket's count and the approximate length of the text.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    conv,
    shiftright,
    substring,
    when,
)

from stopwise.functions.columns import ColumnOrName
from stopwise.llm.texts import (
    RaggedArray,
    sliding_uint64,
    splitmix64,
    map_text_chunks,
    utf8_bytes,
)
from stopwise.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

BUCKETS = 256
WINDOW = 5
# Window offsets of each triplet: the last byte and any two before it.
TRIPLETS = [(*pair, WINDOW - 1) for pair in combinations(range(WINDOW - 1), 2)]
MULTIPLIERS = splitmix64(np.arange(len(TRIPLETS), dtype=np.uint64)) | np.uint64(1)
# Pads the window before a text's first byte. This value never occurs in UTF-8.
PADDING_BYTE = 0xFF
LENGTH_STEPS_PER_DOUBLING = 4

# Unrelated texts have a mean distance of 1.625 per bucket. Distances are capped slightly above that.
MAX_DISTANCE = 2 * BUCKETS
_LENGTH_STEP_DISTANCE = 6
_BLOCK_BYTES = 1 << 15
_HEX_DIGITS_PER_BLOCK = 15
_LOW_BITS_MASK = int("5" * _HEX_DIGITS_PER_BLOCK, 16)


def fingerprint(text: ColumnOrName) -> Column:
    """Fingerprint the full text as 130 hex digits: two for its log-scaled length, then two bits per bucket.

    Identical texts have identical fingerprints, regardless of length. Null or empty text returns all zeros.
    """
    return map_text_chunks(_compute_fingerprints, "string", text)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` column.

    All rows are preserved, including duplicates and nulls. Empty input returns no rows.
    """
    return documents.withColumn("fingerprint", fingerprint("text"))


def fingerprint_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the distance between two fingerprints, from 0 to ``MAX_DISTANCE``, or null if either is null.

    Each bucket adds the difference between its two quartiles, or 6 for lowest versus highest. Each step of
    length difference adds 6.
    """

    def parse_hex(start: int, count: int) -> list[Column]:
        return [
            conv(substring(column, start, count), 16, 10).cast("long")
            for column in (left, right)
        ]

    left_length, right_length = parse_hex(1, 2)
    block_starts = range(3, 3 + BUCKETS // 2, _HEX_DIGITS_PER_BLOCK)
    block_pairs = array(
        *(array(*parse_hex(start, _HEX_DIGITS_PER_BLOCK)) for start in block_starts)
    )
    length_distance = _LENGTH_STEP_DISTANCE * F.abs(left_length - right_length)
    return aggregate(
        block_pairs,
        length_distance,
        lambda acc, pair: acc + _quartile_distance(pair[0], pair[1]),
        lambda total: when(total > MAX_DISTANCE, MAX_DISTANCE).otherwise(total),
    )


def likeness(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Convert ``fingerprint_distance`` to a similarity score from 0 to 1, where 1 means identical fingerprints."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def _quartile_distance(left: Column, right: Column) -> Column:
    """Sum the distances between the two-bit quartile codes packed into two integers."""
    diff_bits = left.bitwiseXOR(right)
    low = diff_bits.bitwiseAND(_LOW_BITS_MASK)
    high = shiftright(diff_bits, 1).bitwiseAND(_LOW_BITS_MASK)
    # Where both bits differ, the quartiles are either the middle two (distance 1) or the lowest and highest.
    both = low.bitwiseAND(high)
    middle_count = bit_count(both.bitwiseAND(left.bitwiseXOR(shiftright(left, 1))))
    extreme_count = bit_count(both) - middle_count
    return (
        bit_count(low - both)
        + 2 * bit_count(high - both)
        + middle_count
        + 6 * extreme_count
    )


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    text_bytes = utf8_bytes(texts)
    counts = _bucket_counts(text_bytes)
    quartiles = np.sort(counts, axis=1)[
        :, [BUCKETS * quartile // 4 - 1 for quartile in (1, 2, 3)]
    ]
    quartile_codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2)
    body = quartile_codes.reshape(len(texts), -1, 4) @ np.array([64, 16, 4, 1])
    log_length = np.floor(LENGTH_STEPS_PER_DOUBLING * np.log2(text_bytes.sizes + 1))
    return pa.array(
        [
            row.tobytes().hex()
            for row in np.column_stack([log_length, body]).astype(np.uint8)
        ],
        pa.string(),
    )


def _bucket_counts(text_bytes: RaggedArray) -> np.ndarray:
    """Count the triplets per text and bucket, with one window ending at each byte."""
    num_texts = len(text_bytes.sizes)
    pad_width = WINDOW - 1
    padded = np.insert(
        text_bytes.values, np.repeat(text_bytes.offsets[:-1], pad_width), PADDING_BYTE
    )
    padded_offsets = text_bytes.offsets + pad_width * np.arange(num_texts + 1)
    counts = np.zeros((num_texts, BUCKETS), np.int64)
    for start in range(0, len(padded) - pad_width, _BLOCK_BYTES):
        block = padded[start : start + _BLOCK_BYTES + pad_width]
        is_data = block[pad_width:] != PADDING_BYTE
        windows = sliding_uint64(block)[:-pad_width][is_data]
        first, last = (
            np.searchsorted(padded_offsets, [start, start + len(is_data) - 1], "right")
            - 1
        )
        sizes = np.diff(
            np.clip(padded_offsets[first : last + 2], start, start + len(is_data))
        )
        row_offsets = np.repeat(np.arange(len(sizes)) * BUCKETS, sizes)[is_data]
        for triplet, multiplier in zip(TRIPLETS, MULTIPLIERS, strict=True):
            hashes = (
                windows & np.uint64(sum(0xFF << 8 * offset for offset in triplet))
            ) * multiplier
            buckets = (hashes >> np.uint64(56)).view(np.int64)
            counts[first : last + 1] += np.bincount(
                row_offsets + buckets, minlength=len(sizes) * BUCKETS
            ).reshape(-1, BUCKETS)
    return counts
