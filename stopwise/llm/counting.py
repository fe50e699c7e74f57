"""Counts keys, such as words or byte n-grams, across all documents and sums key weights per document.

The key table grows with the corpus, so it is never broadcast in full. Only a bounded number of hot keys, the most
frequent ones, are broadcast because they would skew a join. The remaining cold keys are joined. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, log2, octet_length

from stopwise.llm.texts import (
    RaggedArray,
    chunks,
    sliding_uint64,
    splitmix64,
    map_batches,
    utf8_bytes,
)
from stopwise.shipping import register_pickle_by_value
from stopwise.workspace import materialize

register_pickle_by_value(__name__)

HOT_KEYS = 1_000_000
_MAX_HOT_KEY_BYTES = 32
_MAX_PENDING_KEYS = 1_200_000
_CHUNK_BYTES = 2 << 20


class KeyExtractor(NamedTuple):
    """``of`` extracts the keys of each text in a chunk, at least one per text. ``type`` is their SQL type."""

    of: Callable[[pa.Array], RaggedArray]
    type: str


class _KeyOccurrences(NamedTuple):
    """A chunk's distinct ``keys``, with the key index (``codes``) and text index (``owners``) of each occurrence."""

    keys: pa.Array
    codes: np.ndarray
    owners: np.ndarray


class _HotKeyIndex(NamedTuple):
    """The hot keys and their weights, sorted by lookup code (``numbers``) for binary search."""

    numbers: np.ndarray
    keys: pa.Array
    weights: dict[str, np.ndarray]


def count_keys(documents: DataFrame, extractor: KeyExtractor) -> DataFrame:
    """Count the occurrences of each ``key`` in documents (text, learn) and materialize the result.

    ``uses`` covers all documents, and ``count`` only those where ``learn`` is true.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            learn_mask = batch["learn"].to_numpy(zero_copy_only=False)
            for rows, texts in chunks(batch["text"], _CHUNK_BYTES):
                pending.append(
                    _counts(_group_occurrences(extractor.of(texts)), learn_mask[rows])
                )
                if sum(map(len, pending)) >= 2 * _MAX_PENDING_KEYS:
                    pending = [_merge_counts(pending)]
                    if len(pending[0]) >= _MAX_PENDING_KEYS:
                        yield pending.pop()
        if pending:
            yield _merge_counts(pending)
        # The worker outlives the task, and Arrow's memory pool would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()

    input_df = documents.select("text", "learn")
    partial_counts = map_batches(
        input_df, count_partition, f"key {extractor.type}, uses long, count long"
    )
    return materialize(
        partial_counts.groupBy("key").agg(
            F.sum("uses").alias("uses"), F.sum("count").alias("count")
        ),
        "counts",
    )


def sum_weights(
    documents: DataFrame,
    extractor: KeyExtractor,
    weights_df: DataFrame,
    hot_keys: int = HOT_KEYS,
) -> DataFrame:
    """Return ``n_keys`` and the sum of each weight over all keys, per document (doc_id, text).

    ``weights_df`` has key and uses, as returned by ``count_keys``; its other columns are the weights. At most
    ``hot_keys`` short keys are broadcast. This limit affects how the work is distributed, never the result.
    """
    weight_cols = [name for name in weights_df.columns if name not in ("key", "uses")]
    weights_df = weights_df.select(
        "key", "uses", *(col(name).cast("double") for name in weight_cols)
    )
    index = _build_hot_key_index(
        _select_hot_keys(weights_df, hot_keys).drop("uses").toArrow()
    )
    # Broadcast a plain tuple: classes are pickled by reference and may not be installed on the executors.
    broadcast_index = documents.sparkSession.sparkContext.broadcast(tuple(index))

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_index = _HotKeyIndex(*broadcast_index.value)
        for batch in batches:
            for rows, texts in chunks(batch["text"], _CHUNK_BYTES):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        **_sum_hot_key_weights(extractor.of(texts), hot_index),
                    }
                )
        pa.default_memory_pool().release_unused()

    fields = [
        "doc_id long",
        "n_keys long",
        f"cold array<{extractor.type}>",
        *(f"{name} double" for name in weight_cols),
    ]
    hot_sums = materialize(
        map_batches(
            documents.select("doc_id", "text"), sum_partition, ", ".join(fields)
        ),
        "sums",
    )
    cold_weights = (
        hot_sums.select("doc_id", explode("cold").alias("key"))
        .join(weights_df, "key")
        .select("doc_id", *weight_cols)
    )
    combined = hot_sums.drop("cold").unionByName(cold_weights, allowMissingColumns=True)
    return combined.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in ["n_keys", *weight_cols])
    )


def _select_hot_keys(keys_df: DataFrame, limit: int) -> DataFrame:
    """Select at most ``limit`` of the most frequent short keys, using a histogram of ``uses`` to avoid a sort."""
    frequency_bin = floor(8 * log2("uses"))
    short_keys = keys_df.filter(
        octet_length(col("key").cast("string")) <= _MAX_HOT_KEY_BYTES
    )
    remaining = limit
    for row in sorted(
        short_keys.groupBy(frequency_bin.alias("level")).count().collect(), reverse=True
    ):
        remaining -= row["count"]
        if remaining < 0:
            return short_keys.filter(frequency_bin > row["level"])
    return short_keys


def _group_occurrences(text_keys: RaggedArray) -> _KeyOccurrences:
    """Group equal keys. Integer keys with enough spare bits for the text index are sorted, far faster than hashing."""
    text_indices = text_keys.owners()
    index_bits = len(text_keys.sizes).bit_length()
    if pa.types.is_int64(text_keys.values.type) and not np.bitwise_or.reduce(
        text_keys.values.to_numpy()
    ) >> (63 - index_bits):
        packed = text_keys.values.to_numpy() << index_bits
        packed |= text_indices
        packed.sort()
        np.bitwise_and(packed, (1 << index_bits) - 1, out=text_indices)
        packed >>= index_bits
        runs = RaggedArray(
            packed,
            np.concatenate(
                [[0], np.flatnonzero(packed[1:] != packed[:-1]) + 1, [len(packed)]]
            ),
        )
        return _KeyOccurrences(
            pa.array(packed[runs.offsets[:-1]]), runs.owners(), text_indices
        )
    encoded = text_keys.values.dictionary_encode()
    return _KeyOccurrences(encoded.dictionary, encoded.indices.to_numpy(), text_indices)


def _counts(uses: _KeyOccurrences, learn_mask: np.ndarray) -> pa.RecordBatch:
    learn_counts = np.bincount(
        uses.codes[learn_mask[uses.owners]], minlength=len(uses.keys)
    )
    return pa.record_batch(
        {"key": uses.keys, "uses": np.bincount(uses.codes), "count": learn_counts}
    )


def _merge_counts(counts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Merge batches of partial counts into one row of totals per key."""
    combined = pa.concat_batches(counts)
    if pa.types.is_int64(combined["key"].type):
        # Integer keys mostly arrive in sorted runs. Merging those needs a fraction of the memory of a hash table.
        order = np.argsort(combined["key"].to_numpy(), kind="stable")
        keys = combined["key"].to_numpy()[order]
        group_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        totals = {
            name: np.add.reduceat(combined[name].to_numpy()[order], group_starts)
            for name in ("uses", "count")
        }
        return pa.record_batch({"key": keys[group_starts], **totals})
    encoded = combined["key"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    totals = {
        name: np.bincount(codes, combined[name].to_numpy()).astype(np.int64)
        for name in ("uses", "count")
    }
    return pa.record_batch({"key": encoded.dictionary, **totals})


def _lookup_codes(keys: pa.Array) -> np.ndarray:
    """Return integer keys unchanged; otherwise hash the first ``_MAX_HOT_KEY_BYTES`` bytes of each key."""
    if pa.types.is_int64(keys.type):
        return keys.to_numpy()
    key_bytes = utf8_bytes(keys)
    windows = sliding_uint64(key_bytes.values)
    sizes = key_bytes.sizes
    hashes = np.zeros(len(keys), np.uint64)
    for offset in range(0, _MAX_HOT_KEY_BYTES, 8):
        active = np.flatnonzero(sizes > offset)
        excess_bits = (8 * np.maximum(0, offset + 8 - sizes[active])).astype(np.uint64)
        hashes[active] = splitmix64(
            hashes[active]
            ^ (windows[key_bytes.offsets[active] + offset] << excess_bits)
        )
    return hashes


def _build_hot_key_index(hot_table: pa.Table) -> _HotKeyIndex:
    keys = hot_table["key"].combine_chunks()
    lookup_codes = _lookup_codes(keys)
    order = np.argsort(lookup_codes)
    weights = {
        name: hot_table[name].to_numpy()[order] for name in hot_table.column_names[1:]
    }
    return _HotKeyIndex(lookup_codes[order], keys.take(order), weights)


def _look_up_hot_keys(
    keys: pa.Array, hot_index: _HotKeyIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of matching keys in ``keys`` and in ``hot_index``. Matches are verified on the full key."""
    positions = np.searchsorted(hot_index.numbers, _lookup_codes(keys))
    candidates = np.flatnonzero(positions < len(hot_index.keys))
    is_match = pc.equal(
        keys.take(candidates), hot_index.keys.take(positions[candidates])
    )
    matched = candidates[is_match.to_numpy(zero_copy_only=False)]
    return matched, positions[matched]


def _sum_hot_key_weights(
    text_keys: RaggedArray, hot_index: _HotKeyIndex
) -> dict[str, np.ndarray | pa.Array]:
    """Return each text's key count, cold keys (those missing from ``hot_index``) and summed hot key weights."""
    keys, codes, text_indices = _group_occurrences(text_keys)
    matched, hot_positions = _look_up_hot_keys(keys, hot_index)
    is_cold = np.ones(len(keys), bool)
    is_cold[matched] = False
    cold_indices = np.flatnonzero(is_cold[codes])
    cold_indices = cold_indices[np.argsort(text_indices[cold_indices], kind="stable")]
    cold_offsets = np.searchsorted(
        text_indices[cold_indices], np.arange(len(text_keys.offsets))
    ).astype(np.int32)
    sums = {
        "n_keys": text_keys.sizes,
        "cold": pa.ListArray.from_arrays(cold_offsets, keys.take(codes[cold_indices])),
    }
    for name, hot_weights in hot_index.weights.items():
        key_weights = np.zeros(len(keys))
        key_weights[matched] = hot_weights[hot_positions]
        sums[name] = np.bincount(text_indices, key_weights[codes])
    return sums
