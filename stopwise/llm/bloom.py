"""A size-bounded blocked Bloom filter for 64-bit keys, built with Spark and probed on executors.

Each key sets a few bits of one 64-bit word (Putze, Sanders and Singler, 2007), so a probe is one memory access.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from stopwise.llm.texts import splitmix64, map_batches
from stopwise.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# 32 MB. The false positive rate is about 4 per million with 1M keys, and about 1 in 2,000 with 10M keys.
MAX_WORDS = 1 << 22
_WORDS_PER_KEY = 4
_BITS_PER_KEY = 6


def build_bloom_filter(keys: DataFrame, max_words: int = MAX_WORDS) -> np.ndarray:
    """Build a Bloom filter from a materialized DataFrame with one long column. ``max_words`` must be a power of two."""
    num_words = min(max_words, 1 << (_WORDS_PER_KEY * keys.count()).bit_length())

    def compute_masks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_keys = batch[0].to_numpy().view(np.uint64)
            yield pa.record_batch(
                {
                    "word": _word(batch_keys, num_words),
                    "bits": _bits(batch_keys).view(np.int64),
                }
            )

    masks = (
        map_batches(keys, compute_masks, "word long, bits long")
        .groupBy("word")
        .agg(bit_or("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[masks[0].to_numpy()] = masks[1].to_numpy()
    return words.view(np.uint64)


def probe_bloom_filter(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the ``keys`` that match the filter. False positives are possible; false negatives are not."""
    probed_words = words[_word(keys, len(words))]
    candidate_indices = np.flatnonzero(probed_words)
    masks = _bits(keys[candidate_indices])
    return candidate_indices[probed_words[candidate_indices] & masks == masks]


def _word(keys: np.ndarray, num_words: int) -> np.ndarray:
    return (keys.view(np.int64) >> 32) & (num_words - 1)


def _bits(keys: np.ndarray) -> np.ndarray:
    hashes = splitmix64(keys)
    masks = np.zeros(len(keys), np.uint64)
    for _ in range(_BITS_PER_KEY):
        masks |= np.uint64(1) << (hashes & np.uint64(63))
        hashes >>= np.uint64(6)
    return masks
