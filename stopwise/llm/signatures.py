"""Vectorized shingling and SuperMinHash signatures (Ertl, 2017) for chunks of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from stopwise.llm.texts import (
    LOWER_CASE,
    RaggedArray,
    splitmix64,
    sizes_to_offsets,
    pattern_hashes,
    concat_ranges,
    space_delimited_words,
    word_hashes,
)
from stopwise.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_FRACTION_BITS = np.uint64(32)
_FRACTION_MASK = np.uint64(0xFFFFFFFF)
_UNSET = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> RaggedArray:
    """Return each text's sorted, distinct 64-bit shingle hashes. A non-blank text with too few words is one shingle."""
    words = word_hashes(space_delimited_words(texts, LOWER_CASE))
    pad_width = words_per_shingle - 1
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_width), 0)
    counts = np.minimum(words.sizes, np.maximum(1, words.sizes - pad_width))
    starts = concat_ranges(
        words.offsets[:-1] + pad_width * np.arange(len(texts)), counts
    )
    shingles = splitmix64(
        pattern_hashes(padded, tuple(range(words_per_shingle)))[starts]
    )
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    duplicate_indices = np.setdiff1d(
        np.flatnonzero(shingles[1:] == shingles[:-1]) + 1, offsets
    )
    return RaggedArray(
        np.delete(shingles, duplicate_indices),
        offsets - np.searchsorted(duplicate_indices, offsets),
    )


def draw_values_and_swaps(
    elements: np.ndarray, rank: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's candidate value (``rank`` plus a random fraction) and its Fisher-Yates swap index."""
    random_bits = splitmix64(elements ^ splitmix64(np.array([rank], np.uint64)))
    swap_indices = (
        (random_bits & _FRACTION_MASK) * np.uint64(num_slots - rank) >> _FRACTION_BITS
    ).view(np.int64) + rank
    return (np.uint64(rank) << _FRACTION_BITS) | (
        random_bits >> _FRACTION_BITS
    ), swap_indices


def superminhash(sets: RaggedArray, num_slots: int) -> np.ndarray:
    """Compute a signature per set. Two sets match in a slot with probability equal to their Jaccard similarity.

    Each element has its own Fisher-Yates permutation of the slots and gives the slot at rank r a candidate value
    in [r, r + 1). An element is therefore unlikely to be the minimum of several slots, which lowers the variance.
    Ranks are processed in order, and a set stops once all its slots are filled, since later ranks cannot lower them.
    """
    signatures = np.full((len(sets.sizes), num_slots), _UNSET)
    slots = signatures.reshape(-1)
    values, swap_indices = draw_values_and_swaps(sets.values, 0, num_slots)
    np.minimum.at(slots, sets.owners() * num_slots + swap_indices, values)

    # Large sets are complete after rank 0, so only materialize permutations for the elements of small sets.
    active_sets = np.flatnonzero((signatures.max(axis=1) == _UNSET) & (sets.sizes > 0))
    sizes = sets.sizes[active_sets]
    element_indices = concat_ranges(sets.offsets[active_sets], sizes)
    elements = sets.values[element_indices]
    perm_offsets = np.arange(len(element_indices)) * num_slots
    slot_offsets = np.repeat(active_sets * num_slots, sizes)
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(element_indices)
    )
    permutations[perm_offsets + swap_indices[element_indices]] = 0
    for rank in range(1, num_slots):
        if not len(active_sets):
            break
        values, swap_indices = draw_values_and_swaps(elements, rank, num_slots)
        np.minimum.at(
            slots, slot_offsets + permutations[perm_offsets + swap_indices], values
        )
        permutations[perm_offsets + swap_indices] = permutations[perm_offsets + rank]
        has_unset_slots = signatures[active_sets].max(axis=1) == _UNSET
        if not has_unset_slots.all():
            element_mask = np.repeat(has_unset_slots, sizes)
            active_sets = active_sets[has_unset_slots]
            sizes = sizes[has_unset_slots]
            elements = elements[element_mask]
            perm_offsets = perm_offsets[element_mask]
            slot_offsets = slot_offsets[element_mask]
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH bucket key per signature and band, salted by slot index so that keys differ across bands."""
    slot_hashes = splitmix64(
        signatures ^ splitmix64(np.arange(signatures.shape[1], dtype=np.uint64))
    )
    return (
        slot_hashes.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)
    )
