"""Finds benchmark passages in training documents, even when some words have been substituted.

Uses spaced seeds: hashes of a few words selected by fixed masks with gaps (Ma, Tromp and Li, 2002). Documents are
scanned once, regardless of benchmark size. Document seeds are prefiltered with a Bloom filter of the benchmark seeds
and then joined with those seeds. Each hit is verified by comparing the surrounding words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stopwise.llm.bloom import MAX_WORDS, build_bloom_filter, probe_bloom_filter
from stopwise.llm.tables import deduplicate_by_id, salted_join, exclude_ids
from stopwise.llm.texts import (
    LETTERS_AND_DIGITS,
    RaggedArray,
    binary_array,
    chunks,
    map_batches,
    pattern_hashes,
    space_delimited_words,
    utf8_bytes,
    normalize_case_and_symbols,
    word_hashes,
)
from stopwise.shipping import register_pickle_by_value
from stopwise.workspace import materialize

register_pickle_by_value(__name__)

_SEED_BATCH_SIZE = 20_000
# Seed hash, text ID, text length in words, word offset of the seed, and hashes of the surrounding words.
_SEEDS_SCHEMA = "seed long, id long, size long, place long, around binary"
_OVERLAPS_SCHEMA = (
    "doc_id long, item_id long, first_word long, end_word long, equal_words long"
)


class OverlapRule(NamedTuple):
    """Two texts overlap where at least ``min_equal`` of ``window`` consecutive words match by position.

    Shorter items must match in full, however short they are. Raise ``min_item_words`` to exclude items short
    enough to appear in any text by chance.

    A mask selects the words at its ones and ignores those at its zeros. The default masks are lossless:
    for any three substitutions in thirteen words, at least one mask avoids all of them.
    """

    window: int = 13
    min_equal: int = 10
    min_item_words: int = 1
    masks: tuple[str, ...] = ("111101", "11101001", "1001000111")


DEFAULT_RULE = OverlapRule()


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = DEFAULT_RULE,
    filter_words: int = MAX_WORDS,
) -> DataFrame:
    """Return one row per overlapping pair of document (doc_id, text) and benchmark item (item_id, text).

    first_word and end_word bound all of the pair's overlaps in the document, as zero-based word offsets, end
    exclusive. equal_words is the maximum number of matching words in one window. Words are case-insensitive runs
    of letters and digits, or single Chinese or Japanese characters.

    Only the Bloom filter is broadcast, at most ``filter_words`` 64-bit words; its size never affects the result.
    Documents are not shuffled. Even a very long text is scanned whole, using about 15 times its size in memory.

    Null or empty text has no overlaps, and empty input returns no rows. Items with the same ID, or a null ID,
    count as one item. Document IDs are handled by ``deduplicate_by_id``. Other columns are ignored.
    """
    return _find_overlaps(
        deduplicate_by_id(documents.select("doc_id", "text")),
        benchmark,
        rule,
        filter_words,
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return contaminated, n_items (number of overlapping items) and equal_words per document.

    See ``find_benchmark_overlaps``.
    """
    deduplicated = deduplicate_by_id(documents.select("doc_id", "text"))
    overlap_stats = (
        _find_overlaps(deduplicated, benchmark, rule, MAX_WORDS)
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), F.max("equal_words").alias("equal_words"))
    )
    report = (
        deduplicated.select("doc_id").join(overlap_stats, "doc_id", "left").fillna(0)
    )
    return report.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "equal_words"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Drop documents that overlap any benchmark item, keeping all columns. See ``find_benchmark_overlaps``."""
    deduplicated = deduplicate_by_id(documents)
    return exclude_ids(
        deduplicated,
        _find_overlaps(deduplicated, benchmark, rule, MAX_WORDS)
        .select("doc_id")
        .distinct(),
    )


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule, filter_words: int
) -> DataFrame:
    items = benchmark.select(col("item_id").cast("long").alias("id"), "text").distinct()
    item_seeds = materialize(
        map_batches(items, partial(_generate_item_seeds, rule), _SEEDS_SCHEMA),
        "benchmark-seeds",
    )
    short_sizes = (
        item_seeds.filter(col("size") < min(map(len, rule.masks)))
        .select("size")
        .distinct()
        .collect()
    )
    masks = [*rule.masks, *("1" * row["size"] for row in short_sizes)]
    seed_filter = documents.sparkSession.sparkContext.broadcast(
        build_bloom_filter(item_seeds.select("seed"), filter_words)
    )

    texts = documents.select(col("doc_id").cast("long").alias("id"), "text")
    candidates = materialize(
        map_batches(
            texts,
            partial(_generate_candidate_seeds, seed_filter, masks, rule),
            _SEEDS_SCHEMA,
        ),
        "likely-seeds",
    )
    hits = salted_join(
        candidates,
        item_seeds.drop("place").toDF("seed", "item_id", "item_size", "item_around"),
        "seed",
        "id",
    )
    return (
        map_batches(hits, partial(_verify_hits, rule), _OVERLAPS_SCHEMA)
        .groupBy("doc_id", "item_id")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("end_word").alias("end_word"),
            F.max("equal_words").alias("equal_words"),
        )
    )


def _iter_word_hashes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Yield the IDs and word hashes for each chunk of texts."""
    for batch in batches:
        for rows, texts in chunks(batch["text"]):
            segmented = pc.replace_substring_regex(
                texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
            )
            yield batch["id"][rows], word_hashes(
                space_delimited_words(
                    normalize_case_and_symbols(segmented), LETTERS_AND_DIGITS
                )
            )


def _hash_seeds(words: RaggedArray, mask: str) -> np.ndarray:
    """Hash the seed starting at each word. Seeds that cross a text boundary are harmless, as hits are verified."""
    return pattern_hashes(
        words.values, tuple(offset for offset, bit in enumerate(mask) if bit == "1")
    )


def _generate_item_seeds(
    rule: OverlapRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield all seeds that fit within each item. An item shorter than every mask is hashed whole as one seed."""
    for ids, words in _iter_word_hashes(batches):
        text_indices = words.owners()
        sizes, remaining = words.sizes[text_indices], words.offsets[
            text_indices + 1
        ] - np.arange(len(text_indices))
        fits_by_mask = {mask: remaining >= len(mask) for mask in rule.masks}
        fits_by_mask |= {
            "1" * size: (remaining == size) & (sizes == size)
            for size in range(1, min(map(len, rule.masks)))
        }
        for mask, fits in fits_by_mask.items():
            starts = np.flatnonzero(fits & (sizes >= rule.min_item_words))
            yield from _build_seed_batches(
                ids, words, _hash_seeds(words, mask), starts, rule
            )


def _generate_candidate_seeds(
    seed_filter: Broadcast,
    masks: list[str],
    rule: OverlapRule,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for ids, words in _iter_word_hashes(batches):
        for mask in masks:
            seeds = _hash_seeds(words, mask)
            yield from _build_seed_batches(
                ids, words, seeds, probe_bloom_filter(seed_filter.value, seeds), rule
            )


def _build_seed_batches(
    ids: pa.Array,
    words: RaggedArray,
    seeds: np.ndarray,
    starts: np.ndarray,
    rule: OverlapRule,
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the seeds at ``starts``. Context words are odd 32-bit hashes, zero-padded outside the text."""
    for offset in range(0, len(starts), _SEED_BATCH_SIZE):
        batch_starts = starts[offset : offset + _SEED_BATCH_SIZE]
        text_indices = np.searchsorted(words.offsets, batch_starts, "right") - 1
        positions = batch_starts[:, None] + np.arange(1 - rule.window, rule.window)
        in_bounds = (positions >= words.offsets[text_indices, None]) & (
            positions < words.offsets[text_indices + 1, None]
        )
        context = (
            words.values.take(positions, mode="clip").astype(np.uint32) | np.uint32(1)
        ) * in_bounds
        yield pa.record_batch(
            {
                "seed": seeds[batch_starts].view(np.int64),
                "id": ids.take(text_indices),
                "size": words.sizes[text_indices],
                "place": batch_starts - words.offsets[text_indices],
                "around": binary_array(
                    context.ravel(), np.arange(len(batch_starts) + 1) * context.shape[1]
                ),
            }
        )


def _verify_hits(
    rule: OverlapRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare the context words of each hit and yield the overlap bounds across the windows that satisfy ``rule``."""
    offsets = np.arange(1 - rule.window, rule.window)
    for hits in batches:
        doc_context, item_context = (
            utf8_bytes(hits[name]).values.view(np.uint32)
            for name in ("around", "item_around")
        )
        is_match = ((doc_context == item_context) & (doc_context != 0)).reshape(
            -1, len(offsets)
        )
        match_counts = np.lib.stride_tricks.sliding_window_view(
            is_match, rule.window, axis=1
        ).sum(axis=2)
        is_overlap = (
            match_counts
            >= np.minimum(rule.min_equal, hits["item_size"].to_numpy())[:, None]
        )
        # The first window ends at the hit and the last one starts there.
        first = offsets[is_overlap.argmax(axis=1)]
        last = offsets[::-1][is_overlap[:, ::-1].argmax(axis=1)]
        is_match &= (offsets >= first[:, None]) & (offsets <= last[:, None])
        overlaps = {
            "doc_id": hits["id"],
            "item_id": hits["item_id"],
            "first_word": hits["place"].to_numpy() + offsets[is_match.argmax(axis=1)],
            "end_word": hits["place"].to_numpy()
            + offsets[::-1][is_match[:, ::-1].argmax(axis=1)]
            + 1,
            "equal_words": match_counts.max(axis=1),
        }
        yield pa.record_batch(overlaps).filter(is_overlap.any(axis=1))
