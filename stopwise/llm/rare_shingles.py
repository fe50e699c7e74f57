"""Prunes candidate text pairs with size and prefix filtering, avoiding pairwise comparison (Xiao et al., 2008).

Shingles are sorted in a global order, rarest first. Two sets can only overlap from their first common shingle
onward, which gives an upper bound on their similarity. Pages that share only a template have their unique shingles
first, so they are pruned per page rather than per pair. Any ordering is exact; a better one just prunes more.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stopwise.llm.signatures import shingle_sets
from stopwise.llm.tables import salted_join
from stopwise.llm.texts import RaggedArray, chunks, map_batches
from stopwise.shipping import register_pickle_by_value
from stopwise.workspace import materialize

register_pickle_by_value(__name__)

# Number of hashed counters used to estimate shingle frequencies. Each is broadcast as one byte.
_NUM_COUNTERS = 1 << 20


def rare_shingle_buckets(
    texts: DataFrame, words_per_shingle: int, threshold: Fraction
) -> DataFrame:
    """Map ``texts`` (doc_id, text) to (bucket, doc_id) rows. Pairs with similarity >= ``threshold`` share a bucket."""

    def iter_shingle_sets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, RaggedArray]]:
        for batch in batches:
            for rows, chunk in chunks(batch["text"]):
                yield batch["doc_id"][rows], shingle_sets(chunk, words_per_shingle)

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_COUNTERS, np.int64)
        for _, sets in iter_shingle_sets(batches):
            np.add.at(counts, _counter_indices(sets), 1)
        yield pa.record_batch(
            {"counter": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        map_batches(texts, count_shingles, "counter long, count long")
        .groupBy("counter")
        .sum("count")
        .toArrow()
    )
    log_counts = np.zeros(_NUM_COUNTERS, np.uint8)
    log_counts[totals[0].to_numpy()] = 4 * np.log2(totals[1].to_numpy())
    broadcast_log_counts = texts.sparkSession.sparkContext.broadcast(log_counts)

    def extract_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in iter_shingle_sets(batches):
            yield _select_prefix_shingles(
                ids, sets, broadcast_log_counts.value[_counter_indices(sets)], threshold
            )

    prefixes = materialize(
        map_batches(
            texts, extract_prefixes, "bucket long, doc_id long, size long, room long"
        ),
        "prefixes",
    )
    bucket_stats = prefixes.groupBy("bucket").agg(
        F.min("size").alias("least"),
        F.max("room").alias("most"),
        count("*").alias("holders"),
    )
    candidates = salted_join(
        prefixes, bucket_stats.filter(col("holders") > 1), "bucket", "doc_id"
    )
    size_filter = (col("least") <= col("room")) & (col("size") <= col("most"))
    return materialize(
        candidates.filter(size_filter).select("bucket", "doc_id"), "rare-buckets"
    )


def _counter_indices(sets: RaggedArray) -> np.ndarray:
    return sets.values.view(np.int64) & (_NUM_COUNTERS - 1)


def _select_prefix_shingles(
    ids: pa.Array, sets: RaggedArray, log_counts: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    """Select each set's prefix: the shingles that could be the first it shares with a matching set.

    ``room`` is the maximum size of a matching set, given that shingle as the first one in common.
    """
    doc_indices = sets.owners()
    order = np.argsort(doc_indices << 8 | log_counts, kind="stable")
    sizes = sets.sizes[doc_indices]
    max_overlap = sets.offsets[doc_indices + 1] - np.arange(len(doc_indices))
    numerator, denominator = threshold.as_integer_ratio()
    # A shingle with a log count of 0 occurs only once in the corpus, so it cannot be shared.
    mask = (max_overlap * denominator >= sizes * numerator) & (log_counts[order] > 0)
    return pa.record_batch(
        {
            "bucket": sets.values[order[mask]].view(np.int64),
            "doc_id": ids.take(doc_indices[mask]),
            "size": sizes[mask],
            "room": max_overlap[mask] * (numerator + denominator) // numerator
            - sizes[mask],
        }
    )
