"""Packs tokenized documents into training sequences with roughly equal compute cost.

Attention does not cross document boundaries, so the cost of an n-token piece has a linear term and a quadratic
term in n. Sequences of equal length can therefore vary widely in cost, and the straggler delays the whole
training step. Pieces are assigned greedily, longest first, to the lowest-cost sequence with enough capacity.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from heapq import heappop, heappush
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from stopwise.llm.tables import deduplicate_by_id
from stopwise.llm.texts import binary_array, chunks, map_batches, concat_ranges
from stopwise.llm.tokens import Encoder, default_tokenizer_path
from stopwise.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_TOKENIZED_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PACKED_SCHEMA = f"{_TOKENIZED_SCHEMA}, sequence_id long, offset long, cost double"
_CHUNK_BYTES = 4 << 20


class AttentionCost(NamedTuple):
    """Cost of a piece as a function of length. For a transformer of width w, the two terms are equal at 6w tokens."""

    linear: float = 1.0
    quadratic: float = 1 / (6 * 2048)

    def __call__(self, length: int) -> float:
        return self.linear * length + self.quadratic * length * length


DEFAULT_COST = AttentionCost()


class Placement(NamedTuple):
    """Assignment of ``length`` tokens of an item, starting at token ``skipped``, to ``offset`` in a sequence."""

    item: int
    skipped: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 4096,
    end_id: int = 2,
    cost_fn: Callable[[int], float] = DEFAULT_COST,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Tokenize documents (doc_id, text), append ``end_id`` to each, and pack them into ``capacity``-token sequences.

    Returns one row per piece: doc_id, start (token offset in the document), length, doc_tokens,
    sequence_id, offset (in the sequence, contiguous from 0), cost, and ids (little-endian uint32).
    Every token belongs to exactly one piece. Documents are split at multiples of the capacity, and again
    when the remainder does not fit in any sequence.

    Pieces are hash-partitioned into shards of about ``shard_bytes`` of text, and each shard is packed into the
    minimum number of sequences. As a result, padding is less than one sequence per shard, a long document is
    distributed across many shards, and the output is independent of the input partitioning.

    Null or empty text produces only the end id. Length ties are broken by doc_id and start. Ids are deduplicated
    with ``deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
    """
    deduplicated = deduplicate_by_id(
        documents.select(col("doc_id").cast("long"), "text")
    )
    definition = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    id_type = "<u2" if max(Encoder(definition).greatest_id, end_id) < 1 << 16 else "<u4"
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    # Add a fixed per-row overhead to bound the row count of a shard of empty texts.
    total_bytes = (
        deduplicated.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / shard_bytes)
    pieces = map_batches(
        deduplicated,
        partial(_tokenize, tokenizer, capacity, end_id, id_type),
        _TOKENIZED_SCHEMA,
    )

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        placements = list(
            balance_sequences(shard["length"].to_pylist(), capacity, cost_fn)
        )
        ids = [np.frombuffer(buffer, id_type) for buffer in shard["ids"].to_pylist()]
        item, skipped, length, sequence, offset = np.array(placements).T
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(item),
                "start": shard["start"].to_numpy()[item] + skipped,
                "length": length,
                "doc_tokens": shard["doc_tokens"].take(item),
                "sequence_id": sequence * num_shards + key[0].as_py(),
                "offset": offset,
                "cost": pa.array([cost_fn(p.length) for p in placements], pa.float64()),
                "ids": [
                    ids[p.item][p.skipped :][: p.length].astype("<u4").tobytes()
                    for p in placements
                ],
            }
        )

    sharded = pieces.withColumn(
        "shard", pmod(xxhash64("doc_id", "start"), lit(num_shards))
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, _PACKED_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output by sequence: length, cost, ids, and the pieces' doc_ids and offsets."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sum("cost").alias("cost"),
        sort_array(collect_list(struct("offset", "doc_id"))).alias("pieces"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    piece_columns = [
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    ]
    return sequences.select("sequence_id", "length", "cost", *piece_columns, "ids")


def balance_sequences(
    lengths: list[int], capacity: int, cost_fn: Callable[[int], float]
) -> Iterator[Placement]:
    """Assign each item to the lowest-cost sequence it fits in, using the minimum number of sequences.

    ``lengths`` should be sorted in descending order. An item that fits in no sequence is split: it fills the
    sequence with the most free capacity, and the remainder is assigned in the same way.
    """
    # Sequences too full for the current item are in usage_heap; all others are in cost_heap.
    cost_heap = [
        (0.0, sequence, 0) for sequence in range(math.ceil(sum(lengths) / capacity))
    ]
    usage_heap: list[tuple[int, float, int]] = []
    for item, length in enumerate(lengths):
        remaining = length
        while remaining:
            while usage_heap and usage_heap[0][0] + remaining <= capacity:
                used, total_cost, sequence = heappop(usage_heap)
                heappush(cost_heap, (total_cost, sequence, used))
            while cost_heap and cost_heap[0][2] + remaining > capacity:
                total_cost, sequence, used = heappop(cost_heap)
                heappush(usage_heap, (used, total_cost, sequence))
            if cost_heap:
                total_cost, sequence, used = heappop(cost_heap)
            else:
                used, total_cost, sequence = heappop(usage_heap)
            assigned = min(remaining, capacity - used)
            yield Placement(item, length - remaining, assigned, sequence, used)
            remaining -= assigned
            if used + assigned < capacity:
                heappush(
                    cost_heap,
                    (total_cost + cost_fn(assigned), sequence, used + assigned),
                )


def _tokenize(
    tokenizer: Broadcast,
    capacity: int,
    end_id: int,
    id_type: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = Encoder(tokenizer.value["definition"])
    for batch in batches:
        for rows, texts in chunks(batch["text"], _CHUNK_BYTES):
            tokens = tokenizer.value["encoder"].encode(texts)
            # Arrow's memory pool would otherwise retain the old buffers each time the word cache grows.
            pa.default_memory_pool().release_unused()
            ids = np.insert(tokens.values.astype(id_type), tokens.offsets[1:], end_id)
            doc_tokens = tokens.sizes + 1
            piece_counts = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
            start = capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts)
            bounds = np.append(
                tokens.offsets[doc_indices] + doc_indices + start, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(doc_indices),
                    "start": start,
                    "length": np.diff(bounds),
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": binary_array(ids, bounds),
                }
            )
