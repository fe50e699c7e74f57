"""Ranks documents with BM25, using integer arithmetic so that rankings are reproducible across machines.

The inverted index is sharded by document. Each shard is built by the task that reads its texts, so no text is
shuffled. A search shuffles only the posting lists of the query terms. Each block of queries is evaluated against
each shard within a single task, and the per-shard top results are then merged.
"""

from __future__ import annotations

import hashlib
import math
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    ln,
    pmod,
    xxhash64,
)

from stopwise.llm.tables import deduplicate_by_id
from stopwise.llm.texts import (
    RaggedArray,
    binary_array,
    chunks,
    make_translation_table,
    sizes_to_offsets,
    map_batches,
    map_text_chunks,
    space_delimited_words,
    word_array,
)
from stopwise.llm.top_documents import postings, find_top_k_documents
from stopwise.operators.ordering import top_k
from stopwise.shipping import register_pickle_by_value
from stopwise.workspace import materialize, get_parallelism

register_pickle_by_value(__name__)

SHARD_POSTINGS = 1_500_000
QUERIES_PER_BLOCK = 2048

_TERM_TRANSLATION = make_translation_table(string.ascii_letters + string.digits).lower()
# Sentinel term for the row that stores a shard's document ids, with lengths as counts. Real terms are never empty.
_DOC_TABLE_TERM = b""
_POSTING_LISTS_SCHEMA = "shard binary, term binary, n_documents long, n_uses long, documents binary, counts binary"
_HITS_SCHEMA = pa.schema(
    [("item_id", pa.int64()), ("score", pa.int64()), ("doc_id", pa.int64())]
)


class Bm25Params(NamedTuple):
    """BM25 term frequency saturation (k1, in tenths) and document length normalization (b, in percent)."""

    k1_tenths: int = 20
    b_percent: int = 50


DEFAULT_BM25 = Bm25Params()


class _TermCounts(NamedTuple):
    """A chunk of documents and its distinct ``terms``. Each posting is (term index, document index, count)."""

    ids: np.ndarray
    lengths: np.ndarray
    terms: pa.Array
    postings: np.ndarray


def build_index(
    documents: DataFrame, shard_postings: int = SHARD_POSTINGS
) -> DataFrame:
    """Build an inverted index of documents (doc_id, text) as a materialized posting list table that can be saved.

    Terms are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. Each task holds one
    shard of about ``shard_postings`` (term, document) pairs at a time; shard size does not affect search results.

    Texts that are null or have no terms are excluded from posting lists and statistics. Long texts are indexed in
    full, using about 15 times their size in memory. Ids are deduplicated with ``deduplicate_by_id``, other columns
    are ignored, and empty input produces an empty index.
    """

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: list[_TermCounts] = []
        for batch in batches:
            for rows, texts in chunks(batch["text"], min(shard_postings, 1 << 20)):
                shard.append(_count_terms(batch["doc_id"][rows], texts))
                if (
                    sum(chunk.postings.shape[1] + len(chunk.ids) for chunk in shard)
                    >= shard_postings
                ):
                    yield _build_posting_lists(shard)
                    shard = []
        if shard:
            yield _build_posting_lists(shard)

    deduplicated = deduplicate_by_id(
        documents.select(col("doc_id").cast("long"), "text")
    )
    return materialize(
        map_batches(deduplicated, build_shards, _POSTING_LISTS_SCHEMA), "search-index"
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 50,
    bm25: Bm25Params = DEFAULT_BM25,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` documents for each query (item_id, text) as item_id, rank, doc_id and score.

    ``index`` is the output of ``build_index``. Given N documents with L terms in total, a term with document
    frequency df has weight floor(1000 ln((2N + 2) / (2 df + 1))). With term frequency tf in a document of n terms,
    its score is that weight times 10^9 tf div (1000 tf + k1_tenths * m), where m is
    100 - b_percent + (b_percent * n * N div L). Each distinct query term counts once, regardless of query length.

    Ties are broken by ascending doc_id. Only positive scores are returned, so null queries, queries with no indexed
    terms, and empty inputs produce no rows. Ids are deduplicated with ``deduplicate_by_id``, and other columns
    are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    totals = (
        index.filter(col("term") == _DOC_TABLE_TERM)
        .agg(F.sum("n_documents"), F.sum("n_uses"))
        .first()
    )
    n_documents = totals[0] or 0
    n_terms = totals[1] or 1

    deduplicated = deduplicate_by_id(
        queries.select(col("item_id").cast("long"), "text"), "item_id"
    )
    n_blocks = max(1, math.ceil(deduplicated.count() / queries_per_block))
    terms = array_union(
        map_text_chunks(_term_lists, "array<binary>", "text"),
        array(lit(_DOC_TABLE_TERM)),
    )
    exploded = deduplicated.select(
        "item_id",
        pmod(xxhash64("item_id"), lit(n_blocks)).alias("block"),
        explode(terms),
    )
    query_terms = (
        exploded.toDF("item_id", "block", "term")
        .groupBy("block", "term")
        .agg(collect_list("item_id").alias("items"))
    )
    query_terms = materialize(query_terms, "query-terms")
    idf = floor(
        1000 * ln((2 * n_documents + 2) / (2 * F.sum("n_documents") + 1))
    ).alias("weight")
    weights = index.join(query_terms, "term", "left_semi").groupBy("term").agg(idf)
    weighted_terms = materialize(query_terms.join(weights, "term"), "query-weights")

    def search_block(posting_lists: pa.Table) -> pa.Table:
        return _search_shard(posting_lists, n_documents, n_terms, k, bm25)

    partitioned = index.join(weighted_terms, "term").repartition(
        get_parallelism(index.sparkSession), "shard", "block"
    )
    hits = partitioned.groupBy("shard", "block").applyInArrow(
        search_block, "item_id long, score long, doc_id long"
    )
    ranked = top_k(hits, [desc("score"), "doc_id"], k, ["item_id"], "rank")
    return ranked.select("item_id", "rank", "doc_id", "score")


def _extract_terms(texts: pa.Array) -> RaggedArray:
    return word_array(space_delimited_words(texts, _TERM_TRANSLATION))


def _term_lists(texts: pa.Array) -> pa.Array:
    terms = _extract_terms(texts)
    return pa.ListArray.from_arrays(terms.offsets.astype(np.int32), terms.values)


def _count_terms(ids: pa.Array, texts: pa.Array) -> _TermCounts:
    terms = _extract_terms(texts)
    encoded = terms.values.dictionary_encode()
    pairs, counts = np.unique(
        encoded.indices.to_numpy().astype(np.int64) << 32 | terms.owners(),
        return_counts=True,
    )
    chunk_postings = np.array([pairs >> 32, pairs & 0xFFFFFFFF, counts], np.int32)
    return _TermCounts(
        ids.to_numpy().copy(), terms.sizes, encoded.dictionary, chunk_postings
    )


def _build_posting_lists(shard: list[_TermCounts]) -> pa.RecordBatch:
    """Build one posting list row per term, plus the document table row.

    The shard id is a hash of its document ids, so it is stable across task retries.
    """
    encoded = pa.concat_arrays([chunk.terms for chunk in shard]).dictionary_encode()
    chunk_codes = np.split(
        encoded.indices.to_numpy(),
        sizes_to_offsets([len(chunk.terms) for chunk in shard])[1:-1],
    )
    doc_offsets = sizes_to_offsets([len(chunk.ids) for chunk in shard]).tolist()
    terms = np.concatenate(
        [
            codes[chunk.postings[0]]
            for codes, chunk in zip(chunk_codes, shard, strict=True)
        ]
    )
    order = np.sort(terms.astype(np.int64) << 32 | np.arange(len(terms))) & 0xFFFFFFFF
    documents = np.concatenate(
        [
            chunk.postings[1] + offset
            for offset, chunk in zip(doc_offsets, shard, strict=False)
        ]
    )[order]
    counts = np.concatenate([chunk.postings[2] for chunk in shard])[order]
    offsets = sizes_to_offsets(np.bincount(terms))

    ids = np.concatenate([chunk.ids for chunk in shard])
    lengths = np.concatenate([chunk.lengths for chunk in shard])
    doc_table_offsets = np.array([0, len(ids)])
    return pa.record_batch(
        {
            "shard": pa.repeat(hashlib.sha256(ids).digest()[:16], len(offsets)),
            "term": pa.concat_arrays([encoded.dictionary, pa.array([_DOC_TABLE_TERM])]),
            "n_documents": np.append(np.diff(offsets), np.count_nonzero(lengths)),
            "n_uses": np.append(
                np.diff(sizes_to_offsets(counts)[offsets]), lengths.sum()
            ),
            "documents": pa.concat_arrays(
                [binary_array(documents, offsets), binary_array(ids, doc_table_offsets)]
            ),
            "counts": pa.concat_arrays(
                [
                    binary_array(counts, offsets),
                    binary_array(lengths, doc_table_offsets),
                ]
            ),
        }
    )


def _search_shard(
    posting_lists: pa.Table, n_documents: int, n_terms: int, k: int, bm25: Bm25Params
) -> pa.Table:
    rows_by_term = {row["term"]: row for row in posting_lists.to_pylist()}
    doc_table = rows_by_term.pop(_DOC_TABLE_TERM)
    ids, lengths = (
        np.frombuffer(doc_table[name], np.int64).tolist()
        for name in ("documents", "counts")
    )
    length_norms = np.array(
        [
            100 - bm25.b_percent + bm25.b_percent * length * n_documents // n_terms
            for length in lengths
        ]
    )

    postings_by_query = defaultdict(list)
    for row in rows_by_term.values():
        documents, counts = (
            np.frombuffer(row[name], np.int32).astype(np.int64)
            for name in ("documents", "counts")
        )
        saturated_tf = (
            10**9 * counts // (1000 * counts + bm25.k1_tenths * length_norms[documents])
        )
        scored_postings = postings(documents, row["weight"] * saturated_tf)
        for item_id in row["items"]:
            postings_by_query[item_id].append(scored_postings)
    hits = [
        (item_id, *hit)
        for item_id, query_postings in postings_by_query.items()
        for hit in find_top_k_documents(query_postings, ids, k)
    ]
    return pa.table(list(np.array(hits, np.int64).reshape(-1, 3).T), _HITS_SCHEMA)
