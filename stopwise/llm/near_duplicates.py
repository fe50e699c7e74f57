"""Near-duplicate document clustering by Jaccard similarity of word shingle sets.

1. Deduplicate documents with identical shingle sets, keeping the smallest ID.
2. Split SuperMinHash signatures into LSH bands. Documents that match in a band share a bucket.
3. Partition candidates into tiles of bounded size, and verify matches within each tile on the full sets.
4. For buckets that still span multiple tiles and components, prune candidates by set size and rare shingles.
   Only then shuffle the texts again and compare the remaining candidates exactly, by tile pair.
5. Merge the links into connected components with union-find.

Candidate pairs are never materialized. Tasks emit only links that merge components, and step 4 never compares
members of a bucket's largest component with each other, so even a huge near-duplicate cluster takes linear work.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from stopwise.llm.rare_shingles import rare_shingle_buckets
from stopwise.llm.signatures import band_keys, shingle_sets, superminhash
from stopwise.llm.tables import (
    deduplicate_by_id,
    salted_join,
    filter_by_ids,
    exclude_ids,
)
from stopwise.llm.texts import (
    RaggedArray,
    chunks,
    sizes_to_offsets,
    map_text_chunks,
    concat_ranges,
)
from stopwise.llm.union_find import compress, find_connected_components
from stopwise.shipping import register_pickle_by_value
from stopwise.workspace import materialize

register_pickle_by_value(__name__)

_SKETCH_TYPE = "struct<n_shingles: long, digest: binary, buckets: array<long>>"
# Minimum weight per document, which bounds the number of documents in a tile.
_MIN_WEIGHT = 512
# Ratio of full tile capacity to the minimum tile capacity.
_MAX_SPLIT_FACTOR = 8


class SimilarityConfig(NamedTuple):
    """Documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.

    LSH misses a pair with similarity s with a probability of about (1 - s ** band_size) ** bands, or 3 in a
    million at the default threshold. A tile holds about ``tile_shingles`` shingles, and a task at most two tiles.
    """

    words_per_shingle: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5
    tile_shingles: int = 1_000_000

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def find_near_duplicate_groups(
    documents: DataFrame, nearness: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return n_shingles, component_id (the component's smallest ID) and kept for each document (doc_id, text).

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle forms a single shingle.
    Null or blank texts have no shingles and match nothing, not even identical texts. The threshold is inclusive.
    Long texts are shingled in full, using about 15 times their size in memory. IDs are handled by
    ``deduplicate_by_id``, other columns are ignored, and empty input produces empty output.
    """
    sketches, forest = _cluster_documents(
        deduplicate_by_id(documents.select("doc_id", "text")), nearness
    )
    component_id = coalesce("parent", "doc_id").alias("component_id")
    return sketches.join(forest, "doc_id", "left").select(
        "doc_id", "n_shingles", component_id, col("parent").isNull().alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, nearness: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep the document with the smallest ID in each group, with all columns. See ``find_near_duplicate_groups``."""
    unique_docs = deduplicate_by_id(documents)
    _, forest = _cluster_documents(unique_docs, nearness)
    return exclude_ids(unique_docs, forest.select("doc_id"))


def _cluster_documents(
    documents: DataFrame, nearness: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all document sketches and a path-compressed forest mapping each non-root document to its root."""
    texts = documents.select(col("doc_id").cast("long"), "text")
    with_sketch = texts.select(
        "doc_id",
        map_text_chunks(
            partial(_compute_sketches, nearness), _SKETCH_TYPE, "text"
        ).alias("sketch"),
    )
    sketches = materialize(with_sketch.select("doc_id", "sketch.*"), "sketches")
    non_empty = sketches.filter(col("n_shingles") > 0)

    exact_duplicates = materialize(_find_exact_duplicates(non_empty), "copies")
    members = materialize(
        _bucket_members(exclude_ids(non_empty, exact_duplicates.select("doc_id"))),
        "buckets",
    )
    candidates = materialize(_assign_initial_tiles(members, nearness), "candidates")
    candidate_texts = materialize(
        filter_by_ids(texts, candidates.select("doc_id")), "candidate-texts"
    )

    def verify_candidates(comparison_groups: DataFrame) -> DataFrame:
        def find_links(group: pa.Table) -> pa.Table:
            return _find_merge_links(group, nearness)

        with_texts = comparison_groups.join(candidate_texts, "doc_id")
        return find_connected_components(
            with_texts.groupBy("meeting").applyInArrow(
                find_links, "one long, other long"
            )
        )

    # Replicate each family's representative to all of its tiles so that components can merge across them.
    doc_ids = explode(array("doc_id", "typical")).alias("doc_id")
    tile_members = candidates.select(col("tile").alias("meeting"), doc_ids).distinct()
    intra_tile_forest = verify_candidates(
        tile_members.withColumn("component", col("doc_id"))
    )
    placed = candidates.join(intra_tile_forest, "doc_id", "left").withColumn(
        "component", coalesce("parent", "doc_id")
    )
    placed = materialize(placed.withColumnRenamed("tile", "first_tile"), "placed")
    unresolved_texts = materialize(
        filter_by_ids(candidate_texts, _unresolved_doc_ids(members, placed)),
        "unsettled-texts",
    )
    rare_buckets = rare_shingle_buckets(
        unresolved_texts, nearness.words_per_shingle, nearness.exact_threshold
    )
    cross_tile_forest = verify_candidates(
        _open_meetings(rare_buckets, placed, nearness)
    )
    return sketches, compress(
        exact_duplicates.union(intra_tile_forest).union(cross_tile_forest)
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    digests = sketches.select("doc_id", "digest")
    digest_stats = digests.groupBy("digest").agg(
        F.min("doc_id").alias("parent"), count("*").alias("copies")
    )
    duplicates = salted_join(
        digests, digest_stats.filter(col("copies") > 1), "digest", "doc_id"
    )
    return duplicates.filter(col("doc_id") != col("parent")).select("doc_id", "parent")


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of each multi-document bucket, along with the bucket's size and smallest ID."""
    weight = greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight")
    entries = sketches.select("doc_id", weight, explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min("doc_id").alias("first")
    )
    return salted_join(
        entries, bucket_stats.filter(col("size") > 1), "bucket", "doc_id"
    )


def _assign_initial_tiles(members: DataFrame, nearness: SimilarityConfig) -> DataFrame:
    """Tile candidates by ``family``, the smallest ID within two bucket hops, so most buckets fall in one family."""
    one_hop = members.groupBy("doc_id").agg(
        F.min("first").alias("near"), collect_list("bucket").alias("buckets")
    )
    two_hop = (
        one_hop.withColumn("bucket", explode("buckets"))
        .groupBy("bucket")
        .agg(F.min("near").alias("far"))
    )
    families = (
        salted_join(members, two_hop, "bucket", "doc_id")
        .groupBy("doc_id", "weight")
        .agg(F.min("far").alias("family"), F.sum("size").alias("company"))
    )
    return _assign_tiles(families.withColumn("capacity", lit(nearness.tile_shingles)))


def _assign_tiles(candidates: DataFrame) -> DataFrame:
    """Hash-partition each family into tiles of roughly ``capacity`` total weight.

    ``typical`` is the family's representative: the member with the largest sum of bucket sizes (``company``).
    """
    candidates = materialize(candidates, "families")
    family_stats = candidates.groupBy("family").agg(
        ceil(F.sum("weight") / F.min("capacity")).alias("tiles"),
        F.max(struct("company", "doc_id"))["doc_id"].alias("typical"),
    )
    tile_id = xxhash64("family", pmod(xxhash64("doc_id"), "tiles"))
    return (
        salted_join(candidates, family_stats, "family", "doc_id")
        .withColumn("tile", tile_id)
        .drop("tiles", "capacity")
    )


def _is_unresolved_bucket() -> Column:
    """Return an aggregate predicate for buckets that span both multiple initial tiles and multiple components."""
    return (F.min("first_tile") != F.max("first_tile")) & (
        F.min("component") != F.max("component")
    )


def _unresolved_doc_ids(members: DataFrame, placed: DataFrame) -> DataFrame:
    """Return the distinct IDs of documents in unresolved buckets."""
    entries = members.select("bucket", "doc_id")
    unresolved_buckets = (
        entries.join(placed, "doc_id")
        .groupBy("bucket")
        .agg(_is_unresolved_bucket().alias("open"))
        .filter("open")
    )
    return (
        salted_join(entries, unresolved_buckets, "bucket", "doc_id")
        .select("doc_id")
        .distinct()
    )


def _open_meetings(
    members: DataFrame, placed: DataFrame, nearness: SimilarityConfig
) -> DataFrame:
    """Build comparison groups covering every unresolved pair, as (meeting, doc_id, component) rows.

    A pair is unresolved if its documents are in different components and share a bucket that spans tiles. At least
    one of them is outside the bucket's largest component (an ``outsider``), so it is enough to pair the tiles
    containing outsiders with all of the bucket's tiles. ``meeting`` identifies the tile pair.

    Large components first get dedicated tiles, which concentrates the outsiders in a few tiles. Dedicated tiles are
    sized to roughly match the outsiders' total weight, which spreads the work while at most doubling replication.
    """
    max_capacity = lit(nearness.tile_shingles)
    is_large = col("bulk") > nearness.tile_shingles // 2
    placed = materialize(
        filter_by_ids(placed, members.select("doc_id").distinct()), "open-documents"
    )
    components = materialize(
        placed.groupBy("family", "component").agg(F.sum("weight").alias("bulk")),
        "components",
    )
    family_stats = components.groupBy("family").agg(
        (F.sum("bulk") - F.max("bulk")).alias("outside")
    )
    component_stats = salted_join(components, family_stats, "family", "component").drop(
        "family"
    )
    capacity = when(
        is_large,
        least(max_capacity, greatest("outside", max_capacity / _MAX_SPLIT_FACTOR)),
    ).otherwise(max_capacity)
    regrouped = salted_join(placed, component_stats, "component", "doc_id").withColumns(
        {
            "family": xxhash64("family", when(is_large, col("component"))),
            "capacity": capacity,
        }
    )
    tiled = _assign_tiles(regrouped).select(
        "doc_id", "component", "bulk", "first_tile", "tile"
    )
    tiled_members = materialize(
        members.select("bucket", "doc_id").join(tiled, "doc_id"), "seated"
    )

    largest_component = F.max(struct("bulk", "component"))["component"]
    unresolved_buckets = (
        tiled_members.groupBy("bucket")
        .agg(_is_unresolved_bucket().alias("open"), largest_component.alias("largest"))
        .filter("open")
    )
    is_outsider = (col("component") != col("largest")).alias("outsider")
    unresolved_members = salted_join(
        tiled_members, unresolved_buckets, "bucket", "doc_id"
    )
    candidates = materialize(
        unresolved_members.select("bucket", "doc_id", "component", "tile", is_outsider),
        "open-buckets",
    )

    tiles = candidates.groupBy("bucket", col("tile").alias("other")).agg(
        F.max("outsider").alias("has_outsider")
    )
    with_outsiders = salted_join(
        candidates, tiles.filter("has_outsider"), "bucket", "doc_id"
    )
    with_insiders = salted_join(
        candidates.filter("outsider"),
        tiles.filter("NOT has_outsider"),
        "bucket",
        "doc_id",
    )
    tile_pair_key = xxhash64(least("tile", "other"), greatest("tile", "other")).alias(
        "meeting"
    )
    return (
        with_outsiders.union(with_insiders)
        .select(tile_pair_key, "doc_id", "component")
        .distinct()
    )


def _compute_sketches(nearness: SimilarityConfig, texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, nearness.words_per_shingle)
    digests = [
        hashlib.sha256(shingles).digest()[:16]
        for shingles in np.split(sets.values, sets.offsets[1:-1])
    ]
    keys = band_keys(
        superminhash(sets, nearness.bands * nearness.band_size), nearness.bands
    )
    buckets = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1, dtype=np.int32) * nearness.bands, keys.ravel()
    )
    return pa.StructArray.from_arrays(
        [sets.sizes, pa.array(digests), buckets], ["n_shingles", "digest", "buckets"]
    )


def _find_merge_links(group: pa.Table, nearness: SimilarityConfig) -> pa.Table:
    """Compare full shingle sets within a comparison group and link each merged component to its new root."""
    chunk_sets = [
        shingle_sets(texts, nearness.words_per_shingle)
        for _, texts in chunks(group["text"].combine_chunks())
    ]
    sizes = np.concatenate([sets.sizes for sets in chunk_sets])
    diffs, postings = _diff_from_majority(
        RaggedArray(
            np.concatenate([sets.values for sets in chunk_sets]),
            sizes_to_offsets(sizes),
        )
    )
    diff_sizes = diffs.sizes
    posting_sizes = postings.sizes
    threshold = nearness.exact_threshold

    initial_roots = group["component"].to_numpy()
    roots = initial_roots.copy()
    # Process the largest component last so that its members are never compared with each other.
    _, component_indices, component_sizes = np.unique(
        initial_roots, return_inverse=True, return_counts=True
    )
    order = np.lexsort((component_indices, component_sizes[component_indices]))
    for position, doc_index in enumerate(order):
        if (roots[order[position:]] == roots[doc_index]).all():
            break
        doc_diff = diffs.values[diffs.offsets[doc_index] : diffs.offsets[doc_index + 1]]
        diff_overlap = np.bincount(
            postings.values[
                concat_ranges(postings.offsets[doc_diff], posting_sizes[doc_diff])
            ],
            minlength=len(roots),
        )
        symmetric_diff = len(doc_diff) + diff_sizes - 2 * diff_overlap
        intersection = (sizes[doc_index] + sizes - symmetric_diff) // 2
        matched_roots = roots[
            intersection * threshold.denominator
            >= (intersection + symmetric_diff) * threshold.numerator
        ]
        if matched_roots.min() < matched_roots.max():
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    is_merged = roots != initial_roots
    return pa.table({"one": initial_roots[is_merged], "other": roots[is_merged]})


def _diff_from_majority(sets: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
    """Return each set's symmetric difference from the majority set, and an inverted index of those diffs.

    Two sets have the same symmetric difference as their diffs, and near duplicates have small diffs.
    """
    _, shingle_ids, doc_freq = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    set_ids, n_sets = sets.owners(), len(sets.sizes)
    majority = np.flatnonzero(2 * doc_freq > n_sets)
    in_majority = 2 * doc_freq[shingle_ids] > n_sets
    is_missing = np.ones((n_sets, len(majority)), bool)
    is_missing[
        set_ids[in_majority], np.searchsorted(majority, shingle_ids[in_majority])
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    set_ids = np.concatenate([set_ids[~in_majority], missing_rows])
    shingle_ids = np.concatenate([shingle_ids[~in_majority], majority[missing_cols]])
    diffs = RaggedArray(
        shingle_ids[np.argsort(set_ids, kind="stable")],
        sizes_to_offsets(np.bincount(set_ids, minlength=n_sets)),
    )
    return diffs, RaggedArray(
        set_ids[np.argsort(shingle_ids)],
        sizes_to_offsets(np.bincount(shingle_ids, minlength=len(doc_freq))),
    )
