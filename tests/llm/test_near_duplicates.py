import random
from itertools import combinations

import duckdb
import numpy as np
import pytest

from stopwise.llm import near_duplicates
from stopwise.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from stopwise.llm.plain_sql import DUPLICATE_GROUPS_SQL
from stopwise.llm.queries import duplicate_groups
from stopwise.llm.signatures import draw_values_and_swaps, superminhash
from stopwise.llm.texts import RaggedArray, splitmix64, sizes_to_offsets
from stopwise.llm.union_find import find_connected_components
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    random_words,
    words_of,
)


def to_hashed_sets(sets):
    return RaggedArray(
        splitmix64(np.concatenate(sets).astype(np.uint64)),
        sizes_to_offsets([len(elements) for elements in sets]),
    )


def reference_groups(texts, shingle_size):
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
            if words
        }
        for words in map(words_of, texts)
    ]
    roots = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((roots[left], roots[right]))
            roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def test_superminhash_early_stopping_matches_full_permutations():
    sets = to_hashed_sets(
        [np.arange(size) + 1000 * size for size in (1, 0, 2, 7, 40, 300)]
    )
    for elements, signature in zip(
        np.split(sets.values, sets.offsets[1:-1]), superminhash(sets, 24), strict=True
    ):
        expected = [2**64 - 1] * 24
        draws_by_rank = [
            draw_values_and_swaps(elements, rank, 24) for rank in range(24)
        ]
        for i in range(len(elements)):
            slots = list(range(24))
            for rank, (values, swap_indices) in enumerate(draws_by_rank):
                slots[rank], slots[swap_indices[i]] = (
                    slots[swap_indices[i]],
                    slots[rank],
                )
                expected[slots[rank]] = min(expected[slots[rank]], int(values[i]))
        assert signature.tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    signatures = superminhash(
        to_hashed_sets(
            [
                np.arange(30) + 100 * pair + offset
                for pair in range(600)
                for offset in (0, 10)
            ]
        ),
        160,
    )
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 160


def test_union_find_merges_shuffled_chain(table):
    chain = random.Random(1).sample(range(40), 40)
    edges = [*zip(chain, chain[1:], strict=False), (51, 50), (50, 51), (60, 60)]
    assert dict(
        find_connected_components(table("one long, other long", edges)).collect()
    ) == dict.fromkeys(range(1, 40), 0) | {51: 50}


@pytest.mark.parametrize(
    "nearness",
    [SimilarityConfig(), SimilarityConfig(words_per_shingle=4, tile_shingles=4000)],
)
def test_groups_match_all_pairs_reference(table, nearness):
    rng = random.Random(2)
    original = random_words(120, 1)
    long_doc = random_words(700, 2)
    variants = [
        [word if rng.random() > 0.025 else f"{word}{i}" for word in original]
        for i in range(120)
    ]
    windows = [long_doc[start : start + 150] for start in range(0, 400, 12)]
    boilerplate = [long_doc[-60:] + random_words(20, 100 + seed) for seed in range(30)]
    boundary_doc = random_words(99 + nearness.words_per_shingle, 3)
    texts = [
        " ".join(words)
        for words in [
            *variants,
            *windows,
            *boilerplate,
            *[original] * 20,
            boundary_doc,
            boundary_doc[20:],
            boundary_doc[:-21],
        ]
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "a b",
        "A\tb ",
        "b a",
        "a " * 9,
        "a " * 30,
        "É",
        "é",
    ]
    rng.shuffle(texts)
    groups = find_near_duplicate_groups(
        table(DOCUMENTS_SCHEMA, enumerate(texts)), nearness
    )
    assert sorted(map(tuple, groups.collect())) == reference_groups(
        texts, nearness.words_per_shingle
    )


@pytest.mark.parametrize("own_words", [22, 40])
def test_templated_pages_are_reshuffled_only_if_near_duplicates(
    table, monkeypatch, own_words
):
    reshuffled = []
    original_fn = near_duplicates._open_meetings
    monkeypatch.setattr(
        near_duplicates,
        "_open_meetings",
        lambda *tables: reshuffled.append(original_fn(*tables)) or reshuffled[0],
    )
    pages = [
        f"{random_text(160, 0)} {random_text(own_words, seed)}"
        for seed in range(1, 3001)
    ]
    documents = table(
        DOCUMENTS_SCHEMA,
        enumerate([*pages, *(f"{page} edited" for page in pages[:50])]),
    )
    duplicates = find_near_duplicate_groups(
        documents, SimilarityConfig(tile_shingles=50_000)
    ).filter("NOT kept")
    assert dict(duplicates.select("doc_id", "component_id").collect()) == {
        3000 + i: i for i in range(50)
    }
    assert 50 <= reshuffled[0].count() <= 4 * 50


def test_deduplication_keeps_one_full_row_per_group(table):
    long_text = random_text(200_000, 1)
    rows = [
        (-5, long_text + " end"),
        (1, long_text),
        (2, long_text[:400_000]),
        (3, None),
        (4, None),
        (6, "own"),
        (6, "own"),
        (None, "x"),
    ]
    documents = table(DOCUMENTS_SCHEMA, rows).selectExpr(
        "'a' AS parent", "*", "1 AS tile"
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert sorted(row.doc_id for row in deduplicated.select("doc_id").collect()) == [
        -5,
        2,
        3,
        4,
        6,
    ]


def test_handles_empty_input(table):
    assert find_near_duplicate_groups(table(DOCUMENTS_SCHEMA, [])).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
    expected = sorted(connection.sql(DUPLICATE_GROUPS_SQL).fetchall())
    assert not all(is_kept for *_, is_kept in expected)
    assert sorted(map(tuple, duplicate_groups(spark, medium_dir).collect())) == expected
