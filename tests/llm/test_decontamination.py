import random
import re
from itertools import combinations

from pyspark.sql.functions import udf

from stopwise.llm.decontamination import (
    DEFAULT_RULE,
    find_benchmark_overlaps,
    flag_contamination,
    drop_contaminated,
)
from stopwise.llm.queries import benchmark_contamination
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    random_words,
    read_parquet_rows,
)

ITEMS_SCHEMA = "item_id long, text string"


def max_matching_words(words, item):
    best = 0
    for shift in range(-len(item), len(words)):
        matches = [
            0 <= shift + i < len(words) and words[shift + i] == word
            for i, word in enumerate(item)
        ]
        best = max(
            best, *(sum(matches[start : start + 13]) for start in range(len(item)))
        )
    return best


def test_masks_cover_all_allowed_substitution_patterns():
    mask_offsets = [
        [i for i, bit in enumerate(mask) if bit == "1"] for mask in DEFAULT_RULE.masks
    ]
    for matched in combinations(range(DEFAULT_RULE.window), DEFAULT_RULE.min_equal):
        assert any(
            all(start + offset in matched for offset in mask)
            for mask in mask_offsets
            for start in matched
        )


def test_overlaps_match_brute_force_alignment(table):
    rng = random.Random(1)
    items = [random_words(size, size) for size in (1, 2, 5, 6, 7, 8, 9, 11, 13, 20, 40)]
    documents = []
    for i in range(220):
        # Copy an item with random word substitutions, optionally truncated or surrounded by other words.
        mutated = [
            word if rng.random() > i % 5 / 10 else "other"
            for word in items[i % 11][i % 3 :]
        ]
        documents.append(
            random_words(i % 4, 100 + i) + mutated + random_words(i % 2, 300 + i)
        )
    expected = {
        (doc_id, item_id, n_matches)
        for doc_id, words in enumerate(documents)
        for item_id, item in enumerate(items)
        if (n_matches := max_matching_words(words, item)) >= min(10, len(item))
    }
    tables = table(DOCUMENTS_SCHEMA, enumerate(map(" ".join, documents))), table(
        ITEMS_SCHEMA, enumerate(map(" ".join, items))
    )
    assert 30 < len(expected) < 110 and {item_id for _, item_id, _ in expected} == set(
        range(11)
    )
    for filter_words in (1, 1024):
        overlaps = find_benchmark_overlaps(*tables, filter_words=filter_words).select(
            "doc_id", "item_id", "equal_words"
        )
        assert set(map(tuple, overlaps.collect())) == expected


def test_short_items_match_in_full_unless_below_min_item_words(table):
    documents = table(
        DOCUMENTS_SCHEMA,
        [
            (1, "So: what is the capital of Peru, then?"),
            (2, "What is the capital of Chad"),
        ],
    )
    benchmark = table(
        ITEMS_SCHEMA, [(1, "What is the capital of Peru then"), (2, "of Chad")]
    )
    assert sorted(
        map(tuple, find_benchmark_overlaps(documents, benchmark).collect())
    ) == [(1, 1, 1, 8, 7), (2, 2, 4, 6, 2)]
    assert (
        drop_contaminated(documents, benchmark, DEFAULT_RULE._replace(min_item_words=3))
        .first()
        .doc_id
        == 2
    )


def test_documents_are_scanned_once_with_large_benchmark(spark, table):
    scans = spark.sparkContext.accumulator(0)
    count_scans = udf(lambda text: scans.add(1) or text)
    items = [(i, random_text(20, i) + " " * 300_000) for i in range(40)]
    documents = table(
        DOCUMENTS_SCHEMA, [(i, text.strip()) for i, text in items[:3]]
    ).withColumn("text", count_scans("text"))
    assert (
        find_benchmark_overlaps(documents, table(ITEMS_SCHEMA, items)).count()
        == scans.value
        == 3
    )


def test_finds_overlaps_regardless_of_case_punctuation_and_length(table):
    item = random_words(15, 1, "abéñ")
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E10)))
    texts = [
        random_text(300_000, 2) + " “" + ",\u00a0\n".join(item).upper(),
        f"字{cjk_text}字",
    ]
    documents = table(DOCUMENTS_SCHEMA, enumerate(texts)).coalesce(1)
    overlaps = find_benchmark_overlaps(
        documents, table(ITEMS_SCHEMA, [(7, " ".join(item)), (8, cjk_text)])
    )
    assert sorted(map(tuple, overlaps.collect())) == [
        (0, 7, 300_000, 300_015, 13),
        (1, 8, 1, 17, 13),
    ]


def test_overlaps_do_not_cross_document_boundaries(table):
    item = random_words(16, 3)
    documents = table(
        DOCUMENTS_SCHEMA, [(1, " ".join(item[:8])), (2, " ".join(item[8:]))]
    ).coalesce(1)
    assert (
        find_benchmark_overlaps(
            documents, table(ITEMS_SCHEMA, [(1, " ".join(item))])
        ).count()
        == 0
    )


def test_handles_edge_case_rows(table):
    leaked_text = random_text(20, 4)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, leaked_text),
        (10, leaked_text),
        (None, leaked_text),
    ]
    documents = table(DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", "1 AS item_id", "2 AS contaminated"
    )
    benchmark = table(
        ITEMS_SCHEMA,
        [
            (1, leaked_text),
            (1, leaked_text),
            (None, leaked_text),
            (2, None),
            (3, ""),
            (4, "y"),
            (5, "..."),
        ],
    )
    report = {
        row.doc_id: row[1:]
        for row in flag_contamination(documents, benchmark).collect()
    }
    assert report == {
        doc_id: (False, 0, 0) for doc_id in range(len(EDGE_CASE_TEXTS))
    } | {10: (True, 2, 13)}
    decontaminated = drop_contaminated(documents, benchmark)
    assert sorted(map(tuple, decontaminated.collect())) == [
        (doc_id, text, 1, 2) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    for empty_items in ([], [(1, "...")]):
        assert (
            flag_contamination(documents, table(ITEMS_SCHEMA, empty_items))
            .filter("contaminated")
            .count()
            == 0
        )
    assert flag_contamination(table(DOCUMENTS_SCHEMA, []), benchmark).count() == 0


def test_query_flags_only_documents_containing_benchmark_items(spark, medium_dir):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(item["text"]) for item in read_parquet_rows(medium_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_parquet_rows(medium_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated
        for row in benchmark_contamination(spark, medium_dir).collect()
    } == expected
