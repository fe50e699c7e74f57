import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopwise.llm.language import (
    SEGMENT_BYTES,
    count_phrases,
    fit_languages,
    identify_languages,
    filter_known_languages,
    build_suffix_automaton,
)
from stopwise.llm.queries import document_languages
from stopwise.llm.texts import utf8_bytes
from tests.llm.samples import random_text, read_parquet_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def reference_phrases(text, sample):
    n_phrases, phrase = 1, ""
    for char in text:
        phrase += char
        if phrase not in sample:
            n_phrases = n_phrases + 1
            phrase = char if char in sample else ""
    return n_phrases


@given(
    st.text("ab ", max_size=60),
    st.lists(st.text("abc ", max_size=30), min_size=1, max_size=4),
    st.integers(1, 99),
)
@settings(database=None, deadline=None)
def test_phrase_counts_match_naive_substring_search(sample, texts, repeats):
    texts = [text * repeats for text in texts]
    automaton = build_suffix_automaton(sample.encode())
    assert len(automaton) // 12 <= 3 * len(sample)
    counts = count_phrases(utf8_bytes(pa.array(texts)), [automaton])
    assert counts[:, 0].tolist() == [reference_phrases(text, sample) for text in texts]


def test_phrases_span_segment_boundaries():
    sample = random_text(900, 1, "aeiost") + "xxxxxxx"
    texts = [
        sample,
        "x" * 20_000,
        "x" * SEGMENT_BYTES,
        "x" * (SEGMENT_BYTES - 1),
        random_text(3000, 2, "aeiost") + sample[99:],
    ]
    counts = count_phrases(
        utf8_bytes(pa.array(texts)), [build_suffix_automaton(sample.encode())]
    )
    assert counts[:, 0].tolist() == [reference_phrases(text, sample) for text in texts]
    assert counts[0, 0] == 1


def test_filter_drops_only_gibberish_and_excluded_languages(spark, table, medium_dir):
    corpus = spark.read.parquet(f"{medium_dir}/documents.parquet").select(
        "doc_id", "text", "lang"
    )
    documents = corpus.union(
        table(
            LABELLED_SCHEMA,
            [(None, random_text(9 * i, i), "random") for i in range(1, 51)],
        )
    )
    counts = dict(documents.groupBy("lang").count().collect())
    languages = fit_languages(corpus)
    english = [language for language in languages if language.lang == "en"]
    for models, allowed_langs, expected_langs in (
        (languages, None, "en de fr es"),
        (languages, ["de"], "de"),
        (english, None, "en"),
    ):
        filtered = filter_known_languages(documents, models, allowed_langs).collect()
        # Very short texts cannot be classified reliably, and a few sample texts are multilingual.
        false_positives = [
            row
            for row in filtered
            if row.lang not in expected_langs.split() and len(row.text.split()) >= 10
        ]
        assert len(false_positives) <= 0.01 * sum(
            count
            for lang, count in counts.items()
            if lang not in expected_langs.split()
        )
        assert all(row.lang != "random" for row in filtered)
        for lang in expected_langs.split():
            assert sum(row.lang == lang for row in filtered) >= 0.99 * counts[lang]
    with pytest.raises(ValueError, match="teaches de"):
        filter_known_languages(documents, english, ["de"])


def test_handles_edge_case_rows(table):
    train_rows = [(i, random_text(200, i, "aeiost"), "aa") for i in range(6)]
    train_rows += [(i, random_text(200, i, "äöklst"), "bb") for i in range(3)] * 2
    train_rows += [
        (1, None, "cc"),
        (2, "123", "cc"),
        (3, "words", None),
        (4, "words", "und"),
    ]
    languages = fit_languages(
        table(LABELLED_SCHEMA, train_rows).selectExpr("*", "1 AS draw"),
        max_documents=4,
        sample_bytes=4000,
    )
    assert [(model.lang, model.sample_bytes) for model in languages] == [
        ("aa", 4000),
        ("bb", 4000),
    ]

    mixed_text = random_text(300, 9, "aeiost") + " " + random_text(200_000, 9, "ÄÖKLST")
    cyrillic_text = random_text(50, 1, "бвг")
    texts = [None, "", "12 + €\U0001f600", mixed_text, "toast", "toast", cyrillic_text]
    documents = table(
        LABELLED_SCHEMA, [(None, text, "aa") for text in texts]
    ).selectExpr("*", "'old' AS score")
    predictions = identify_languages(documents, languages).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "bb",
        "aa",
        "aa",
        "aa",
    ]
    assert [round(row.score, 1) for row in predictions] == [
        0,
        0,
        0,
        1,
        0.9,
        0.9,
        0.5,
    ] and predictions[3].score < 1
    assert (
        filter_known_languages(documents, languages).collect()
        == documents.collect()[3:6]
    )


def test_duplicates_do_not_shrink_training_sample(spark, table):
    distinct = table(
        "lang string, text string",
        [("aa", random_text(40, seed)) for seed in range(20)],
    )
    duplicates = spark.range(50_000).selectExpr(
        "'aa' AS lang", f"'{random_text(40, 0)}' AS text"
    )
    assert fit_languages(distinct.union(duplicates)) == fit_languages(distinct) != []


def test_handles_no_languages_and_enforces_max_languages(table):
    assert fit_languages(table(LABELLED_SCHEMA, [])) == []
    assert identify_languages(table(LABELLED_SCHEMA, []), []).count() == 0
    assert (
        identify_languages(table(LABELLED_SCHEMA, [(1, "text", None)]), [])
        .first()
        .lang_pred
        == "und"
    )
    with pytest.raises(ValueError, match="more than 2"):
        fit_languages(
            table(LABELLED_SCHEMA, [(1, "text", lang) for lang in "abc"]),
            max_languages=2,
        )


def test_query_identifies_languages_of_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(medium_dir, "documents")
    }
    rows = document_languages(spark, medium_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )
