import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from stopwise.llm import counting
from stopwise.llm.likelihood import score_documents, score_unigram_baseline
from stopwise.llm.queries import text_likelihoods
from stopwise.llm.texts import RaggedArray
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    read_parquet_rows,
    words_of,
)

TRAINING_DOCUMENTS_SCHEMA = f"{DOCUMENTS_SCHEMA}, taught boolean"


def contexts_and_symbols(text, order):
    data = (
        b"\xff" * order
        + "".join(f"{word} " for word in words_of(text)).encode()
        + b"\xff"
    )
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


class ReferenceModel:
    """Reference PPM model that backs off from the longest context, tracking excluded symbols in an explicit set."""

    def __init__(self, texts, order):
        self.order = order
        self.trie = defaultdict(Counter)
        for text in texts:
            for context, symbol in contexts_and_symbols(text, order):
                for backoff in range(order + 1):
                    self.trie[context[backoff:]][symbol] += 1

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            if counts := self.trie.get(context[backoff:]):
                total = sum(
                    count
                    for candidate, count in counts.items()
                    if candidate not in excluded
                ) + len(counts)
                if symbol in counts:
                    return escape_prob * counts[symbol] / total
                escape_prob *= len(counts) / total
                excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        return sum(
            math.log10(self.probability(*ngram))
            for ngram in contexts_and_symbols(text, self.order)
        )


def reference_baseline(texts, train_texts):
    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    total = sum(counts.values())
    for text in texts:
        token_counts = [counts[token] for token in [*words_of(text), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield len(token_counts), sum(
            count > 0 for count in token_counts
        ), total, pytest.approx(score)


@pytest.fixture(scope="module")
def rows():
    train_rows = [(random_text(80, seed, "abcABé"), True) for seed in range(12)] + [
        ("", True),
        ("ab ab", True),
    ] * 2
    held_out_rows = [
        (text, False) for text in (*EDGE_CASE_TEXTS, random_text(30_000, 50, "abcd"))
    ] + [("zz </s>", None)]
    return [(doc_id, *row) for doc_id, row in enumerate(train_rows + held_out_rows)]


@pytest.fixture(scope="module")
def documents(table, rows):
    return table(
        TRAINING_DOCUMENTS_SCHEMA, [*rows, rows[0], (None, "q", True)]
    ).selectExpr("*", "1 AS score", "2 AS key", "3 AS learn")


@pytest.mark.parametrize(
    ("order", "hot_keys"), [(0, 1000), (2, 0), (4, 300), (6, 1_000_000)]
)
def test_scores_match_reference_model_for_any_broadcast_size(
    documents, rows, order, hot_keys
):
    model = ReferenceModel([text for _, text, is_train in rows if is_train], order)
    assert sum(
        model.probability(b"ab abc"[6 - order :], symbol) for symbol in range(256)
    ) == pytest.approx(1)
    actual = sorted(
        score_documents(documents, col("taught"), order, hot_keys).collect()
    )
    assert [row.score for row in actual] == pytest.approx(
        [model.score(text) for _, text, _ in rows], rel=1e-9
    )
    assert [row.n_symbols for row in actual] == [
        len(contexts_and_symbols(text, order)) for _, text, _ in rows
    ]
    assert 2 ** -actual[12].bits == pytest.approx(10 ** actual[12].score)


def test_unigram_baseline_matches_reference_across_chunks(documents, rows, monkeypatch):
    monkeypatch.setattr(counting, "_CHUNK_BYTES", 1500)
    monkeypatch.setattr(counting, "_MAX_PENDING_KEYS", 300)
    expected = reference_baseline(
        [text for _, text, _ in rows], [text for _, text, is_train in rows if is_train]
    )
    actual = score_unigram_baseline(documents.coalesce(1), col("taught"), hot_keys=40)
    assert [row[1:] for row in sorted(actual.collect())] == list(expected)


@pytest.mark.parametrize("largest", [50, 2**56, -3])
def test_group_occurrences_handles_small_large_and_negative_keys(largest):
    keys = [
        key
        for text_index in range(600)
        for key in (text_index % 7, largest, text_index % 7)
    ]
    keys_by_text = RaggedArray(pa.array(keys), np.arange(0, len(keys) + 1, 3))
    occurrences = counting._group_occurrences(keys_by_text)
    assert sorted(occurrences.keys.to_pylist()) == sorted(set(keys))
    regrouped = zip(
        occurrences.owners,
        occurrences.keys.take(occurrences.codes).to_pylist(),
        strict=True,
    )
    assert sorted(regrouped) == sorted(zip(keys_by_text.owners(), keys, strict=True))


def test_hot_key_lookup_finds_all_words_and_rejects_longer_hash_collision():
    words = [b"", b" ", b"a ", b"eight by", b"nine byte", b"x" * 31 + b"y", b"x" * 32]
    index = counting._build_hot_key_index(
        pa.table({"key": words, "weight": [2.0**i for i in range(len(words))]})
    )
    sums = counting._sum_hot_key_weights(
        RaggedArray(
            pa.array([b"x" * 33, b"a ", *words[::-1], b"b "]), np.array([0, 2, 10])
        ),
        index,
    )
    assert sums["weight"].tolist() == [4, 127]
    assert sums["cold"].to_pylist() == [[b"x" * 33], [b"b "]]


def test_handles_empty_training_set_and_empty_input(table):
    (row,) = score_documents(
        table(DOCUMENTS_SCHEMA, [(1, "abc")]), lit(False), order=1
    ).collect()
    assert row.bits == pytest.approx(8 * len("abc $"))
    assert (
        score_documents(table(DOCUMENTS_SCHEMA, [])).count()
        == score_unigram_baseline(table(DOCUMENTS_SCHEMA, [])).count()
        == 0
    )


def test_query_excludes_held_out_split_from_training(spark, small_dir):
    texts = dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_parquet_rows(small_dir, "documents")
        )
    )
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out]
    actual = sorted(text_likelihoods(spark, small_dir).collect())
    assert {row.doc_id for row in actual if row.held_out} == held_out
    assert [row[2:6] for row in actual] == list(
        reference_baseline(texts.values(), train_texts)
    )
    model = ReferenceModel(train_texts, 5)
    assert all(
        row.score == pytest.approx(model.score(texts[row.doc_id]))
        for row in actual
        if row.held_out
    )


def test_merge_counts_avoids_hash_table_for_integer_keys():
    def make_batch(keys):
        return pa.record_batch(
            {"key": keys, "uses": np.full(len(keys), 2), "count": keys % 2}
        )

    batches = [
        make_batch(np.arange(0, 200_000)),
        make_batch(np.arange(100_000, 300_000)[::-1]),
    ]
    pool = pa.default_memory_pool()
    bytes_before = pool.total_bytes_allocated()
    merged = counting._merge_counts(batches)
    assert pool.total_bytes_allocated() - bytes_before < 1.5 * sum(
        batch.nbytes for batch in batches
    )
    keys, uses, counts = (column.to_numpy() for column in merged.sort_by("key").columns)
    rows_per_key = np.repeat([1, 2, 1], 100_000)
    assert (
        (keys == np.arange(300_000)).all()
        and (uses == 2 * rows_per_key).all()
        and (counts == keys % 2 * rows_per_key).all()
    )
