import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopwise.llm import top_documents as walking
from stopwise.llm.plain_sql import BEST_MATCHES_SQL
from stopwise.llm.queries import benchmark_search_results
from stopwise.llm.search import build_index, search
from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, random_text

QUERIES_SCHEMA = "item_id long, text string"
POSTING_LISTS = st.lists(
    st.dictionaries(st.integers(0, 19), st.integers(0, 4), min_size=1), max_size=7
)


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_ranking(documents, queries, k):
    term_freqs = {
        doc_id: Counter(tokenize(text)) for doc_id, text in documents if tokenize(text)
    }
    n = len(term_freqs)
    total_tokens = sum(tf.total() for tf in term_freqs.values())
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)

    def score(tf, term):
        idf = math.floor(1000 * math.log((2 * n + 2) / (2 * doc_freqs[term] + 1)))
        return idf * (
            10**9
            * tf[term]
            // (1000 * tf[term] + 20 * (50 + 50 * tf.total() * n // total_tokens))
        )

    ranking = []
    for item_id, text in queries:
        query_terms = set(tokenize(text))
        scored = sorted(
            (-sum(score(tf, term) for term in query_terms & tf.keys()), doc_id)
            for doc_id, tf in term_freqs.items()
        )
        ranking += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(scored[:k], 1)
            if neg_score
        ]
    return ranking


@given(
    POSTING_LISTS,
    st.permutations(range(20)),
    st.integers(1, 22),
    st.sampled_from([0, 0.3, 1, 99]),
)
@settings(database=None, deadline=None, max_examples=500)
def test_top_k_is_exact_for_any_short_postings_threshold(
    term_scores, doc_ids, k, short_postings
):
    posting_lists = [
        walking.postings(*np.array(sorted(scores.items())).T) for scores in term_scores
    ]
    totals = sum(map(Counter, term_scores), Counter())
    expected = sorted(
        ((score, doc_ids[i]) for i, score in totals.items()),
        key=lambda hit: (-hit[0], hit[1]),
    )
    assert (
        walking.find_top_k_documents(posting_lists, doc_ids, k, short_postings)
        == expected[:k]
    )


def test_long_posting_lists_need_few_seeks(monkeypatch):
    seeks, original_bisect = [], walking.bisect_left
    monkeypatch.setattr(
        walking, "bisect_left", lambda *args: seeks.append(1) or original_bisect(*args)
    )
    common = walking.postings(np.arange(100_000), np.arange(100_000) % 7)
    rare = walking.postings(np.arange(0, 100_000, 1000), np.arange(100) * 100)
    top_k = walking.find_top_k_documents(
        [common, rare, common], range(100_000), 2, short_postings=0.5
    )
    assert top_k == [(9912, 99_000), (9800, 98_000)]
    assert 4 <= len(seeks) < 10


def test_search_matches_brute_force_on_edge_cases_across_shard_and_block_sizes(table):
    rng = random.Random(1)
    texts = [
        random_text(rng.randint(1, 60), seed, "aB") + " all" for seed in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *["tie Tie, é2"] * 12,
        "É2 x_y",
        random_text(200_000, 1, "ab") + " last",
    ]
    documents = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    queries = list(
        enumerate(
            [
                *texts[:12],
                *EDGE_CASE_TEXTS,
                "TIE tie",
                "É2",
                "y",
                "last",
                "unknown",
                "all",
                texts[-1],
            ]
        )
    )
    documents_df = table(
        DOCUMENTS_SCHEMA, [*documents, documents[0], (None, "tie")]
    ).selectExpr("*", "1 AS term", "2 AS score")
    queries_df = table(
        QUERIES_SCHEMA, [*queries, queries[0], (None, "tie")]
    ).selectExpr("*", "1 AS block", "2 AS doc_id")
    expected = reference_ranking(documents, queries, 5)
    for shard_postings, queries_per_block in ((300, 4), (10**6, 100)):
        result_df = search(
            build_index(documents_df.coalesce(2), shard_postings),
            queries_df,
            5,
            queries_per_block=queries_per_block,
        )
        assert sorted(map(tuple, result_df.collect())) == expected


@pytest.mark.parametrize(
    "documents, queries", [([], [(1, "a")]), ([(1, "?")], [(1, "a")]), ([(1, "a")], [])]
)
def test_empty_index_or_queries_return_no_results(table, documents, queries):
    assert (
        search(
            build_index(table(DOCUMENTS_SCHEMA, documents)),
            table(QUERIES_SCHEMA, queries),
        ).count()
        == 0
    )


def test_benchmark_search_matches_reference_sql(spark, medium_dir):
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
    expected = sorted(conn.sql(BEST_MATCHES_SQL).fetchall())
    assert (
        sorted(map(tuple, benchmark_search_results(spark, medium_dir).collect()))
        == expected
        != []
    )
