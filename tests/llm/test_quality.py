import zlib

import numpy as np
import pyarrow as pa
import pytest

from stopwise.llm.quality import fit_quality, score_quality, term_vectors
from stopwise.llm.queries import quality_scores
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    read_parquet_rows,
)

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed):
    """Generate low-quality text in all caps with excessive punctuation."""
    return random_text(60, seed).upper().replace(" ", "!! ")


def test_term_vectors_are_independent_of_batching():
    texts = ["", "a b a b", "a", "b, A!", "", "a b", random_text(50, 1), " "]
    batched = term_vectors(pa.array(texts))
    assert np.array_equal(
        batched, np.vstack([term_vectors(pa.array([text])) for text in texts])
    )


def test_scores_match_weighted_knn_reference(table):
    texts = [random_text(60, seed) + junk(seed)[: 12 * seed] for seed in range(60)]
    documents = table(DOCUMENTS_SCHEMA, enumerate(texts))
    model = fit_quality(
        documents,
        table(LABELS_SCHEMA, [(i, int(i % 3 > 0)) for i in range(50)]),
        max_labelled=40,
    )
    assert len(model.labels) == 40
    for row in score_quality(documents, model, neighbours=5).collect():
        latent = (term_vectors(pa.array([row.text]))[0] - model.centre) @ model.axes
        similarities = [
            latent @ vector / np.linalg.norm(latent) for vector in model.vectors
        ]
        nearest = np.argsort(similarities)[-5:]
        expected = np.average(
            model.labels[nearest],
            weights=np.maximum(0, np.take(similarities, nearest)) ** 8,
        )
        assert (row.score, row.predicted) == (
            pytest.approx(expected, abs=1e-8),
            int(expected >= 0.5),
        )


def test_handles_edge_case_rows(table):
    train_rows = [
        (100 + i, junk(i) if i < 5 else random_text(60, i)) for i in range(20)
    ]
    labels = table(
        LABELS_SCHEMA,
        [
            *((doc_id, int(doc_id >= 105)) for doc_id, _ in train_rows),
            (100, 0),
            (0, 0),
            (3, None),
            (None, 1),
            (7, 1),
        ],
    )
    text_with_junk_suffix = random_text(200, 1) + junk(30) * 3000
    rows = [
        *train_rows,
        train_rows[0],
        *enumerate(EDGE_CASE_TEXTS),
        (None, junk(31)),
        (50, text_with_junk_suffix),
    ]
    documents = table(DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", "'old' AS score", "1 AS label", "0 AS quality"
    )
    scored = score_quality(documents, fit_quality(documents, labels)).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] == 0.75
    assert scores[None] < 0.5 and scores[50] < 0.5

    empty_model = fit_quality(documents, table(LABELS_SCHEMA, []))
    assert {row.score for row in score_quality(documents, empty_model).collect()} == {
        0.5
    }
    assert score_quality(table(DOCUMENTS_SCHEMA, []), empty_model).count() == 0
    single_label_model = fit_quality(documents, table(LABELS_SCHEMA, [(100, 0)]))
    assert {
        row.score for row in score_quality(documents, single_label_model).collect()
    } == {0.0}


def test_knn_vote_includes_all_tied_neighbours(table):
    documents = table(
        DOCUMENTS_SCHEMA, [*((i, "the same text") for i in range(4)), (4, junk(1))]
    )
    model = fit_quality(
        documents, table(LABELS_SCHEMA, [(0, 0), (1, 1), (2, 1), (3, 1), (4, 0)])
    )
    assert [
        row.score
        for row in sorted(score_quality(documents, model, neighbours=1).collect())
    ] == [0.75] * 4 + [0]


def test_query_predicts_held_out_labels(spark, medium_dir):
    rows = {row.doc_id: row for row in quality_scores(spark, medium_dir).collect()}
    assert len(rows) == len(read_parquet_rows(medium_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows.items()
    )
    held_out = [
        label
        for label in read_parquet_rows(medium_dir, "labels")
        if rows[label["doc_id"]].held_out
    ]
    for quality, min_recall in ((0, 0.75), (1, 0.95)):
        is_correct = [
            rows[label["doc_id"]].predicted == quality
            for label in held_out
            if label["quality"] == quality
        ]
        assert np.mean(is_correct) >= min_recall
