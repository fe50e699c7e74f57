"""Scores document quality with a k-nearest-neighbours classifier in a latent semantic space."""

from __future__ import annotations

import string
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from stopwise.llm.texts import (
    LOWER_CASE,
    RaggedArray,
    binary_array,
    splitmix64,
    map_text_chunks,
    pattern_hashes,
    space_delimited_words,
    translate_bytes,
    utf8_bytes,
    word_bounds,
    word_hashes,
)
from stopwise.shipping import register_pickle_by_value
from stopwise.workspace import materialize

register_pickle_by_value(__name__)

# Byte classes for shape terms, numbered from 1. Class 0 covers lowercase letters and non-ASCII bytes.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"()-",
    "!?",
)
_OTHER_SYMBOL_CLASS = len(_BYTE_CLASSES) + 1
_SHAPE_TERMS = 512
_WORD_TERMS = 480
_LENGTH_TERMS = 24
_REPEAT_TERMS = 8
NUM_TERMS = _SHAPE_TERMS + _WORD_TERMS + _LENGTH_TERMS + _REPEAT_TERMS

_DOT_PRODUCTS_PER_BATCH = 1 << 20
# Similarities within this tolerance are ties, so rounding error in a matrix product cannot change the neighbours.
_TIE_TOLERANCE = 1e-9


class QualityModel(NamedTuple):
    """A latent space (mean term vector and principal axes) and the unit-length embeddings of labelled documents."""

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, features: np.ndarray) -> np.ndarray:
        """Return L2-normalized embeddings, or zeros for texts with no terms or a near-zero projection."""
        latent = (features - self.centre) @ self.axes
        norms = np.linalg.norm(latent, axis=1, keepdims=True)
        is_valid = (norms > _TIE_TOLERANCE) & features.any(axis=1, keepdims=True)
        return np.divide(latent, norms, out=np.zeros_like(latent), where=is_valid)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 8192,
    dimensions: int = 48,
) -> QualityModel:
    """Fit a quality model on documents (doc_id, text) and their 0/1 labels (doc_id, quality).

    Samples at most ``max_labelled`` documents, choosing the lowest id hashes. This bounds the data collected to
    the driver (4 kB per document) and broadcast (8 bytes per dimension per document). The axes are the leading
    singular vectors of the sample's centred term matrix.

    Rows with a null id, label or text, or an empty text, are skipped. For duplicate ids, labels are averaged
    and the lexicographically smallest text is used. Other columns are ignored.
    """
    texts = documents.select("doc_id", "text").filter(col("text") != "")
    mean_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sample = (
        mean_labels.join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    grouped = texts.join(broadcast(materialize(sample, "labelled")), "doc_id").groupBy(
        "doc_id", "label"
    )
    rows = (
        grouped.agg(F.min("text").alias("text"))
        .select(
            "doc_id",
            "label",
            map_text_chunks(_serialize_term_vectors, "binary", "text").alias("terms"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    if not rows.num_rows:
        return QualityModel(
            np.zeros(NUM_TERMS), np.zeros((NUM_TERMS, 0)), np.zeros((0, 0)), np.zeros(0)
        )
    features = (
        utf8_bytes(rows["terms"].combine_chunks())
        .values.view(np.float32)
        .reshape(-1, NUM_TERMS)
    )
    centre = features.mean(axis=0, dtype=np.float64)
    centred = features - centre
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred)
    axes = eigenvectors[:, eigenvalues > _TIE_TOLERANCE][:, ::-1][:, :dimensions].copy()
    model = QualityModel(centre, axes, np.zeros((0, 0)), rows["label"].to_numpy())
    return model._replace(vectors=model.embed(features))


def score_quality(
    documents: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Score the ``text`` column, adding ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5, else 0).

    Computes the exact cosine similarity between each text and every labelled vector, in batches. The score is
    the weighted mean label of the nearest ``neighbours``, including ties at the cutoff. Weights are the similarity
    to the eighth power, so closer neighbours dominate; neighbours with negative similarity are excluded.

    Null or empty texts, and texts with no eligible neighbours, get the mean label, or 0.5 if there are no labels.
    Each row, including duplicates, is scored on its text alone. Existing ``score`` and ``predicted`` columns are
    overwritten. Texts are not truncated, so memory use grows with text size. Empty input returns no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))
    scored = documents.withColumn(
        "score",
        map_text_chunks(partial(_score_by_knn, shared, neighbours), "double", "text"),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Compute a term weight vector over each full text, made up of four L2-normalized feature groups.

    The groups are byte class trigrams, hashed words, word lengths, and the distance to each bigram's previous
    occurrence. Weights are the square root of relative frequency, which dampens common terms and normalizes
    for text length.
    """
    text_bytes = utf8_bytes(texts)
    delimited = space_delimited_words(texts, LOWER_CASE)
    words = word_hashes(delimited)
    doc_indices = words.owners()
    lengths = np.minimum(np.diff(word_bounds(delimited)[0]) - 2, _LENGTH_TERMS - 1)
    feature_groups = [
        (text_bytes.owners(), _byte_class_trigrams(text_bytes), _SHAPE_TERMS),
        (
            doc_indices,
            (words.values % np.uint64(_WORD_TERMS)).view(np.int64),
            _WORD_TERMS,
        ),
        (doc_indices, lengths, _LENGTH_TERMS),
        (doc_indices, _repeat_distance_buckets(words, doc_indices), _REPEAT_TERMS),
    ]
    blocks = []
    for row_indices, term_indices, width in feature_groups:
        counts = np.bincount(
            row_indices * width + term_indices, minlength=len(texts) * width
        ).reshape(-1, width)
        blocks.append(
            np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))
        )
    return np.hstack(blocks).astype(np.float32)


def _classify_byte(byte: int) -> int:
    if byte > 127 or chr(byte).islower():
        return 0
    return next(
        (index for index, chars in enumerate(_BYTE_CLASSES, 1) if chr(byte) in chars),
        _OTHER_SYMBOL_CLASS,
    )


_BYTE_CLASS_TABLE = bytes(map(_classify_byte, range(256)))


def _byte_class_trigrams(text_bytes: RaggedArray) -> np.ndarray:
    """Encode the classes of each byte and the two preceding bytes in the same text as a trigram id."""
    classes = translate_bytes(text_bytes.values, _BYTE_CLASS_TABLE).astype(np.int16)
    text_starts = text_bytes.offsets[:-1][text_bytes.sizes > 0]
    ngrams = classes
    for _ in range(2):
        previous = np.roll(ngrams, 1)
        previous[text_starts] = _classify_byte(ord("\n"))
        ngrams = previous * 8 + classes
    return ngrams


def _repeat_distance_buckets(words: RaggedArray, doc_indices: np.ndarray) -> np.ndarray:
    """Return the log-scale bucket of each bigram's distance to its previous occurrence in the text, or 0 if none."""
    bigrams = pattern_hashes(words.values, (0, 1))
    bigrams[words.offsets[1:][words.sizes > 0] - 1] = 0
    bigrams += splitmix64(doc_indices.astype(np.uint64))
    order = np.argsort(bigrams, kind="stable")
    repeats = np.flatnonzero(np.diff(bigrams[order]) == 0)
    buckets = np.zeros(len(bigrams), np.int64)
    buckets[order[repeats + 1]] = np.minimum(
        1 + np.log2(np.diff(order)[repeats]) // 2, _REPEAT_TERMS - 1
    )
    return buckets


def _serialize_term_vectors(texts: pa.Array) -> pa.Array:
    return binary_array(
        term_vectors(texts).ravel(), np.arange(len(texts) + 1) * NUM_TERMS
    )


def _score_by_knn(shared: Broadcast, neighbours: int, texts: pa.Array) -> pa.Array:
    model = QualityModel(*shared.value)
    num_labelled = len(model.labels)
    if not num_labelled:
        return pa.array(np.full(len(texts), 0.5))
    scores = np.full(len(texts), model.labels.mean())
    vectors = model.embed(term_vectors(texts))
    cutoff_index = num_labelled - min(neighbours, num_labelled)
    batch_size = max(1, _DOT_PRODUCTS_PER_BATCH // num_labelled)
    for start in range(0, len(texts), batch_size):
        cosines = vectors[start : start + batch_size] @ model.vectors.T
        cutoff = np.partition(cosines, cutoff_index, axis=1)[:, cutoff_index]
        row, neighbour = np.divmod(
            np.flatnonzero(
                cosines >= np.maximum(cutoff - _TIE_TOLERANCE, _TIE_TOLERANCE)[:, None]
            ),
            num_labelled,
        )
        weights = cosines[row, neighbour] ** 8
        total_weight = np.bincount(row, weights, len(cosines))
        weighted_votes = np.bincount(
            row, weights * model.labels[neighbour], len(cosines)
        )
        np.divide(
            weighted_votes,
            total_weight,
            out=scores[start : start + batch_size],
            where=total_weight > 0,
        )
    return pa.array(scores.round(9))
