"""Document likelihood scoring with prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

Each byte is predicted from the longest context it followed in training. Every longer context adds an escape
penalty and excludes its own observed bytes from the shorter contexts.

The context trie is stored as one table per depth. A node's key is its bytes packed into an integer: dropping the
last byte gives its context, and dropping the first gives its suffix link. A node has at most 256 siblings or
incoming links, so joins and windows over the trie cannot be skewed.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10, shiftright, when

from stopwise.llm.counting import HOT_KEYS, KeyExtractor, count_keys, sum_weights
from stopwise.llm.tables import deduplicate_by_id
from stopwise.llm.texts import (
    LOWER_CASE,
    SPACE,
    RaggedArray,
    sliding_uint64,
    concat_ranges,
    space_delimited_words,
    word_array,
)
from stopwise.shipping import register_pickle_by_value
from stopwise.workspace import materialize

register_pickle_by_value(__name__)

ALPHABET_SIZE = 256
# Pads the context at the start of a text and marks its end. Never occurs in UTF-8.
BOUNDARY_BYTE = 0xFF
MAX_ORDER = 6


def score_documents(
    documents: DataFrame,
    train_filter: Column | None = None,
    order: int = 5,
    hot_keys: int = HOT_KEYS,
) -> DataFrame:
    """Train on the full text of the documents (doc_id, text) matching ``train_filter``, then score all documents.

    Returns doc_id, n_symbols, bits (code length) and score (log10 probability). Each text is normalized to its
    words, with A-Z lowercased and one space after each, followed by an end marker. Contexts are up to ``order``
    bytes long. A context's escape count is its number of distinct bytes (PPM method C).

    A null or empty text is just the end marker, and a null filter result counts as false. Without training data,
    all bytes are equally likely. IDs are handled by ``deduplicate_by_id``; other columns are used only by
    ``train_filter``. Empty input produces empty output. Long texts are scored in full, using about fifty times
    their size in memory. See ``sum_weights`` for ``hot_keys``.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    corpus = _prepare_corpus(documents, train_filter)
    ngram_extractor = KeyExtractor(partial(_extract_ngrams, order), "long")
    counts = count_keys(corpus, ngram_extractor)
    model = materialize(
        _score_trie_level(counts, order).select("key", "uses", "score"), "byte-model"
    )
    return sum_weights(corpus, ngram_extractor, model, hot_keys).select(
        "doc_id",
        col("n_keys").alias("n_symbols"),
        (-col("score") / math.log10(2)).alias("bits"),
        "score",
    )


def score_unigram_baseline(
    documents: DataFrame, train_filter: Column | None = None, hot_keys: int = HOT_KEYS
) -> DataFrame:
    """Score the same words and end markers as ``score_documents`` with an add-one smoothed unigram baseline.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens and base_score, the sum of
    log10((count + 1) / (training tokens + vocabulary size + 1)). Edge cases are handled as in ``score_documents``.
    """
    corpus = _prepare_corpus(documents, train_filter)
    word_extractor = KeyExtractor(_words_with_end_token, "binary")
    counts = count_keys(corpus, word_extractor)
    in_vocab = col("count") > 0
    train_tokens, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count_if(in_vocab)
    ).first()
    log_prob = log10((col("count") + 1) / (train_tokens + vocab_size + 1))
    model = counts.select(
        "key", "uses", in_vocab.alias("n_known"), log_prob.alias("base_score")
    )
    return sum_weights(corpus, word_extractor, model, hot_keys).select(
        "doc_id",
        col("n_keys").alias("n_tokens"),
        col("n_known").cast("long"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
    )


def _prepare_corpus(documents: DataFrame, train_filter: Column | None) -> DataFrame:
    is_train = lit(True) if train_filter is None else coalesce(train_filter, lit(False))
    return deduplicate_by_id(
        documents.select(col("doc_id").cast("long"), "text", is_train.alias("learn"))
    )


def _score_trie_level(nodes: DataFrame, depth: int) -> DataFrame:
    """Add ``score`` and context ``mass`` to nodes (key, count) whose contexts are ``depth`` bytes long.

    The mass is the sum of the context's byte counts and its escape count. A node with a count of 0 backs off to
    its suffix. Exclusion only reduces the suffix's mass, so its existing score just needs rescaling.
    """
    count = col("count")
    if depth:
        suffix_key = col("key").bitwiseAND(ALPHABET_SIZE**depth - 1)
        lower_order = _score_trie_level(
            nodes.groupBy(suffix_key.alias("key")).agg(F.sum(count).alias("count")),
            depth - 1,
        )
        suffix_nodes = lower_order.select(
            *(
                col(name).alias(f"suffix_{name}")
                for name in ("key", "count", "mass", "score")
            )
        )
        with_suffix = nodes.join(suffix_nodes, suffix_key == col("suffix_key"))
    else:
        uniform = {
            "suffix_count": 1,
            "suffix_mass": ALPHABET_SIZE,
            "suffix_score": -math.log10(ALPHABET_SIZE),
        }
        with_suffix = nodes.withColumns(
            {name: lit(value) for name, value in uniform.items()}
        )

    context_window = Window.partitionBy("context")
    is_observed = count > 0
    with_totals = with_suffix.withColumn("context", shiftright("key", 8)).withColumns(
        {
            "escapes": count_if(is_observed).over(context_window),
            "mass": F.sum(count + is_observed.cast("long")).over(context_window),
            "excluded": F.sum(when(is_observed, col("suffix_count"))).over(
                context_window
            ),
        }
    )
    mass = col("mass")
    suffix_mass = col("suffix_mass")
    backoff_weight = log10(
        col("escapes") / mass * suffix_mass / (suffix_mass - col("excluded"))
    )
    backoff_score = col("suffix_score") + when(mass > 0, backoff_weight).otherwise(0.0)
    return with_totals.select(
        *nodes.columns,
        mass,
        when(is_observed, log10(count / mass)).otherwise(backoff_score).alias("score"),
    )


def _extract_ngrams(order: int, texts: pa.Array) -> RaggedArray:
    """Return each text's byte n-grams: every symbol packed with the ``order`` symbols before it."""
    symbols = _append_terminator(
        space_delimited_words(texts, LOWER_CASE), BOUNDARY_BYTE
    )
    padded = np.insert(
        symbols.values, np.repeat(symbols.offsets[:-1], order), BOUNDARY_BYTE
    )
    ngrams = sliding_uint64(padded, ">") >> np.uint64(8 * (7 - order))
    # Drop each text's trailing windows, which extend into the next text's padding.
    overflow_indices = concat_ranges(
        symbols.offsets[1:] + order * np.arange(len(texts)), np.full(len(texts), order)
    )
    return RaggedArray(
        pa.array(np.delete(ngrams, overflow_indices).view(np.int64)), symbols.offsets
    )


def _words_with_end_token(texts: pa.Array) -> RaggedArray:
    """Split each text into words and append an empty end token, which cannot collide with a real word."""
    return word_array(
        _append_terminator(space_delimited_words(texts, LOWER_CASE), SPACE)
    )


def _append_terminator(data: RaggedArray, terminator: int) -> RaggedArray:
    return RaggedArray(
        np.insert(data.values, data.offsets[1:], terminator),
        data.offsets + np.arange(len(data.offsets)),
    )
