"""Predefined queries that each apply one operator to a full table in a corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from stopwise.llm.credentials import STRONG_PATTERNS, find_secrets
from stopwise.llm.decontamination import flag_contamination
from stopwise.llm.language import fit_languages, identify_languages
from stopwise.llm.likelihood import score_documents, score_unigram_baseline
from stopwise.llm.main_text import extract_main_text, fit_token_weights
from stopwise.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from stopwise.llm.packing import pack_documents
from stopwise.llm.page_archives import archive_pages, read_archived_pages
from stopwise.llm.quality import fit_quality, score_quality
from stopwise.llm.search import build_index, search
from stopwise.llm.tables import read_corpus_table
from stopwise.workspace import new_scratch_path


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    return flag_contamination(
        _read_documents(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and token id checksum."""
    return pack_documents(_read_documents(spark, folder), tokenizer_path).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document, holding out a third of the labels from training."""
    documents = _read_documents(spark, folder)
    held_out = _in_fold(1, 3)
    model = fit_quality(
        documents, read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's strong span counts by kind, a digest of those spans, and all spans as kind:start:end.

    Strong spans cover the full match, so an assignment span starts at the variable name.
    """

    def to_sortable_struct(span: Column, index: Column) -> Column:
        start = when(span.strong, span.match_start).otherwise(span.start)
        # Among spans with the same start, assignments sort first and the rest keep their original order.
        rank = when(span.kind == "assign", -1).otherwise(index)
        return struct(
            start, rank, concat_ws(":", span.kind, start, span.end).alias("text")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_struct))["text"], ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in STRONG_PATTERNS),
        sha2(format_spans(F.filter("spans", lambda span: span.strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under a byte model and a unigram baseline, holding out a seventh."""
    documents = _read_documents(spark, folder)
    held_out = _in_fold(2, 7)
    scores = score_unigram_baseline(documents, ~held_out).join(
        score_documents(documents, ~held_out), "doc_id"
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_symbols",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every document, holding out a quarter of them from training."""
    documents = _read_documents(spark, folder)
    held_out = _in_fold(2, 4)
    predictions = identify_languages(
        documents, fit_languages(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "fit"
    )


def page_archive_round_trip(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and read back the record metadata."""
    path = out_dir or new_scratch_path(spark, "page-archives")
    archive_pages(read_corpus_table(spark, folder, "pages"), path)
    return read_archived_pages(spark, path)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return find_near_duplicate_groups(
        _read_documents(spark, folder), SimilarityConfig(words_per_shingle=4)
    )


def benchmark_search_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 matching documents for each benchmark item."""
    return search(
        build_index(_read_documents(spark, folder)),
        read_corpus_table(spark, folder, "benchmark"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page, using weights fitted on pages that explicitly mark their article."""
    pages = read_corpus_table(spark, folder, "pages")
    return extract_main_text(pages, fit_token_weights(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold
