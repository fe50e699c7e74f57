"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized to shared storage and read back,
so no stage is recomputed and an executor failure only reruns that executor's in-flight tasks.
"""

from __future__ import annotations

import warnings
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from stopwise.llm.credentials import redact_secrets
from stopwise.llm.decontamination import drop_contaminated
from stopwise.llm.language import fit_languages, filter_known_languages
from stopwise.llm.near_duplicates import drop_near_duplicates
from stopwise.llm.packing import pack_documents
from stopwise.llm.tables import read_corpus_table
from stopwise.workspace import materialize


def filter_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Filter documents to the ``wanted`` languages, defaulting to all those learned from the ``lang`` labels.

    Drops gibberish, other languages, and texts that are null or contain no letters. If the corpus has no labels
    to train on, the default is to warn and keep every text that contains a letter. Long texts are not truncated.
    Duplicate rows and other columns are preserved. Empty input returns an empty DataFrame.
    """
    languages = fit_languages(docs)
    if languages or wanted is not None:
        return filter_known_languages(docs, languages, wanted)
    warnings.warn(
        "no document has a language label, so languages are not filtered", stacklevel=2
    )
    return docs.filter(col("text").rlike(r"\p{L}"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (five-word shingles, similarity >= 0.8).

    Texts are compared without truncation, and those with no words are always kept. Rows with a null ID are dropped,
    and duplicate IDs keep the first row ordered by text. Other columns are preserved. Empty input returns an
    empty DataFrame.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table anywhere in their full text.

    Null and empty texts are kept, and an empty benchmark matches nothing. IDs and other columns are handled
    as in ``deduplicate``. Empty input returns an empty DataFrame.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and their associated values with a placeholder, and recompute ``n_chars``.

    Texts are scanned without truncation, and null texts stay null. IDs and other columns are handled as in
    ``deduplicate``. Empty input returns an empty DataFrame.
    """
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs of all documents as chunks packed into 4096-token sequences.

    Long texts are split into several chunks, and a null or empty text yields only its EOS token. IDs are handled
    as in ``deduplicate`` and other columns are ignored. Empty input returns an empty DataFrame.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
