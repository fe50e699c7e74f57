"""Synthetic data and shared helpers for the text processing tests."""

from __future__ import annotations

import random
import re
import string

import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\x00 \U0001f600 İß \u00a0 \ufeffe\u0301",
    "z" * 3000,
]
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(
    count: int, seed: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def random_text(
    word_count: int, seed: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(random_words(word_count, seed, alphabet))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(_LOWER_CASE))


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
