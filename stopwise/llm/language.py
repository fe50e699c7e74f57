"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily split into the longest phrases that occur in a language's training sample. Text in the same
language yields few phrases. A suffix automaton built from the sample finds them with one table lookup per byte.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    map_from_arrays,
    xxhash64,
)

from stopwise.llm.texts import (
    LETTERS,
    RaggedArray,
    sizes_to_offsets,
    map_text_chunks,
    space_delimited_words,
    normalize_case_and_symbols,
)
from stopwise.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
# Segment size for vectorized parsing. Each segment's initial state is estimated from the preceding bytes.
SEGMENT_BYTES = 512
_WARMUP_BYTES = 64
# Maximum phrase rate as a multiple of the language's held-out rate. The allowance adds slack for short texts.
TOLERANCE = 2.0
_PHRASE_ALLOWANCE = 4
_PASSAGE_WORDS = 32
_BITS_PER_PHRASE_LENGTH = 8
# Terminates a text, pads its last segment and resets the automaton. Never occurs in UTF-8.
_PADDING_BYTE = 0xFF
_CHUNK_BYTES = 4 << 20
_LANGUAGE_MODEL_SCHEMA = (
    "lang string, sample_bytes long, edges binary, phrase_rate double"
)
_PREDICTION_TYPE = (
    "struct<lang_pred: string, score: double, fit: double, strain: double>"
)


class LanguageModel(NamedTuple):
    """A language's suffix automaton. ``edges`` holds int32 (state, byte, next state) triples; the initial state is 0.

    ``phrase_rate`` is the number of phrases per byte, measured on held-out text in the language.
    """

    lang: str
    sample_bytes: int
    edges: bytes
    phrase_rate: float


def fit_languages(
    documents: DataFrame,
    max_documents: int = 500,
    sample_bytes: int = 120_000,
    max_languages: int = 256,
) -> list[LanguageModel]:
    """Fit one model per language from (text, lang) rows, ordered by descending row count.

    For each language, passages from up to ``max_documents`` distinct texts with the lowest hashes are interleaved
    into a sample of at most ``sample_bytes``. An automaton has at most three edges per byte, so these limits and
    ``max_languages`` bound the total model size. Raises ValueError if ``max_languages`` is exceeded.

    Rows with a null or ``und`` lang, or with no letters in the text, are skipped. Other columns are ignored.
    """
    labelled = documents.select("lang", "text", xxhash64("text").alias("draw")).filter(
        (col("lang") != UNDETERMINED) & col("text").rlike(r"\p{L}")
    )
    lang_counts = labelled.groupBy("lang").agg(
        F.count("*").alias("rows"), approx_count_distinct("draw").alias("texts")
    )
    lang_stats = {
        row.lang: row for row in lang_counts.limit(max_languages + 1).collect()
    }
    if len(lang_stats) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    if not lang_stats:
        return []

    # Downsample each language to about twice the texts it needs, so a dominant one is not a hot key. Duplicates share
    # a hash, so fractions use distinct counts; otherwise heavy duplication could leave a language with no sample.
    fractions = map_from_arrays(
        lit(list(lang_stats)),
        lit([2 * max_documents / stats.texts for stats in lang_stats.values()]),
    )
    sample = labelled.filter(
        col("draw") / 2.0**64 + 0.5 <= fractions[col("lang")]
    ).distinct()

    def fit_model(texts: pa.Table) -> pa.Table:
        text = _sample_text(
            texts.sort_by("draw")["text"][:max_documents].combine_chunks(), sample_bytes
        )
        model = LanguageModel(
            texts["lang"][0].as_py(),
            len(text),
            build_suffix_automaton(text),
            _held_out_rate(text),
        )
        return pa.Table.from_pylist([model._asdict()])

    fitted = sample.groupBy("lang").applyInArrow(fit_model, _LANGUAGE_MODEL_SCHEMA)
    models = [LanguageModel(*row) for row in fitted.collect()]
    return sorted(models, key=lambda model: (-lang_stats[model.lang].rows, model.lang))


def identify_languages(documents: DataFrame, models: list[LanguageModel]) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``fit`` columns, based only on each row's full ``text``.

    A language's cost is the phrase count times the bits needed to encode a phrase from its sample, which makes
    samples of different sizes comparable. The lowest cost wins, with ties going to the more frequent language.
    ``score`` is its normalized probability given the per-byte costs, so mixed or unknown text scores low
    regardless of length. ``fit`` is the fraction of bytes that extend a phrase.

    Null texts and texts without letters get ``und`` with a score and fit of 0, as do all texts if ``models`` is
    empty. Long texts are parsed in full, using about ten times their size in memory. All rows are preserved,
    including duplicates, and existing output columns are overwritten. Empty input produces empty output.
    """
    prediction = _predict_language(documents, models)
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "fit")}
    )


def filter_known_languages(
    documents: DataFrame,
    models: list[LanguageModel],
    allowed_langs: Collection[str] | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return the rows written in one of ``allowed_langs`` (by default, any trained language), unchanged.

    A text must also fit the language that ``identify_languages`` predicts: its phrase rate may be at most
    ``tolerance`` times that language's held-out rate. Random letters and untrained languages have much higher
    rates. Raises ValueError if an allowed language has no model.
    """
    trained_langs = [model.lang for model in models]
    if unknown := set(allowed_langs or ()) - set(trained_langs):
        raise ValueError(f"no labelled text teaches {', '.join(sorted(unknown))}")
    prediction = _predict_language(documents, models)
    is_allowed = prediction["lang_pred"].isin(
        trained_langs if allowed_langs is None else list(allowed_langs)
    )
    return documents.filter(is_allowed & (prediction["strain"] <= tolerance))


def extract_letters(texts: pa.Array) -> RaggedArray:
    """Return the bytes to parse: lowercased runs of letters, each followed by a space."""
    return space_delimited_words(normalize_case_and_symbols(texts), LETTERS)


def build_suffix_automaton(text: bytes) -> bytes:
    """Return the serialized edges of the suffix automaton that matches every substring of ``text``."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, depths, last = [-1], [0], 0

    def add_state(edges: dict[int, int], suffix_link: int, depth: int) -> int:
        transitions.append(edges)
        suffix_links.append(suffix_link)
        depths.append(depth)
        return len(transitions) - 1

    for byte in text:
        state, last = last, add_state({}, 0, depths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        next_state = transitions[state][byte]
        if depths[next_state] == depths[state] + 1:
            suffix_links[last] = next_state
            continue
        clone = add_state(
            dict(transitions[next_state]), suffix_links[next_state], depths[state] + 1
        )
        suffix_links[next_state] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(byte) == next_state:
            transitions[state][byte] = clone
            state = suffix_links[state]
    edges = [
        (state, byte, target)
        for state, outgoing in enumerate(transitions)
        for byte, target in outgoing.items()
    ]
    return np.array(edges, np.int32).tobytes()


def count_phrases(letters: RaggedArray, automata: list[bytes]) -> np.ndarray:
    """Count phrases per text and automaton: one plus the number of bytes that cannot extend the current phrase."""
    segment_counts = letters.sizes // SEGMENT_BYTES + 1
    pad_sizes = segment_counts * SEGMENT_BYTES - letters.sizes
    padded = np.insert(
        letters.values,
        np.repeat(letters.offsets, [_WARMUP_BYTES, *pad_sizes]),
        _PADDING_BYTE,
    )
    steps = np.ascontiguousarray(
        sliding_window_view(padded, _WARMUP_BYTES + SEGMENT_BYTES)[::SEGMENT_BYTES].T
    )
    segment_offsets = sizes_to_offsets(segment_counts)[:-1]
    return 1 + np.column_stack(
        [
            np.add.reduceat(_count_phrase_breaks(steps, edges), segment_offsets)
            for edges in automata
        ]
    )


def _count_phrase_breaks(steps: np.ndarray, edges: bytes) -> np.ndarray:
    """Count the phrase breaks in each segment, matching the result of a sequential parse.

    Parses from different states converge quickly, so the warm-up almost always reaches the correct state. If a
    segment's estimated start state differs from the previous segment's end state, it is reparsed from that state.
    """
    table, byte_to_column = _build_transition_table(edges)
    entries = np.zeros(steps.shape[1], np.int32)
    for step in steps[:_WARMUP_BYTES]:
        entries = table.take((entries >> 1) + byte_to_column.take(step))
    start_states = entries >> 1
    breaks = np.zeros_like(entries)
    for step in steps[_WARMUP_BYTES:]:
        entries = table.take((entries >> 1) + byte_to_column.take(step))
        breaks += entries & 1

    end_states, table_view = entries >> 1, table.data
    for segment in np.flatnonzero(start_states[1:] != end_states[:-1]) + 1:
        while (
            segment < len(start_states)
            and start_states[segment] != end_states[segment - 1]
        ):
            start_states[segment] = state = int(end_states[segment - 1])
            count = 0
            for column in byte_to_column[steps[_WARMUP_BYTES:, segment]].tolist():
                entry = table_view[state + column]
                state, count = entry >> 1, count + (entry & 1)
            end_states[segment], breaks[segment] = state, count
            segment += 1
    return breaks.astype(np.int64)


def _build_transition_table(edges: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a flattened transition table with one row per state, and a byte-to-column lookup."""
    source, byte, target = np.frombuffer(edges, np.int32).reshape(-1, 3).T
    # Column 0 is reserved for bytes not in the sample, and column 1 for padding.
    alphabet = byte[source == 0]
    byte_to_column = np.zeros(256, np.int32)
    byte_to_column[_PADDING_BYTE], byte_to_column[alphabet] = 1, 2 + np.arange(
        len(alphabet)
    )
    width = len(alphabet) + 2

    # Each entry packs the next state's row offset into the high bits and a phrase-break flag into the lowest bit.
    restart_row = np.array([1, 0, *(2 * width * target[source == 0] + 1)], np.int32)
    table = np.tile(restart_row, target.max(initial=0) + 1)
    table[source * width + byte_to_column[byte]] = 2 * width * target
    return table, byte_to_column


def _held_out_rate(sample: bytes) -> float:
    """Return the phrases per byte of the first eighth of the sample, using an automaton built from the rest."""
    size = len(sample) // 8
    held_out = RaggedArray(np.frombuffer(sample[:size], np.uint8), np.array([0, size]))
    return count_phrases(
        held_out, [build_suffix_automaton(sample[size:])]
    ).item() / max(1, size)


def _sample_text(texts: pa.Array, sample_bytes: int) -> bytes:
    """Sample distinct passages round-robin, so that no long or repetitive text dominates."""
    letters = extract_letters(texts)
    passages_by_text = []
    for text_bytes in np.split(letters.values, letters.offsets[1:-1]):
        words = text_bytes.tobytes().split()
        passages_by_text.append(
            [
                b" ".join(words[i : i + _PASSAGE_WORDS])
                for i in range(0, len(words), _PASSAGE_WORDS)
            ]
        )
    passages = dict.fromkeys(
        passage
        for batch in zip_longest(*passages_by_text)
        for passage in batch
        if passage
    )
    return b" ".join([*passages, b""])[:sample_bytes]


def _predict_language(documents: DataFrame, models: list[LanguageModel]) -> Column:
    broadcast_models = documents.sparkSession.sparkContext.broadcast(
        [tuple(model) for model in models]
    )
    return map_text_chunks(
        partial(_predict_chunk, broadcast_models),
        _PREDICTION_TYPE,
        "text",
        _CHUNK_BYTES,
    )


def _predict_chunk(shared: Broadcast, texts: pa.Array) -> pa.Array:
    models = [LanguageModel(*fields) for fields in shared.value]
    labels, (score, fit, phrase_ratio) = np.full(
        len(texts), UNDETERMINED, object
    ), np.zeros((3, len(texts)))
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if models and has_letters.any():
        letters = extract_letters(texts.filter(has_letters))
        sizes = np.maximum(1, letters.sizes)
        phrase_counts = count_phrases(letters, [model.edges for model in models])
        bits = phrase_counts * [
            model.sample_bytes.bit_length() + _BITS_PER_PHRASE_LENGTH
            for model in models
        ]
        best = bits.argmin(axis=1)
        observed_phrases = phrase_counts[np.arange(len(best)), best]
        expected_phrases = (
            sizes * np.array([model.phrase_rate for model in models])[best]
        )
        margins = (bits - bits.min(axis=1, keepdims=True)) / sizes[:, None]
        labels[has_letters] = np.array([model.lang for model in models], object)[best]
        score[has_letters] = 1 / np.exp2(-margins).sum(axis=1)
        fit[has_letters] = np.maximum(0, 1 - observed_phrases / sizes)
        phrase_ratio[has_letters] = (
            observed_phrases - _PHRASE_ALLOWANCE
        ) / expected_phrases
    columns = {
        "lang_pred": pa.array(labels, pa.string()),
        "score": score,
        "fit": fit,
        "strain": phrase_ratio,
    }
    return pa.record_batch(columns).to_struct_array()
