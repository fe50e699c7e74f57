"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stopwise.llm.texts import (
    PRESERVE_CASE,
    SPACE,
    RaggedArray,
    sizes_to_offsets,
    space_delimited_words,
    word_array,
)
from stopwise.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_REMEMBERED_WORDS = 1_500_000
_WORDS_PER_CALL = 256
# Delimits words encoded in a single call, so that the token ids can be split by word afterwards.
_WORD_SEPARATOR = "\x7f"
_SPACING_PROBE = (
    f" It's  12\tSmall, words\r\n\n(caf\u00e9) \u0301x {_WORD_SEPARATOR} end. "
)


def default_tokenizer_path() -> str:
    """Return the path of the word-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Encoder:
    """Caching wrapper that produces exactly the tokenizer's ids, without special tokens.

    Most words in a corpus repeat. If the tokenizer ignores whitespace and case, so that a text's ids are the
    concatenation of its words' ids, each word is encoded once and cached. Otherwise, texts are encoded whole.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_list(pa.int32()))
        self._divider = self._encode_each([_WORD_SEPARATOR]).values
        probe_words = (
            _words(pa.array([_SPACING_PROBE])).values.cast("string").to_pylist()
        )
        encoded_text = self._encode_each([_SPACING_PROBE])
        encoded_words = self._encode_each(probe_words)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        all_bracketed = all(
            re.fullmatch(r"[<\[]\S*[>\]]", content) for content in added_tokens
        )
        self._by_words = (
            all_bracketed
            and len(self._divider) == 1
            and np.array_equal(encoded_text.values, encoded_words.values)
        )

    @property
    def greatest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self._by_words:
            return self._encode_each(texts.to_pylist())
        words = _words(texts)
        dict_encoded = words.values.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return RaggedArray(ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words. The cache stops growing when full; by then it holds the common words."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    self._encode_words(batch.cast("string").to_pylist())
                    for batch in batches
                ),
            ]
        )
        if len(ids) <= MAX_REMEMBERED_WORDS:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.Array:
        joined_ids = self._encode_each(
            [f"{_WORD_SEPARATOR} ".join([*words, ""])]
        ).values
        word_ends = np.flatnonzero(joined_ids == self._divider[0])
        if len(word_ends) == len(words):
            encoded = RaggedArray(
                np.delete(joined_ids, word_ends),
                np.concatenate([[0], word_ends - np.arange(len(word_ends))]),
            )
        else:
            encoded = self._encode_each(words)
        return pa.LargeListArray.from_arrays(encoded.offsets, encoded.values)

    def _encode_each(self, texts: list[str]) -> RaggedArray:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return RaggedArray(
            np.fromiter(chain.from_iterable(ids), np.int32),
            sizes_to_offsets([len(seq) for seq in ids]),
        )


def _words(texts: pa.Array) -> RaggedArray:
    """Split into words, reducing variants by lowercasing initial capitals and detaching trailing commas and periods."""
    data, offsets = space_delimited_words(texts, PRESERVE_CASE)
    is_lower = (data >= ord("a")) & (data <= ord("z"))
    is_space = data == SPACE
    inner = data[1:-1]
    inner[
        np.flatnonzero(
            is_space[:-2] & (inner >= ord("A")) & (inner <= ord("Z")) & is_lower[2:]
        )
    ] += ord("a") - ord("A")
    punct_indices = 1 + np.flatnonzero(
        is_lower[:-2] & ((inner == ord(",")) | (inner == ord("."))) & is_space[2:]
    )
    return word_array(
        RaggedArray(
            np.insert(data, punct_indices, SPACE),
            offsets + np.searchsorted(punct_indices, offsets),
        )
    )
