import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stopwise.llm import tokens
from stopwise.llm.packing import (
    AttentionCost,
    balance_sequences,
    pack_documents,
    assemble_sequences,
)
from stopwise.llm.queries import packed_pieces
from stopwise.llm.tokens import Encoder, default_tokenizer_path
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    read_parquet_rows,
)

COST = AttentionCost(1, 0.5)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 900)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = Encoder(tokenizer.to_str())
    rng = random.Random(1)
    fragments = [
        *"  \n\t\x0b\x0c\x1c\x00\x7f\x85\u00a0\u0301Σİe1.'s\U0001f600",
        "The",
        "<|endoftext|>",
    ]
    fragments += ["e, ", "s. ", " Ab", " J\u030c", "<|Endoftext|>"]
    for _ in range(8):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(150)
        ]
        actual = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in np.split(actual.values, actual.offsets[1:-1])
        ] == expected
        fragments = [fragment for fragment in fragments if fragment != "\x7f"]


@given(st.lists(st.integers(1, 16), max_size=40))
@settings(database=None, deadline=None)
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    lengths.sort(reverse=True)
    n_sequences = math.ceil(sum(lengths) / 16)
    used = [0] * n_sequences
    costs = [0.0] * n_sequences
    assigned = [0] * len(lengths)
    for item, start, length, sequence, offset in balance_sequences(lengths, 16, COST):
        remaining = lengths[item] - start
        candidates = [i for i in range(n_sequences) if used[i] + remaining <= 16]
        assert (start, offset) == (assigned[item], used[sequence])
        if candidates:
            assert (sequence, length) == (
                min(candidates, key=costs.__getitem__),
                remaining,
            )
        else:
            assert (offset, offset + length) == (min(used), 16)
        used[sequence] += length
        costs[sequence] += COST(length)
        assigned[item] += length
    assert assigned == lengths


def test_balanced_packing_has_lower_cost_variance_than_sequential_packing():
    rng = random.Random(2)
    lengths = [min(400, 1 + int(rng.expovariate(1 / 80))) for _ in range(2000)]
    balanced_costs = defaultdict(float)
    sequential_costs = defaultdict(float)
    offset = 0
    for placement in balance_sequences(sorted(lengths, reverse=True), 1024, COST):
        balanced_costs[placement.sequence] += COST(placement.length)
    for length in lengths:
        sequential_costs[offset // 1024] += COST(length)
        offset += length
    assert np.std(list(balanced_costs.values())) < 0.5 * np.std(
        list(sequential_costs.values())
    )


def test_edge_case_rows_round_trip_regardless_of_partitioning(table, encode):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "tied", "tied", random_text(20_000, 1)]))
    rows = [*texts.items(), (6, "tied"), (None, "nameless")]
    documents = table(DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", "1 AS shard", "2 AS length"
    )
    packed = pack_documents(documents, capacity=64, shard_bytes=50_000)
    pieces = sorted(packed.collect())
    ids_by_doc = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(ids_by_doc[piece.doc_id])
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids_by_doc == {doc_id: encode(text) for doc_id, text in texts.items()}
    assert (
        max(sequence_lengths(pieces)) == 64
        and sum(64 - length for length in sequence_lengths(pieces)) < 4 * 64
    )
    assert (
        sorted(
            pack_documents(
                documents.repartition(3), capacity=64, shard_bytes=50_000
            ).collect()
        )
        == pieces
    )

    pieces_by_position = {(piece.sequence_id, piece.offset): piece for piece in pieces}
    for sequence in assemble_sequences(packed).collect():
        assert sequence.ids == b"".join(
            pieces_by_position[sequence.sequence_id, offset].ids
            for offset in sequence.offsets
        )
        assert len(sequence.ids) == 4 * sequence.length
    assert pack_documents(table(DOCUMENTS_SCHEMA, [])).count() == 0


def test_query_packs_every_token_once_with_minimal_padding(spark, small_dir, encode):
    ids_by_doc = {
        row["doc_id"]: np.array(encode(row["text"]), "<u4")
        for row in read_parquet_rows(small_dir, "documents")
    }
    pieces = sorted(packed_pieces(spark, small_dir).collect())
    packed_counts = defaultdict(int)
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths(pieces)) <= 4096
    assert len(sequence_lengths(pieces)) == math.ceil(
        sum(packed_counts.values()) / 4096
    )
