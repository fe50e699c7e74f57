"""Tests for conversation repair. All conversations are synthetic and intentionally malformed."""

import hashlib
import random
from itertools import product

from pyspark.sql.functions import col, format_string, least, lit, when

from stopwise.llm.conversation_repair import repair_conversations, transcript_digests
from stopwise.llm.repair_automaton import (
    ROLE_INITIALS,
    SYMBOLS_BY_FAULT,
    EditCosts,
    SuffixGraph,
)
from tests.llm.plain_repair import min_cost_repair, reference_report

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLE_AND_FAULT_BY_SYMBOL = {
    symbol: (ROLE_INITIALS[i], fault)
    for fault, symbols in SYMBOLS_BY_FAULT.items()
    for i, symbol in enumerate(symbols)
}


def collect_by_conversation(repairs):
    messages_by_id = {row.conv_id: [] for row in repairs.report.collect()}
    for row in repairs.turns.orderBy("turn").collect():
        assert row.turn == len(messages_by_id[row.conv_id])
        messages_by_id[row.conv_id].append((row.role, row.text))
    return {
        row.conv_id: (row[1:], messages_by_id[row.conv_id])
        for row in repairs.report.collect()
    }


def test_suffix_graph_reuses_shared_suffixes_and_matches_brute_force():
    signatures = [
        "".join(symbols)
        for size in range(5)
        for symbols in product("suaxUA5", repeat=size)
    ]
    graph = SuffixGraph(EditCosts())
    for signature in sorted(signatures, key=lambda sig: sig[::-1]):
        messages = [(ROLE_AND_FAULT_BY_SYMBOL[symbol][0], "") for symbol in signature]
        faults = [ROLE_AND_FAULT_BY_SYMBOL[symbol][1] for symbol in signature]
        assert graph.solve(signature) == min_cost_repair(messages, faults)[:2]
    assert graph.nodes_made == len(signatures) - 1


def test_edit_costs_determine_edit_sequence():
    assert SuffixGraph(EditCosts()).solve("uu") == (2, "KR")
    assert SuffixGraph(EditCosts(rerole=9)).solve("uu") == (4, "KIKI")
    assert SuffixGraph(EditCosts(rerole=9, insert=9)).solve("uu") == (6, "DD")


def test_repair_matches_hand_computed_example(table):
    rows = [
        (0, "system", "Be ki"),
        (1, "user", "Hi."),
        (1, "user", "Hi."),
        (4, "user", "Hello!\n"),
        (5, "user", " "),
    ]
    repairs = repair_conversations(
        table(TURNS_SCHEMA, [(7, *row) for row in [*rows, (6, "user", "Bye.")]])
    )
    # KKDRDKI also costs 11, but ties are broken lexicographically.
    assert tuple(repairs.report.first()) == (7, 2, 1, 1, 1, 4, 11, "KKDIKDR")
    assert [row[2:] for row in sorted(repairs.turns.collect())] == [
        ("system", "Be ki", "K", 0),
        ("user", "Hi.", "K", 1),
        ("assistant", "", "I", None),
        ("user", "Hello!\n", "K", 4),
        ("assistant", "Bye.", "R", 6),
    ]
    transcript = b"system:Be ki\nuser:Hi.\nassistant:\nuser:Hello!\n\nassistant:Bye."
    assert (
        transcript_digests(repairs.turns).first().sha256
        == hashlib.sha256(transcript).hexdigest()
    )


def test_edge_case_rows_match_brute_force(table):
    rng = random.Random(1)
    roles = ["user", "assistant"] * 3 + ["system", "tool", "User", "agent", "", None]
    texts = [
        "a.",
        "b!",
        "c? \n",
        "d",
        "e. ",
        "\U0001f600.",
        "f.",
        "g.",
        "",
        "\t\v",
        None,
    ]
    turn_numbers = [None, -3, *range(7)]
    conversations = {
        conv_id: [
            tuple(map(rng.choice, (turn_numbers, roles, texts)))
            for _ in range(rng.randint(1, 7))
        ]
        for conv_id in [None, *range(200)]
    }
    conversations[-1] = [
        (0, "user", "long " * 400_000 + "."),
        (1, "assistant", " " * 400_000),
    ]
    turns_df = table(
        TURNS_SCHEMA,
        [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows],
    )
    actual = collect_by_conversation(
        repair_conversations(
            turns_df.selectExpr("*", "1 AS saying", "2 AS audit", "3 AS position")
        )
    )
    assert actual == {
        conv_id: reference_report(rows) for conv_id, rows in conversations.items()
    }


def test_repairs_long_conversation_as_single_sequence(spark):
    role = when(col("id") % 2 == 0, "assistant").otherwise("user")
    turns_df = spark.range(30_000).select(
        lit(1), "id", role, format_string("%d.", least("id", lit(29_990)))
    )
    repairs = repair_conversations(turns_df.toDF("conv_id", "turn", "role", "text"))
    assert repairs.report.first()[1:] == (
        0,
        0,
        8,
        0,
        0,
        28,
        "I" + "K" * 29_992 + "D" * 8 + "I",
    )
    assert repairs.turns.filter("turn = original_turn + 1").count() == 29_992


def test_handles_empty_input(table):
    repairs = repair_conversations(table(TURNS_SCHEMA, []))
    assert repairs.report.count() == transcript_digests(repairs.turns).count() == 0
