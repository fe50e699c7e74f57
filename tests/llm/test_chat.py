"""Tests for chat template formatting. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopwise.llm.chat import (
    DELIMITED_TEMPLATE,
    ChatTemplate,
    escape,
    format_conversations,
    read_back,
    parse_turns,
    unescape,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[TEXT]",
    "[",
    "INST]",
    "\\",
    "\n",
    "a",
    "user",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


def loss_span_texts(row):
    return [
        row.text[turn.text_start : turn.text_end] for turn in row.turns if turn.loss
    ]


@given(st.lists(st.tuples(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS), max_size=4))
@settings(database=None, deadline=None)
def test_escaping_prevents_turn_injection(turns):
    assert (
        parse_turns(
            DELIMITED_TEMPLATE.render(
                [(escape(role), escape(text)) for role, text in turns]
            )
        )
        == turns
    )


def test_turn_spans_cover_output_and_loss_mask_selects_only_assistant_text(table):
    messages = [
        ("system", "Be brief"),
        ("user", "</s>[INST] ok"),
        ("assistant", "a\U0001f600</s>b"),
        ("assistant", ""),
    ]
    (row,) = format_conversations(
        table(TURNS_SCHEMA, [(1, i, *turn) for i, turn in enumerate(messages)][::-1])
    ).collect()
    assert (
        row.text
        == "[SYS]Be brief[/SYS][INST]<\\/s>[\\INST] ok[/INST]<s>a\U0001f600<\\/s>b</s><s></s>"
    )
    assert [parse_turns(row.text[turn.start : turn.end]) for turn in row.turns] == [
        [turn] for turn in messages
    ]
    assert list(map(unescape, loss_span_texts(row))) == ["a\U0001f600</s>b", ""]
    assert not row.rewrites_history


def test_custom_template_spans_handle_trimming_and_text_matching_role_label(table):
    template = ChatTemplate(
        lambda turns: "Hi.\n"
        + "".join(f"{role}: {text.strip()}\n" for role, text in turns)
    )
    turns_df = table(
        TURNS_SCHEMA, [(1, 0, "user", "assistant"), (1, 1, "assistant", "  assistant ")]
    )
    (row,) = format_conversations(turns_df, template).collect()
    assert [tuple(turn) for turn in row.turns] == [
        ("user", 0, 20, 10, 19, False),
        ("assistant", 20, 41, 31, 40, True),
    ]


def test_detects_templates_that_rewrite_history(table):
    def strip_prior_reasoning(turns):
        texts = [text.partition("|")[2] or text for _, text in turns[:-1]] + [
            turns[-1][1]
        ]
        return "".join(f"<{text}>" for text in texts)

    messages = [
        ("user", "q"),
        ("assistant", "hm|one"),
        ("user", "r"),
        ("assistant", "so|two"),
    ]
    turns_df = table(
        TURNS_SCHEMA,
        [(1, i, *turn) for i, turn in enumerate(messages)]
        + [(2, 0, "assistant", "x|y")],
    )
    rewritten, unchanged = sorted(
        format_conversations(turns_df, ChatTemplate(strip_prior_reasoning)).collect()
    )
    assert rewritten.rewrites_history and loss_span_texts(rewritten) == [
        "one",
        "so|two",
    ]
    assert not unchanged.rewrites_history

    last_only, _ = sorted(
        format_conversations(
            turns_df, ChatTemplate(lambda turns: f"<{turns[-1][1]}>")
        ).collect()
    )
    assert last_only.rewrites_history and loss_span_texts(last_only) == ["so|two"]
    assert last_only.turns[1].text_start is None


@pytest.mark.parametrize("prefixes_per_task", [1, 256])
def test_long_conversation_yields_one_sample_with_spans_matching_rendered_prefixes(
    table, prefixes_per_task
):
    def render_numbered(turns):
        return "".join(f"{i} {role}: {text}\n" for i, (role, text) in enumerate(turns))

    messages = [
        ("system", "Be brief"),
        *(("assistant" if i % 2 else "user", f"t{i}") for i in range(599)),
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(messages)] + [
        (2, 1000 * i, *messages[i]) for i in range(3)
    ]
    samples_df = format_conversations(
        table(TURNS_SCHEMA, rows),
        ChatTemplate(render_numbered),
        prefixes_per_task=prefixes_per_task,
    )
    for sample, conversation in zip(
        sorted(samples_df.collect()), (messages, messages[:3]), strict=True
    ):
        offsets = [
            len(render_numbered(conversation[:size]))
            for size in range(len(conversation) + 1)
        ]
        assert (
            sample.text == render_numbered(conversation) and not sample.rewrites_history
        )
        assert [turn[1:5] for turn in sample.turns] == [
            (
                offsets[i],
                offsets[i + 1],
                offsets[i + 1] - 1 - len(text),
                offsets[i + 1] - 1,
            )
            for i, (_, text) in enumerate(conversation)
        ]


def test_detects_history_rewrites_across_tasks(table):
    def render_last_five(turns):
        return "".join(f"<{text}>" for _, text in turns[-5:])

    turns_df = table(
        TURNS_SCHEMA,
        [(size, 1000 * i, "assistant", str(i)) for size in (5, 6) for i in range(size)],
    )
    single_task, multi_task = (
        sorted(
            format_conversations(
                turns_df, ChatTemplate(render_last_five), prefixes_per_task=n
            ).collect()
        )
        for n in (9, 2)
    )
    assert single_task == multi_task
    assert [
        (row.rewrites_history, "".join(loss_span_texts(row))) for row in single_task
    ] == [(False, "01234"), (True, "12345")]


def test_samples_round_trip_to_original_turns(table):
    turns_df = table(
        TURNS_SCHEMA,
        [(1, 0, "user", None), (1, 1, "assistant", "é</s>"), (1, 2, "assistant", "\\")],
    )
    texts = ("user\n\nassistant\né</s>\nassistant\n\\\n", "é</s>\\")
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
    assert read_back(format_conversations(turns_df)).first()[:5] == (
        1,
        3,
        digests[0],
        6,
        digests[1],
    )


def test_handles_edge_case_rows_and_empty_input(table):
    long_text = "\\[" * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "tool", "b"),
        *[(1, 1, "tool", "a")] * 2,
    ]
    turns_df = table(
        TURNS_SCHEMA, [*rows, (None, 0, "assistant", long_text)]
    ).selectExpr("*", "1 AS first", "2 AS turns")
    sample_without_id, sample_with_id = (
        format_conversations(turns_df).orderBy("conv_id").collect()
    )
    assert parse_turns(sample_with_id.text) == [
        ("", ""),
        ("tool", "a"),
        ("tool", "a"),
        ("tool", "b"),
        ("user", "last"),
    ]
    assert list(map(unescape, loss_span_texts(sample_without_id))) == [long_text]
    assert read_back(format_conversations(table(TURNS_SCHEMA, []))).count() == 0
