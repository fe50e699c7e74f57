"""Format conversations for training with any chat template, treated as a black box.

The template is called but never inspected. Diffing the output of successive conversation prefixes shows what
each turn appended, and whether the template rewrote earlier output.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from stopwise.llm.texts import map_partition_rows
from stopwise.shipping import register_pickle_by_value
from stopwise.workspace import get_parallelism

register_pickle_by_value(__name__)

Turn = tuple[str, str]
Span = tuple[int, int]

PREFIXES_PER_TASK = 256

_TURN_TYPE = "struct<role: string, start: long, end: long, text_start: long, text_end: long, loss: boolean>"
_RENDERED_SCHEMA = f"conv_id long, first int, text string, turns array<{_TURN_TYPE}>, rewrites_history boolean"
_DIGESTS_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "rewrites_history boolean"
)


class ChatTemplate(NamedTuple):
    """A chat template. ``render`` formats (role, text) pairs as one string, after ``escape`` is applied to both."""

    render: Callable[[Sequence[Turn]], str]
    escape: Callable[[str], str] = str


# Opening and closing control tokens of the built-in template. Other roles are written by name after [ROLE].
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
_ROLE, _TEXT, _END = "[ROLE]", "[TEXT]", "[/TEXT]"
_CONTROL_TOKEN_PATTERN = "|".join(
    map(
        re.escape,
        [
            *(token for pair in _ROLE_DELIMITERS.values() for token in pair),
            _ROLE,
            _TEXT,
            _END,
        ],
    )
)


def escape(text: str) -> str:
    """Double each backslash, and escape each control token by inserting a backslash after its first character."""
    return re.sub(
        rf"\\|{_CONTROL_TOKEN_PATTERN}",
        lambda match: f"{match[0][0]}\\{match[0][1:]}",
        text,
    )


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"\\(.)", r"\1", text)


def _render_delimited(turns: Sequence[Turn]) -> str:
    parts = []
    for role, text in turns:
        opening, closing = _ROLE_DELIMITERS.get(role) or (f"{_ROLE}{role}{_TEXT}", _END)
        parts += (opening, text, closing)
    return "".join(parts)


DELIMITED_TEMPLATE = ChatTemplate(_render_delimited, escape)


def parse_turns(formatted: str) -> list[Turn]:
    """Parse text rendered with ``DELIMITED_TEMPLATE`` back into its original turns."""
    role_by_token = {opening: role for role, (opening, _) in _ROLE_DELIMITERS.items()}
    parts = re.split(f"({_CONTROL_TOKEN_PATTERN})", formatted)
    return [
        (role_by_token.get(token) or unescape(preceding_text), unescape(text))
        for preceding_text, token, text in zip(
            parts[0::2], parts[1::2], parts[2::2], strict=False
        )
        if token in role_by_token or token == _TEXT
    ]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DELIMITED_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    prefixes_per_task: int = PREFIXES_PER_TASK,
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows as one sample per conversation, with character spans for each turn.

    Returns conv_id, text, turns and rewrites_history. Each element of ``turns`` holds the role, the span the turn
    appended (start, end), the span of its text (text_start, text_end), and whether that text counts towards the loss.
    Spans are zero-based code point offsets, end exclusive. If the template later rewrites a turn's output, both
    spans point to the turn's text in the final output. They are null if the template omits the text.

    Every prefix is rendered from the first turn, so the cost is quadratic in the number of turns. A conversation,
    like its rendered sample, must fit in a single task. The prefixes of long conversations are distributed across
    tasks in chunks of ``prefixes_per_task``; the chunk size does not affect the result.

    Turns are ordered by turn number (nulls last), then role and text. A null role or text is treated as an empty
    string, duplicate rows are kept, and rows with a null conv_id form one conversation. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    message_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    sorted_turns = sort_array(
        collect_list(struct(isnull("turn").alias("unnumbered"), "turn", *message_cols))
    )
    conversations = turns.groupBy(col("conv_id").cast("long").alias("conv_id")).agg(
        sorted_turns.alias("said")
    )

    def render_partition(chunks: Iterable[dict]) -> Iterator[dict]:
        for chunk in chunks:
            messages = [(turn["role"], turn["text"]) for turn in chunk.pop("said")]
            indices = range(len(messages))[chunk["first"] :][:prefixes_per_task]
            yield chunk | _render_with_spans(messages, indices, template, loss_roles)

    is_long = size("said") > prefixes_per_task
    short_samples = map_partition_rows(
        conversations.filter(~is_long).withColumn("first", lit(0)),
        render_partition,
        _RENDERED_SCHEMA,
    ).drop("first")
    chunk_starts = sequence(lit(0), size("said") - 1, lit(prefixes_per_task))
    chunks_df = conversations.filter(is_long).withColumn("first", explode(chunk_starts))
    rendered_chunks = map_partition_rows(
        chunks_df.repartition(get_parallelism(turns.sparkSession), "conv_id", "first"),
        render_partition,
        _RENDERED_SCHEMA,
    )
    long_samples = rendered_chunks.groupBy("conv_id").agg(
        F.max("text"),
        flatten(sort_array(collect_list(struct("first", "turns")))["turns"]),
        bool_or("rewrites_history"),
    )
    return short_samples.union(long_samples)


def read_back(formatted: DataFrame) -> DataFrame:
    """Checksum each ``DELIMITED_TEMPLATE`` sample from its text and spans alone, for validation against the source.

    Returns n_turns and turns_sha256 (over every role and text, each newline-terminated), loss_chars and loss_sha256
    (over the unescaped texts that count towards the loss), formatted_chars and rewrites_history. Empty input
    returns an empty DataFrame.
    """

    def compute_digests(samples: Iterable[dict]) -> Iterator[dict]:
        for sample in samples:
            text, spans = sample.pop("text"), sample.pop("turns")
            serialized_turns = [
                f"{role}\n{content}\n" for role, content in parse_turns(text)
            ]
            loss_text = "".join(
                unescape(text[span["text_start"] : span["text_end"]])
                for span in spans
                if span["loss"]
            )
            yield sample | {
                "n_turns": len(serialized_turns),
                "turns_sha256": hashlib.sha256(
                    "".join(serialized_turns).encode()
                ).hexdigest(),
                "loss_chars": len(loss_text),
                "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
                "formatted_chars": len(text),
            }

    return map_partition_rows(formatted, compute_digests, _DIGESTS_SCHEMA)


def _render_with_spans(
    turns: list[Turn], indices: range, template: ChatTemplate, loss_roles: Sequence[str]
) -> dict:
    """Compute spans for the turns at ``indices``. Only a conversation's first chunk includes the rendered text."""
    escaped = [(template.escape(role), template.escape(text)) for role, text in turns]
    final_output = template.render(escaped)
    output = template.render(escaped[: indices.start]) if indices.start else ""
    turn_spans = []
    rewrites_history = False
    for index in indices:
        prefix = escaped[: index + 1]
        previous, output = output, template.render(prefix)
        is_append_only = output.startswith(previous)
        rewrites_history |= not is_append_only
        if is_append_only and final_output.startswith(output):
            spans = (
                len(previous),
                len(output),
                *_find_text_span(template, prefix, index, output),
            )
        else:
            spans = 2 * _find_text_span(template, escaped, index, final_output)
        role = turns[index][0]
        turn_spans.append((role, *spans, role in loss_roles and None not in spans))
    return {
        "text": None if indices.start else final_output,
        "turns": turn_spans,
        "rewrites_history": rewrites_history,
    }


def _find_text_span(
    template: ChatTemplate, turns: list[Turn], index: int, output: str
) -> Span | tuple[None, None]:
    """Find a turn's text span in ``output`` by substituting probe texts and matching the common prefix and suffix."""
    output_a, output_b = (
        template.render([*turns[:index], (turns[index][0], probe), *turns[index + 1 :]])
        for probe in "ab"
    )
    if output_a == output_b:
        return None, None
    start = _longest_matching_length(
        lambda n: output_a.startswith(output_b[:n]) and output.startswith(output_b[:n]),
        len(output_b),
    )
    max_suffix_len = min(len(output_b), len(output)) - start
    suffix_len = _longest_matching_length(
        lambda n: output_a.endswith(output_b[-n:]) and output.endswith(output_b[-n:]),
        max_suffix_len,
    )
    return start, len(output) - suffix_len


def _longest_matching_length(predicate: Callable[[int], bool], limit: int) -> int:
    """Binary search for the largest length up to ``limit`` that satisfies ``predicate``.

    Assumes that if a length satisfies the predicate, all smaller lengths do too.
    """
    low, high = 0, limit
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if predicate(middle) else (low, middle - 1)
    return low
