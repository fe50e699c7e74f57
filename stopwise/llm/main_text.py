"""Main text extraction from web pages by maximum-scoring subsequence (Pasternack and Roth, 2009).

Words score positive and tags negative, with weights learned from labelled pages: a word's score is the content
rate of its kind, and a tag's penalty is proportional to the non-content rate of its kind. A single linear scan
then finds the token span with the highest total. Pages are never shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit

from stopwise.llm.html_tokens import BLOCK_TAGS, TokenContext, Token, tokenize_html
from stopwise.llm.texts import map_text_chunks, map_partition_rows
from stopwise.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# A token's features, from most general to most specific. The lists of known tags bound the number of kinds.
TokenKind = tuple[str, ...]

# A token's zone: inside the page's declared content element, outside it, or on a page without one.
_DECLARED = "declared"
_BESIDE = "beside"
_UNDECLARED = "undeclared"
# Prior content rate for each top-level kind. "Furniture" means boilerplate.
_PRIORS = {
    "word": 0.9,
    "furniture word": 0.001,
    "tag declared": 0.99,
    "tag beside": 0.01,
    "tag undeclared": 0.5,
}
_LANDMARK_TAGS = frozenset("article aside footer header main nav".split())
_WHITESPACE_PATTERN = re.compile(r"[\t-\r][ \t-\r]*| [ \t-\r]+")


class TokenWeights(NamedTuple):
    """The content rate of each observed token kind, and the penalty (in words) for a tag with a rate of zero."""

    shares: dict[TokenKind, float]
    tag_cost: float = 3.25

    def share(self, kind: TokenKind) -> float:
        """Return the content rate of the longest observed prefix of ``kind``, falling back to the prior."""
        for prefix_len in range(len(kind), 0, -1):
            if kind[:prefix_len] in self.shares:
                return self.shares[kind[:prefix_len]]
        return _PRIORS[kind[0]]

    def scores(self, tokens: Sequence[Token]) -> list[float]:
        """Score each token of a page. Text tokens are weighted by word count."""
        return [
            (
                (self.share(kind) - 1) * self.tag_cost
                if token.tag
                else self.share(kind) * _word_count(token.text)
            )
            for token, kind in zip(tokens, _classify_tokens(tokens), strict=True)
        ]


def fit_token_weights(pages: DataFrame, label_col: str | None = None) -> TokenWeights:
    """Estimate the content rate of each token kind from the ``html`` of all labelled pages.

    ``label_col`` holds each page's main text, one block per line. If omitted, labels come from the markup: content
    is the ``article`` element, falling back to ``main``, minus boilerplate. Each page is counted a second time
    with its semantic markup stripped, to learn weights for pages that have none.

    Pages with no HTML, label or content are skipped, and duplicates are counted each time. With no labelled pages,
    the priors apply. Only per-kind totals are collected to the driver.
    """
    labelled = pages.select(
        "html",
        (col(label_col) if label_col else lit(None)).cast("string").alias("label"),
    )
    if label_col:
        labelled = labelled.dropna()
    counts = map_partition_rows(
        labelled, _count_token_kinds, "kind array<string>, content long, total long"
    )
    weights = TokenWeights({})
    # Each kind is smoothed towards its prefix's rate, so sort to process prefixes first.
    for kind, content_count, total in sorted(
        counts.groupBy("kind").sum("content", "total").collect()
    ):
        weights.shares[tuple(kind)] = (content_count + weights.share(tuple(kind))) / (
            total + 1
        )
    return weights


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Apply ``extract_page_text`` to each row's full ``html``, adding ``text`` and ``n_chars`` (in code points).

    Pages that are null, empty or have no content yield an empty string. Time and memory are linear in page size.
    All rows are preserved, including duplicates, and existing output columns are overwritten. Empty input
    produces empty output.
    """

    def extract_chunk(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, weights) for html in pages.to_pylist()],
            pa.string(),
        )

    extracted = pages.withColumn(
        "text", map_text_chunks(extract_chunk, "string", "html")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str, weights: TokenWeights) -> str:
    """Return the text blocks that overlap the highest-scoring token span, one per line, without boilerplate.

    Character references are decoded, and runs of ASCII whitespace collapse to one space. ``br`` ends a block.
    """
    tokens = tokenize_html(html)
    span = find_max_subarray(weights.scores(tokens))
    overlapping = (
        block
        for block in _group_text_blocks(tokens)
        if block[0] < span.stop and block[-1] >= span.start
    )
    lines = (
        _join_text_runs(tokens[i] for i in block if not tokens[i].setting.furniture)
        for block in overlapping
    )
    return "\n".join(line for line in lines if line.strip())


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the index range of the maximum-sum subarray: the earliest on ties, or empty if no score is positive."""
    best_span = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = range(start, i + 1)
            best_sum = running_sum
    return best_span


def _group_text_blocks(tokens: Sequence[Token]) -> list[list[int]]:
    """Group the indices of text tokens into blocks, splitting at block-level tags."""
    blocks: list[list[int]] = [[]]
    for i, token in enumerate(tokens):
        if not token.tag:
            blocks[-1].append(i)
        elif token.tag in BLOCK_TAGS and blocks[-1]:
            blocks.append([])
    return [block for block in blocks if block]


def _join_text_runs(runs: Iterable[Token]) -> str:
    return _WHITESPACE_PATTERN.sub(" ", "".join(run.text for run in runs)).strip(" ")


def _word_count(text: str) -> int:
    """Count words, with a minimum of one per 16 bytes to handle scripts written without spaces."""
    return max(len(text.split()), len(text.strip().encode()) // 16)


def _assign_token_zones(tokens: Sequence[Token]) -> list[str]:
    text_contexts = {
        token.setting
        for token in tokens
        if not token.setting.furniture and token.text.strip()
    }
    if any(context.in_article for context in text_contexts):
        return [_DECLARED if token.setting.in_article else _BESIDE for token in tokens]
    if any(context.in_main for context in text_contexts):
        return [_DECLARED if token.setting.in_main else _BESIDE for token in tokens]
    return [_UNDECLARED] * len(tokens)


def _classify_tokens(tokens: Sequence[Token]) -> Iterator[TokenKind]:
    for (tag, _, context), zone in zip(
        tokens, _assign_token_zones(tokens), strict=True
    ):
        if tag:
            yield f"tag {zone}", (
                "furniture" if context.furniture else "plain"
            ), context.block, tag
        else:
            word_kind = "furniture word" if context.furniture else "word"
            yield word_kind, zone, (
                "linked" if context.linked else "plain"
            ), context.block


def _count_token_kinds(pages: Iterable[dict]) -> Iterator[dict]:
    counts: Counter[tuple[TokenKind, bool]] = Counter()
    for page in pages:
        tokens = tokenize_html(page["html"] or "")
        content_indices = _find_content_indices(tokens, page["label"])
        if not content_indices:
            continue
        first, last = min(content_indices), max(content_indices)
        content_mask = [
            first <= i <= last if token.tag else i in content_indices
            for i, token in enumerate(tokens)
        ]
        sizes = [1 if token.tag else _word_count(token.text) for token in tokens]
        for variant in (tokens, _strip_semantic_markup(tokens)):
            for kind, is_content, size in zip(
                _classify_tokens(variant), content_mask, sizes, strict=True
            ):
                counts[kind, is_content] += size
    for (kind, is_content), count in counts.items():
        for size in range(1, len(kind) + 1):
            yield {"kind": kind[:size], "content": count * is_content, "total": count}


def _find_content_indices(tokens: Sequence[Token], label: str | None) -> set[int]:
    """Return content token indices from the blocks matching ``label``, or from the markup if there is no label."""
    if label is None:
        indices = [
            i for i, zone in enumerate(_assign_token_zones(tokens)) if zone == _DECLARED
        ]
    else:
        lines = set(label.split("\n")) - {""}
        indices = [
            i
            for block in _group_text_blocks(tokens)
            if _join_text_runs(tokens[i] for i in block) in lines
            for i in block
        ]
    return {i for i in indices if not tokens[i].setting.furniture}


def _strip_semantic_markup(tokens: Sequence[Token]) -> list[Token]:
    """Replace landmark tags with plain ``div`` tags and clear the content and boilerplate flags."""

    def normalize_tag(tag: str) -> str:
        return "div" if tag in _LANDMARK_TAGS else tag

    stripped = {
        context: TokenContext(context.linked, block=normalize_tag(context.block))
        for context in {token.setting for token in tokens}
    }
    return [
        Token(normalize_tag(tag), text, stripped[context])
        for tag, text, context in tokens
    ]
