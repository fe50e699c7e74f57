"""Finds and redacts secrets in text, using only DataFrame operations.

Strong matches are always reported. A user name, short password or host is inconclusive on its own, so these weak
candidates are reported only when the other part of the credential is nearby in the same scope.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    encode,
    explode,
    flatten,
    floor,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from stopwise.functions.columns import with_columns_no_pushdown
from stopwise.llm.tables import deduplicate_by_id, filter_by_ids, exclude_ids
from stopwise.workspace import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
SCOPE_BREAK = "scope break"


class Pattern(NamedTuple):
    """A detection rule. Group 1 of ``regex`` captures the span and must end where the match ends.

    Spans that do not match the ``check`` regex are dropped. ``hints`` is a substring prefilter: a text that
    contains none of them cannot match and is skipped.
    """

    kind: str
    role: str
    regex: str
    check: str = ""
    hints: tuple[str, ...] = ("",)


_ASSIGNMENT_REGEX = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_HOST_REGEX = r"([A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{1,5})?)"

STRONG_PATTERNS = (
    Pattern(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_REGEX}([A-Za-z0-9+/_.=-]+)",
        check=".{6}",
        hints=_ASSIGNMENT_OPERATORS,
    ),
    Pattern("access", IDENTIFIER, r"(AKIA[A-Z0-9]{16,})", hints=("AKIA",)),
    Pattern("hex", SECRET, r"([0-9a-f]{24,})"),
)
WEAK_PATTERNS = (
    Pattern(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:(?:user|account)(?:_?name|_?s?id)?|login|uid|(?:client|key)_?id){_ASSIGNMENT_REGEX}([\w.@-]{{2,}})",
        hints=_ASSIGNMENT_OPERATORS,
    ),
    Pattern("account", IDENTIFIER, r"://([^\s:/@]++)(?=:[^\s/@]++@)", hints=("://",)),
    Pattern(
        "passphrase",
        SECRET,
        rf"""(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd?|pin|secret|(?:secret|access)_?key){_ASSIGNMENT_REGEX}([^\s"',;]{{4,}})""",
        hints=_ASSIGNMENT_OPERATORS,
    ),
    Pattern("passphrase", SECRET, r"://[^\s:/@]*+:([^\s/@]++)(?=@)", hints=("://",)),
    Pattern(
        "blob",
        SECRET,
        r"(?<![\w+/.-])([\w+/-]{32,}={0,2})",
        r"^(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9])",
    ),
    Pattern("endpoint", ENDPOINT, rf"://(?:[^\s/@]++@)?{_HOST_REGEX}", hints=("://",)),
    Pattern(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_REGEX}(?!\w+://){_HOST_REGEX}",
        hints=_ASSIGNMENT_OPERATORS,
    ),
)
# A blank line or a config section header starts a new scope.
_SCOPE_BREAK_PATTERN = Pattern(
    "break", SCOPE_BREAK, r"(\n)(?=[ \t\r]*+\n|\[[^\[\]\n]++\][ \t\r]*+\n)"
)
_PATTERNS = (*STRONG_PATTERNS, *WEAK_PATTERNS, _SCOPE_BREAK_PATTERN)


def find_secrets(documents: DataFrame, reach: int = 256) -> DataFrame:
    """Find secrets in documents (doc_id, text), returning doc_id and ``spans`` for each.

    Each span is a struct of (kind, start, end, role, strong, linked, match_start). Offsets are zero-based code
    points, end exclusive. Spans are sorted by start, then by pattern order. The span of an assignment covers
    its value, while ``match_start`` is the start of the full match, including the name. Each pattern's matches
    are leftmost and non-overlapping.

    A secret is ``linked`` if an identifier or endpoint is within ``reach`` code points in the same scope, and
    vice versa. Weak candidates are reported only if they are linked and not covered by a strong span.

    Null or empty text has no spans. A single task scans each text and collects its spans, however long it is.
    IDs are handled by ``deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
    """
    deduplicated = deduplicate_by_id(documents.select("doc_id", "text"))
    doc_spans = deduplicated.select("doc_id").join(
        _find_spans(deduplicated, reach), "doc_id", "left"
    )
    return doc_spans.withColumn("spans", coalesce("spans", array()))


def redact_secrets(
    documents: DataFrame, placeholder: str = "<REDACTED>", reach: int = 256
) -> DataFrame:
    """Replace the spans from ``find_secrets`` with ``placeholder``, merging overlapping or adjacent spans.

    Other columns and documents without secrets are unchanged.
    """
    deduplicated = deduplicate_by_id(documents)
    spans = materialize(
        _find_spans(deduplicated.select("doc_id", "text"), reach), "secret-spans"
    )
    affected = filter_by_ids(deduplicated, spans.select("doc_id")).select(
        "doc_id", struct("*").alias("row")
    )
    redacted_text = array_join(
        _slice_text(col("row.text"), col("stretches")), placeholder
    )
    with_ranges = affected.join(_unredacted_ranges(spans), "doc_id")
    redacted = with_ranges.select(
        col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")
    return exclude_ids(deduplicated, spans.select("doc_id")).union(redacted)


def _find_spans(documents: DataFrame, reach: int) -> DataFrame:
    """Return doc_id and spans for documents with at least one span."""
    parts = _with_linked_flag(materialize(_parts(documents), "credential-parts"), reach)
    fields = ("kind", "start", "end", "role", "strong", "linked", "match_start")
    sorted_spans = sort_array(
        collect_list(struct("start", "pattern", struct(*fields).alias("span")))
    )
    return (
        parts.filter(col("strong") | col("linked"))
        .groupBy("doc_id")
        .agg(sorted_spans["span"].alias("spans"))
    )


def _parts(documents: DataFrame) -> DataFrame:
    """Return the matches that pass their pattern's check, with offsets and scope. Only matches are shuffled."""
    doc_window = Window.partitionBy("doc_id")
    pattern_window = Window.partitionBy("doc_id", "pattern").orderBy("number")
    running_window = doc_window.orderBy("start", "pattern").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def get_pattern_field(name: str) -> Column:
        return lit([getattr(pattern, name) for pattern in _PATTERNS])[
            col("pattern")
        ].alias(name)

    with_offsets = (
        _matches(documents)
        .repartition("doc_id")
        .withColumn("end", F.sum("advance").over(pattern_window))
        .filter("valid")
        .select(
            "doc_id",
            "pattern",
            get_pattern_field("kind"),
            get_pattern_field("role"),
            (col("pattern") < len(STRONG_PATTERNS)).alias("strong"),
            (col("end") - col("length")).alias("start"),
            "end",
            (col("end") - col("match_length")).alias("match_start"),
        )
    )
    with_scope = with_offsets.withColumns(
        {
            "scope": count_if(col("role") == SCOPE_BREAK).over(running_window),
            "covered": F.max(when(col("strong"), col("end")).otherwise(0)).over(
                running_window
            )
            >= col("end"),
        }
    )
    return with_scope.filter(
        (col("role") != SCOPE_BREAK) & (col("strong") | ~col("covered"))
    ).drop("covered")


def _matches(documents: DataFrame) -> DataFrame:
    """Return one row per match. ``advance`` is its end offset relative to the end of the pattern's previous match."""
    text = col("text")

    def has_match(pattern: Pattern) -> Column:
        return reduce(or_, map(text.contains, pattern.hints)) & text.rlike(
            pattern.regex
        )

    flags = {
        f"has_{index}": has_match(pattern)
        for index, pattern in enumerate((*STRONG_PATTERNS, *WEAK_PATTERNS))
    }
    flag_cols = [col(name) for name in flags]
    flagged = with_columns_no_pushdown(documents, **flags).filter(
        reduce(or_, flag_cols)
    )

    def extract_matches(
        pattern_index: int, pattern: Pattern, condition: Column
    ) -> Column:
        regex = lit(pattern.regex)
        segments = arrays_zip(
            split(text, pattern.regex).alias("gap"),
            regexp_extract_all(text, regex, 0).alias("match"),
            regexp_extract_all(text, regex, 1).alias("span"),
        )
        match_structs = transform(
            segments,
            lambda segment, match_index: struct(
                lit(pattern_index).alias("pattern"),
                match_index.alias("number"),
                (length(segment["gap"]) + length(segment["match"])).alias("advance"),
                length(segment["span"]).alias("length"),
                length(segment["match"]).alias("match_length"),
                segment["span"].rlike(pattern.check).alias("valid"),
            ),
        )
        return when(condition, match_structs).otherwise(array())

    match_arrays = [
        extract_matches(index, _PATTERNS[index], flag)
        for index, flag in enumerate([*flag_cols, lit(True)])
    ]
    return flagged.select("doc_id", inline(concat(*match_arrays))).filter(
        col("advance").isNotNull()
    )


def _with_linked_flag(parts: DataFrame, reach: int) -> DataFrame:
    """Add ``linked`` using a binned range join, which avoids a cross join of all credential parts in a scope.

    Each bin keeps only the minimum start and maximum end, separately for secrets and for other parts. The result
    is exact: a part's search range is wider than a bin, so it cannot fall between two parts in the same bin.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return explode(
            sequence(floor(start / (reach + 1)), floor(end / (reach + 1)))
        ).alias("cell")

    start = col("start")
    end = col("end")
    is_secret = col("role") == SECRET
    join_keys = ["doc_id", "scope", "side", "cell"]
    bin_bounds = (
        parts.select(
            "doc_id",
            "scope",
            is_secret.alias("side"),
            explode_bins(start, end),
            start,
            end,
        )
        .groupBy(join_keys)
        .agg(F.min(start).alias("first"), F.max(end).alias("last"))
    )
    probes = parts.select(
        "*", (~is_secret).alias("side"), explode_bins(start - reach, end + reach)
    )
    in_range = (col("first") <= end + reach) & (col("last") >= start - reach)
    joined = probes.join(bin_bounds, join_keys, "left")
    return joined.groupBy(parts.columns).agg((count_if(in_range) > 0).alias("linked"))


def _unredacted_ranges(spans: DataFrame) -> DataFrame:
    """Return the (start, end) ranges before, between and after each document's spans. The last end is null."""
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    exploded = spans.select("doc_id", inline("spans")).withColumn(
        "hidden_until", F.max("end").over(preceding_window)
    )
    starts_redaction = col("hidden_until").isNull() | (
        col("hidden_until") < col("start")
    )
    preceding_range = struct(
        coalesce("hidden_until", lit(0)).alias("start"), col("start").alias("end")
    )
    trailing_range = struct(
        F.max("end").alias("start"), lit(None).cast("long").alias("end")
    )
    ranges = concat(
        sort_array(collect_list(when(starts_redaction, preceding_range))),
        array(trailing_range),
    )
    return exploded.groupBy("doc_id").agg(ranges.alias("stretches"))


def _slice_text(text: Column, ranges: Column) -> Column:
    """Return the substring for each range. Fixed-width UTF-32 avoids scanning from the start for every slice."""

    def decode_range(utf32: Column, bounds: Column) -> Column:
        end = coalesce(bounds["end"], length(text))
        range_bytes = substring(
            utf32, 4 * bounds["start"] + 1, 4 * (end - bounds["start"])
        )
        # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
        return decode(concat(unhex(lit("0000FEFF")), range_bytes), "UTF-32")

    encoded_once = array(encode(text, "UTF-32"))
    return flatten(
        transform(
            encoded_once,
            lambda utf32: transform(ranges, lambda bounds: decode_range(utf32, bounds)),
        )
    )
