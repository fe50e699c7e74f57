"""Detect structural faults in conversations and repair each with a minimum-cost edit sequence.

1. Number and classify rows without their text, using range partitions that split long conversations across tasks.
2. Encode each conversation as a signature with one byte per row.
3. Sort the distinct signatures by suffix and solve them in a ``SuffixGraph``.
4. Join the edits to the retained texts. This is the only step that shuffles the full text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    floor,
    left,
    lit,
    map_from_arrays,
    min_by,
    posexplode,
    regexp_count,
    repeat,
    reverse,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    translate,
    unhex,
    when,
    zeroifnull,
)

from stopwise.llm.repair_automaton import (
    DELETE,
    ROLE_INITIALS,
    INSERT,
    KEEP,
    SYMBOLS_BY_FAULT,
    EditCosts,
    SuffixGraph,
)
from stopwise.llm.tables import salted_join
from stopwise.llm.texts import map_partition_rows
from stopwise.operators.ordering import with_running_total
from stopwise.shipping import register_pickle_by_value
from stopwise.workspace import materialize

register_pickle_by_value(__name__)

DEFAULT_COSTS = EditCosts()
FAULTS = ("blank", "duplicate", "truncated")

_WHITE_SPACE = " \t\n\v\f\r"
_ROWS_PER_CHUNK = 4096
_PREFIX_CHARS = 24
_PLANS_SCHEMA = "signature string, cost long, audit string, steps array<struct<edit: string, position: long>>"


class RepairResult(NamedTuple):
    """``report`` has one row per conversation, and ``turns`` has one row per turn of the repaired conversations."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, costs: EditCosts = DEFAULT_COSTS
) -> RepairResult:
    """Repair (conv_id, turn, role, text) conversations into an optional system turn followed by user/assistant pairs.

    Each row is assigned the first matching fault: *blank* (only ASCII whitespace), *duplicate* (same role and text
    as an earlier row) or *truncated* (does not end in ``.``, ``!`` or ``?``). Blank and duplicate rows are always
    deleted. Other rows are kept, deleted or relabelled with the expected role, and empty turns may be inserted.
    Roles are compared by their first character. A conversation is dropped entirely if that has the lowest cost.

    ``report`` has conv_id, gaps (missing turn numbers), a count per fault, illegal (invalid role transitions between
    adjacent rows), cost and audit. The audit has one of D, I, K or R per edit, with cost ties broken by ASCII order.
    The result's ``turns`` has conv_id, turn (zero-based), role, text, edit and original_turn.

    Rows are ordered by turn number (nulls first), then role, text prefix and content hash. A null role or text is
    treated as an empty string, repeated rows count as duplicates, and rows with a null conv_id form one conversation.
    Gap counts that overflow 64 bits are null. Very long texts are hashed once and shuffled once. For very long
    conversations, only the signature and edits must fit in a single task. Other columns are ignored. Empty input
    returns empty DataFrames.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    # Wrap conv_id in a struct to make the join key null-safe.
    conversation_key = struct(col("conv_id").cast("long").alias("conv_id")).alias(
        "conversation"
    )
    messages = turns.select(conversation_key, col("turn").cast("long"), role, text)
    messages = messages.withColumn(
        "saying", unhex(sha2(to_json(struct("conversation", "role", "text")), 224))
    )

    numbered_turns = _deduplicate_and_number_turns(messages)
    first_occurrences = numbered_turns.groupBy("conversation", "saying").agg(
        F.min("position").alias("first"),
        min_by("turn", "position").alias("original_turn"),
    )
    first_occurrences = materialize(first_occurrences, "first-sayings")
    signatures = materialize(
        _build_signatures(numbered_turns, first_occurrences).join(
            _count_missing_turns(numbered_turns), "conversation"
        ),
        "signatures",
    )
    plans = materialize(
        salted_join(
            signatures, _plan_repairs(signatures, costs), "signature", "conversation"
        ),
        "repairs",
    )
    return RepairResult(
        _build_report(plans), _apply_repairs(plans, first_occurrences, messages)
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Compute the ``sha256`` of the ordered ``role:text`` lines for each conv_id, streaming one turn at a time."""

    def compute_digests(rows: Iterable[dict]) -> Iterator[dict]:
        for conv_id, conversation_rows in groupby(rows, itemgetter("conv_id")):
            digest, separator = hashlib.sha256(), ""
            for row in conversation_rows:
                digest.update(f"{separator}{row['role']}:{row['text']}".encode())
                separator = "\n"
            yield {"conv_id": conv_id, "sha256": digest.hexdigest()}

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return map_partition_rows(
        ordered.select("conv_id", "role", "text"),
        compute_digests,
        "conv_id long, sha256 string",
    )


def _deduplicate_and_number_turns(messages: DataFrame) -> DataFrame:
    """Deduplicate rows and drop the text, adding its ``flaw``, the row count (``copies``) and first ``position``."""
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(last_char.isin(".", "!", "?"), "none")
        .otherwise("truncated")
    )
    text_prefix = left("text", lit(_PREFIX_CHARS))
    sort_cols = ["turn", "role", "opening", "saying"]
    grouped = messages.withColumns({"opening": text_prefix, "flaw": fault}).groupBy(
        "conversation", *sort_cols, "flaw"
    )
    totals = with_running_total(
        grouped.agg(count("*").alias("copies")),
        ["conversation"],
        sort_cols,
        "copies",
        "end",
    )
    return materialize(
        totals.withColumn("position", col("end") - col("copies")).drop(
            "opening", "end"
        ),
        "rows",
    )


def _build_signatures(
    numbered_turns: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    def encode_symbol(fault: Column) -> Column:
        symbols = map_from_arrays(
            lit(list(SYMBOLS_BY_FAULT)), lit(list(SYMBOLS_BY_FAULT.values()))
        )[fault]
        role_index = array_position(
            lit(list(ROLE_INITIALS)), left("role", lit(1))
        ).cast("int")
        return substring(
            symbols, when(role_index > 0, role_index).otherwise(len(ROLE_INITIALS)), 1
        )

    def concat_signatures(sort_col: str) -> Column:
        return array_join(
            sort_array(collect_list(struct(sort_col, "signature")))["signature"], ""
        )

    duplicate_fault = when(col("flaw") == "blank", "blank").otherwise("duplicate")
    fault = when(col("position") == col("first"), col("flaw")).otherwise(
        duplicate_fault
    )
    symbols = concat(
        encode_symbol(fault),
        repeat(encode_symbol(duplicate_fault), (col("copies") - 1).cast("int")),
    )
    chunks = (
        salted_join(
            numbered_turns,
            first_occurrences.select("saying", "first"),
            "saying",
            "position",
        )
        .withColumns(
            {"signature": symbols, "piece": floor(col("position") / _ROWS_PER_CHUNK)}
        )
        .groupBy("conversation", "piece")
        .agg(concat_signatures("position").alias("signature"))
    )
    return chunks.groupBy("conversation").agg(
        concat_signatures("piece").alias("signature")
    )


def _count_missing_turns(numbered_turns: DataFrame) -> DataFrame:
    missing_count = (
        F.max("turn").cast("decimal(20, 0)")
        - F.min("turn")
        + 1
        - count_distinct("turn")
    )
    return numbered_turns.groupBy("conversation").agg(
        zeroifnull(missing_count).try_cast("long").alias("gaps")
    )


def _plan_repairs(signatures: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute a repair plan for each distinct signature.

    Signatures are range-partitioned by suffix, so only graph nodes on a partition boundary are built twice.
    """
    reversed_signatures = signatures.select(
        reverse("signature").alias("ending")
    ).distinct()
    ordered = reversed_signatures.repartitionByRange("ending").sortWithinPartitions(
        "ending"
    )
    return materialize(
        map_partition_rows(ordered, partial(_solve_partition, costs), _PLANS_SCHEMA),
        "repair-plans",
    )


def _solve_partition(costs: EditCosts, endings: Iterable[dict]) -> Iterator[dict]:
    graph = SuffixGraph(costs)
    for row in endings:
        signature = row["ending"][::-1]
        cost, audit = graph.solve(signature)
        positions = accumulate((edit != INSERT for edit in audit), initial=0)
        steps = [
            step for step in zip(audit, positions, strict=False) if step[0] != DELETE
        ]
        yield {"signature": signature, "cost": cost, "audit": audit, "steps": steps}


def _build_report(plans: DataFrame) -> DataFrame:
    def count_matches(text: Column | str, pattern: str) -> Column:
        return regexp_count(text, lit(pattern)).cast("long")

    role_initials = translate(
        "signature",
        "".join(SYMBOLS_BY_FAULT.values()),
        ROLE_INITIALS * len(SYMBOLS_BY_FAULT),
    )
    fault_counts = [
        count_matches("signature", f"[{SYMBOLS_BY_FAULT[fault]}]").alias(fault)
        for fault in FAULTS
    ]
    illegal_transitions = count_matches(role_initials, "(?!su|ua|au).(?=.)").alias(
        "illegal"
    )
    return plans.select(
        "conversation.conv_id",
        "gaps",
        *fault_counts,
        illegal_transitions,
        "cost",
        "audit",
    )


def _apply_repairs(
    plans: DataFrame, first_occurrences: DataFrame, messages: DataFrame
) -> DataFrame:
    steps = plans.select(
        "conversation",
        size("steps").alias("size"),
        posexplode("steps").alias("turn", "step"),
    )
    # A repaired conversation ends with an assistant turn, so roles alternate backwards from the last turn.
    expected_role = when((col("size") - col("turn")) % 2 == 1, "assistant").otherwise(
        "user"
    )
    steps = steps.select(
        "conversation",
        "turn",
        expected_role.alias("due"),
        "step.edit",
        col("step.position").alias("first"),
    )
    texts = messages.select("saying", "role", "text").dropDuplicates(["saying"])
    retained = (
        steps.filter(col("edit") != INSERT)
        .join(first_occurrences, ["conversation", "first"])
        .join(texts, "saying")
    )
    inserted = steps.filter(col("edit") == INSERT).withColumn("text", lit(""))
    role = when(col("edit") == KEEP, col("role")).otherwise(col("due")).alias("role")
    repaired = retained.unionByName(inserted, allowMissingColumns=True)
    return repaired.select(
        "conversation.conv_id",
        col("turn").cast("long"),
        role,
        "text",
        "edit",
        "original_turn",
    )
