"""Reference conversation repair: uniform-cost search over edit sequences, with a regex as the role grammar."""

import heapq
import re
from itertools import pairwise

WHITE_SPACE = " \t\n\v\f\r"


def find_faults(messages):
    faults = []
    for i, (role, text) in enumerate(messages):
        stripped = text.strip(WHITE_SPACE)
        checks = {
            "blank": not stripped,
            "duplicate": (role, text) in messages[:i],
            "truncated": stripped[-1:] not in ".!?",
        }
        faults.append(
            next((fault for fault, applies in checks.items() if applies), "none")
        )
    return faults


def min_cost_repair(messages, faults):
    """Return the cost, audit string and (role, text) rows of the minimum-cost repair."""
    heap = [(0, "", 0, ())]
    while True:
        cost, audit, position, turns = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in turns)
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        if position == len(messages) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, list(turns)
        transitions = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(messages):
            transitions.append((3, "D", 1, []))
        if position < len(messages) and faults[position] in ("none", "truncated"):
            penalty = faults[position] == "truncated"
            transitions.append((penalty, "K", 1, [messages[position]]))
            transitions += [
                (2 + penalty, "R", 1, [(role, messages[position][1])])
                for role in ("user", "assistant")
            ]
        for edit_cost, edit, consumed, new_turns in transitions:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + edit,
                    position + consumed,
                    (*turns, *new_turns),
                ),
            )


def reference_report(rows):
    """Return the expected report and repaired rows for (turn, role, text) input rows.

    The report holds the counts of missing, blank, duplicate and truncated turns and of illegal
    role transitions, followed by the repair cost and audit string.
    """
    sorted_rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    messages = [row[2:] for row in sorted_rows]
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    faults = find_faults(messages)
    illegal_count = sum(
        role[:1] + next_role[:1] not in ("su", "ua", "au")
        for (role, _), (next_role, _) in pairwise(messages)
    )
    cost, audit, repaired = min_cost_repair(messages, faults)
    return (
        gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        illegal_count,
        cost,
        audit,
    ), repaired
