"""Finds the minimum-cost edits that make conversations well formed, solving each shared suffix once.

A *signature* has one symbol per conversation row, encoding the row's role and fault. Signatures are
minimized from right to left into an acyclic word graph with one node per distinct suffix. For each state of
the grammar ``(s?(ua)+)?``, a node stores the cost-to-go and the optimal edit script (audit) for its suffix:
the edits for its own row, and the state in which the next node's script continues.
"""

from __future__ import annotations

from os.path import commonprefix
from typing import NamedTuple

from stopwise.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Initials of the roles in the grammar, plus "x" for any other role.
ROLE_INITIALS = "suax"
# Signature symbols for each fault type, in ROLE_INITIALS order.
SYMBOLS_BY_FAULT = {
    "none": "suax",
    "truncated": "SUAX",
    "blank": "0123",
    "duplicate": "4567",
}
DELETE, INSERT, KEEP, REROLE = "DIKR"

_FAULT_AND_ROLE_BY_SYMBOL = {
    symbol: (fault, ROLE_INITIALS[i])
    for fault, symbols in SYMBOLS_BY_FAULT.items()
    for i, symbol in enumerate(symbols)
}
_STATES = _START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
# Indexed by state: the expected role, the next state, and the number of turns needed to reach an accepting state.
_EXPECTED_ROLE = "uuau"
_NEXT_STATE = (_AFTER_USER, _AFTER_USER, _AFTER_ASSISTANT, _AFTER_USER)
_MISSING_TURNS = (0, 2, 1, 0)


class EditCosts(NamedTuple):
    """Edit costs, all positive. Keeping a row is free, but a truncated row adds ``truncated`` unless deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class _Node(NamedTuple):
    """A suffix node. ``costs`` are relative to its minimum cost, which exceeds the next node's minimum by ``rise``."""

    rise: int
    costs: tuple[int, ...]
    audits: tuple[tuple[str, int], ...]


class SuffixGraph:
    """Solves signatures incrementally, keeping only the node path of the most recent one.

    When signatures are sorted by their reversed text, those that share a suffix are adjacent, so each node is
    built once (Daciuk et al., 2000). Any other order gives the same results with more work.
    """

    def __init__(self, costs: EditCosts) -> None:
        self.nodes_made = 0
        self._costs = costs
        self._ending = ""
        final_audits = tuple(
            (INSERT * missing, _AFTER_ASSISTANT) for missing in _MISSING_TURNS
        )
        self._path = [
            _Node(
                0,
                tuple(costs.insert * missing for missing in _MISSING_TURNS),
                final_audits,
            )
        ]
        # Intern nodes: costs vary little between states, so paths reference only a few hundred distinct objects.
        self._register: dict[tuple[str, tuple[int, ...]], _Node] = {}

    def solve(self, signature: str) -> tuple[int, str]:
        """Return the minimum repair cost and the lexicographically smallest edit script with that cost."""
        reversed_signature = signature[::-1]
        common_length = len(commonprefix([reversed_signature, self._ending]))
        del self._path[common_length + 1 :]
        for symbol in reversed_signature[common_length:]:
            key = (symbol, self._path[-1].costs)
            if key not in self._register:
                self._register[key] = self._node(*key)
            self._path.append(self._register[key])
        self.nodes_made += len(reversed_signature) - common_length
        self._ending = reversed_signature

        state, audit = _START, []
        for node in reversed(self._path):
            edits, state = node.audits[state]
            audit.append(edits)
        return sum(node.rise for node in self._path) + self._path[-1].costs[
            _START
        ], "".join(audit)

    def _node(self, symbol: str, cost_to_go: tuple[int, ...]) -> _Node:
        # No option's edits are a prefix of another's, so comparing them is equivalent to comparing full scripts.
        best = [
            min(
                (cost + cost_to_go[target], edits, target)
                for cost, edits, target in self._options(symbol, state)
            )
            for state in _STATES
        ]
        min_cost = min(best)[0]
        return _Node(
            min_cost,
            tuple(cost - min_cost for cost, _, _ in best),
            tuple(option[1:] for option in best),
        )

    def _options(self, symbol: str, state: int) -> list[tuple[int, str, int]]:
        """Return (cost, edits, next state) for each transition that consumes one row.

        At most two inserts are tried, because three reach the same state as one.
        """
        fault, role = _FAULT_AND_ROLE_BY_SYMBOL[symbol]
        options = []
        for num_inserts in range(3):
            cost = num_inserts * self._costs.insert
            edits = INSERT * num_inserts
            options.append((cost + self._costs.delete, edits + DELETE, state))
            if fault in ("none", "truncated"):
                cost += self._costs.truncated * (fault == "truncated")
                options.append(
                    (cost + self._costs.rerole, edits + REROLE, _NEXT_STATE[state])
                )
                if role == _EXPECTED_ROLE[state]:
                    options.append((cost, edits + KEEP, _NEXT_STATE[state]))
                if (role, state) == ("s", _START):
                    options.append((cost, edits + KEEP, _AFTER_SYSTEM))
            state = _NEXT_STATE[state]
        return options
