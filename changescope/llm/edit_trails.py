"""Dynamic programming search for the minimum-cost edits that give a conversation a valid role order.

A valid conversation is empty, or an optional system message followed by pairs of a user and an assistant message. The
DP table has one cell per message and state of that pattern, and each cell stores its audit as an :class:`EditPath`.
Paths share their prefixes, so extending one requires no copying and cost ties are broken in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

KEEP, REROLE, DELETE, INSERT = "KRDI"
BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# State transitions by role initial, and the role assigned to an inserted or relabelled message in each state.
NEXT_STATE = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
EXPECTED_ROLE = {
    START: "user",
    AFTER_SYSTEM: "user",
    AFTER_USER: "assistant",
    AFTER_ASSISTANT: "user",
}
# Number of inserts needed to complete a conversation that ends in each state.
CLOSING_INSERTS = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a message is free, and ``truncated`` is a penalty for retaining a truncated one."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "every edit must cost something, and no cost may be negative"
            )


class EditPath:
    """A sequence of edits, stored as its last edit and links to the prefixes that are 1, 2, 4, ... edits shorter."""

    __slots__ = ("edit", "length", "digest", "ancestors")
    BASE, MODULUS = 1_000_003, 2**61 - 1

    def __init__(self, parent: EditPath | None = None, edit: str = ""):
        self.edit = edit
        self.length = parent.length + 1 if parent else 0
        self.digest = (
            (parent.digest * self.BASE + ord(edit)) % self.MODULUS if parent else 0
        )
        self.ancestors: list[EditPath] = []
        while parent:
            level = len(self.ancestors)
            self.ancestors.append(parent)
            parent = parent.ancestors[level] if level < len(parent.ancestors) else None

    def prefix(self, length: int) -> EditPath:
        path = self
        while path.length > length:
            path = path.ancestors[(path.length - length).bit_length() - 1]
        return path

    def __str__(self) -> str:
        edits, path = [], self
        while path.length:
            edits.append(path.edit)
            path = path.ancestors[0]
        return "".join(reversed(edits))

    def __lt__(self, other: EditPath) -> bool:
        """Compare lexicographically, binary searching the rolling hashes for the longest common prefix.

        The result is trusted only if that prefix is a shared node. A hash collision falls back to string comparison.
        """
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        if left is right:
            return self.length < other.length
        for level in reversed(range(len(left.ancestors))):
            if (
                level < len(left.ancestors)
                and left.ancestors[level].digest != right.ancestors[level].digest
            ):
                left = left.ancestors[level]
                right = right.ancestors[level]
        if left.edit != right.edit and left.ancestors[0] is right.ancestors[0]:
            return left.edit < right.edit
        return str(self) < str(other)


Cells = dict[int, tuple[int, EditPath]]


def _relax_state(
    cells: Cells, state: int, cost: int, path: EditPath, edit: str
) -> None:
    if state not in cells or cost < cells[state][0]:
        cells[state] = cost, EditPath(path, edit)
    elif cost == cells[state][0]:
        cells[state] = cost, min(cells[state][1], EditPath(path, edit))


def _state_after_expected_role(state: int) -> int:
    return NEXT_STATE[state, EXPECTED_ROLE[state][0]]


def find_min_cost_paths(
    messages: Iterable[tuple[str, str | None]], entry_state: int, costs: EditCosts
) -> Cells:
    """Return the minimum cost and its edit path for each state reachable from ``entry_state``.

    Messages are ``(role initial, fault)`` pairs. Inserts precede a message, so no returned path is a prefix of another.
    The lexicographic order of two equal-cost paths is therefore unaffected by any edits appended later.
    """
    cells: Cells = {entry_state: (0, EditPath())}
    for role_initial, fault in messages:
        for state in (START, AFTER_SYSTEM, AFTER_ASSISTANT, AFTER_USER):
            if state in cells:
                _relax_state(
                    cells,
                    _state_after_expected_role(state),
                    cells[state][0] + costs.insert,
                    cells[state][1],
                    INSERT,
                )
        prev_cells, cells = cells, {}
        for state, (cost, path) in prev_cells.items():
            _relax_state(cells, state, cost + costs.delete, path, DELETE)
            if fault not in (BLANK, DUPLICATE):
                keep_cost = cost + costs.truncated * (fault == TRUNCATED)
                if (state, role_initial) in NEXT_STATE:
                    _relax_state(
                        cells, NEXT_STATE[state, role_initial], keep_cost, path, KEEP
                    )
                _relax_state(
                    cells,
                    _state_after_expected_role(state),
                    keep_cost + costs.rerole,
                    path,
                    REROLE,
                )
    return cells


def sort_exits_by_audit(cells: Cells) -> list[tuple[int, int]]:
    """Return the ``(state, cost)`` of each cell, sorted lexicographically by edit path."""
    return [
        (state, cells[state][0])
        for state in sorted(cells, key=lambda state: cells[state][1])
    ]


def find_min_cost_route(
    segments: Sequence[Sequence[Sequence[tuple[int, int]]]], costs: EditCosts
) -> list[int]:
    """Return the states before, between and after a conversation's segments in its minimum-cost repair.

    Ties go to the lexicographically smallest audit. ``segments[i][state]`` is the result of
    :func:`sort_exits_by_audit` for segment i when it is entered in that state.
    """
    remaining_costs, choices = [
        CLOSING_INSERTS[state] * costs.insert for state in STATES
    ], []
    for segment in reversed(segments):
        best_exits = [
            min(
                exits,
                key=lambda candidate: candidate[1] + remaining_costs[candidate[0]],
            )
            for exits in segment
        ]
        remaining_costs = [cost + remaining_costs[state] for state, cost in best_exits]
        choices.append(bytes(state for state, _ in best_exits))
    route = [START]
    for choice in reversed(choices):
        route.append(choice[route[-1]])
    return route
