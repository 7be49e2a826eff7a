"""Find minimum-cost edits that fix turn order, using iterative-deepening A* (Korf, 1985).

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. A
search state is a row index and the previous role. Edits are tried in ASCII order of their
one-letter codes under an increasing cost bound, so the first accepted path has the minimum cost,
with ties broken lexicographically.
"""

from collections.abc import Iterable, Iterator
from math import inf
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# A goal that stands for any valid final state, reached with trailing inserts if needed.
END_STATE = len(STATES)
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
# Single-character fault codes, one per row.
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"

_DELETE = 3
_INSERT = 2
_REROLE = 2
_UNFINISHED = 1


class Repair(NamedTuple):
    """An edit sequence and its result: each output turn's source row and new role, if any."""

    audit: str
    cost: int
    sources: list[int | None]
    roles: list[str | None]


class RepairPath(NamedTuple):
    """The optimal repair between two states; ``via`` lists the states at segment boundaries."""

    entry: int
    exit: int
    cost: int
    via: list[int]


def _compute_cost_lower_bounds(initials: str, faults: str) -> list[int]:
    """Return a lower bound on the repair cost from each row onward (the A* heuristic).

    The bound sums the cost of each fault and one edit for each disjoint pair of adjacent turns
    with an invalid role transition.
    """
    lower_bounds, next_initial = [0], None
    for initial, fault in zip(reversed(initials), reversed(faults)):
        if fault in (BLANK, DUPLICATE):
            cost = _DELETE
        else:
            is_invalid = (
                next_initial is not None
                and initial + next_initial not in VALID_ROLE_TRANSITIONS
            )
            cost = _UNFINISHED * (fault == TRUNCATED)
            cost += is_invalid * min(_INSERT, _REROLE, _DELETE - _UNFINISHED)
            next_initial = None if is_invalid else initial
        lower_bounds.append(lower_bounds[-1] + cost)
    return lower_bounds[::-1]


def cheapest_repair(
    initials: str, faults: str, entry: int = START, goal: int = END_STATE
) -> Repair | None:
    """Return the minimum-cost repair from state ``entry`` to ``goal``, or None if none exists.

    ``initials`` and ``faults`` hold each row's role initial and fault code.
    """
    n_rows = len(initials)
    lower_bounds = _compute_cost_lower_bounds(initials, faults)
    accepting_states = (START, AFTER_ASSISTANT) if goal == END_STATE else (goal,)
    # Maps each failed search state to the smallest budget that could still succeed.
    transposition_table: dict[tuple[int, int], float] = {}

    def get_lower_bound(row: int, state: int) -> float:
        is_past_goal = state > goal and goal <= AFTER_SYSTEM
        return (
            inf
            if is_past_goal
            else transposition_table.get((row, state), lower_bounds[row])
        )

    def generate_edits(row: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        expected_initial, next_state = (
            ("a", AFTER_ASSISTANT) if state == AFTER_USER else ("u", AFTER_USER)
        )
        if row < n_rows:
            yield "D", _DELETE, row + 1, state
        if row < n_rows or goal == END_STATE:
            yield "I", _INSERT, row, next_state
        if row < n_rows and faults[row] not in (BLANK, DUPLICATE):
            penalty = _UNFINISHED * (faults[row] == TRUNCATED)
            if initials[row] == "s" and state == START:
                yield "K", penalty, row + 1, AFTER_SYSTEM
            if initials[row] == expected_initial:
                yield "K", penalty, row + 1, next_state
            else:
                yield "R", _REROLE + penalty, row + 1, next_state

    def search(
        row: int, state: int, budget: float
    ) -> list[tuple[str, int, int]] | None:
        if get_lower_bound(row, state) > budget:
            return None
        if row == n_rows and state in accepting_states:
            return []
        min_cost = inf
        for edit, cost, next_row, next_state in generate_edits(row, state):
            if (rest := search(next_row, next_state, budget - cost)) is not None:
                return [(edit, row, next_state), *rest]
            min_cost = min(min_cost, cost + get_lower_bound(next_row, next_state))
        transposition_table[row, state] = min_cost
        return None

    while (bound := get_lower_bound(0, entry)) < inf:
        if (path := search(0, entry, bound)) is not None:
            role_by_state = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}
            turns = [step for step in path if step[0] != "D"]
            return Repair(
                "".join(edit for edit, _, _ in path),
                bound,
                [None if edit == "I" else row for edit, row, _ in turns],
                [
                    None if edit == "K" else role_by_state[state]
                    for edit, _, state in turns
                ],
            )
    return None


def ways_through(initials: str, faults: str, is_last: bool) -> list[RepairPath]:
    """Return the optimal repair paths for one conversation segment, sorted by audit string."""
    repairs = [
        (repair.audit, RepairPath(entry, goal, repair.cost, [entry, goal]))
        for entry in STATES
        for goal in ([END_STATE] if is_last else STATES)
        if (repair := cheapest_repair(initials, faults, entry, goal))
    ]
    return [path for _, path in sorted(repairs)]


def chain_ways(parts: Iterable[list[RepairPath]]) -> list[RepairPath]:
    """Combine the repair paths of consecutive segments, preserving audit string order.

    A segment's audit string ends with the edit of its last row, so none is a prefix of another,
    and comparing concatenated strings is equivalent to comparing them segment by segment.
    """
    paths = [RepairPath(state, state, 0, [state]) for state in STATES]
    for segment_paths in parts:
        candidates = [
            RepairPath(
                path.entry, step.exit, path.cost + step.cost, [*path.via, step.exit]
            )
            for path in paths
            for step in segment_paths
            if step.entry == path.exit
        ]
        best_by_endpoints = {}
        for path in sorted(candidates, key=lambda path: path.cost):
            best_by_endpoints.setdefault(path[:2], path)
        paths = [path for path in candidates if best_by_endpoints[path[:2]] is path]
    return paths
