"""Minimum-cost edit sequences that make the roles in a conversation alternate.

A valid conversation is either empty, or an optional system turn followed by user/assistant turn
pairs. The edits form a shortest path through the four-state machine for that grammar. A backward
pass checkpoints the per-state cost vector every sqrt(n) turns. The forward pass then recomputes one
block at a time and picks the optimal edit, breaking ties by the ASCII order of the edit labels.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"

# The next state for each (state, role initial), and the expected role in each state.
_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_EXPECTED_ROLES = "user", "user", "assistant", "user"
# The inserts needed to complete a conversation that ends in each state.
CLOSING_EDITS = "", "II", "I", ""

CostVector = tuple[float, ...]


class Transition(NamedTuple):
    """A transition that consumes one step and ends in ``state``. Ties go to the smallest label."""

    cost: float
    label: str | int
    state: int


def get_expected_role(state: int) -> tuple[str, int]:
    """Return the role for a turn inserted or reassigned in ``state``, and the next state."""
    return _EXPECTED_ROLES[state], _TRANSITIONS[state, _EXPECTED_ROLES[state][0]]


def terminal_costs_for(end_state: int) -> CostVector:
    """Return terminal costs that force a path to end in ``end_state``."""
    return tuple(0 if state == end_state else math.inf for state in STATES)


@dataclass(frozen=True)
class EditCosts:
    """Costs of reassigning, deleting or inserting a turn, and of keeping a truncated turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError("Edits must cost something, and no cost may be negative.")

    @property
    def closing(self) -> CostVector:
        """The terminal cost of completing a conversation that ends in each state."""
        return tuple(self.insert * len(edits) for edits in CLOSING_EDITS)

    def moves(self, turn: tuple[str, str | None], state: int) -> Iterator[Transition]:
        """Yield the transitions for a (role initial, fault) turn, labelled by their edits.

        At most two consecutive inserts are tried, as a third returns to the state after the first.
        """
        role_initial, fault = turn
        for inserts in ("", "I", "II"):
            base_cost = self.insert * len(inserts)
            yield Transition(base_cost + self.delete, f"{inserts}D", state)
            _, next_state = get_expected_role(state)
            if fault not in (BLANK, DUPLICATE):
                base_cost += self.truncated * (fault == TRUNCATED)
                yield Transition(base_cost + self.rerole, f"{inserts}R", next_state)
                if (state, role_initial) in _TRANSITIONS:
                    yield Transition(
                        base_cost, f"{inserts}K", _TRANSITIONS[state, role_initial]
                    )
            state = next_state


class PathFinder[Step: Hashable]:
    """Finds minimum-cost paths through a sequence of n steps in O(sqrt(n)) memory.

    ``transition_fn`` yields the transitions for a step and state. Their labels must be prefix-free.
    """

    def __init__(
        self, transition_fn: Callable[[Step, int], Iterator[Transition]]
    ) -> None:
        self._moves = transition_fn
        self._known: dict[
            tuple[Step, CostVector], tuple[CostVector, list[Transition]]
        ] = {}

    def walk(
        self, steps: Sequence[Step], state: int, terminal_costs: CostVector
    ) -> Iterator[Transition]:
        """Yield one transition per step on the minimum-cost path from ``state``.

        Ties go to the lexicographically smallest sequence of labels.
        """
        block_size = math.isqrt(len(steps)) + 1
        starts = range(0, len(steps), block_size)
        checkpoints = [terminal_costs]
        for start in reversed(starts[1:]):
            checkpoints.append(
                self._backwards(steps[start : start + block_size], checkpoints[-1])[0]
            )
        for start in starts:
            _, best_transitions = self._backwards(
                steps[start : start + block_size], checkpoints.pop()
            )
            for best_by_state in reversed(best_transitions):
                yield best_by_state[state]
                state = best_by_state[state].state

    def crossings(self, steps: Sequence[Step], state: int) -> list[Transition]:
        """Collapse the steps into one transition per reachable end state.

        Each transition is labelled with the lexicographic rank of its path.
        """
        paths = []
        for end_state in STATES:
            path = list(self.walk(steps, state, terminal_costs_for(end_state)))
            if path[-1].state == end_state:
                paths.append(
                    ([t.label for t in path], sum(t.cost for t in path), end_state)
                )
        return [
            Transition(cost, rank, end_state)
            for rank, (_, cost, end_state) in enumerate(sorted(paths))
        ]

    def _backwards(
        self, block: Sequence[Step], cost_to_go: CostVector
    ) -> tuple[CostVector, list[list[Transition]]]:
        """Return the costs at the block start and the best transitions by state, last step first."""
        best_transitions = []
        for step in reversed(block):
            cost_to_go, best_by_state = self._known.get(
                (step, cost_to_go)
            ) or self._solve(step, cost_to_go)
            best_transitions.append(best_by_state)
        return cost_to_go, best_transitions

    def _solve(
        self, step: Step, cost_to_go: CostVector
    ) -> tuple[CostVector, list[Transition]]:
        best_by_state = [
            min(
                self._moves(step, state),
                key=lambda t: (t.cost + cost_to_go[t.state], t.label),
            )
            for state in STATES
        ]
        totals = [t.cost + cost_to_go[t.state] for t in best_by_state]
        # Normalize before caching: only relative costs matter, and few distinct vectors occur.
        self._known[step, cost_to_go] = (
            tuple(total - min(totals) for total in totals),
            best_by_state,
        )
        return self._known[step, cost_to_go]
