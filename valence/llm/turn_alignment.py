"""Find the minimum-cost edits that make a conversation match ``(system? (user assistant)+)?``.

The pattern is a four-state automaton, and a repair is a path through it. A *step* lists the
transitions that can consume one row. Hirschberg's algorithm finds the best path in linear space:
forward and backward cost vectors determine the state at the midpoint, and each half is solved
recursively. The forward pass also ranks paths by their *audit* string (the edit script), so ties
are broken by the lexicographically smallest audit.

The forward vectors of a sequence of steps form a step themselves. Segments of a long conversation
can therefore be summarized independently, combined with the same algorithm, and then repaired
independently.

A *shape* encodes each row as one character: ``s``, ``u``, ``a`` or ``o`` (other) for its role, in
upper case if the text is truncated, or ``x`` if the row must be deleted. A period marks the end of
a conversation.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from math import inf
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
MUST_GO, END = "x", "."

# Maps each state to the role that is always valid next and the resulting state.
_EXPECTED_TRANSITIONS = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}
_MISSING_AT_END = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation, and the penalty for keeping a truncated row."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost something, and no surcharge may be negative"
            )


class Transition(NamedTuple):
    """A transition from state ``entry`` to state ``exit`` that emits ``turns`` turns.

    Ties between transitions from the same state are broken by the smaller ``audit``: the edit
    script for a single row, or that script's rank when the transition summarizes multiple rows.
    """

    entry: int
    exit: int
    cost: int
    audit: str | int
    turns: int


Step = Sequence[Transition]


def _generate_row_transitions(
    row: str, entry_state: int, costs: EditCosts
) -> Iterator[Transition]:
    """Yield transitions of up to two inserts plus the row's edit. A third insert would repeat a state."""
    penalty = costs.truncated if row.isupper() else 0
    state = entry_state
    for num_inserts in range(3):
        role, next_state = _EXPECTED_TRANSITIONS[state]
        cost = num_inserts * costs.insert
        audit = "I" * num_inserts
        yield Transition(
            entry_state, state, cost + costs.delete, audit + "D", num_inserts
        )
        if row.lower() == role[0]:
            yield Transition(
                entry_state, next_state, cost + penalty, audit + "K", num_inserts + 1
            )
        else:
            yield Transition(
                entry_state,
                next_state,
                cost + penalty + costs.rerole,
                audit + "R",
                num_inserts + 1,
            )
        if row.lower() == "s" and state == START:
            yield Transition(entry_state, AFTER_SYSTEM, penalty, "K", 1)
        state = next_state


@cache
def _build_row_step(row: str, costs: EditCosts) -> Step:
    transitions = sorted(
        t for state in STATES for t in _generate_row_transitions(row, state, costs)
    )
    return list({t[:2]: t for t in reversed(transitions)}.values())


def _build_step(row_codes: str, costs: EditCosts) -> Step:
    if row_codes == END:
        missing_turns = _MISSING_AT_END.items()
        return [
            Transition(state, START, n * costs.insert, "I" * n, n)
            for state, n in missing_turns
        ]
    if row_codes.startswith(MUST_GO):
        # "D" sorts before "I", so an insert never precedes or interrupts a run of forced deletes.
        audit = "D" * len(row_codes)
        return [
            Transition(state, state, len(row_codes) * costs.delete, audit, 0)
            for state in STATES
        ]
    return _build_row_step(row_codes, costs)


def _steps(shape: str, costs: EditCosts) -> list[Step]:
    return [
        _build_step(row_codes, costs)
        for row_codes in re.findall(f"{MUST_GO}+|.", shape)
    ]


def _forward_pass(steps: Sequence[Step], entry_state: int) -> list[Transition]:
    """Return the best transition from ``entry_state`` through all ``steps`` to each reachable state."""
    reachable = {entry_state: (0, 0, 0)}
    for step in steps:
        best = {}
        for transition in step:
            if transition.entry in reachable:
                cost, rank, turns = reachable[transition.entry]
                candidate = (
                    cost + transition.cost,
                    (rank, transition.audit),
                    turns + transition.turns,
                )
                best[transition.exit] = min(
                    candidate, best.get(transition.exit, candidate)
                )
        ranked = enumerate(sorted(best.items(), key=lambda item: item[1][1]))
        reachable = {
            state: (cost, rank, turns) for rank, (state, (cost, _, turns)) in ranked
        }
    return [Transition(entry_state, state, *path) for state, path in reachable.items()]


def _backward_pass(steps: Sequence[Step], exit_state: int) -> dict[int, int]:
    """Return the minimum cost through ``steps`` to ``exit_state`` from each state that can reach it."""
    remaining_costs = {exit_state: 0}
    for step in reversed(steps):
        entry_costs = {}
        for transition in step:
            if transition.exit in remaining_costs:
                candidate = transition.cost + remaining_costs[transition.exit]
                entry_costs[transition.entry] = min(
                    candidate, entry_costs.get(transition.entry, inf)
                )
        remaining_costs = entry_costs
    return remaining_costs


def find_best_path(
    steps: Sequence[Step], entry_state: int = START, exit_state: int = START
) -> Iterator[Transition]:
    """Yield one transition per step along the minimum-cost path, breaking ties by smallest audit."""
    if len(steps) == 1:
        yield min(t for t in steps[0] if t[:2] == (entry_state, exit_state))
        return
    first_half = steps[: len(steps) // 2]
    second_half = steps[len(steps) // 2 :]
    remaining_costs = _backward_pass(second_half, exit_state)
    prefixes = _forward_pass(first_half, entry_state)
    best_prefix = min(
        prefixes, key=lambda t: (t.cost + remaining_costs.get(t.exit, inf), t.audit)
    )
    yield from find_best_path(first_half, entry_state, best_prefix.exit)
    yield from find_best_path(second_half, best_prefix.exit, exit_state)


def summary(shape: str, costs: EditCosts) -> Step:
    """Collapse all rows of ``shape`` into a single equivalent step."""
    steps = _steps(shape, costs)
    return [t for entry_state in STATES for t in _forward_pass(steps, entry_state)]


def repair(
    shape: str, entry_state: int, exit_state: int, costs: EditCosts
) -> tuple[int, str, list[tuple]]:
    """Return the best repair's cost, audit string and ``(source_index, new_role)`` per output turn.

    Source indices are zero-based and skip ``MUST_GO`` rows. ``source_index`` is None for inserted
    turns, and ``new_role`` is None for turns kept unchanged.
    """
    transitions = list(find_best_path(_steps(shape, costs), entry_state, exit_state))
    audit = "".join(t.audit for t in transitions)
    row_codes = iter(shape.lower())
    state = entry_state
    source_index = -1
    turns = []
    for edit in audit:
        row = None if edit == "I" else next(row_codes)
        source_index += row not in (None, MUST_GO)
        if edit == "K" and row == "s":
            role, state = None, AFTER_SYSTEM
        elif edit != "D":
            role, state = _EXPECTED_TRANSITIONS[state]
        else:
            continue
        turns.append((source_index if row else None, None if edit == "K" else role))
    return sum(t.cost for t in transitions), audit, turns
