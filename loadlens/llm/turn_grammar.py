"""The role grammar of a valid conversation, and minimum-cost edits to repair an invalid one.

Role initials must match ``(s?(ua)+)?``: either an empty conversation, or an optional system turn
followed by user/assistant pairs. An *audit* is an edit script with one letter per operation:
**K**eep, **R**erole (reassign the role), **D**elete or **I**nsert.

Turns are represented only by their *signature*, two characters per turn: the role's initial, then
the fault's initial or ``.`` if the turn has no fault.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

from loadlens.llm.audit_trails import Transition, find_min_cost_paths

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

# Maps each state to (expected role, next state).
_TRANSITIONS = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}
_INSERTS_TO_END = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free, but a retained ``truncated`` turn is penalised."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                f"inserting must cost something, and nothing may pay: {self}"
            )


def find_min_cost_edits(
    signature: str, costs: EditCosts, source: int = START, target: int = END
) -> Transition:
    """Find the minimum-cost edit script between two states, breaking ties by ASCII order."""
    paths = find_min_cost_paths(
        source, _moves_by_step(signature, costs, closes=target == END)
    )
    return next(path for path in paths if path.target == target)


def outcome(
    signature: str, edit_script: str, source: int = START
) -> list[tuple[int | None, str | None]]:
    """Apply an edit script and return ``(original index, new role)`` for each resulting turn.

    The index is None for an inserted turn, and the role is None if it is unchanged.
    """
    turns, index, state = [], 0, source
    for op in edit_script:
        if op == "K":
            turns.append((index, None))
            state = (
                AFTER_SYSTEM if signature[2 * index] == "s" else _TRANSITIONS[state][1]
            )
        elif op != "D":
            role, state = _TRANSITIONS[state]
            turns.append((index if op == "R" else None, role))
        index += op != "I"
    return turns


def compute_segment_transitions(signature: str, costs: EditCosts) -> list[Transition]:
    """Compute a conversation segment's minimum-cost transition for each reachable state pair.

    Each edit script is replaced by its one-character sort rank. That is enough to break ties for
    whole conversations: every script ends with the segment's last turn, so none is a prefix of
    another.
    """
    transitions = []
    for source in _TRANSITIONS:
        paths = find_min_cost_paths(
            source, _moves_by_step(signature, costs, closes=False)
        )
        paths.sort(key=lambda path: path.letters)
        transitions += [
            path._replace(letters=str(rank)) for rank, path in enumerate(paths)
        ]
    return transitions


def find_boundary_states(
    segments: Sequence[Sequence[Transition]], costs: EditCosts
) -> list[int]:
    """Return the states at the segment boundaries along the minimum-cost path.

    ``segments`` holds the result of :func:`compute_segment_transitions` for each segment.
    """
    (best_path,) = find_min_cost_paths(START, chain(segments, [_closing_moves(costs)]))
    states = [START]
    for transitions, rank in zip(segments[:-1], best_path.letters):
        matches = (
            t for t in transitions if (t.source, t.letters) == (states[-1], rank)
        )
        states.append(next(matches).target)
    return [*states, END]


def _moves_by_step(
    signature: str, costs: EditCosts, closes: bool
) -> list[list[Transition]]:
    turns = list(zip(signature[::2], signature[1::2]))
    transitions = {turn: list(_turn_moves(*turn, costs)) for turn in set(turns)}
    return [transitions[turn] for turn in turns] + (
        [_closing_moves(costs)] if closes else []
    )


def _turn_moves(
    role_initial: str, fault: str, costs: EditCosts
) -> Iterator[Transition]:
    """Yield the candidate transitions for one turn.

    Two inserts before a turn never help, and ``ID`` always loses the tie-break to the equivalent
    ``DI``, so neither is generated.
    """
    penalty = costs.truncated if fault == TRUNCATED[0] else 0
    for state, (_, after_insert) in _TRANSITIONS.items():
        yield Transition(state, state, costs.delete, "D")
        if fault in (BLANK[0], DUPLICATE[0]):
            continue
        if (state, role_initial) == (START, "s"):
            yield Transition(state, AFTER_SYSTEM, penalty, "K")
        for inserts, prev_state in enumerate((state, after_insert)):
            role, target = _TRANSITIONS[prev_state]
            cost, op = (0, "K") if role_initial == role[0] else (costs.rerole, "R")
            yield Transition(
                state,
                target,
                inserts * costs.insert + cost + penalty,
                "I" * inserts + op,
            )


def _closing_moves(costs: EditCosts) -> list[Transition]:
    return [
        Transition(state, END, n * costs.insert, "I" * n)
        for state, n in _INSERTS_TO_END.items()
    ]
