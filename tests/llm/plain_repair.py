"""Reference implementation of conversation repair, using uniform-cost search over edits."""

from __future__ import annotations

import hashlib
import heapq
import re
from itertools import pairwise

from loadlens.llm.turn_grammar import EditCosts

SUMMARY_COLUMNS = (
    "conv_id gaps blank duplicate truncated illegal cost audit repaired_sha256"
)


def sort_and_validate_turns(turns: list[tuple]) -> list[tuple]:
    """Sort the turns and return the number, role, text and defect (or None) of each."""
    filled = [
        (turn, *(" " if value is None else value for value in fields))
        for turn, *fields in turns
    ]
    filled.sort(
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1].encode(),
            row[2].encode(),
        )
    )
    validated = []
    for turn, role, text in filled:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        defects = {
            "blank": not non_whitespace,
            "duplicate": any((role, text) == earlier[1:3] for earlier in validated),
            "truncated": non_whitespace and non_whitespace[-1] not in ".!?",
        }
        validated.append(
            (turn, role, text, next((name for name in defects if defects[name]), None))
        )
    return validated


def find_min_cost_repair(
    turns: list[tuple], costs: EditCosts
) -> tuple[int, str, tuple]:
    """Return the minimum repair cost, the audit string of edit operations and the repaired turns."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, consumed, repaired = heapq.heappop(heap)
        initials = "".join(role[:1] or " " for role, _ in repaired)
        if consumed == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (consumed, initials[-1:]) in visited
        ):
            continue
        visited.add((consumed, initials[-1:]))
        edits = [(costs.insert, "I", [(role, "")]) for role in ("user", "assistant")]
        if consumed < len(turns):
            _, role, text, defect = turns[consumed]
            penalty = costs.truncated * (defect == "truncated")
            edits.append((costs.delete, "D", []))
            if defect not in ("blank", "duplicate"):
                edits.append((penalty, "K", [(role, text)]))
                other_roles = (
                    new_role
                    for new_role in ("user", "assistant")
                    if new_role[0] != role[:1]
                )
                edits += [
                    (costs.rerole + penalty, "R", [(new_role, text)])
                    for new_role in other_roles
                ]
        for edit_cost, op, added in edits:
            next_state = (
                cost + edit_cost,
                audit + op,
                consumed + (op != "I"),
                (*repaired, *added),
            )
            heapq.heappush(heap, next_state)


def build_repair_summary(
    conv_id: int | None, raw_turns: list[tuple], costs: EditCosts
) -> tuple:
    turns = sort_and_validate_turns(raw_turns)
    turn_numbers = {turn for turn, *_ in turns if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    defect_counts = map(
        [turn[3] for turn in turns].count, ("blank", "duplicate", "truncated")
    )
    role_transitions = map("".join, pairwise(role[:1] for _, role, *_ in turns))
    illegal_count = sum(
        initials not in ("su", "ua", "au") for initials in role_transitions
    )
    cost, audit, repaired = find_min_cost_repair(turns, costs)
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return conv_id, gaps, *defect_counts, illegal_count, cost, audit, digest
