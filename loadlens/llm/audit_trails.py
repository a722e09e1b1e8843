"""Minimum-cost paths through a small automaton, with ties broken lexicographically by edit string.

Each candidate path tracks its full edit string without copying it. Strings are persistent: each is
a node that links to the string one character shorter, so candidates share their prefixes. Nodes
store a rolling hash and their ancestors at distances 1, 2, 4 and so on (binary lifting), so finding
the longest common prefix of two strings, and hence comparing them, takes logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

_HASH_BASE = 1_000_003
_HASH_MODULUS = 2**61 - 1


class Transition(NamedTuple):
    """A weighted edge from ``source`` to ``target`` that emits ``letters``."""

    source: int
    target: int
    cost: int
    letters: str


class PersistentString:
    """An immutable string that is either empty or a ``parent`` string plus one ``letter``."""

    __slots__ = ("ancestors", "hash", "length", "letter")

    def __init__(
        self, parent: PersistentString | None = None, letter: str = ""
    ) -> None:
        self.letter = letter
        self.length = 0
        self.hash = 0
        self.ancestors = []
        if parent is not None:
            self.length = parent.length + 1
            self.hash = (parent.hash * _HASH_BASE + ord(letter)) % _HASH_MODULUS
            self.ancestors.append(parent)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def __add__(self, letters: str) -> PersistentString:
        node = self
        for letter in letters:
            node = PersistentString(node, letter)
        return node

    def __str__(self) -> str:
        letters, node = [], self
        while node.length:
            letters.append(node.letter)
            node = node.ancestors[0]
        return "".join(reversed(letters))

    def __lt__(self, other: PersistentString) -> bool:
        min_length = min(self.length, other.length)
        left = self.prefix(min_length)
        right = other.prefix(min_length)
        if left.spells(right):
            return self.length < other.length
        # Jump to ancestors while the prefixes still differ, ending at the first mismatch.
        for level in reversed(range(min_length.bit_length())):
            if 1 << level < left.length:
                ancestor_pair = left.ancestors[level], right.ancestors[level]
                if not PersistentString.spells(*ancestor_pair):
                    left, right = ancestor_pair
        return left.letter < right.letter

    def prefix(self, length: int) -> PersistentString:
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node

    def spells(self, other: PersistentString) -> bool:
        """Return whether this string equals ``other``, which must have the same length.

        Hashes can collide, so matches are verified back to the first shared node. Equal prefixes
        are usually the same node, in which case the check returns immediately.
        """
        node = self
        while node is not other and node.length:
            if node.hash != other.hash or node.letter != other.letter:
                return False
            node = node.ancestors[0]
            other = other.ancestors[0]
        return True


def find_min_cost_paths(
    start: int, steps: Iterable[Iterable[Transition]]
) -> list[Transition]:
    """Return the minimum-cost path to each reachable end state, collapsed into one transition.

    A path takes one transition per step. Among equal-cost paths into a state, the one with the
    lexicographically smallest string is kept. This is optimal for any continuation, provided that
    its string is not a proper prefix of the other's.
    """
    best_paths = {start: (0, PersistentString())}
    for transitions in steps:
        previous_paths, best_paths = best_paths, {}
        for source, target, cost, letters in transitions:
            if source not in previous_paths:
                continue
            path_cost, edits = previous_paths[source]
            current_best = best_paths.get(target)
            if current_best is None or path_cost + cost < current_best[0]:
                best_paths[target] = path_cost + cost, edits + letters
            elif path_cost + cost == current_best[0]:
                best_paths[target] = current_best[0], min(
                    current_best[1], edits + letters
                )
    return [
        Transition(start, state, cost, str(edits))
        for state, (cost, edits) in best_paths.items()
    ]
