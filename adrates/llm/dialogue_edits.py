"""The cheapest edits that give a dialogue its proper order of roles, in linear space.

A proper dialogue is empty, or pairs of a user's and an assistant's turn with at
most one system turn before them.  So four states are enough: nothing yet, after
the system turn, after a user, after an assistant.

A ``Step`` holds the least cost from every state to every other over a stretch
of turns, and how the stretch's edits compare where costs are equal.  Stretches
follow each other like single turns, so a dialogue of any length can be solved
from steps of its parts.

``crossings`` finds the states between all turns by divide and conquer: cost
vectors from the front and from the back meet in the middle, the cheapest state
there is taken, the first in ASCII order of the edits before it if several are,
and both halves are solved alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT = {NOTHING: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
INITIALS = "sua"
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1  # costs; keeping a turn costs nothing

Vector = tuple[tuple[int, int] | None, ...]  # by state: cost, and rank of the edits; None where there is no way


class Step:
    """By state before and state after: cost, and what the edits are compared by."""

    def __init__(self, ways: list[list[tuple | None]]):
        self.ways = ways


def _inserts(state: int) -> list[tuple[int, int]]:
    """States that turns put in can lead to, with their number."""
    found, at = [(state, 0)], state
    for n in (1, 2):
        at = USER if at != USER else ASSISTANT
        found.append((at, n))
    return [(to, n) for k, (to, n) in enumerate(found) if to not in [x for x, _ in found[:k]]]


@lru_cache(maxsize=None)
def turn_step(initial: int, truncated: bool, faulty: bool) -> Step:
    """The edits of one turn: those put in before it, and what happens to it.

    ``initial`` is the role's place in ``INITIALS``, or -1.  A faulty turn must go.
    """
    ways: list[list[tuple | None]] = [[None] * 4 for _ in STATES]
    for before in STATES:
        for state, n in _inserts(before):
            options = [(state, DELETE, "D")]
            if not faulty:
                options += [(to, TRUNCATED * truncated + (0 if to == initial + 1 else REROLE), "K" if to == initial + 1 else "R") for to in NEXT[state] if to != SYSTEM or initial == 0]
            for after, cost, letter in options:
                way = (INSERT * n + cost, "I" * n + letter)
                ways[before][after] = min(way, ways[before][after] or way)
    return Step(ways)


#: The end of a dialogue: turns put in until it may end, which leads to NOTHING.
END = Step([[(INSERT * n, "I" * n), None, None, None] for n in (0, 2, 1, 0)])


@lru_cache(maxsize=1 << 16)
def _forward(vector: Vector, step: Step) -> tuple[int, Vector]:
    """Costs and ranks after a step, as an amount common to all and the rest."""
    found = []
    for after in STATES:
        ways = [(v[0] + way[0], v[1], way[1]) for v, way in zip(vector, (row[after] for row in step.ways)) if v and way]
        found.append(min(ways) if ways else None)
    ranks = sorted({x[1:] for x in found if x})
    least = min(x[0] for x in found if x)
    return least, tuple(x and (x[0] - least, ranks.index(x[1:])) for x in found)


@lru_cache(maxsize=1 << 16)
def _backward(costs: tuple[int | None, ...], step: Step) -> tuple[int | None, ...]:
    """Costs from each state before a step to the goal, less the smallest."""
    found = [min((way[0] + c for way, c in zip(row, costs) if way and c is not None), default=None) for row in step.ways]
    least = min(x for x in found if x is not None)
    return tuple(None if x is None else x - least for x in found)


def _from(state: int, steps: Sequence[Step], low: int, high: int) -> tuple[int, Vector]:
    total, vector = 0, tuple((0, 0) if s == state else None for s in STATES)
    for k in range(low, high):
        more, vector = _forward(vector, steps[k])
        total += more
    return total, vector


def joined(steps: Sequence[Step]) -> list[list[tuple[int, int] | None]]:
    """The ways of one step for a whole stretch."""
    ways = []
    for before in STATES:
        total, vector = _from(before, steps, 0, len(steps))
        ways.append([v and (total + v[0], v[1]) for v in vector])
    return ways


def crossings(steps: Sequence[Step], first: int, last: int) -> list[int]:
    """The state after each step on the best way from ``first`` to ``last``."""
    states = [last] * len(steps)

    def solve(low: int, high: int, before: int, after: int) -> None:
        if high - low < 2:
            return
        middle = (low + high) // 2
        front = _from(before, steps, low, middle)[1]
        back = tuple(0 if s == after else None for s in STATES)
        for k in range(high - 1, middle - 1, -1):
            back = _backward(back, steps[k])
        state = min((f[0] + b, f[1], s) for s, (f, b) in enumerate(zip(front, back)) if f and b is not None)[2]
        states[middle - 1] = state
        solve(low, middle, before, state)
        solve(middle, high, state, after)

    solve(0, len(steps), first, last)
    return states


def edits(steps: Sequence[Step], first: int, last: int | None) -> list[str]:
    """The edits of each turn: Keep, Rerole, Delete, and Insert for turns put in before it.

    If ``last`` is None the dialogue ends here, and turns put in at the end come behind its last turn.
    """
    if not steps:
        return []
    ends = last is None
    path = [first, *crossings([*steps, END] if ends else steps, first, NOTHING if ends else last)]
    found = [step.ways[a][b][1] for step, a, b in zip(steps, path, path[1:])]
    if ends:
        found[-1] += END.ways[path[-2]][NOTHING][1]
    return found
