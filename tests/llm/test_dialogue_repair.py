"""Dialogue repair against all possible edits.  All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from adrates.llm import dialogue_repair
from adrates.llm.dialogue_edits import END, Step, crossings, edits, joined, turn_step
from adrates.llm.dialogue_repair import repair_dialogues, repair_report

PROPER, BEGUN = re.compile("(s?(ua)+)?"), re.compile("s?(ua)*u?")


def cheapest(rows: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """The least cost and edits over all ways to edit (initial, truncated, faulty) turns."""
    best = (10**9, "")

    def go(k: int, roles: str, cost: int, log: str) -> None:
        nonlocal best
        if (cost, "") > best or not BEGUN.fullmatch(roles):
            return
        if k == len(rows) and PROPER.fullmatch(roles):
            best = min(best, (cost, log))
        if not log.endswith("II"):
            for role in "ua":
                go(k, roles + role, cost + 2, log + "I")
        if k < len(rows):
            initial, truncated, faulty = rows[k]
            go(k + 1, roles, cost + 3, log + "D")
            if not faulty:
                if initial in "sua":
                    go(k + 1, roles + initial, cost + truncated, log + "K")
                for role in "ua":
                    go(k + 1, roles + role, cost + 2 + truncated, log + "R")

    go(0, "", 0, "")
    return best


def _steps(rows: list[tuple[str, bool, bool]]) -> list[Step]:
    return [turn_step("sua".find(initial), truncated, faulty) for initial, truncated, faulty in rows]


def _random_rows(rng: random.Random, n: int) -> list[tuple[str, bool, bool]]:
    return [(rng.choice("suauax"), rng.random() < 0.2, rng.random() < 0.2) for _ in range(n)]


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(1)
    for _ in range(1000):
        rows = _random_rows(rng, rng.randint(0, 6))
        assert "".join(edits(_steps(rows), 0, None)) == cheapest(rows)[1]


def test_parts_give_the_edits_of_the_whole():
    rng = random.Random(2)
    for _ in range(200):
        steps = _steps(_random_rows(rng, rng.randint(2, 40)))
        cut = rng.randint(1, len(steps) - 1)
        parts = [steps[:cut], steps[cut:]]
        states = [0, *crossings([*(Step(joined(p)) for p in parts), END], 0, 0)]
        assert edits(parts[0], 0, states[1]) + edits(parts[1], states[1], None) == edits(steps, 0, None)


def _expected(turns: list[tuple]) -> tuple:
    turns = sorted(turns, key=lambda t: tuple((x is not None, x) for x in t[1:]))
    seen, rows, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in turns:
        body = (text or "").strip(" \t\n\v\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        rows.append(((role or " ")[:1], fault == "truncated", fault in ("blank", "duplicate")))
    cost, audit = cheapest(rows)
    repaired, k = [], 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else turns[k][2:]
        k += edit != "I"
        if edit != "D":
            repaired.append(f"{role if edit == 'K' else 'assistant' if repaired and repaired[-1][0] == 'u' else 'user'}:{text}")
    numbers = [t[1] for t in turns if t[1] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [r[0] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(repaired).encode()).hexdigest()


@pytest.mark.parametrize("block_bits", [1, 14])
def test_repair_matches_brute_force(spark, monkeypatch, block_bits):
    monkeypatch.setattr(dialogue_repair, "BLOCK_BITS", block_bits)
    rng = random.Random(4)
    texts = ["Yes.", "Why not?", "cut off", "", " \n", None, "Ends late! \t", "Other words."]
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool"]
    turns = [(c, rng.choice([None, 1, 2, 3, 5, 9]), rng.choice(roles), rng.choice(texts)) for c in [*range(40), None] for _ in range(rng.randint(1, 7))]
    table = spark.createDataFrame([(*t, 0, 0) for t in turns], "conv_id long, turn long, role string, text string, at int, edit int")
    found = {r[0]: tuple(r)[1:] for r in repair_report(repair_dialogues(table)).collect()}
    assert found == {c: _expected([t for t in turns if t[0] == c]) for c in {t[0] for t in turns}}


def test_one_long_dialogue_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(dialogue_repair, "BLOCK_BITS", 5)
    rng = random.Random(5)
    turns = [("c", k, rng.choice(["user", "assistant", "system"]), f"Turn {k}.") for k in range(3000)]
    steps = [turn_step("sua".find(role[0]), False, False) for _, _, role, _ in turns]
    row = repair_report(repair_dialogues(spark.createDataFrame(turns, "conv_id string, turn long, role string, text string"))).first()
    assert row["audit"] == "".join(edits(steps, 0, None))


def test_an_empty_table_has_no_edits(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(repair_dialogues(turns)).count() == 0
