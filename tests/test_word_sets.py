"""Closed word sets of user agents against brute force over all intersections."""

from __future__ import annotations

import re

import pytest

from adrates.operators.word_sets import closed_word_sets
from adrates.plans import inventory
from tests.conftest import assert_same_rows


def _closed_sets(texts, min_share):
    """Every intersection of target texts that is heavy enough; ``texts`` are (words, records, target)."""
    least = min_share * sum(n for _, n, target in texts if target)
    found = set()
    for words in {frozenset(w) for w, _, target in texts if target}:
        found |= {words} | {words & other for other in found}
    for words in found - {frozenset()}:
        inside = [(n, target) for w, n, target in texts if words <= set(w)]
        records = sum(n for n, target in inside if target)
        if records >= least:
            yield sorted(words), sum(t for _, t in inside), records, sum(n for n, t in inside if not t)


def test_sets_over_more_than_one_mask(spark):
    # Made-up texts with over 62 frequent words, a word in all of them, and one text without words.
    texts = [([f"w{i:03}", f"w{i + 1:03}", "all"], 1 + i % 3, i % 7 != 0) for i in range(90)] + [([], 5, True)]
    frame = spark.createDataFrame(texts, "words array<string>, records long, target boolean")
    assert_same_rows(closed_word_sets(frame, 0.005).collect(), _closed_sets(texts, 0.005), "made-up texts")
    assert closed_word_sets(frame.limit(0), 0.01).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rule_candidates(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    texts = [
        ({w for w in re.findall(r"[^\W_]+", r["userAgent"]) if w[0].isalpha()}, r["records"], r["cleanUA"] == "Other")
        for r in inventory.user_agent_labels(spark, data_dir).collect()
    ]
    expected = [(" ".join(words), *counts) for words, *counts in _closed_sets(texts, 0.01)]
    assert expected
    assert_same_rows(inventory.user_agent_rule_candidates(spark, data_dir).collect(), expected, folder)
