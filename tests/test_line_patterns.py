"""Patterns that sum up rejected lines: the laws they keep, on made-up lines and on the log."""

from __future__ import annotations

import re

import pytest

from adrates.operators.line_patterns import line_patterns, literal_length, pattern_regex
from adrates.plans import inventory


def _matches(pattern: str, text: str) -> bool:
    return re.fullmatch(".*".join(map(re.escape, pattern.split("*"))), text, re.DOTALL) is not None


def _check_laws(rows, texts):
    patterns = [r["pattern"] for r in rows]
    assert len(set(patterns)) == len(patterns) <= 100
    counts = dict.fromkeys(patterns, 0)
    for text in texts:
        fitting = [p for p in patterns if _matches(p, text)]
        counts[min(fitting, key=lambda p: (-literal_length(p), p.encode()))] += 1
    assert counts == {r["pattern"]: r["lines"] for r in rows}
    assert all(_matches(r["pattern"], r["example"]) for r in rows)


def test_patterns_of_made_up_lines(spark):
    # Made-up log lines: two common shapes, blank lines, stars, line breaks and one very long word.
    texts = [f"open file {i}, mode=read" for i in range(300)] + [f"closed by user {i}: (why?)" for i in range(200)]
    texts += ["", "", "a*b", "*", "x\ny", "long" * 50_000, "ünïcode=1\\E"] + [""] * 40
    rows = line_patterns(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    _check_laws(rows, texts)
    found = {r["pattern"]: r["lines"] for r in rows}
    assert found["open file *, mode=read"] == 300
    assert found["closed by user *: (why?)"] == 200
    assert found[""] == 42


def test_few_or_no_lines(spark):
    def patterns(*texts):
        frame = spark.createDataFrame([(t,) for t in texts], "text string")
        return {r["pattern"]: r["lines"] for r in line_patterns(frame).collect()}

    assert patterns() == {}
    assert patterns(None, "one", "one") == {"": 1, "one": 2}


def test_regex_of_a_pattern():
    assert pattern_regex("a*b*c") == r"(?s)\Aa(?>.*?b).*c\z"
    assert pattern_regex("*") == r"(?s)\A"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_patterns_of_the_log(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    texts = [r["record"].removesuffix("\r") for r in inventory.log_line_rejects(spark, data_dir).collect()]
    rows = inventory.malformed_line_patterns(spark, data_dir).collect()
    _check_laws(rows, texts)
    kept = sum(literal_length(r["pattern"]) * r["lines"] for r in rows)
    assert len(texts) < 1000 or kept >= 0.45 * sum(map(len, texts))
