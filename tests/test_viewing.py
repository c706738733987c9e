"""Credits, view-time curves, broken tags and outlying segments, on small rows and against brute force."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest

from adrates.functions.binomial import two_sided_p_value
from adrates.operators.attribution import credit_views
from adrates.operators.survival import share_reached
from tests.conftest import assert_same_rows


def test_credits_match_brute_force(spark):
    # Touches made up for the test: one busy cookie, ties in time, and views without a cookie or placement.
    rng = random.Random(5)
    touches = [
        (f"i{n:04}", rng.random() < 0.4, rng.choice([rng.randrange(200), rng.randrange(10**6)]),
         rng.choice(["1", "1", "2", None]), rng.choice(["a", "a", "a", "b", None]))
        for n in range(600)
    ]
    expected = []
    for imp, is_view, ms, p, uid in touches:
        if is_view:
            seen = [(t[2], t[0]) for t in touches if not t[1] and t[2] <= ms and t[3:] == (p, uid) and None not in (p, uid)]
            best = max(seen, default=None)
            expected.append((imp, p, uid, ms, best and best[1], best and ms - best[0]))
    frame = spark.createDataFrame(touches, "imp string, is_view boolean, event_ms long, p string, uid string")
    for bucket_ms in (50, 60_000):
        assert_same_rows(credit_views(frame, bucket_ms).collect(), expected, f"buckets of {bucket_ms} ms")
    assert credit_views(frame.limit(0)).collect() == []


def test_share_reached_allows_for_unfinished_rows(spark):
    # Of four rows one ends unseen after 1.5 s, so the event at 2 s happens to one of two.
    rows = [("x", 500, True), ("x", 1500, False), ("x", 2000, True), ("x", 9000, False), ("y", 1000, True), ("z", 10, False)]
    frame = spark.createDataFrame(rows, "g string, time_ms long, happened boolean")
    expected = [("x", 1, 0.25, 3), ("x", 2, 0.625, 2), ("y", 1, 1.0, 1), ("y", 2, 1.0, 0), ("z", 1, 0.0, 0), ("z", 2, 0.0, 0)]
    assert_same_rows(share_reached(frame, "g", (1, 2)).collect(), expected, "curve")


def _exact_p_value(k: int, n: int, chance: Fraction) -> float:
    terms = [math.comb(n, i) * chance**i * (1 - chance) ** (n - i) for i in range(n + 1)]
    return float(min(1, 2 * min(sum(terms[: k + 1]), sum(terms[k:]))))


@pytest.mark.parametrize("n", [1, 2, 17, 60])
def test_p_values_are_exact(n):
    for chance in (Fraction(1, 50), Fraction(1, 2), Fraction(7, 10)):
        for k in range(n + 1):
            assert two_sided_p_value(k, n, float(chance)) == pytest.approx(_exact_p_value(k, n, chance), abs=1e-12)


def test_p_values_of_huge_segments():
    # Two standard deviations from the mean of ten billion trials: the normal limit holds.
    n, k = 10**10, 5 * 10**9 + 10**5
    assert two_sided_p_value(k, n, 0.5) == pytest.approx(math.erfc(math.sqrt(2)), abs=1e-5)
    assert two_sided_p_value(0, 10, 0.0) == 1.0
    assert two_sided_p_value(3, 10, 1.0) == 0.0
