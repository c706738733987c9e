"""Exact two-sided binomial tests, accurate from one trial to billions."""

from __future__ import annotations

import math

import numpy as np

_CHUNK = 4096


def _stirling_error(n: int) -> float:
    """``log(n!)`` minus Stirling's approximation of it."""
    if n < 16:
        return math.lgamma(n + 1) - (n + 0.5) * math.log(n) + n - 0.5 * math.log(2 * math.pi)
    return (1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * n * n)) / (n * n)) / (n * n)) / n


def _deviance(x: int, mean: float) -> float:
    """``x log(x / mean) + mean - x`` without cancelling large logarithms."""
    gap = mean - x
    return gap - x * math.log1p(gap / x)


def probability(k: int, n: int, chance: float) -> float:
    """Chance of exactly ``k`` successes in ``n`` trials, for ``0 < chance < 1``."""
    if k == 0:
        return math.exp(n * math.log1p(-chance))
    if k == n:
        return math.exp(n * math.log(chance))
    log_p = _stirling_error(n) - _stirling_error(k) - _stirling_error(n - k)
    log_p -= _deviance(k, n * chance) + _deviance(n - k, n * (1 - chance))
    return math.exp(log_p) * math.sqrt(n / (2 * math.pi * k * (n - k)))


def two_sided_p_value(k: int, n: int, chance: float) -> float:
    """Twice the smaller of ``P(X <= k)`` and ``P(X >= k)``, at most 1.

    Only the tail that leads away from the mean is summed.  Its terms fall
    steadily, so it ends after some ten standard deviations.
    """
    if chance <= 0 or chance >= 1:
        return 1.0 if k == n * chance else 0.0
    if k < n * chance:
        k, chance = n - k, 1 - chance
    odds = chance / (1 - chance)
    here = probability(k, n, chance)
    tail, term, at = here, here, k
    while at < n and term > tail * 1e-17:
        steps = np.arange(at, min(at + _CHUNK, n), dtype=float)
        terms = term * np.cumprod((n - steps) / (steps + 1) * odds)
        tail += float(terms.sum())
        term, at = float(terms[-1]), at + len(steps)
    return min(1.0, 2 * min(tail, 1 - tail + here))
