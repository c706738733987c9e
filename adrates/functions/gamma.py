"""Log-gamma, digamma and trigamma for numpy arrays.

Each shifts the argument up by six with the recurrence, then applies the
asymptotic (Stirling) series, which is accurate to about 1e-10 from there.
Valid for positive arguments.  Used inside tasks (``mapInPandas``) on
partitions of a Spark table.
"""

from __future__ import annotations

import math

import numpy as np

_SHIFT = 6
_HALF_LOG_2PI = 0.5 * math.log(2 * math.pi)


def log_gamma(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, dtype=float)
    z = x + _SHIFT
    inv = 1.0 / z
    inv2 = inv * inv
    series = (z - 0.5) * np.log(z) - z + _HALF_LOG_2PI + inv * (
        1 / 12 - inv2 * (1 / 360 - inv2 * (1 / 1260 - inv2 / 1680))
    )
    shift = sum(np.log(x + i) for i in range(_SHIFT))
    return series - shift


def digamma(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, dtype=float)
    z = x + _SHIFT
    inv = 1.0 / z
    inv2 = inv * inv
    series = np.log(z) - 0.5 * inv - inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 / 240)))
    shift = sum(1.0 / (x + i) for i in range(_SHIFT))
    return series - shift


def trigamma(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, dtype=float)
    z = x + _SHIFT
    inv = 1.0 / z
    inv2 = inv * inv
    series = inv + 0.5 * inv2 + inv * inv2 * (1 / 6 - inv2 * (1 / 30 - inv2 * (1 / 42 - inv2 / 30)))
    shift = sum(1.0 / (x + i) ** 2 for i in range(_SHIFT))
    return series + shift
