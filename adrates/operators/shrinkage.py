"""Empirical-Bayes shrinkage of rates with a beta-binomial prior.

Each unit (a placement) has n trials and k successes.  The prior Beta(a, b) is
fitted by maximum likelihood of the beta-binomial,
``sum_j log B(k_j + a, n_j - k_j + b) - log B(a, b)`` (binomial coefficients
do not depend on a, b), and each rate is shrunk to ``(k + a) / (n + a + b)``.

The fit is Newton's method on ``(log a, log b)``.  Units are first collapsed to
distinct ``(n, k)`` pairs with a weight, and that table is checkpointed; each
iteration is one Spark aggregation returning the log-likelihood, gradient and
Hessian, so only six numbers per step reach the Spark driver.  The special
functions are evaluated with numpy inside each task (``mapInPandas``), and the
partial sums of the partitions are added by Spark.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrates.functions.gamma import digamma, log_gamma, trigamma
from adrates.workspace import checkpoint_root

MIN_PARAM, MAX_PARAM = 1e-6, 1e7


MOMENT_NAMES = ("ll", "ga", "gb", "haa", "hbb", "hab")


def _partition_moments(a: float, b: float):
    """Per-partition weighted sums of the log-likelihood, gradient and Hessian terms."""

    def run(batches):
        for pdf in batches:
            n, k, w = (pdf[c].to_numpy(dtype=float) for c in ("n", "k", "w"))
            d_ab, t_ab = digamma(n + a + b), trigamma(n + a + b)
            terms = {
                "ll": log_gamma(k + a) + log_gamma(n - k + b) - log_gamma(n + a + b)
                - log_gamma(a) - log_gamma(b) + log_gamma(a + b),
                "ga": digamma(k + a) - d_ab - digamma(a) + digamma(a + b),
                "gb": digamma(n - k + b) - d_ab - digamma(b) + digamma(a + b),
                "haa": trigamma(k + a) - t_ab - trigamma(a) + trigamma(a + b),
                "hbb": trigamma(n - k + b) - t_ab - trigamma(b) + trigamma(a + b),
                "hab": trigamma(a + b) - t_ab,
            }
            yield pd.DataFrame({name: [float(np.sum(w * terms[name]))] for name in MOMENT_NAMES})

    return run


def _moments(table: DataFrame, a: float, b: float) -> tuple[float, ...]:
    schema = ", ".join(f"{name} double" for name in MOMENT_NAMES)
    parts = table.mapInPandas(_partition_moments(a, b), schema)
    row = parts.agg(*[F.sum(name).alias(name) for name in MOMENT_NAMES]).first()
    return tuple(row[name] for name in MOMENT_NAMES)


def fit_beta_binomial(units: DataFrame, max_iter: int = 100, tol: float = 1e-10) -> tuple[float, float]:
    """Maximum-likelihood ``(a, b)`` from a DataFrame of ``n`` (trials) and ``k`` (successes) per unit."""
    checkpoint_root(units.sparkSession)
    table = units.groupBy("n", "k").agg(F.count(F.lit(1)).alias("w")).checkpoint(eager=True)
    totals = table.agg(F.sum(F.col("k") * F.col("w")).alias("k"), F.sum(F.col("n") * F.col("w")).alias("n")).first()
    if not totals["n"]:
        return float("nan"), float("nan")
    mean = min(max(totals["k"] / totals["n"], 1e-3), 1 - 1e-3)
    theta = [math.log(2 * mean), math.log(2 * (1 - mean))]
    ll, ga, gb, haa, hbb, hab = _moments(table, math.exp(theta[0]), math.exp(theta[1]))
    for _ in range(max_iter):
        a, b = math.exp(theta[0]), math.exp(theta[1])
        # Gradient and Hessian with respect to (log a, log b).
        g = [a * ga, b * gb]
        h = [[a * a * haa + a * ga, a * b * hab], [a * b * hab, b * b * hbb + b * gb]]
        det = h[0][0] * h[1][1] - h[0][1] * h[1][0]
        if h[0][0] < 0 and det > 0:
            step = [-(h[1][1] * g[0] - h[0][1] * g[1]) / det, -(-h[1][0] * g[0] + h[0][0] * g[1]) / det]
        else:
            scale = 1.0 / max(1.0, abs(g[0]) + abs(g[1]))
            step = [scale * g[0], scale * g[1]]
        size = 1.0
        while True:
            cand = [theta[0] + size * step[0], theta[1] + size * step[1]]
            cand = [min(max(c, math.log(MIN_PARAM)), math.log(MAX_PARAM)) for c in cand]
            moments = _moments(table, math.exp(cand[0]), math.exp(cand[1]))
            if moments[0] >= ll - 1e-12 * abs(ll) or size < 1e-6:
                break
            size /= 2
        moved = max(abs(cand[0] - theta[0]), abs(cand[1] - theta[1]))
        theta, (ll, ga, gb, haa, hbb, hab) = cand, moments
        if moved < tol:
            break
    return math.exp(theta[0]), math.exp(theta[1])


def shrink_rates(units: DataFrame, a: float, b: float) -> DataFrame:
    """Add ``smoothed_rate = (k + a) / (n + a + b)`` and the prior's ``alpha`` and ``beta``."""
    return units.withColumns(
        {
            "smoothed_rate": (F.col("k") + F.lit(a)) / (F.col("n") + F.lit(a + b)),
            "alpha": F.lit(a),
            "beta": F.lit(b),
        }
    )
