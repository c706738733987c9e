"""Rates and their printed form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def view_rate_value(views: Column | str, impressions: Column | str) -> Column:
    """``views / impressions * 100`` in doubles, divided first.

    Null or non-numeric input and a zero denominator give null.
    """
    v = _col(views).try_cast("double")
    i = _col(impressions).try_cast("double")
    return F.try_divide(v, F.when(i != 0, i)) * F.lit(100.0)


def format_percent(rate: Column | str) -> Column:
    """Two decimals rounded half up, a ``%`` suffix, no digit grouping; null stays null."""
    rate = _col(rate)
    return F.when(rate.isNotNull(), F.format_string("%.2f%%", rate))


def percent_of(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` as a double; null when ``whole`` is zero or null."""
    whole = _col(whole)
    return F.lit(100.0) * _col(part).cast("double") / F.when(whole != 0, whole.cast("double"))


def share_of(part: Column | str, whole: Column | str) -> Column:
    """``part / whole`` as a double; null when ``whole`` is zero or null."""
    whole = _col(whole)
    return _col(part).cast("double") / F.when(whole != 0, whole.cast("double"))


# Normal quantile for a two-sided 95% interval.
Z_95 = 1.959963984540054


def wilson_interval(successes: Column | str, trials: Column | str, z: float = Z_95) -> tuple[Column, Column]:
    """Lower and upper bound of the Wilson score interval of ``successes / trials``.

    Both are fractions in ``[0, 1]`` around the observed rate; null when
    ``trials`` is zero or null.
    """
    n = F.when(_col(trials) > 0, _col(trials).cast("double"))
    p = _col(successes).cast("double") / n
    z2 = F.lit(z * z)
    centre = (p + z2 / (2 * n)) / (1 + z2 / n)
    half = F.lit(z) * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n)) / (1 + z2 / n)
    # The interval always holds the observed rate; least/greatest keep rounding
    # at p = 0 or p = 1 from putting it just outside.
    # greatest and least skip nulls, so a null rate is kept null explicitly.
    low = F.when(p.isNotNull(), F.greatest(F.lit(0.0), F.least(p, centre - half)))
    high = F.when(p.isNotNull(), F.least(F.lit(1.0), F.greatest(p, centre + half)))
    return low, high
