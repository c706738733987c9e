"""Exact nearest-rank quantiles per group, in two bounded passes.

The q-quantile of n values is the smallest value v with at least ``q * n``
values at or below v, i.e. the value of rank ``ceil(q * n)``.

Sorting every group would put a whole group in one task.  Instead, one
aggregation builds a histogram ``(group, bucket, value, count)`` with
``bucket = value >> bits``, and both passes read it:

1. summing the histogram per group and bucket, a running sum over the
   buckets of a group finds the bucket that holds each target rank and the
   rank within it;
2. joining the histogram to those target buckets, a running sum over the
   values of one target bucket picks the value at the rank within it.

Step 1 orders at most one row per non-empty bucket, step 2 at most
``2 ** bits`` distinct values per target.  The histogram is an aggregation
with partial combine, so a large or skewed group is never gathered in one
place.  The histogram is written once to the session's checkpoint folder, so
the input is read and parsed once and both passes read the written table.
The target table holds one row per group and quantile; the adaptive planner
broadcasts it when its measured size is small and joins by shuffle otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrates.workspace import checkpoint_root



def _on_bucket(group: Sequence[str], prefix: str) -> Column:
    """Join condition to a renamed target table: same bucket, group keys equal with nulls equal."""
    cond = F.col("_bucket") == F.col(f"{prefix}bucket")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"{prefix}{g}"))
    return cond


def _target_rank(q: float, rule: str) -> Column:
    """Rank to select out of ``_n`` values, with exact decimal arithmetic.

    ``nearest``: ``ceil(q * n)``, the smallest value with at least a fraction q
    at or below it.  ``closest``: the rank closest to ``q * n`` (halves up).
    Both are clamped to ``[1, n]``.
    """
    qn = F.lit(Decimal(str(q))) * F.col("_n")
    rank = F.ceil(qn) if rule == "nearest" else F.floor(qn + F.lit(Decimal("0.5")))
    return F.least(F.col("_n"), F.greatest(F.lit(1), rank.cast("bigint")))


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: Sequence[float],
    bits: int = 16,
    rule: str = "nearest",
) -> DataFrame:
    """Per group: ``n`` and one column ``q0, q1, ...`` per quantile (null-free ``value`` rows only).

    ``rule`` picks the rank of each quantile; see :func:`_target_rank`.
    """
    if rule not in ("nearest", "closest"):
        raise ValueError(f"unknown rank rule {rule!r}")
    group = list(group)
    rows = df.filter(F.col(value).isNotNull()).select(*group, F.col(value).cast("bigint").alias("_v"))
    hist = rows.groupBy(*group, F.shiftright("_v", bits).alias("_bucket"), "_v").agg(
        F.count(F.lit(1)).alias("_vc")
    )
    checkpoint_root(df.sparkSession)
    hist = hist.checkpoint(eager=True)

    coarse = hist.groupBy(*group, "_bucket").agg(F.sum("_vc").alias("_c"))
    w = Window.partitionBy(*group).orderBy("_bucket")
    coarse = coarse.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    coarse = coarse.withColumn("_n", F.sum("_c").over(Window.partitionBy(*group)))
    targets = [F.struct(F.lit(i).alias("_q"), _target_rank(q, rule).alias("_rank")) for i, q in enumerate(quantiles)]
    ranked = coarse.select(*group, "_bucket", "_c", "_cum", "_n", F.inline(F.array(*targets)))
    hit = ranked.filter((F.col("_cum") - F.col("_c") < F.col("_rank")) & (F.col("_rank") <= F.col("_cum")))
    keyed = hit.select(
        *[F.col(g).alias(f"_h_{g}") for g in group],
        F.col("_bucket").alias("_h_bucket"),
        "_q",
        "_n",
        (F.col("_rank") - (F.col("_cum") - F.col("_c"))).alias("_within"),
    )

    joined = hist.join(keyed, _on_bucket(group, "_h_"), "inner")
    wv = Window.partitionBy(*group, "_q").orderBy("_v")
    joined = joined.withColumn("_vcum", F.sum("_vc").over(wv.rowsBetween(Window.unboundedPreceding, 0)))
    picked = joined.filter((F.col("_vcum") - F.col("_vc") < F.col("_within")) & (F.col("_within") <= F.col("_vcum")))
    return picked.groupBy(*group).agg(
        F.first("_n").alias("n"),
        *[F.max(F.when(F.col("_q") == i, F.col("_v"))).alias(f"q{i}") for i in range(len(quantiles))],
    )
