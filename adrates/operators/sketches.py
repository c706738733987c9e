"""Approximate aggregates with stated error bounds, each one mergeable pass.

All three build a small sketch per task, merge sketches across tasks and read
estimates from the merged sketch, so memory per task is bounded by the sketch
size whatever the data volume or key skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent-items sketch size; its count error is at most 3.5 / size of all rows.
FREQUENT_ITEMS_TRACKED = 10_000
FREQUENT_ITEMS_ERROR = 3.5 / FREQUENT_ITEMS_TRACKED


def heavy_hitters(df: DataFrame, column: str, min_share: float, tracked: int = FREQUENT_ITEMS_TRACKED) -> DataFrame:
    """Values of ``column`` whose share of rows is at least ``min_share``.

    Returns ``column, estimate`` for every value whose estimated count reaches
    the midpoint between ``min_share`` and ``min_share / 2`` of all rows: with
    the sketch error below a quarter of ``min_share``, every value at or above
    ``min_share`` is kept and none below ``min_share / 2``.
    """
    k = int(2 / min_share) + 1
    summary = df.agg(
        F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(tracked)).alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    items = summary.select("n", F.inline("top"))
    threshold = F.col("n") * F.lit(0.75 * min_share)
    return items.filter(F.col("count") >= threshold).select(
        F.col("item").alias(column), F.col("count").cast("bigint").alias("estimate")
    )


def approx_distinct(df: DataFrame, group: Sequence[str], column: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null ``column`` values per group via an HLL sketch (~0.8% error)."""
    sketch = F.call_function("hll_sketch_agg", F.col(column), F.lit(lg_k))
    return df.groupBy(*group).agg(F.call_function("hll_sketch_estimate", sketch).alias("estimate"))


def approx_quantiles(
    df: DataFrame, group: Sequence[str], column: str, quantiles: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Per group: row count and approximate quantiles (rank error at most n / accuracy).

    The quantiles are values of the column; they come back as ``q0, q1, ...``.
    """
    qs = F.percentile_approx(F.col(column), list(quantiles), accuracy)
    agg = df.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), qs.alias("_qs"))
    return agg.select(*group, "n", *[F.get("_qs", i).alias(f"q{i}") for i in range(len(quantiles))])
