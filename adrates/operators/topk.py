"""Top-k selection.

``top_k`` keeps the first k rows of a total order: Spark plans this as a
map-side top-k (each task keeps k rows) followed by a final merge of k rows
per task.  ``top_k_per_group`` ranks rows within groups and keeps ranks 1..k;
Spark inserts a partial window-group limit before the shuffle, so at most k
rows per group leave each task however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` column."""
    limited = df.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties broken by ``order`` itself)."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(rank_col) <= k)
