"""Time until an event, where some rows were watched for too short a time to see it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def share_reached(rows: DataFrame, group: str, seconds: Sequence[int]) -> DataFrame:
    """Kaplan-Meier estimate of the share of each group that had its event within given times.

    ``rows`` has ``group``, ``time_ms`` (to the event, or to the end of
    watching) and ``happened``.  The result has one row per group and entry of
    ``seconds`` with ``share`` and ``at_risk``, the rows whose time is at least
    that long.  Later times are counted together, so a group is ordered over
    at most one row for each millisecond up to the longest of ``seconds``.
    """
    beyond = max(seconds) * 1000 + 1
    times = rows.groupBy(group, F.least("time_ms", F.lit(beyond)).alias("time_ms")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("happened").alias("d")
    )
    from_here = Window.partitionBy(group).orderBy(F.col("time_ms").desc()).rowsBetween(Window.unboundedPreceding, 0)
    steps = times.withColumn("left", F.sum("n").over(from_here))
    aggregates = []
    for s in seconds:
        until = F.col("time_ms") <= s * 1000
        # The product of (1 - d / left) as a sum of logarithms; one factor of zero makes it zero.
        ends = F.coalesce(F.bool_or(until & (F.col("d") == F.col("left"))), F.lit(False))
        log_left = F.sum(F.when(until & (F.col("d") < F.col("left")), F.log1p(-F.col("d") / F.col("left"))))
        aggregates.append(F.struct(
            F.lit(s).alias("seconds"),
            F.when(ends, 1.0).otherwise(-F.expm1(F.coalesce(log_left, F.lit(0.0)))).alias("share"),
            F.coalesce(F.sum(F.when(F.col("time_ms") >= s * 1000, F.col("n"))), F.lit(0)).alias("at_risk"),
        ))
    return steps.groupBy(group).agg(F.array(*aggregates).alias("curve")).select(group, F.inline("curve"))
