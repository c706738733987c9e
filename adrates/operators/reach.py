"""Distinct counts over any range of days, from one stored sketch per day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketches have up to 2**12 bytes and a standard error of 1.6%; small sets are counted almost exactly.
SKETCH_LG_SIZE = 12


def daily_reach(rows: DataFrame, keys: Sequence[str], who: str) -> DataFrame:
    """Per ``keys``: the number of rows as ``impressions`` and a mergeable sketch of ``who`` as ``cookies``."""
    sketch = F.hll_sketch_agg(who, SKETCH_LG_SIZE)
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("impressions"), sketch.alias("cookies"))


def reach_in_ranges(stored: DataFrame, keys: Sequence[str], ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Rows of :func:`daily_reach` merged over each range of ``event_day``, both ends included.

    Only days inside some range are read.  Someone seen on several days of a
    range counts once in its ``estimate``.  Ranges without rows are absent.
    """
    spans = F.array(*(F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in ranges))
    day = F.col("event_day")
    wanted = stored.filter(day.between(min(a for a, _ in ranges), max(b for _, b in ranges)))
    covering = F.filter(spans, lambda span: (span["first_day"] <= day) & (day <= span["last_day"]))
    return wanted.select(*keys, "impressions", "cookies", F.inline(covering)).groupBy(*keys, "first_day", "last_day").agg(
        F.sum("impressions").alias("impressions"),
        F.hll_sketch_estimate(F.hll_union_agg("cookies")).alias("estimate"),
    )
