"""Impression-level operators: outcomes, orphans and sessions.

Everything here is keyed by impression id or cookie and built from
aggregations with map-side partial combine, so one hot key (a crawler cookie,
an impression id resent many times) costs a few partial rows per task rather
than a task of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrates.functions.parsing import millis_to_timestamp
from adrates.operators.topk import top_k_per_group

SESSION_GAP_MS = 30 * 60 * 1000


IMPRESSION_COLUMNS = ("p", "c", "uid", "userAgent")


def impression_outcomes(timed_events: DataFrame, columns: Sequence[str] = IMPRESSION_COLUMNS) -> DataFrame:
    """One row per impression id with an ``impression`` row.

    ``timed_events`` are parsed rows with a readable ``event_ms`` and
    ``received_at``.  The first impression row (by event time, arrival, file,
    offset) gives ``columns`` and ``impression_time``; ask only for the columns
    needed, as all of them are sorted and shuffled with it. ``viewed`` and
    ``clicked`` tell whether any view or click row shares the id, and
    ``view_latency_ms`` is the earliest view time minus the impression time.
    ``impression_ms`` and ``impression_log_file`` are the event time and file
    of that first impression row.
    """
    is_imp = F.col("eventCode") == "impression"
    first = F.struct("event_ms", "received_at", "log_file", "log_offset", *columns)
    agg = timed_events.filter(F.col("imp").isNotNull()).groupBy("imp").agg(
        F.min(F.when(is_imp, first)).alias("_first"),
        F.bool_or(F.col("eventCode") == "view").alias("viewed"),
        F.bool_or(F.col("eventCode") == "click").alias("clicked"),
        F.min(F.when(F.col("eventCode") == "view", F.col("event_ms"))).alias("_first_view_ms"),
    )
    return agg.filter(F.col("_first").isNotNull()).select(
        "imp",
        millis_to_timestamp("_first.event_ms").alias("impression_time"),
        *(F.col(f"_first.{c}").alias(c) for c in columns),
        "viewed",
        "clicked",
        (F.col("_first_view_ms") - F.col("_first.event_ms")).alias("view_latency_ms"),
        F.col("_first.event_ms").alias("impression_ms"),
        F.col("_first.log_file").alias("impression_log_file"),
    )


def orphan_events(events: DataFrame, codes: tuple[str, ...] = ("view", "click", "error")) -> DataFrame:
    """Rows with one of ``codes`` whose impression id has no ``impression`` row.

    An anti-join against the distinct ids that have an impression; the right
    side is deduplicated, and adaptive execution splits a skewed left key.
    """
    with_imp = events.filter(F.col("imp").isNotNull())
    served = with_imp.filter(F.col("eventCode") == "impression").select("imp").distinct()
    candidates = with_imp.filter(F.col("eventCode").isin(*codes))
    return candidates.join(served, "imp", "left_anti")


def sessions(timed_events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions per cookie: a new one starts when the gap to the previous event exceeds ``gap_ms``.

    Events are first folded into ``gap_ms``-wide time buckets per cookie:
    two events in one bucket are less than ``gap_ms`` apart, so a bucket
    never holds a session break.  Only the bucket summaries (at most one per
    cookie and bucket) are ordered per cookie to find the breaks, which keeps
    the ordered window bounded by elapsed time rather than by event volume.
    """
    rows = timed_events.filter(F.col("uid").isNotNull())
    buckets = rows.groupBy("uid", F.floor(F.col("event_ms") / F.lit(gap_ms)).alias("_bucket")).agg(
        F.min("event_ms").alias("_start"),
        F.max("event_ms").alias("_end"),
        F.count(F.lit(1)).alias("_events"),
        F.count_if(F.col("eventCode") == "impression").alias("_impressions"),
    )
    w = Window.partitionBy("uid").orderBy("_bucket")
    gap = F.col("_start") - F.lag("_end").over(w)
    starts = buckets.withColumn("_new", F.when(gap.isNull() | (gap > gap_ms), 1).otherwise(0))
    numbered = starts.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    out = numbered.groupBy("uid", "_session").agg(
        F.min("_start").alias("_start"),
        F.max("_end").alias("_end"),
        F.sum("_events").alias("events"),
        F.sum("_impressions").alias("impressions"),
    )
    return out.select(
        "uid",
        millis_to_timestamp("_start").alias("session_start"),
        millis_to_timestamp("_end").alias("session_end"),
        F.col("events").cast("bigint").alias("events"),
        F.col("impressions").cast("bigint").alias("impressions"),
    )


def frequency_ordinal_counts(days: DataFrame, cap: int = 10) -> DataFrame:
    """Impressions and viewed impressions by ordinal within each cookie's day.

    ``days`` has ``uid, event_day, impression_ms, imp, viewed``.  Impressions
    are numbered 1, 2, ... per cookie and day by time, then id; ordinals from
    ``cap`` on share the label ``'<cap>+'``.  Only ordinals below ``cap`` are
    ranked, through a per-group limit that keeps at most ``cap - 1`` rows per
    cookie and day in each task; the tail counts are all impressions minus
    the ranked ones, so no cookie's day is ever sorted in full.
    """
    ranked = top_k_per_group(days, ["uid", "event_day"], cap - 1, [F.col("impression_ms"), F.col("imp")], "ordinal")
    tail = f"{cap}+"
    viewed = F.col("viewed").cast("int")
    every = days.select(F.lit(tail).alias("ordinal"), F.lit(1).alias("_n"), viewed.alias("_v"))
    early = ranked.select(F.col("ordinal").cast("string").alias("ordinal"), F.lit(1).alias("_n"), viewed.alias("_v"))
    not_tail = ranked.select(F.lit(tail).alias("ordinal"), F.lit(-1).alias("_n"), (-viewed).alias("_v"))
    counts = every.unionByName(early).unionByName(not_tail).groupBy("ordinal").agg(
        F.sum("_n").cast("bigint").alias("impressions"), F.sum("_v").cast("bigint").alias("viewed")
    )
    return counts.filter(F.col("impressions") > 0)
