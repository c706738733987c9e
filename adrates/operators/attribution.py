"""Crediting views to impressions when their own impression was never logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_MS = 60_000


def first_touches(events: DataFrame) -> DataFrame:
    """One row per impression id: its first impression row, or its first view if no impression was logged.

    ``events`` are parsed rows with ``event_ms`` (null when unreadable) and
    their arrival columns.  The result has ``imp, is_view, event_ms, p, uid``.
    An id whose impression rows all lack a readable time gives no row: it was
    logged, so its views need no credit, and it cannot be placed in time.
    """
    rows = events.filter(F.col("imp").isNotNull() & F.col("eventCode").isin("impression", "view"))
    touch = F.struct(
        (F.col("eventCode") == "view").alias("is_view"), F.col("event_ms").isNull().alias("undated"),
        "event_ms", "received_at", "log_file", "log_offset", "p", "uid",
    )
    first = rows.groupBy("imp").agg(F.min(touch).alias("first")).filter(~F.col("first.undated"))
    return first.select("imp", *(f"first.{c}" for c in ("is_view", "event_ms", "p", "uid")))


def credit_views(touches: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Each view with the latest impression of the same cookie and placement at or before it.

    ``touches`` are the rows of :func:`first_touches`; they are read several
    times, so pass a stored table.  Ties in time go to the greatest impression
    id.  ``credited_imp`` and ``gap_ms`` are null when there is no such
    impression or the view lacks its cookie or placement.

    The search has two levels, so that a crawler's whole history is never
    sorted in one task: events are ordered only within a cookie's minute on a
    placement, and a view with no impression in its own minute takes the last
    one of the minutes before, found among one row per minute.
    """
    key = ["uid", "p", "bucket"]
    known = F.col("uid").isNotNull() & F.col("p").isNotNull()
    rows = touches.filter(known).withColumn("bucket", F.floor(F.col("event_ms") / F.lit(bucket_ms)))
    impression = F.when(~F.col("is_view"), F.struct("event_ms", "imp"))

    buckets = rows.groupBy(*key).agg(F.max(impression).alias("last"), F.bool_or("is_view").alias("has_view"))
    before = Window.partitionBy("uid", "p").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = buckets.withColumn("earlier", F.last("last", ignorenulls=True).over(before)).filter("has_view")

    so_far = Window.partitionBy(*key).orderBy("event_ms", "is_view", "imp").rowsBetween(Window.unboundedPreceding, 0)
    views = rows.withColumn("own", F.last(impression, ignorenulls=True).over(so_far)).filter("is_view")
    found = views.join(earlier.select(*key, "earlier"), key).withColumn("credited", F.coalesce("own", "earlier"))
    columns = ["imp", "p", "uid", "event_ms"]
    credited = found.select(
        *columns, F.col("credited.imp").alias("credited_imp"), (F.col("event_ms") - F.col("credited.event_ms")).alias("gap_ms")
    )
    unknown = touches.filter(F.col("is_view") & ~known).select(*columns)
    return credited.unionByName(unknown, allowMissingColumns=True)
