"""View and impression counting per segment, and the view-rate report.

The report counts views and impressions per ``(cleanUA, category)`` and keeps
the segments that have both.  ``segment_counts`` does it in **one**
aggregation with two conditional counts: one scan, one shuffle of partially
aggregated rows (at most one row per segment per task), so a hot placement or
agent cannot skew it.  ``two_branch_report`` is the literal branch-count-join
shape; it gives the same rows and serves as a cross-check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrates.functions.agents import DEFAULT_RULES, Rules, user_agent_label
from adrates.functions.rates import format_percent, view_rate_value

VIEW_CODE = "view"
IMPRESSION_CODE = "impression"
SEGMENT_KEYS = ("cleanUA", "category")
REPORT_COLUMNS = ("cleanUAView", "categoryView", "viewCt", "impCt", "viewRate")


def exact_code(code: str, column: str = "eventCode") -> Column:
    """Case-sensitive equality with an event code; null never matches."""
    return F.col(column) == F.lit(code)


def lenient_code(codes: Sequence[str], column: str = "eventCode") -> Column:
    """Match after trimming white space and folding case, against any of ``codes``."""
    folded = F.lower(F.regexp_replace(F.col(column), r"^\s+|\s+$", ""))
    return folded.isin(*[c.lower() for c in codes])


def with_label(df: DataFrame, agent_col: str = "userAgent", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``cleanUA``, the OS/browser label of the agent."""
    return df.withColumn("cleanUA", user_agent_label(agent_col, rules))


def segment_counts(
    events: DataFrame,
    keys: Sequence[str] = SEGMENT_KEYS,
    is_view: Column | None = None,
    is_impression: Column | None = None,
) -> DataFrame:
    """``keys, views, impressions`` for every segment with a view or an impression row."""
    is_view = exact_code(VIEW_CODE) if is_view is None else is_view
    is_impression = exact_code(IMPRESSION_CODE) if is_impression is None else is_impression
    relevant = events.filter(is_view | is_impression)
    return relevant.groupBy(*keys).agg(
        F.count_if(is_view).alias("views"), F.count_if(is_impression).alias("impressions")
    )


def report_from_counts(counts: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Segments with both a view and an impression, with the printed view rate."""
    both = counts.filter((F.col("views") > 0) & (F.col("impressions") > 0))
    return both.select(
        *extra_keys,
        F.col("cleanUA").alias("cleanUAView"),
        F.col("category").alias("categoryView"),
        F.col("views").cast("bigint").alias("viewCt"),
        F.col("impressions").cast("bigint").alias("impCt"),
        format_percent(view_rate_value("views", "impressions")).alias("viewRate"),
    )


def fused_report(
    events: DataFrame,
    is_view: Column | None = None,
    is_impression: Column | None = None,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """The report from labelled, categorised events in one aggregation.

    ``extra_keys`` (such as an event day) become leading grouping columns.
    """
    counts = segment_counts(events, (*extra_keys, *SEGMENT_KEYS), is_view, is_impression)
    return report_from_counts(counts, extra_keys)


# -- the literal branch shape, kept as a cross-check of the fused plan ---------


def filter_event(df: DataFrame, code: str, column: str = "eventCode") -> DataFrame:
    """Rows whose event code equals ``code`` exactly; null codes are dropped."""
    return df.filter(exact_code(code, column))


def split_branches(df: DataFrame, codes: Sequence[str] = (VIEW_CODE, IMPRESSION_CODE)) -> DataFrame:
    """Rows of each branch tagged with a ``branch`` column (one filter per code)."""
    parts = [filter_event(df, c).withColumn("branch", F.lit(c)) for c in codes]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def count_events(df: DataFrame, keys: Sequence[str], names: Sequence[str], count_name: str) -> DataFrame:
    """Rows per group, with the grouping columns renamed to ``names``."""
    renamed = df.withColumnsRenamed(dict(zip(keys, names)))
    return renamed.groupBy(*names).agg(F.count(F.lit(1)).alias(count_name))


def join_counts(views: DataFrame, impressions: DataFrame) -> DataFrame:
    """Inner join of the two count tables on both keys, nulls equal, then drop the copies."""
    cond = F.col("cleanUAView").eqNullSafe(F.col("cleanUAImp")) & F.col("categoryView").eqNullSafe(
        F.col("categoryImp")
    )
    return views.join(impressions, cond, "inner").drop("cleanUAImp", "categoryImp")


def two_branch_report(events: DataFrame) -> DataFrame:
    """The report as two filtered branches, two counts and a join."""
    views = count_events(filter_event(events, VIEW_CODE), SEGMENT_KEYS, ("cleanUAView", "categoryView"), "viewCt")
    imps = count_events(filter_event(events, IMPRESSION_CODE), SEGMENT_KEYS, ("cleanUAImp", "categoryImp"), "impCt")
    joined = join_counts(views, imps)
    return joined.select(
        "cleanUAView", "categoryView", "viewCt", "impCt",
        format_percent(view_rate_value("viewCt", "impCt")).alias("viewRate"),
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Report rows by label then category, nulls first."""
    return report.orderBy(F.col("cleanUAView").asc_nulls_first(), F.col("categoryView").asc_nulls_first())
