"""Record filters: drop incomplete records and, optionally, placeholder values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_FIELDS = ("p", "userAgent", "eventCode")
# Placeholder strings that stand for a missing value when sentinels are dropped.
SENTINELS = ("", "-")


def drop_incomplete(df: DataFrame, columns: Sequence[str] = REPORT_FIELDS) -> DataFrame:
    """Drop rows where any of ``columns`` is null; empty strings and ``-`` stay."""
    return df.na.drop("any", subset=list(columns))


def drop_sentinels(
    df: DataFrame, columns: Sequence[str] = REPORT_FIELDS, sentinels: Sequence[str] = SENTINELS
) -> DataFrame:
    """Drop rows where any of ``columns`` equals a sentinel exactly (no trimming)."""
    if not sentinels:
        return df
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(c).isNull() | ~F.col(c).isin(*sentinels))
    return df.filter(cond)
