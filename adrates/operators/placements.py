"""The placement-to-category dimension.

The placement file is plain ``placement,category`` text: no header, no quoting.
A line is valid when it splits on every comma into exactly two fields; an
empty field reads as null.  Everything else is quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrates.functions.parsing import strip_line_end


def _fields(line: Column) -> Column:
    return F.split(strip_line_end(line), ",", -1)


def placement_field_count(line: Column | str = "line") -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return F.size(_fields(line))


def parse_placement_lines(lines: DataFrame, line_col: str = "line", number_col: str = "line_no") -> DataFrame:
    """``line_no, placement, category`` for every valid two-field line."""
    fields = _fields(F.col(line_col))
    return lines.filter(F.size(fields) == 2).select(
        F.col(number_col).alias("line_no"),
        F.nullif(fields.getItem(0), F.lit("")).alias("placement"),
        F.nullif(fields.getItem(1), F.lit("")).alias("category"),
    )


def placement_rejects(lines: DataFrame, line_col: str = "line", number_col: str = "line_no") -> DataFrame:
    """Lines with a field count other than two, as ``line_no, stage, reason, record``."""
    return lines.filter(placement_field_count(line_col) != 2).select(
        F.col(number_col).alias("line_no"),
        F.lit("placement").alias("stage"),
        F.lit("field count").alias("reason"),
        F.col(line_col).alias("record"),
    )


def join_category(events: DataFrame, placements: DataFrame, key: str = "p") -> DataFrame:
    """Inner join of events to their placement categories on exact string equality.

    A placement listed k times repeats each of its events k times; events
    whose placement is unknown are dropped.  Adds ``category``.
    """
    dim = placements.select(F.col("placement").alias("_placement"), "category")
    joined = events.join(dim, F.col(key) == F.col("_placement"), "inner")
    return joined.drop("_placement")


def first_category(placements: DataFrame) -> DataFrame:
    """One row per placement: the category of its valid line with the smallest line number."""
    return placements.groupBy("placement").agg(
        F.min_by("category", "line_no").alias("category")
    )


def placement_summary(placements: DataFrame) -> DataFrame:
    """Per placement: valid line count, sorted distinct non-null categories, first line, null flag."""
    return placements.groupBy("placement").agg(
        F.count(F.lit(1)).alias("lines"),
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.min("line_no").alias("first_line_no"),
        F.bool_or(F.col("category").isNull()).alias("has_null"),
    )
