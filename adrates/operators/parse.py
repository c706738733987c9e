"""Log-line parsing operators.

``parse_log_lines`` classifies every landed line and, for ``ok`` lines, projects
the requested keys into string columns.  The status is one anchored regular
expression and each key a few plain string functions, so the whole parse stays
inside generated code.  The prepared line and the status are computed once:
both steps are emitted through a one-row generator (``inline``), which
Catalyst does not inline into later filters and projections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrates.functions.parsing import (
    LOG_KEYS,
    STATUS_OK,
    STATUSES,
    key_value,
    marked_body,
    status_of,
    strip_line_end,
)

PROVENANCE = ("log_file", "log_offset")


def parse_log_lines(
    lines: DataFrame,
    keys: Sequence[str] = LOG_KEYS,
    column: str = "log_line",
    carry: Sequence[str] = PROVENANCE,
) -> DataFrame:
    """Every input row with ``status`` and one string column per key.

    Key columns are null unless the status is ``ok``.  ``carry`` columns are
    passed through unchanged (provenance such as file and offset).
    """
    stripped = strip_line_end(column)
    split = F.struct(
        *[F.col(c) for c in carry],
        stripped.alias("_line"),
        marked_body(stripped).alias("_marked"),
    )
    prepared = lines.select(F.inline(F.array(split)))
    statused = prepared.select(*carry, "_marked", status_of("_line", "_marked").alias("status"))
    ok = F.col("status") == STATUS_OK
    values = [F.when(ok, key_value("_marked", k)).alias(k) for k in keys]
    # A second generator keeps later filters on status and keys from being
    # pushed below it, where they would repeat the status and key expressions.
    row = F.struct(*[F.col(c) for c in carry], F.col("status"), *values)
    return statused.select(F.inline(F.array(row)))


def parsed_events(
    lines: DataFrame,
    keys: Sequence[str] = LOG_KEYS,
    column: str = "log_line",
    carry: Sequence[str] = PROVENANCE,
) -> DataFrame:
    """One row per ``ok`` line: ``carry`` columns plus one string column per key."""
    parsed = parse_log_lines(lines, keys, column, carry)
    return parsed.filter(F.col("status") == STATUS_OK).select(*carry, *keys)


def status_counts(parsed: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Line counts per status (all three, zeros included), optionally per group.

    One aggregation with a conditional count per status, so a missing status
    still shows as zero and the counts add up to the lines read.
    """
    aggs = [F.count(F.lit(1)).alias("lines")] + [
        F.count_if(F.col("status") == s).alias(s) for s in STATUSES
    ]
    return parsed.groupBy(*group).agg(*aggs)
