"""Summing up many text lines as a few patterns.

In a pattern each ``*`` stands for any run of characters, none included, and
everything else for itself.  Lines are masked first: words that hold a digit
(times, ids, versions) become ``*``.  The masked lines form a prefix tree by
words.  Going from its leaves to its root, a node becomes a pattern when it
holds at least ``1 / most`` of all lines beside those of the patterns below it.
So common lines keep their full text, rare ones share the part they begin
with, and there are never more than ``most`` patterns and a final ``*``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_PATTERNS = 99

# A word with a digit in it.  The pattern never steps back, so long words cost no more than short ones.
_VARIABLE = r"(?<![\w.])[A-Za-z_.]*+[0-9][\w.]*+"
_AFTER_SEPARATOR = r"(?<=[ ,;=])"


def pattern_regex(pattern: str) -> str:
    """A regular expression for all of a line; it takes each part where it first fits, in linear time."""
    first, *rest = (re.escape(part) for part in pattern.split("*"))
    if not rest:
        return rf"(?s)\A{first}\z"
    middle = "".join(f"(?>.*?{part})" for part in rest[:-1] if part)
    return rf"(?s)\A{first}{middle}" + (rf".*{rest[-1]}\z" if rest[-1] else "")


def literal_length(pattern: str) -> int:
    return len(pattern) - pattern.count("*")


def tree_nodes(lines: DataFrame) -> DataFrame:
    """Every node of the prefix tree over ``lines.text`` as ``pattern``, with its number of lines.

    Inner nodes lie at depths that grow by about a quarter, so a line adds
    text in proportion to its length.
    """
    masked = lines.groupBy(F.regexp_replace("text", _VARIABLE, "*").alias("whole")).agg(F.count(F.lit(1)).alias("lines"))
    words = masked.withColumn("words", F.split("whole", _AFTER_SEPARATOR))
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size("words")) * 3).cast("int"))
    depths = F.array_distinct(F.transform(steps, lambda i: F.floor(F.pow(F.lit(2.0), i / 3)).cast("int")))
    inner = F.transform(
        F.filter(depths, lambda d: d < F.size("words")),
        lambda d: F.concat(F.array_join(F.slice("words", 1, d), ""), F.lit("*")),
    )
    nodes = words.select("lines", F.explode(F.array_distinct(F.concat(F.array("whole"), inner))).alias("pattern"))
    return nodes.groupBy("pattern").agg(F.sum("lines").alias("lines"))


def choose_patterns(nodes: Iterable[tuple[str, int]], total: int, most: int = MOST_PATTERNS) -> list[str]:
    """The patterns among ``nodes`` (pattern, lines), leaves of the tree first, and ``*`` for all other lines."""
    own: dict[str, int] = {}
    for pattern, lines in sorted(nodes, key=lambda node: (-len(node[0].removesuffix("*")), node[0])):
        start = pattern.removesuffix("*")
        below = sum(n for p, n in own.items() if p.startswith(start)) if pattern.endswith("*") else 0
        if (lines - below) * most >= total:
            own[pattern] = lines - below
    return list(dict.fromkeys([*own, "*"]))


def best_pattern(text: Column, patterns: Iterable[str]) -> Column:
    """The pattern with the most literal characters that matches all of ``text``; ties go to the smaller one."""
    ordered = sorted(patterns, key=lambda p: (-literal_length(p), p.encode()))
    matches = [F.when(text.rlike(pattern_regex(p)), F.lit(p)) for p in ordered]
    return F.coalesce(*matches)


def line_patterns(lines: DataFrame, most: int = MOST_PATTERNS) -> DataFrame:
    """Patterns that sum up ``lines.text``, with their number of ``lines`` and an ``example``.

    Each line counts for one pattern.  ``lines`` is read three times, so pass
    a stored table.  A null text counts as an empty one.  Only nodes with at
    least ``1 / most`` of all lines reach the Spark driver: at most ``most``
    for each depth of the tree.
    """
    lines = lines.select(F.coalesce("text", F.lit("")).alias("text"))
    total = lines.count()
    common = tree_nodes(lines).filter(F.col("lines") * most >= total).collect()
    patterns = choose_patterns([(r["pattern"], r["lines"]) for r in common], total, most)
    return lines.groupBy(best_pattern(F.col("text"), patterns).alias("pattern")).agg(
        F.count(F.lit(1)).alias("lines"), F.any_value("text").alias("example")
    )
