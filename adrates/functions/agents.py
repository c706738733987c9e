"""User-agent labelling by substring rules.

A rule is an ``(os, browser)`` pair; it matches an agent string that contains
both substrings anywhere, case-sensitively.  The label of an agent is
``"os/browser"`` of the first matching rule in list order, else ``Other``.
Callers may pass their own rule list; the default is below.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default rules, in priority order: each of these operating systems (outer) ...
RULE_SYSTEMS = ("Android", "Blackberry", "iOS", "Linux", "OS X", "Windows")
# ... with each of these browsers (inner), ...
RULE_BROWSERS = ("Chrome", "Firefox", "Opera")
# ... followed by these four pairs.
EXTRA_RULES = (("SmartTV", "WebKit"), ("Windows", "MSIE"), ("OS X", "Safari"), ("iOS", "Safari"))

DEFAULT_RULES: tuple[tuple[str, str], ...] = tuple(
    (system, browser) for system in RULE_SYSTEMS for browser in RULE_BROWSERS
) + EXTRA_RULES

OTHER_LABEL = "Other"

Rules = Sequence[tuple[str, str]]


def rule_label(rule: tuple[str, str]) -> str:
    return f"{rule[0]}/{rule[1]}"


def _sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _match_sql(agent: str, rule: tuple[str, str]) -> str:
    return f"contains({agent}, {_sql_string(rule[0])}) AND contains({agent}, {_sql_string(rule[1])})"


def user_agent_label(agent: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Label of the first matching rule, else ``Other`` (also for a null agent).

    The rules compile to one SQL ``CASE`` expression, built in a single call
    whatever the number of rules.
    """
    if not rules:
        return F.lit(OTHER_LABEL)
    name = _sql_name(agent)
    branches = " ".join(f"WHEN {_match_sql(name, r)} THEN {_sql_string(rule_label(r))}" for r in rules)
    return F.expr(f"CASE {branches} ELSE {_sql_string(OTHER_LABEL)} END")


def matching_rule_labels(agent: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Array of the labels of every matching rule, in rule order."""
    if not rules:
        return F.array().cast("array<string>")
    name = _sql_name(agent)
    hits = ", ".join(f"CASE WHEN {_match_sql(name, r)} THEN {_sql_string(rule_label(r))} END" for r in rules)
    return F.expr(f"filter(array({hits}), x -> x IS NOT NULL)")
