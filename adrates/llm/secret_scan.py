"""Secrets in texts, found through a trigram index.

Each rule's regular expression yields a Boolean query: trigrams that every
match must hold, or several such sets of which one must be there.  The index
lists, for each trigram that any rule asks for, the texts that have it.
Intersecting these lists gives each rule's candidates, and only they are
searched with the rule itself.  A rule without such trigrams is searched for in
all texts.

Texts go by a 64-bit hash in the index, so copies share an entry.  Should two
texts share a hash, both become candidates of either's rules, which the search
settles.  All steps are built-in functions.  A null text counts as empty.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  A match counts if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")

_GAP = "\0"
_MOST_FORMS = 16


def _forms(parsed) -> list[str]:
    """What a parsed expression can match, with a gap for all that isn't literal."""
    forms = [""]
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            found = [chr(value).lower()]
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            found = [chr(v).lower() for _, v in value]
        elif name == "BRANCH":
            found = [f for branch in value[1] for f in _forms(branch)]
        elif name == "SUBPATTERN":
            found = _forms(value[-1])
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            least, most, inner = value
            once = _forms(inner)
            found = ["", *once] if (least, most) == (0, 1) else [f + _GAP for f in once] if least else [_GAP]
        else:
            found = [_GAP]
        if len(forms) * len(found) > _MOST_FORMS:
            found = [_GAP]
        forms = [a + b for a, b in product(forms, found)]
    return forms


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams, one of which is complete in any text with a match; None if any text may match."""
    clauses = {frozenset(run[i : i + 3] for run in form.split(_GAP) for i in range(len(run) - 2)) for form in _forms(re._parser.parse(pattern))}
    return None if frozenset() in clauses else sorted(clauses, key=sorted)


def trigram_postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index (trigram, text_key), for the given trigrams."""
    by_first: dict[str, list[str]] = {}
    for t in trigrams:
        by_first.setdefault(t[0], []).append(re.escape(t[1:]))
    anywhere = "(?=(" + "|".join(f"{re.escape(a)}(?:{'|'.join(rest)})" for a, rest in by_first.items()) + "))"
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(anywhere), F.lit(1)))
    return texts.select("text_key", F.explode(found).alias("trigram"))


def candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """text_key and the kinds whose trigram queries the text fulfils."""
    clauses = [(rule.kind, sorted(clause)) for rule in rules for clause in trigram_query(rule.pattern) or ()]
    wanted: dict[str, list[Column]] = {}
    for number, (_, clause) in enumerate(clauses):
        for bit, trigram in enumerate(clause):
            wanted.setdefault(trigram, []).append(F.struct(F.lit(number).alias("clause"), F.lit(1 << bit).cast("long").alias("bit")))
    lists = F.create_map(*(x for t, uses in wanted.items() for x in (F.lit(t), F.array(*uses))))
    postings = trigram_postings(texts, list(wanted)).select("text_key", F.inline(F.element_at(lists, F.col("trigram"))))
    complete = F.create_map(*(x for n, (_, clause) in enumerate(clauses) for x in (F.lit(n), F.lit((1 << len(clause)) - 1).cast("long"))))
    kinds = F.create_map(*(x for n, (kind, _) in enumerate(clauses) for x in (F.lit(n), F.lit(kind))))
    both = postings.groupBy("text_key", "clause").agg(F.bit_or("bit").alias("bits")).filter(F.col("bits") == F.element_at(complete, F.col("clause")))
    return both.groupBy("text_key").agg(F.collect_set(F.element_at(kinds, F.col("clause"))).alias("kinds"))


def _spans(rule: Rule, order: int) -> Column:
    """Matches of a rule in ``text`` as structs of start, order, end and kind, in code points.

    Their places follow from the lengths of the matches and of the text between them.
    """
    found = lambda group: F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(group))
    between = F.split("text", rule.pattern, -1)
    parts = F.zip_with(F.slice(between, 1, F.size(found(0))), found(0), lambda a, b: F.struct(F.length(a).alias("skip"), F.length(b).alias("size")))
    if rule.least:
        parts = F.zip_with(parts, found(rule.group), lambda p, g: F.struct(p["skip"].alias("skip"), p["size"].alias("size"), (F.length(g) >= rule.least).alias("holds")))
    else:
        parts = F.transform(parts, lambda p: F.struct(p["skip"].alias("skip"), p["size"].alias("size"), F.lit(True).alias("holds")))
    span = lambda at, p: F.struct((at + p["skip"]).alias("start"), F.lit(order).alias("order"), (at + p["skip"] + p["size"]).alias("end"), F.lit(rule.kind).alias("kind"))
    none = F.array().cast(_SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    step = lambda s, p: F.struct((s["at"] + p["skip"] + p["size"]).alias("at"), F.when(p["holds"], F.concat(s["spans"], F.array(span(s["at"], p)))).otherwise(s["spans"]).alias("spans"))
    return F.when(F.col("text").rlike(rule.pattern), F.aggregate(parts, start, step, lambda s: s["spans"])).otherwise(none)


_SPANS = "array<struct<start:int,order:int,end:int,kind:string>>"


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and ``spans`` (start, order, end, kind) by start, then by the rules' order, for each row of ``docs``."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    indexed = tuple(rule for rule in rules if trigram_query(rule.pattern))
    found = texts.join(candidates(texts, indexed), "text_key", "left") if indexed else texts.withColumn("kinds", F.array().cast("array<string>"))
    none = F.array().cast(_SPANS)
    spans = [
        F.when(F.array_contains("kinds", rule.kind), _spans(rule, n)).otherwise(none) if rule in indexed else _spans(rule, n)
        for n, rule in enumerate(rules)
    ]
    return found.select("doc_id", F.array_sort(reduce(F.concat, spans)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """The spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
