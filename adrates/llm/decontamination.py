"""Finding benchmark text in training documents.

Words are runs of letters, digits and characters beyond ASCII, A-Z as a-z.  A
benchmark item's windows are its runs of ten words; a shorter item is one
window.  All windows go to the executors as a hash set.  Every window of every
document is looked up by hash, and a hit counts once its words are the same.

The set holds the windows of at most ``SET_BYTES`` of benchmark text.  A larger
benchmark is dealt into several sets, and the documents pass by one after
another, each in a worker process of its own.

A null text has no words.  An item without words has no window.  Items that
repeat, or share an ``item_id``, count once; those without an id mark words but
are not listed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrates.llm.tables import map_texts
from adrates.llm.words import LOWER, hash_runs, hash_words, texts_of

WINDOW_WORDS = 10
SET_BYTES = 1 << 20

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class _Words:
    """The words of some texts, with their hashes and exact bytes."""

    def __init__(self, column: pa.Array):
        data, offsets = texts_of(column)
        self.starts, self.ends, self.hashes, self.first = hash_words(data, offsets, _WORD)
        self.text = LOWER[data].tobytes()

    def window(self, at: int, n: int) -> bytes:
        return b" ".join(self.text[a:b] for a, b in zip(self.starts[at : at + n].tolist(), self.ends[at : at + n].tolist()))


def _window_sets(items: list[tuple[str | None, str]]) -> dict[int, tuple[np.ndarray, dict[bytes, set[str]]]]:
    """By window length: sorted hashes, and the items of each window's words."""
    words = _Words(pa.array([text for _, text in items], pa.string()))
    hashes, owners = defaultdict(set), defaultdict(lambda: defaultdict(set))
    for (item, _), a, b in zip(items, words.first[:-1].tolist(), words.first[1:].tolist()):
        if n := min(WINDOW_WORDS, b - a):
            hashes[n].update(hash_runs(words.hashes[a:b], n).tolist())
            for at in range(a, b - n + 1):
                owners[n][words.window(at, n)] |= {item} - {None}
    return {n: (np.array(sorted(found), np.uint64), dict(owners[n])) for n, found in hashes.items()}


def _find(column: pa.Array, sets: dict) -> list[pa.Array]:
    words = _Words(column)
    marks = np.zeros(len(words.starts) + 1, np.int64)
    items = [set() for _ in range(len(column))]
    for n, (hashes, owners) in sets.items():
        runs = hash_runs(words.hashes, n)
        found = np.flatnonzero(hashes[np.searchsorted(hashes, runs).clip(max=len(hashes) - 1)] == runs)
        doc = np.searchsorted(words.first, found, "right") - 1
        for at, k in zip(found.tolist(), doc.tolist()):
            if at + n <= words.first[k + 1] and (owner := owners.get(words.window(at, n))) is not None:
                marks[at] += 1
                marks[at + n] -= 1
                items[k] |= owner
    hit = np.cumsum(marks[:-1]) > 0
    spans = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        edges = np.flatnonzero(np.diff(hit[a:b], prepend=False, append=False)).reshape(-1, 2) if hit[a:b].any() else ()
        spans.append([x for first, end in edges for x in (first, end)])
    return [pa.array(np.diff(words.first), pa.int64()), pa.array(spans, pa.list_(pa.int64())), pa.array([sorted(x) for x in items], pa.list_(pa.string()))]


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of each document as ``row``, with n_words, n_hit and items.

    ``n_hit`` counts the words inside any benchmark window (item_id, text),
    and ``spans`` lists the first and end word of each run of them.
    """
    items = benchmark.filter("text IS NOT NULL").select(F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_sets = max(1, math.ceil(size / SET_BYTES))
    dealt = items.withColumn("part", F.pmod(F.xxhash64("item", "text"), F.lit(n_sets)))
    fields = "n_words long, spans array<long>, items array<string>"
    row = F.struct(*(F.col(f"`{k}`") for k in keep)).alias("row")
    out = docs.select(row, "text")
    columns = ["row"]
    for part in range(n_sets):
        sets = docs.sparkSession.sparkContext.broadcast(_window_sets([tuple(r) for r in dealt.filter(F.col("part") == part).select("item", "text").distinct().collect()]))
        last = part == n_sets - 1
        found = map_texts(out, columns if last else [*columns, "text"], lambda column, sets=sets: _find(column, sets.value), fields)
        names = {c: f"{c}_{part}" for c in ("n_words", "spans", "items")}
        columns += names.values()
        out = found.select("row.*", *(F.col(c).alias(n) for c, n in names.items()))
    hits = F.concat(*(F.col(f"spans_{p}") for p in range(n_sets)))
    items_of = F.array_sort(F.array_distinct(F.concat(*(F.col(f"items_{p}") for p in range(n_sets)))))
    out = out.select("row", F.col("n_words_0").alias("n_words"), (_merged(hits) if n_sets > 1 else hits).alias("spans"), items_of.alias("items"))
    pairs = F.sequence(F.lit(0), F.size("spans") - 1)
    n_hit = F.aggregate(pairs, F.lit(0).cast("long"), lambda n, i: n + F.when(i % 2 == 1, F.get("spans", i)).otherwise(-F.get("spans", i)))
    return out.withColumn("n_hit", F.when(F.size("spans") > 0, n_hit).otherwise(F.lit(0)).cast("long"))


def _merged(ends):
    """Overlapping runs, given as a flat list of first and end words, made one."""
    runs = F.array_sort(F.transform(F.sequence(F.lit(1), (F.size(ends) / 2).cast("int")), lambda i: F.struct(F.get(ends, 2 * i - 2).alias("a"), F.get(ends, 2 * i - 1).alias("b"))))
    add = lambda out, run: F.when(
        (F.size(out) > 0) & (F.element_at(out, -1) >= run["a"]),
        F.concat(F.slice(out, 1, F.size(out) - 1), F.array(F.greatest(F.element_at(out, -1), run["b"]))),
    ).otherwise(F.concat(out, F.array(run["a"], run["b"])))
    empty = F.array().cast("array<long>")
    return F.when(F.size(ends) > 0, F.aggregate(runs, empty, add)).otherwise(empty)
