"""Mixing a corpus to target shares of sources, languages and topics.

The tokens of each cell (source, language, topic) are counted over all
documents.  Iterative proportional fitting scales the cells until their sums
meet the target share of every source, language and topic.  A cell's weight is
its fitted share over its own, and documents are kept with a probability in
proportion to it, decided by a hash of ``doc_id``.  The largest weight keeps
all, so the sample has the fitted shares.  They are logged beside the targets.

A few documents that alone could meet a target would make the sample tiny.  So
no weight goes beyond what leaves ``LEAST_KEPT`` of all tokens in the sample;
the fit spreads the rest over the other cells, and may end short of such a target.

Target shares can be given for sources, languages and topics.  Those that are
not named share what the targets leave.  Without given targets, every source and
language with ``LEAST_SHARE`` of the text has its own: shares move towards equal
ones by the power ``EVENNESS``, and sources above ``SOURCE_SHARE`` come down to
it.  Smaller ones go together, so the cells are few at any size.  Topics are groups of texts with like words, found by k-means over all
documents.  Tokens are words between white space.

A null source or language counts with those that are not named.  Null and empty texts
have no tokens and share topic 0.  Rows that share a ``doc_id`` are kept or
left together.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrates.llm.tables import map_texts, stored
from adrates.llm.words import hash_words, texts_of

SOURCE_SHARE = 0.2
LEAST_SHARE = 0.01
EVENNESS = 0.9
LEAST_KEPT = 1 / 3
TOPICS = 6
STEPS = 25  # of k-means, at most
_UNIT = 1 << 20  # sums of whole numbers don't depend on their order
_BUCKETS = 256
_log = logging.getLogger(__name__)
_WORD = np.ones(256, bool)
_WORD[[32, *range(9, 14)]] = False


def _profiles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of words, and its hashed word counts as a unit vector."""
    _, _, words, first = hash_words(*texts_of(column), _WORD)
    n = np.diff(first)
    at = np.repeat(np.arange(len(n)) * _BUCKETS, n) + (words % np.uint64(_BUCKETS)).astype(np.int64)
    counts = np.sqrt(np.bincount(at, minlength=len(n) * _BUCKETS).reshape(-1, _BUCKETS))
    return n, counts / np.maximum(1e-9, np.linalg.norm(counts, axis=1, keepdims=True))


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def find_topics(docs: DataFrame, topics: int = TOPICS, steps: int = STEPS) -> np.ndarray:
    """Centres of k-means over all texts with words, starting from the first distinct texts by hash."""

    def profile(column: pa.Array) -> list[pa.Array]:
        n, x = _profiles(column)
        whole = np.rint(x * _UNIT).astype("<i4")
        return [pa.array([w.tobytes() if k else None for w, k in zip(whole, n)], pa.binary())]

    found = map_texts(docs.select("text", F.xxhash64("text").alias("key")), ["key"], profile, "profile binary").filter("profile IS NOT NULL")
    found = stored(found.select("row.key", "profile"), "profiles")
    first = found.groupBy("key").agg(F.min("profile").alias("profile")).orderBy("key").limit(topics).collect()
    if not first:
        return np.zeros((1, _BUCKETS))
    centres = np.array([np.frombuffer(r["profile"], "<i4") for r in first]) / _UNIT

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centres), _BUCKETS + 1), np.int64)
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column("profile").to_pylist()), "<i4").reshape(-1, _BUCKETS)
            nearest = _nearest(x / _UNIT, centres)
            for k in range(len(centres)):
                total[k] += np.append(x[nearest == k].sum(axis=0, dtype=np.int64), np.count_nonzero(nearest == k))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"at": pa.array(at, pa.int64()), "n": pa.array(total.flat[at], pa.int64())})

    for _ in range(steps):
        total = np.zeros((len(centres), _BUCKETS + 1))
        for r in found.select("profile").mapInArrow(sums, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
            total.flat[r["at"]] = r["n"]
        size = total[:, -1:]
        before, centres = centres, np.where(size > 0, total[:, :-1] / np.maximum(1, size) / _UNIT, centres)
        if np.array_equal(before, centres):
            break
    return centres


def rake(cells: np.ndarray, targets: list[np.ndarray], most: float = np.inf, steps: int = 500, tolerance: float = 1e-9) -> np.ndarray:
    """Scale an array of counts until its sums along each axis have the target shares, no cell by more than ``most``."""
    fitted = cells / cells.sum()
    largest = fitted * most if np.isfinite(most) else np.full(cells.shape, np.inf)
    for _ in range(steps):
        before = fitted
        for axis, target in enumerate(targets):
            others = tuple(k for k in range(cells.ndim) if k != axis)
            now = fitted.sum(axis=others)
            shape = [-1 if k == axis else 1 for k in range(cells.ndim)]
            fitted = np.minimum(largest, fitted * np.divide(target, now, out=np.zeros_like(now), where=now > 0).reshape(shape))
        if abs(fitted - before).max() < tolerance:
            break
    return fitted / fitted.sum()


def _evened(share: np.ndarray) -> np.ndarray:
    return share**EVENNESS / (share**EVENNESS).sum()


def _capped(share: np.ndarray) -> np.ndarray:
    """Evened shares of which none is above ``SOURCE_SHARE``, as far as there are enough sources; the last is all small ones."""
    target, most = _evened(share), max(SOURCE_SHARE, 1 / max(1, np.count_nonzero(share)))
    top = np.zeros(len(share), bool)
    while (over := (target > most + 1e-12) & ~top & (np.arange(len(share)) < len(share) - 1)).any():
        top |= over
        rest = np.where(top, 0, target)
        if not rest.sum():
            break
        target = np.where(top, most, rest / rest.sum() * (1 - most * top.sum()))
    return target / target.sum()


def _targets(share: np.ndarray, given: Sequence[float] | None, default: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Target shares of one axis; what the data lacks is left to the others in proportion."""
    target = default(share) if given is None else np.append(given, max(0.0, 1 - sum(given)))[: len(share)]
    target = np.where(share > 0, target, 0)
    if not target.sum():
        raise ValueError("no document belongs to anything with a target share")
    return target / target.sum()


def mixture(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    seed: int = 4,
    source_shares: Mapping[str, float] | None = None,
    language_shares: Mapping[str, float] | None = None,
    topic_shares: Sequence[float] | None = None,
    least_kept: float = LEAST_KEPT,
) -> DataFrame:
    """The columns ``keep`` of each document as ``row``, with topic, n_tokens, weight, probability and kept.

    The target shares are parts of all tokens, for topics in the order of their numbers.
    """
    for shares in (source_shares, language_shares):
        if shares is not None and (min(shares.values(), default=0) < 0 or sum(shares.values()) > 1 + 1e-9):
            raise ValueError("target shares must be positive and at most 1 together")
    centres = find_topics(docs)

    def describe(column: pa.Array) -> list[pa.Array]:
        n, x = _profiles(column)
        return [pa.array(np.where(n > 0, _nearest(x, centres), 0).astype(np.int32)), pa.array(n, pa.int64())]

    def named(column: str, shares: Mapping[str, float] | None) -> list[str]:
        """The values with a target, or else those with ``LEAST_SHARE`` of the text, of which there can't be many."""
        if shares is not None:
            return list(shares)
        sizes = docs.groupBy(column).agg(F.sum(F.octet_length("text")).alias("n"))
        total = sizes.agg(F.sum("n")).first()[0] or 0
        return sorted(r[0] for r in sizes.filter((F.col("n") >= LEAST_SHARE * total) & F.col(column).isNotNull()).collect())

    sources, languages = named("source", source_shares), named("lang", language_shares)
    place = lambda column, values: F.coalesce(F.array_position(F.lit(values) if values else F.array().cast("array<string>"), F.col(column)) - 1, F.lit(-1)).cast("int")
    number = lambda column, values: F.when(place(column, values) < 0, F.lit(len(values))).otherwise(place(column, values))

    def described(columns: list[str]) -> DataFrame:
        found = map_texts(docs, list(dict.fromkeys([*columns, "source", "lang", "doc_id"])), describe, "topic int, n_tokens long")
        cell = (number("row.source", sources) * (len(languages) + 1) + number("row.lang", languages)) * len(centres) + F.col("topic")
        return found.withColumn("cell", cell)

    shape = (len(sources) + 1, len(languages) + 1, len(centres))
    counts = np.zeros(shape)
    for r in described([]).groupBy("cell").agg(F.sum("n_tokens").alias("n")).collect():
        counts.flat[r["cell"]] = r["n"]
    weights = np.ones(shape)
    if counts.sum():
        share = counts / counts.sum()
        by_axis = [share.sum(axis=tuple({0, 1, 2} - {k})) for k in range(3)]
        given = [shares and list(shares.values()) for shares in (source_shares, language_shares)]
        targets = [_targets(*x) for x in zip(by_axis, [*given, topic_shares], [_capped, _evened, _evened], strict=True)]
        fitted = rake(counts, targets, most=1 / least_kept)
        weights = np.divide(fitted, share, out=np.ones(shape), where=share > 0)
        for axis, (name, target) in enumerate(zip(("source", "language", "topic"), targets)):
            reached = fitted.sum(axis=tuple({0, 1, 2} - {axis}))
            _log.info("%s shares: target %s, reached %s", name, target.round(4).tolist(), reached.round(4).tolist())
    weight = F.get(F.from_json(F.lit(json.dumps(weights.ravel().tolist())), "array<double>"), F.col("cell"))
    chance = F.pmod(F.xxhash64("row.doc_id", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    out = described(list(keep)).select(
        F.struct(*(F.col("row").getField(k).alias(k) for k in keep)).alias("row"), "topic", "n_tokens", weight.alias("weight"), chance.alias("chance")
    )
    probability = F.col("weight") / float(weights[counts > 0].max(initial=1e-9) if counts.sum() else 1)
    return out.withColumn("probability", F.least(F.lit(1.0), probability)).withColumn("kept", F.col("chance") < F.col("probability")).drop("chance")
