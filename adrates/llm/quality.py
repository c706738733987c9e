"""Text quality from weak labels.

``LABELLERS`` are rules of thumb that call a text junk or pass it by.  Their
votes over all documents are counted by pattern, of which there are few.
Expectation-maximisation finds how often each labeller speaks up for junk and
for good texts, and so the probability that a pattern's texts are good.  These
posteriors, not hand-made labels, train a linear scorer on hashed byte
trigrams and the share of repeated words, which then scores every document in
whole.

Letters are characters, not bytes.  Scripts from U+0800 on, many of which put no
spaces between words, count ``LETTERS_A_WORD`` letters as a word, and may do
without full stops.

The scorer is fitted on texts of any length, the first by a hash of their
content, up to ``TRAINING_ROWS`` texts and ``TRAINING_COUNTS`` trigram counts.
Only the counts leave the tasks.  A null or empty text gets score 0.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adrates.llm.linear import sigmoid
from adrates.llm.tables import map_texts, sample_texts
from adrates.llm.words import hash_words, texts_of

TRAINING_ROWS = 4000
TRAINING_COUNTS = 1 << 23
BUCKETS = 1 << 14
ACCEPTED_SCORE = 0.7
SMOOTHING_BYTES = 64  # pulls very short texts towards the average

_CLASS = {
    "upper": np.isin(np.arange(256), np.arange(65, 91)),
    "letter": np.isin(np.arange(256) | 32, np.arange(97, 123)) | (np.arange(256) >= 192),  # a character's first byte
    "wide": np.arange(256) >= 224,
    "inner": np.arange(256) >> 6 == 2,  # a character's later bytes
    "digit": np.isin(np.arange(256), np.arange(48, 58)),
    "space": np.isin(np.arange(256), [32, *range(9, 14)]),
    "symbol": np.isin(np.arange(256), list(b"#$%&*+/<=>@[\\]^_`{|}~")),
    "shout": np.isin(np.arange(256), list(b"!?")),
    "stop": np.isin(np.arange(256), list(b".,;:")),
}

# Stops of Arabic, Urdu and Armenian, which are spaced but don't use those of ASCII.
_STOPS = np.array([int.from_bytes(c.encode(), "big") for c in "،؛؟۔։"])
LETTERS_A_WORD = 2

# Each labeller's measure, and the least value that it calls junk.
LABELLERS = {
    "symbols for each word": 0.15,
    "capitals among letters": 0.3,
    "exclamations for each word": 0.15,
    "digits among characters": 0.3,
    "letters for each word": 14.0,
    "words for each stop": 120.0,
    "symbols at ends of words": 0.15,
    "repeated words": 0.4,
}
MOST_ERRORS = 0.002  # the largest share of good texts that a labeller may call junk
SMOOTHING_WORDS = 8  # keeps labellers from judging a few words


def repeated_words(column: pa.Array) -> np.ndarray:
    """The share of each text's words that equal one of the four before."""
    _, _, words, first = hash_words(*texts_of(column), ~_CLASS["space"])
    repeated = np.zeros(len(words), bool)
    for gap in range(1, 5):
        repeated[gap:] |= words[gap:] == words[:-gap]
    return np.diff(np.concatenate(([0], np.cumsum(repeated)))[first]) / np.maximum(1, np.diff(first))


def _other_stops(data: np.ndarray) -> np.ndarray:
    """Where stops of other scripts end."""
    found = np.zeros(len(data), bool)
    at = np.flatnonzero(np.isin(data[:-1], _STOPS >> 8))
    found[at + 1] = np.isin(data[at].astype(np.int64) << 8 | data[at + 1], _STOPS)
    return found


def measures(column: pa.Array) -> np.ndarray:
    """One row for each text, one column for each labeller."""
    data, offsets = texts_of(column)

    def count(inside: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(inside)))[offsets])

    n = {name: count(table[data]) for name, table in _CLASS.items()}
    space = _CLASS["space"][data]
    last = ~space & np.concatenate((space[1:], [True])) if len(data) else space
    spaced = count(last) + SMOOTHING_WORDS
    words = spaced + n["wide"] // LETTERS_A_WORD
    stops = 1 + n["stop"] + count(_other_stops(data))
    ends = count(last & (_CLASS["symbol"] | _CLASS["shout"])[data])
    letters = n["letter"] + 5 * SMOOTHING_WORDS
    size = np.diff(offsets) - n["inner"] + 6 * SMOOTHING_WORDS
    return np.column_stack([n["symbol"] / words, n["upper"] / letters, n["shout"] / words, n["digit"] / size, n["letter"] / words, np.where(2 * n["wide"] > n["letter"], 0, spaced / stops), ends / words, repeated_words(column)])


def votes(column: pa.Array) -> np.ndarray:
    """For each text and labeller, 1 for junk and 0 for no opinion."""
    return (measures(column) >= np.array(list(LABELLERS.values()))).astype(np.int64)


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation: each pattern's probability of being good, and each labeller's rate of speaking up by class.

    There is a class of good texts, where votes are errors, and one kind of
    junk for each labeller to start from, since junk of one kind is often
    missed by the labellers for others.  ``MOST_ERRORS`` keeps a kind that only
    one labeller sees from passing for its errors.
    """
    fired = patterns.sum(axis=1)
    classes = np.vstack([fired == 0, patterns.T / np.maximum(1, fired)]) * 0.9
    classes += 0.1 / len(classes)
    for _ in range(steps):
        weights = classes * counts
        size = weights.sum(axis=1, keepdims=True)
        rates = (weights @ patterns + 0.5) / (size + 1)
        rates[0] = np.minimum(rates[0], MOST_ERRORS)
        logs = np.log(rates) @ patterns.T + np.log(1 - rates) @ (1 - patterns).T + np.log(size + 1)
        classes = np.exp(logs - logs.max(axis=0))
        classes /= classes.sum(axis=0)
    return classes[0], rates


def hashed_trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every byte trigram, and each text's first (n + 1 entries)."""
    data, offsets = texts_of(column)
    wide = np.concatenate((data, np.zeros(2, np.uint8))).astype(np.uint32)
    code = wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)
    return (code * np.uint32(2654435761)) >> np.uint32(18), offsets


def trigram_counts(column: pa.Array) -> list[bytes]:
    """For each text, pairs of a bucket and how many of its trigrams are in it."""
    buckets, offsets = hashed_trigrams(column)
    found = (np.unique(buckets[a:b], return_counts=True) for a, b in zip(offsets[:-1], offsets[1:]))
    return [np.column_stack(pair).astype("<u4").tobytes() for pair in found]


def fit_scorer(counts: list[bytes], repeated: np.ndarray, good: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of the trigrams, of repeated words and the intercept, by gradient steps on the posterior labels."""
    pairs = np.frombuffer(b"".join(counts), "<u4").reshape(-1, 2)
    at, n = pairs[:, 0].astype(np.int64), pairs[:, 1]
    rows = np.repeat(np.arange(len(counts)), [len(c) // 8 for c in counts])
    sizes = np.bincount(rows, n, len(counts))
    values = n / (sizes[rows] + SMOOTHING_BYTES)
    balance = np.where(good > 0.5, 0.5 / max(good.mean(), 0.01), 0.5 / max(1 - good.mean(), 0.01)) / max(1, len(good))
    w, mean, square = np.zeros((3, BUCKETS + 2))
    for step in range(1, steps + 1):
        error = balance * (sigmoid(np.bincount(rows, values * w[at], len(sizes)) + w[-2] * repeated + w[-1]) - good)
        slope = np.append(np.bincount(at, values * error[rows], BUCKETS), [error @ repeated, error.sum()]) + 1e-7 * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w = w - 0.5 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return w


def apply_scorer(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    buckets, offsets = hashed_trigrams(column)
    sizes = np.diff(offsets)
    sums = np.diff(np.concatenate(([0], np.cumsum(weights[buckets])))[offsets])
    return np.where(sizes > 0, sigmoid(sums / (sizes + SMOOTHING_BYTES) + weights[-2] * repeated_words(column) + weights[-1]), 0.0)


def quality_scores(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of each document as ``row``, with its score and the labellers' posterior.

    Both run from 0 for junk to 1 for good text.
    """
    spark = docs.sparkSession
    power = 2 ** np.arange(len(LABELLERS))

    def vote(column: pa.Array) -> list[pa.Array]:
        return [pa.array(votes(column) @ power)]

    counted = map_texts(docs, [], vote, "pattern long").groupBy("pattern").count().collect()  # at most 2 ** 8 rows
    patterns = np.array([r["pattern"] for r in counted], np.int64)
    good, _ = fit_labellers(patterns[:, None] // power % 2, np.array([r["count"] for r in counted], float))
    posterior = np.zeros(2 ** len(LABELLERS))
    posterior[patterns] = good

    def count(column: pa.Array) -> list[pa.Array]:
        return [pa.array(trigram_counts(column), pa.binary()), pa.array(repeated_words(column)), pa.array(votes(column) @ power)]

    sample = map_texts(sample_texts(docs, TRAINING_ROWS, TRAINING_COUNTS, BUCKETS), ["key"], count, "counts binary, repeated double, pattern long")
    rows = sample.orderBy("row.key").collect()
    weights = None
    if rows:
        weights = fit_scorer([bytes(r["counts"]) for r in rows], np.array([r["repeated"] for r in rows]), posterior[[r["pattern"] for r in rows]])
    shared = spark.sparkContext.broadcast((weights, posterior))

    def score(column: pa.Array) -> list[pa.Array]:
        weights, posterior = shared.value
        judged = posterior[votes(column) @ power]
        scores = np.where(np.diff(texts_of(column)[1]) > 0, judged, 0.0) if weights is None else apply_scorer(column, weights)
        return [pa.array(scores), pa.array(judged)]

    return map_texts(docs, keep, score, "score double, posterior double")
