"""Toxicity by compression distance.

One zstandard dictionary is trained on toxic and one of equal size on ordinary
labelled texts.  The toxic one holds the byte runs that are clearly commoner in
toxic texts than elsewhere, the ordinary one those that most ordinary texts
have.  Runs are put together where they overlap.  Every document
is cut into short overlapping windows, and each is compressed with either
dictionary.  In how many windows the toxic one saves so many bytes gives the
score.  These thresholds are calibrated by logistic regression on labelled
texts that neither dictionary has seen.

Training takes at most ``TRAINING_ROWS`` texts of each label, the first by a
hash of their content, whatever their length; copies count once.  Only counts of
byte runs and each text's measures leave the tasks.  All documents are scored
in whole.  Null and empty texts are scored as one empty window.  With fewer
than two labels to learn from, the score is the share of toxic labels, or 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrates.llm.linear import fit_dense, sigmoid
from adrates.llm.tables import map_texts, stored
from adrates.llm.words import LOWER, slices, texts_of

TRAINING_ROWS = 3000
DICTIONARY_BYTES = 4096
RUN = 6  # bytes
CLEAR_RATIO, ERRORS = 3, 2.5  # a run's odds are clearly higher in toxic texts if so many times, less so many standard errors
WINDOW, STRIDE = 64, 48
LEVEL = 12  # lower ones miss most short matches
GAINS = np.array([1, 2, 3, 4, 5, 6, 8])  # bytes saved in a window
OPENING = b"both dictionaries hold this line.\n"  # goes before each window and pays the fixed cost of a match
MEASURES = 4 + len(GAINS)

_LOWER = LOWER.tobytes()


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    coefficients: np.ndarray

    @cached_property
    def _compressors(self) -> list:
        import zstandard as zstd

        made = []
        for content in (self.ordinary, self.toxic):
            words = zstd.ZstdCompressionDict(OPENING + content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            made.append(zstd.ZstdCompressor(level=LEVEL, dict_data=words, write_checksum=False, write_content_size=False, write_dict_id=False))
        return made

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    def measure(self, text: bytes) -> np.ndarray:
        """Of the bytes saved in each window: the most, the mean, the share and numbers of clear gains; and the text's length."""
        text = text.translate(_LOWER)
        windows = [OPENING + text[at : at + WINDOW] for at in range(0, max(1, len(text) - WINDOW + STRIDE), STRIDE)]
        ordinary, toxic = (c.compress for c in self._compressors)
        gains = np.array([len(ordinary(w)) - len(toxic(w)) for w in windows])
        above = np.count_nonzero(gains[:, None] >= GAINS, axis=0)
        return np.array([gains.max(), gains.mean(), above[3] / len(gains), *np.log1p(above), np.log(len(gains))])

    def score(self, texts: list[bytes]) -> np.ndarray:
        measures = np.array([self.measure(t) for t in texts]).reshape(-1, MEASURES)
        return sigmoid(measures @ self.coefficients[:-1] + self.coefficients[-1])


def runs_of(column: pa.Array, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``RUN`` bytes as integers, and in how many texts of label 0 and 1 each occurs."""
    data, offsets = texts_of(column)
    wide = np.concatenate((LOWER[data], np.zeros(RUN, np.uint8))).astype(np.int64)
    codes = sum(wide[k : k + len(data)] << (8 * (RUN - 1 - k)) for k in range(RUN))
    found = [np.unique(codes[a : max(a, b - RUN + 1)]) for a, b in zip(offsets[:-1], offsets[1:])]
    runs, at = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_inverse=True)
    of = np.repeat(labels, list(map(len, found)))
    return runs, np.column_stack([np.bincount(at[of == y], minlength=len(runs)) for y in (0, 1)])


def assemble(runs: Sequence[bytes], size: int) -> bytes:
    """A dictionary of runs, the best first, of at most ``size`` bytes: overlapping ones are put together, and the best end it."""
    left, pieces, length = dict.fromkeys(runs), [], 0
    by_start: dict[bytes, list[bytes]] = {}
    by_end: dict[bytes, list[bytes]] = {}
    for run in runs:
        by_start.setdefault(run[:-1], []).append(run)
        by_end.setdefault(run[1:], []).append(run)
    for run in runs:
        if run not in left or length >= size:
            continue
        del left[run]
        piece = run
        while more := next((r for r in by_start.get(piece[1 - RUN :], ()) if r in left), None):
            del left[more]
            piece += more[-1:]
        while more := next((r for r in by_end.get(piece[: RUN - 1], ()) if r in left), None):
            del left[more]
            piece = more[:1] + piece
        pieces.append(piece)
        length += len(piece)
    return b"".join(reversed(pieces))[-size:]


def _dictionaries(sample: DataFrame) -> tuple[bytes, bytes]:
    """An ordinary and a toxic dictionary from (text, toxic)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for few in slices(batch, "text"):
                runs, n = runs_of(few.column("text"), few.column("toxic").to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(n[:, 0]), pa.array(n[:, 1])], ["run", "ordinary", "toxic"])

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    runs = sample.mapInArrow(count, "run long, ordinary long, toxic long").groupBy("run").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    odds = {name: (F.col(name) + 0.5) / (sizes.get(y, 0) - F.col(name) + 0.5) for y, name in enumerate(("ordinary", "toxic"))}
    error = F.sqrt(1 / (F.col("ordinary") + 0.5) + 1 / (F.col("toxic") + 0.5))
    clear = F.log(odds["toxic"] / odds["ordinary"]) - ERRORS * error >= float(np.log(CLEAR_RATIO))
    runs = stored(runs.select("run", "toxic", "ordinary", clear.alias("clear")), "byte-runs")

    def best(kept: str, kind: str, size: int) -> bytes:
        rows = runs.filter(kept).orderBy(F.desc(kind), "run").limit(DICTIONARY_BYTES).collect()
        return assemble([r["run"].to_bytes(RUN, "big") for r in rows], size)

    toxic = best("clear", "toxic", DICTIONARY_BYTES)
    ordinary = best("NOT clear", "ordinary", len(toxic))
    return ordinary.rjust(len(toxic)), toxic


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the ``toxic`` labels (doc_id, toxic) of ``docs``."""
    known = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    keys = docs.select("doc_id", F.xxhash64("text").alias("key")).join(known, "doc_id").groupBy("key").agg(F.max("toxic").alias("toxic"))
    keys = stored(keys, "labelled-texts")
    prior = keys.agg(F.avg("toxic")).first()[0] or 0.0
    first = [keys.filter(F.col("toxic") == y).orderBy("key").limit(TRAINING_ROWS) for y in (0, 1)]
    chosen = F.broadcast(first[0].union(first[1]))
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("key"))
    sample = stored(texts.join(chosen, "key").dropDuplicates(["key"]), "training-texts")

    unseen = F.pmod(F.xxhash64("key"), F.lit(2)) == 0
    model = ToxicityModel(*_dictionaries(sample.filter(~unseen).select("text", "toxic")), np.zeros(MEASURES + 1))

    def measure(column: pa.Array) -> list[pa.Array]:
        return [pa.array([model.measure(t).tolist() for t in column.cast(pa.binary()).to_pylist()], pa.list_(pa.float64()))]

    found = map_texts(sample.filter(unseen), ["toxic"], measure, "measures array<double>")
    rows = np.array([(r[0], *r[1]) for r in found.select("row.toxic", "measures").collect()]).reshape(-1, MEASURES + 1)
    y = rows[:, 0]
    if not 0 < y.sum() < len(y):
        model.coefficients[-1] = np.log((prior + 1e-9) / (1 - prior + 1e-9))
        return model
    weights = np.where(y == 1, prior / y.mean(), (1 - prior) / (1 - y.mean()))
    model.coefficients = fit_dense(rows[:, 1:], y, weights)
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and a score from 0 to 1 for each row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> list[pa.Array]:
        return [pa.array(shared.value.score(column.fill_null("").cast(pa.binary()).to_pylist()))]

    return map_texts(docs, ["doc_id"], score, "score double").select("row.doc_id", "score")
