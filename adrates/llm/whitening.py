"""Whitening embeddings: their leading principal components, each scaled to variance one.

Entries become whole multiples of ``1 / scale``, rounded down, so sums over any
number of vectors are exact.  Each distinct vector counts once.  Every task
keeps a ``Spectrum`` of its vectors, adding them by rank-one updates.  The spectra
are added up in groups of ``FAN_IN`` until one is left.  A last pass over the
vectors projects them on its eigenvectors and solves the small eigenproblem
that remains (Rayleigh-Ritz), which removes what rounding has piled up.

Vectors that are null, empty or hold a null, infinite or NaN entry take no part.
Nor do those whose length isn't the most common one (the longer, if two are).
Rows may share an id or lack it.  There are as many components as asked for, or
as the vectors span, so none for a single vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrates.llm.spectrum import Spectrum
from adrates.llm.tables import stored

SCALE = 256
FAN_IN = 16
LEAST_VARIANCE = 1e-12  # of a component, as a share of the whole

_SPECTRUM = "part long, n long, sums array<long>, eigenvalues array<double>, eigenvectors array<double>"
_ENTRY = "at long, value double"


@dataclass
class Whitening:
    """``components`` are the unit eigenvectors by falling ``variances``; ``identity_error`` is measured on the vectors."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def scaled(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)


def _whole(vectors: DataFrame, scale: int) -> DataFrame:
    """id and x, the entries as whole numbers, of all vectors that take part."""
    usable = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    whole = F.transform("vector", lambda c: F.floor(scale * c.cast("double")).cast("long"))
    kept = vectors.select("id", "vector").filter((F.size("vector") > 0) & usable)
    width = kept.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return kept.filter(F.size("vector") == (width["n"] if width else 0)).select("id", whole.alias("x"))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _rows(spectra: list[tuple[int, Spectrum]]) -> pa.Table:
    names = ["part", "n", "sums", "eigenvalues", "eigenvectors"]
    values = [(part, s.n, s.sums.tolist(), s.values.tolist(), s.vectors.ravel().tolist()) for part, s in spectra]
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.float64())]
    return pa.table([pa.array([v[k] for v in values], kind) for k, kind in enumerate(kinds)], names)


def _added(rows: list[dict]) -> Spectrum:
    total = Spectrum.empty(len(rows[0]["sums"]))
    for r in sorted(rows, key=lambda r: r["part"]):
        width = len(r["sums"])
        total.add(Spectrum(r["n"], np.array(r["sums"]), np.array(r["eigenvalues"]), np.reshape(r["eigenvectors"], (width, width))))
    return total


def _spectrum(distinct: DataFrame, fan_in: int) -> Spectrum | None:
    def one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"))
                own = own or Spectrum.empty(x.shape[1])
                own.add_vectors(x)
        if own:
            yield from _rows([(TaskContext.get().partitionId(), own)]).to_batches()

    def add(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        return _rows([(min(r["part"] for r in rows) // fan_in, _added(rows))])

    spectra = stored(distinct.mapInArrow(one, _SPECTRUM), "spectra")
    while spectra.count() > fan_in:
        spectra = stored(spectra.groupBy(F.floor(F.col("part") / fan_in)).applyInArrow(add, _SPECTRUM), "spectra")
    rows = [r.asDict() for r in spectra.collect()]  # at most ``fan_in``
    return _added(rows) if rows else None


def _covariance(distinct: DataFrame, n: int, sums: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The covariance of all vectors' projections on ``directions``, added up in Spark."""
    width = directions.shape[1]

    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                projected = (_matrix(batch.column("x")) - sums / n) @ directions
                total += projected.T @ projected
        yield pa.RecordBatch.from_pydict({"at": np.arange(width**2), "value": total.ravel() / n})

    entries = distinct.mapInArrow(outer, _ENTRY).groupBy("at").agg(F.sum("value").alias("value")).collect()
    found = np.zeros(width**2)
    found[[r["at"] for r in entries]] = [r["value"] for r in entries]
    return found.reshape(width, width)


def _fitted(whole: DataFrame, components: int, fan_in: int) -> Whitening | None:
    distinct = stored(whole.groupBy("x").agg(F.lit(1).alias("one")).select("x"), "distinct-vectors")
    spectrum = _spectrum(distinct, fan_in)
    if spectrum is None:
        return None
    within = _covariance(distinct, spectrum.n, spectrum.sums, spectrum.vectors)
    variances, turned = np.linalg.eigh(within)
    order = [k for k in np.argsort(-variances)[:components] if variances[k] > LEAST_VARIANCE * within.trace()]
    directions = spectrum.vectors @ turned[:, order]
    model = Whitening(spectrum.n, spectrum.sums, directions, variances[order], float(within.trace()))
    if order:
        model.identity_error = float(abs(_covariance(distinct, model.n, model.sums, model.scaled) - np.eye(len(order))).max())
    return model


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """The exact sum of (n * x - sums) ** 2 by row; null beyond 64 bits."""
    largest = n * int(abs(x).max(initial=0)) + int(abs(sums).max(initial=0))
    apart = n * x.astype(np.int64 if largest**2 * x.shape[1] < 1 << 63 else object) - sums
    return pa.array([int(v) if v < 1 << 63 else None for v in (apart**2).sum(axis=1)], pa.int64())


def whiten(vectors: DataFrame, components: int, scale: int = SCALE, fan_in: int = FAN_IN) -> tuple[Whitening | None, DataFrame]:
    """The fitted model, and id, deviation and whitened for each row of ``vectors`` (id, vector) that takes part.

    ``whitened`` has a value for each component, and ``deviation`` is the
    squared distance from the mean, times n squared, in units of ``1 / scale``.
    Without any vector there is no model.
    """
    whole = stored(_whole(vectors, scale), "whole-vectors")
    model = _fitted(whole, components, fan_in)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"))
                found = (x - m.sums / m.n) @ m.scaled
                ends = pa.array(np.arange(len(x) + 1) * found.shape[1], pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("id"), _deviations(x, m.n, m.sums), lists], ["id", "deviation", "whitened"])

    id_type = whole.schema["id"].dataType.simpleString()
    return model, whole.mapInArrow(apply, f"id {id_type}, deviation long, whitened array<double>")
