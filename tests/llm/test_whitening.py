"""Whitening against a direct eigendecomposition.  All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from adrates.llm.spectrum import Spectrum
from adrates.llm.whitening import whiten

SCHEMA = "id long, vector array<float>, deviation int, x int"


@pytest.mark.parametrize(("width", "rows"), [(1, 5), (5, 3), (5, 60), (40, 25), (40, 900)])
def test_spectra_add_up_to_the_scatter(width, rows):
    rng = np.random.default_rng(width)
    x = (rng.normal(size=(rows, width)) * rng.uniform(1, 60, width)).astype(np.int64)
    x[:, -1] = x[:, 0]  # equal eigenvalues and directions without variance
    first, second = Spectrum.empty(width), Spectrum.empty(width)
    for part in np.array_split(x, 5):
        (first if len(part) % 2 else second).add_vectors(part)
    first.add(second)
    centred = x - x.mean(axis=0)
    scatter = centred.T @ centred
    assert first.n == rows and (first.sums == x.sum(axis=0)).all()
    assert np.allclose(first.vectors.T @ first.vectors, np.eye(width), atol=1e-12)
    assert np.allclose((first.vectors * first.values) @ first.vectors.T, scatter, atol=1e-12 * scatter.trace())


@pytest.mark.parametrize("fan_in", [2, 16])
def test_whitening_matches_a_direct_solution(spark, fan_in):
    rng = np.random.default_rng(7)
    good = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5]).astype(np.float32)
    good = np.vstack([good, good[:40]])  # repeated vectors count once
    odd = [None, [], [None] * 6, [1.0, 2.0], [math.nan] * 6, [math.inf] + [0.0] * 5]
    rows = [(i, v.tolist(), 0, 0) for i, v in enumerate(good)] + [(1000 + i, v, 0, 0) for i, v in enumerate(odd)] + [(None, good[0].tolist(), 0, 0)]
    model, found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(7), components=4, fan_in=fan_in)

    x = np.floor(256 * good.astype(float)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = (x - sums / n) @ vectors[:, :4] / np.sqrt(values[:4])
    assert np.allclose(model.variances, values[:4], rtol=1e-12) and math.isclose(model.total_variance, values.sum(), rel_tol=1e-12)
    assert model.identity_error < 1e-10
    sign = np.sign((model.components * vectors[:, :4]).sum(axis=0))
    got = {r["id"]: r for r in found.collect()}
    assert set(got) == {None, *range(len(good))}
    for i in range(len(good)):
        assert np.allclose(got[i]["whitened"] * sign, expected[i], atol=1e-9)
        assert got[i]["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))


def test_few_vectors(spark):
    model, found = whiten(spark.createDataFrame([], SCHEMA), components=4)
    assert model is None and found.count() == 0
    same = spark.createDataFrame([(i, [1.0, 2.0], 0, 0) for i in range(3)], SCHEMA)
    assert [(r["deviation"], r["whitened"]) for r in whiten(same, components=4)[1].collect()] == [(0, [])] * 3
