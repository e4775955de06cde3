"""Whitening and its singular values against numpy's eigenvectors of the covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from adoptlens.llm import whitening
from adoptlens.llm.singular import right_singular

RANDOM = np.random.default_rng(5)


@pytest.mark.parametrize("rows", [
    RANDOM.standard_normal((300, 24)), RANDOM.standard_normal((300, 24)) * 10.0 ** -np.arange(24.0), RANDOM.standard_normal((3, 24)),
    RANDOM.standard_normal((300, 4)) @ RANDOM.standard_normal((4, 24)), np.vstack([np.eye(24)] * 2), np.zeros((5, 24)), np.ones((5, 1))],
    ids=["plain", "graded", "few rows", "low rank", "all equal", "zero", "one column"])
def test_singular_values_and_vectors(rows):
    square = np.zeros((rows.shape[1],) * 2)
    factor = np.linalg.qr(rows, mode="r")
    square[:len(factor)] = factor
    values, vectors = right_singular(square, 32)
    wanted = np.linalg.svd(rows, compute_uv=False) ** 2
    assert len(values) <= np.linalg.matrix_rank(rows) and np.allclose(values, wanted[:len(values)], rtol=1e-11)
    turned = square @ vectors / np.sqrt(values)
    assert np.abs(turned.T @ turned - np.eye(len(values))).max(initial=0) < 1e-9


def test_whitened_rows(spark):
    vectors = (RANDOM.standard_normal((400, 6)) @ RANDOM.standard_normal((6, 6)) * 50).astype(int) + 1_000_000
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist())]
    odd = [(900, None), (901, []), (902, [1, None, 3, 4, 5, 6]), (903, [1, 2])]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, vector array<long>, n int")
    model = whitening.fit_whitening(table, 4)
    got = whitening.whiten(table, model).orderBy("vec_id").collect()
    x = np.array([v for _, v in sorted(rows)])
    assert model.rows == len(x) == len(got)
    found = np.array([r.whitened for r in got])
    assert np.abs(np.cov(found.T, bias=True) - np.eye(4)).max() < 1e-9 and model.error < 1e-9
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-7)
    assert [r.deviation for r in got] == ((x * len(x) - x.sum(0)) ** 2).sum(1).tolist()
    assert whitening.whitened_components(table.where("vec_id >= 900 and vec_id < 903")).count() == 0
    assert whitening.whitened_components(table.where("false")).count() == 0
    # Equal rows have no direction in which they differ.
    assert whitening.whitened_components(table.where("vec_id = 0")).count() == 0
