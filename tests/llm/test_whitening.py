"""Whitening against plain eigenvectors. All vectors are made up for the test."""

import numpy as np
import pytest

from logfold.llm.bidiagonal import leading_directions
from logfold.llm.whitening import whiten


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").selectExpr("*", "1 as steps", "2 as size")


def plain(rows, most=16):
    """n and, for each row, the squared distance from the mean times n² and the whitened entries."""
    steps = np.array([[int(np.floor(64 * float(np.float32(x)))) for x in v] for _, v in rows])
    fit = np.unique(steps, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    return n, [sum(int(x) ** 2 for x in n * row - sums) for row in steps], (steps - sums / n) @ vectors / np.sqrt(values), values


def test_equals_plain_eigenvectors(spark):
    r = np.random.default_rng(4)
    vectors = r.normal(size=(700, 20)) @ r.normal(size=(20, 20)) * 3
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000 + i, v) for i, v in rows[:200]]  # repeated vectors count once
    got = sorted(whiten(table(spark, rows).repartition(19)).collect(), key=lambda x: (x.vec_id, x.component))
    n, deviation, white, values = plain(rows)
    assert len(got) == 16 * 900 and {x.n for x in got} == {n} == {700}
    assert [int(x.deviation) for x in got[::16]] == deviation
    mine = np.array([x.whitened for x in got]).reshape(-1, 16)
    sign = np.sign((mine * white).sum(0))
    assert np.abs(mine * sign - white).max() < 1e-9
    total = np.cov(np.unique(np.floor(64 * np.float32(vectors).astype(float)), axis=0).T, bias=True).trace()
    assert np.allclose([x.explained for x in got[:16]], values / total, rtol=1e-9)
    assert all(x.identity_error < 1e-9 for x in got)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    good = [(1, [1.0, 2.0, 0.0]), (2, [2.0, -1.0, 0.0]), (None, [0.5, 0.5, 0.0]), (2, [2.0, -1.0, 0.0])]
    bad = [(4, None), (5, []), (6, [1.0, None, 2.0]), (7, [nan, 1.0, 1.0]), (8, [1.0, inf, 1.0]), (9, [1.0, 2.0])]
    got = whiten(table(spark, good + bad)).collect()
    # the last entry never changes, so two components are left
    assert sorted((x.vec_id or 0, x.component) for x in got) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 1), (2, 1), (2, 2), (2, 2)]
    assert {x.n for x in got} == {3} and all(x.identity_error < 1e-9 for x in got)
    for rows in ([], bad[:5], [good[0]] * 3):
        assert whiten(table(spark, rows)).collect() == []


def test_large_entries_stay_exact(spark):
    rows = [(1, [1e12, 3.0]), (2, [-1e12, 1.0]), (3, [5e11, 1.0]), (4, [1e14, 9.0])]
    n, deviation, *_ = plain(rows)
    got = {x.vec_id: int(x.deviation) for x in whiten(table(spark, rows)).collect()}
    assert n == 4 and [got[i] for i in (1, 2, 3, 4)] == deviation


@pytest.mark.parametrize("seed", range(4))
def test_singular_vectors(seed):
    r = np.random.default_rng(seed)
    turn = lambda: np.linalg.qr(r.normal(size=(30, 30)))[0]
    spectrum = [np.ones(30), 5 + 1e-9 * np.arange(30), np.logspace(0, -9, 30), np.r_[np.full(9, 3.0), np.zeros(21)]][seed]
    matrix = np.linalg.qr(turn() * spectrum @ turn())[1]
    values, vectors = leading_directions(matrix, 16)
    assert len(values) == min(16, (spectrum > 0).sum())
    assert np.abs(values - np.sort(spectrum)[::-1][:len(values)]).max() < 1e-13 * spectrum.max()
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-11
    assert np.abs(matrix.T @ (matrix @ vectors) - vectors * values ** 2).max() < 1e-12 * spectrum.max() ** 2
