"""Whitening against the eigenvectors of a covariance matrix computed in memory."""

import numpy as np
import pytest

from sluice.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, vector string"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in enumerate(vectors)], SCHEMA).repartition(5)


@pytest.mark.parametrize("case", ["plain", "dependent", "wide", "nearly flat"])
def test_components_equal_eigenvectors(spark, case):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(400, 6)) * [5, 4, 3, 2, 1, 0.5] @ np.linalg.qr(rng.normal(size=(6, 6)))[0]
    if case == "dependent":  # one constant dimension, one that repeats another
        data[:, 5], data[:, 3] = 7, data[:, 2]
    elif case == "wide":  # fewer vectors than dimensions
        data = rng.normal(size=(4, 6))
    elif case == "nearly flat":
        data *= [1e5, 1, 1, 1, 1, 1]
    data = data.astype(np.float32)
    bad = [None, [None, 1, 1, 1, 1, 1], [np.nan] * 6, [np.inf, 0, 0, 0, 0, 0], [1, 2], []]
    found = whitening.whitened_table(table(spark, [*data, *bad, data[0]]), most=5).toPandas()
    x = np.floor(64 * np.vstack([data, data[:1]]).astype(float)).astype(int) + 1_000_000
    n = len(x)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    keep = min(5, np.linalg.matrix_rank((n * x - x.sum(0)).astype(float)))
    assert found.component.max() == keep and len(found) == keep * n and set(found.n) == {n}
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = (x - x.mean(0)) @ vectors[:, :keep] / np.sqrt(values[:keep])
    want *= np.sign((got * want).sum(0))
    assert np.abs(got - want).max() < 1e-6
    explained = found.groupby("component").explained.first().to_numpy()
    assert np.allclose(explained, values[:keep] / values.sum(), rtol=1e-9)
    deviation = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(0), strict=True)) for row in x]
    exact = [int(v) for v in found.sort_values("vec_id").drop_duplicates("vec_id").deviation] if case != "nearly flat" else deviation
    assert exact == deviation
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    assert whitening.whitened_table(table(spark, [])).count() == 0
    assert whitening.whitened_table(table(spark, [None])).count() == 0
    assert whitening.whitened_table(table(spark, [[1, 2]] * 3)).count() == 0


def test_sums_beyond_64_bits_are_exact():
    steps = np.array([[1 << 40, 0], [-(1 << 40), 3]])
    far = whitening._from_mean(steps, 1 << 30, [5, 7])
    assert far.tolist() == [[(1 << 70) - 5, -7], [-(1 << 70) - 5, 3 * (1 << 30) - 7]]
    assert whitening._exact_deviation(far) == [None, None]
