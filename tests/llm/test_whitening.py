"""Whitening against brute force, and refined eigenvectors against known ones."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import whitening
from tillroll.llm.vector_search import whole_numbers
from tillroll.sources.tables import read_table


def hadamard(size):
    h = np.ones((1, 1))
    while len(h) < size:
        h = np.block([[h, h], [h, -h]])
    return h / math.sqrt(size)


@pytest.mark.parametrize("values", [
    np.arange(16.0, 0, -1),
    [3, 2 + 2**-30, 2, 2 - 2**-30, 1 + 2**-20, 1, *[2**-k for k in range(1, 11)]],
    [1 + 2**-34, 1, *[2**-6] * 13, 0],
])
def test_known_eigenvectors(values):
    known, values = hadamard(16).astype(np.longdouble), np.array(values, dtype=np.longdouble)
    found, vectors = whitening.eigenvectors(known @ np.diag(values) @ known.T)
    assert np.allclose(found.astype(float), values.astype(float), rtol=1e-15, atol=1e-17)
    assert np.abs(vectors.T @ vectors - np.eye(16)).max() < 1e-17
    single = [i for i, v in enumerate(values) if (values == v).sum() == 1]
    close = np.abs((vectors * known).sum(axis=0)[single])
    assert np.all(np.abs(vectors[:, single] * np.sign((vectors * known).sum(axis=0)[single]) - known[:, single]) < 1e-9)
    assert np.all(close > 1 - 1e-15)


def test_whitened_embeddings(spark, odd):
    table = read_table(spark, odd, "embeddings")
    found = whitening.whiten_job(spark, odd).toPandas()
    rows = [(r.vec_id, [math.floor(256 * x) for x in r.embedding]) for r in table.collect()
            if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    fit = np.array(sorted({tuple(x) for _, x in rows}))
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    assert len(found) == 4 * len(rows) and set(found["n"]) == {n}
    assert found["identity_error"].nunique() == 1 and 0 <= found["identity_error"][0] < 1e-10
    for component in range(1, 5):
        own = found[found["component"] == component].sort_values(["vec_id", "whitened"])
        expected = [((np.array(x) - sums / n) @ vectors[:, -component] / math.sqrt(values[-component])) for _, x in rows]
        assert np.allclose(np.sort(np.abs(own["whitened"])), np.sort(np.abs(expected)), atol=1e-10)
        assert np.allclose(own["explained"], values[-component] / np.trace(covariance))
    deviations = sorted(sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums)) for _, x in rows)
    assert sorted(found[found["component"] == 1]["deviation"]) == deviations


def test_odd_vectors(spark):
    """Nulls, repeats, several lengths, no variance, clashing columns, no rows."""
    nan = float("nan")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 2.0]), (2, None), (3, [nan, 1.0]), (4, [None, 1.0]),
            (5, [7.0]), (6, []), (7, [1e12, 1.0, 0.0]), (8, [-1e12, 1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns(
        {c: F.lit("clash") for c in ("size", "i", "n", "component", "whitened")})
    vectors = table.withColumn("vector", whole_numbers(F.col("embedding"), 256))
    found = sorted(map(str, ((r.vec_id, r.component, r.n, r.deviation, r.whitened and abs(round(r.whitened, 9)), r.explained)
                             for r in whitening.whiten(vectors).collect())))
    assert found == sorted(map(str, [
        (1, 1, 2, 512**2, 1.0, 1.0), (1, 2, 2, 512**2, None, 0.0), (1, 1, 2, 512**2, 1.0, 1.0), (1, 2, 2, 512**2, None, 0.0),
        (None, 1, 2, 512**2, 1.0, 1.0), (None, 2, 2, 512**2, None, 0.0), (5, 1, 1, 0, None, 0.0),
        *[(i, c, 2, None, 1.0 if c == 1 else None, 1.0 if c == 1 else 0.0) for i in (7, 8) for c in (1, 2, 3)]]))
    assert whitening.whiten(vectors.where("false")).collect() == []
