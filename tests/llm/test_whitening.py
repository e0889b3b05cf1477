import math

import numpy as np
import pytest

from normsmith.llm.queries import whitened_vectors
from normsmith.llm.whitening import fit_whitening, identity_error, whiten

SCHEMA = "vec_id long, vector array<double>, whitened string"


def principal(x, k):
    """Variances and directions by an eigendecomposition of the covariance."""
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True).reshape(x.shape[1], -1))
    return values[::-1][:k], vectors.T[::-1][:k]


def check(spark, x, k=8):
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(x)]
    frame = spark.createDataFrame(rows, SCHEMA)
    model = fit_whitening(frame, k)
    values, vectors = principal(np.array(x, dtype=float), k)
    values = values[values > 1e-9 * values[0]]
    assert model.n == len(x) and len(model.variances) == len(values)
    assert np.allclose(model.variances, values, rtol=1e-10)
    assert np.allclose(model.directions @ model.directions.T, np.eye(len(values)), atol=1e-12)
    done = whiten(frame.drop("whitened"), model)
    assert identity_error(done) < 1e-9
    return model, vectors[:len(values)], done


def test_equals_eigenvectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 12)) * np.linspace(1, 9, 12) + 100_000
    model, vectors, done = check(spark, x)
    assert np.allclose(np.abs((model.directions * vectors).sum(axis=1)), 1, atol=1e-12)
    got = np.array([r.whitened for r in done.orderBy("vec_id").collect()])
    signs = np.sign((model.directions * vectors).sum(axis=1))
    wanted = (x - x.mean(axis=0)) @ vectors.T / np.sqrt(model.variances)
    assert np.allclose(got * signs, wanted, atol=1e-8)


@pytest.mark.parametrize("x", [
    [[1.0, 0, 0], [-1.0, 0, 0], [0, 1.0, 0], [0, -1.0, 0], [0, 0, 1.0], [0, 0, -1.0]],  # equal variances
    [[k, 2.0 * k, 5.0, (-1) ** k, 0.0] for k in range(40)],  # dependent and constant dimensions
    [[3.0, 4.0, 5.0], [1.0, 4.5, 7.0]],  # fewer vectors than dimensions
    [[float(k)] for k in range(5)],
], ids=["equal", "dependent", "few", "one dimension"])
def test_degenerate_vectors(spark, x):
    check(spark, x)


def test_odd_rows(spark):
    good = [(k, [float(k % 3), float(k % 5)]) for k in range(30)]
    bad = [(50, None), (51, []), (52, [1.0, None]), (53, [math.nan, 1.0]), (54, [math.inf, 1.0]),
           (55, [9.0]), (None, [7.0, 7.0])]
    frame = spark.createDataFrame(good + bad, "vec_id long, vector array<double>")
    model = fit_whitening(frame)
    assert model.n == 31 and len(model.variances) == 2
    assert {r.vec_id for r in whiten(frame, model).where("whitened IS NULL").collect()} == set(range(50, 56))
    for rows in ([], bad[:5], [(1, [2.0, 3.0])] * 4):
        frame = spark.createDataFrame(rows, "vec_id long, vector array<double>")
        model = fit_whitening(frame)
        assert len(model.variances) == 0 and identity_error(whiten(frame, model)) == 0.0


def test_given_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = {r.vec_id: [math.floor(1024 * c) + 100_000 for c in r.embedding]
                for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
                if r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding)}
        x = np.array(list(rows.values()), dtype=object)
        n, sums = len(x), x.sum(axis=0)
        deviation = {i: int((((n * np.array(v, dtype=object)) - sums) ** 2).sum()) for i, v in rows.items()}
        centred = x.astype(float) - (sums / n).astype(float)
        values, vectors = principal(centred, 8)
        found = whitened_vectors(spark, folder).toPandas()
        assert len(found) == 8 * n and set(found.n) == {n} and found.identity_error.nunique() == 1
        assert found.identity_error.max() < 1e-9
        assert (found.deviation == found.vec_id.map(deviation)).all()
        wanted = {c + 1: dict(zip(rows, centred @ vectors[c] / np.sqrt(values[c]))) for c in range(8)}
        for c, part in found.groupby("component"):
            expected = part.vec_id.map(wanted[c])
            sign = np.sign((expected * part.whitened).sum())
            assert np.allclose(part.whitened, sign * expected, atol=1e-7)
            assert np.allclose(part.explained, values[c - 1] / np.trace(np.cov(centred.T, bias=True)), rtol=1e-9)
