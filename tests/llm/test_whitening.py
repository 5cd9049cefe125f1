import numpy as np

from brigade.llm.whitening import eigenvectors, whiten


def rotation(size, seed):
    """An orthogonal matrix in extended precision."""
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0].astype(np.longdouble)
    for _ in range(4):
        q = q @ (1.5 * np.eye(size) - 0.5 * q.T @ q)
    return q


def test_eigenvectors_are_exact_even_when_values_are_close():
    values = np.array([9, 5, 5 - 2e-10, 5 - 1e-6, 3, 3 - 1e-5, 1, 1e-3], dtype=np.longdouble)
    q = rotation(8, 1)
    found, x = eigenvectors(q @ np.diag(values) @ q.T)
    assert np.abs(found - values).max() < 1e-17 * 50
    gaps = np.array([min(abs(v - w) for w in np.delete(values, n)) for n, v in enumerate(values)])
    assert (1 - np.abs((x * q).sum(axis=0)) < 1e-15).all()
    assert (np.abs(x * np.sign((x * q).sum(axis=0)) - q).max(axis=0) < 1e-17 / gaps + 1e-16).all()


def test_eigenvectors_of_equal_values_span_their_space():
    q = rotation(6, 2)
    matrix = q @ np.diag(np.array([4, 2, 2, 2, 1, 0], dtype=np.longdouble)) @ q.T
    values, x = eigenvectors(matrix)
    assert np.abs(x.T @ x - np.eye(6)).max() < 1e-17 and np.abs(matrix @ x - x * values).max() < 1e-17
    assert eigenvectors(np.zeros((3, 3), dtype=np.longdouble))[1].shape == (3, 3)


def odd_vectors(count=300, size=20):
    own = np.random.default_rng(5)
    rows = [[float(v) for v in row] for row in own.normal(size=(count, size)).astype(np.float32) @ np.diag(np.linspace(2, 0.5, size)) + 0.7]
    return [*rows, *rows[:50], *[rows[7]] * 200, None, [], [1.0] * 3, [None, *rows[0][1:]], [float("nan"), *rows[0][1:]], [float("inf"), *rows[0][1:]]]


def test_rows_equal_a_plain_computation(spark):
    vectors = odd_vectors()
    table = spark.createDataFrame([(n, v, "own") for n, v in enumerate(vectors)], "vec_id long, embedding array<double>, x string")
    rows = whiten(table.repartition(7)).collect()
    x = np.floor(64 * np.array(vectors[:550])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    values, basis = values[::-1][:16], basis[:, ::-1][:, :16]
    plain = (x - sums / n) @ basis / np.sqrt(values)
    found = np.full((550, 16), np.nan)
    for r in rows:
        found[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["deviation"] == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[r["vec_id"]], sums))
        assert abs(r["explained"] / (values[r["component"] - 1] / fit.var(axis=0).sum()) - 1) < 1e-9 and r["identity_error"] < 1e-10
    assert len(rows) == 550 * 16
    assert np.abs(found * np.sign((found * plain).sum(axis=0)) - plain).max() < 1e-7


def test_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], schema)).count() == 0
    rows = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (None, [3.0, 2.0]), (3, [1e30, 2.0])], schema)).collect()
    assert {r["vec_id"] for r in rows} == {1, 3, None} and {r["component"] for r in rows} == {1}
    assert all(r["deviation"] is None for r in rows if r["vec_id"] == 3)
