"""Whitening against numpy's own eigenvectors and exact integer sums."""

import numpy as np
import pytest

from tallystream.llm import whitening

SCHEMA = "whitened string, vec_id long, embedding array<float>, n int"


def spectrum(values: list[float], seed: int = 0) -> np.ndarray:
    """A symmetric matrix with the given eigenvalues."""
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    a = q @ np.diag(values) @ q.T
    return (a + a.T) / 2


@pytest.mark.parametrize("values", [
    [5.0], [3, 1], [1, 1], [2, 2, 2, 1], [0, 0, 3], [0, 0, 0], [4, 3, 2, 1, 0], [1, 2, 3],  # the mean is an eigenvalue
    list(np.linspace(60, 61, 64)), [1e6, 1, 1e-6], list(np.geomspace(1, 1e9, 30)), [7] * 20 + [1] * 20,
])
def test_components_equal_eigenvectors(values):
    a = spectrum(values)
    found, axes = whitening.components(a, len(values))
    scale = max(values) or 1
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-12 * scale * len(a), rtol=0)
    assert np.allclose(a @ axes, axes * found, atol=1e-11 * scale, rtol=0)
    assert np.allclose(axes.T @ axes, np.eye(len(a)), atol=1e-12)
    few, _ = whitening.components(a, 2)
    assert np.allclose(few, found[:2], atol=1e-12 * scale * len(a))


def test_whole_result_equals_plain_numpy(spark):
    rng = np.random.default_rng(2)
    good = (rng.standard_normal((700, 6)) @ rng.standard_normal((6, 6))).astype(np.float32)
    good[100:400] = good[100]  # a vector shared by many rows
    rows = [("x", i, v.tolist(), 3) for i, v in enumerate(good)]
    odd = [None, [], [1.0] * 5, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows += [("x", 1000 + i, v, 3) for i, v in enumerate(odd)] + [rows[5], ("x", None, good[7].tolist(), 3)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = whitening.whitened_components(table, most=4).collect()

    vectors = np.concatenate([good, good[[5]], good[[7]]])
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 4 * n
    keys = [*range(700), 5, None]
    expected = {
        (key, c + 1): (sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[i], sums)), centred[i] @ axes[:, c] / values[c] ** 0.5)
        for i, key in enumerate(keys) for c in range(4)
    }
    signs = {}
    for r in sorted(got, key=lambda r: -abs(r.whitened)):
        deviation, whitened = expected[r.vec_id, r.component]
        sign = signs.setdefault(r.component, np.sign(whitened * r.whitened))
        assert r.n == n and r.deviation == deviation and abs(r.whitened - sign * whitened) < 1e-9
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12 and r.identity_error < 1e-9


def test_no_variance_and_no_rows(spark):
    same = spark.createDataFrame([("x", i, [0.5, 0.25], 1) for i in range(5)], SCHEMA)
    assert whitening.whitened_components(same).collect() == []
    assert whitening.whitened_components(same.limit(0)).collect() == []
    line = spark.createDataFrame([("x", i, [float(i), -float(i)], 1) for i in range(5)], SCHEMA)
    assert {r.component for r in whitening.whitened_components(line).collect()} == {1}


def test_large_deviations_are_exact_or_null(spark):
    rows = spark.createDataFrame([(1, [4_000_000_000]), (2, [0]), (3, [1 << 36])], "vec_id long, vector array<long>")
    model = whitening.fit(rows.select("vector"), 1)
    total = 4_000_000_000 + (1 << 36)
    found = {r.vec_id: r.deviation for r in whitening.whiten(rows, model).collect()}
    exact = {k: (3 * v - total) ** 2 for k, v in ((1, 4_000_000_000), (2, 0), (3, 1 << 36))}
    assert found == {k: d if d < 1 << 63 else None for k, d in exact.items()}
