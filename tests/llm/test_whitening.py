"""Whitening against a direct eigendecomposition of the whole covariance."""

import numpy as np
import pytest

from weft.llm import whitening


def _expected(vectors, components=8):
    """Whole numbers, whitened rows, shares and deviations from the full covariance."""
    x = np.floor(1024 * np.array(vectors, np.float64)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    deviation = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    return centred @ directions / np.sqrt(values), values / (centred ** 2).sum() * n, deviation


def _check(found, ids, vectors, components=8):
    white, explained, deviation = _expected(vectors, components)
    count = white.shape[1]
    table = found.toPandas().sort_values(["vec_id", "component"])
    assert table.component.tolist() == list(range(1, count + 1)) * len(ids)
    assert table.vec_id.tolist() == np.repeat(sorted(ids), count).tolist()
    order = np.argsort(ids)
    got = table.whitened.to_numpy().reshape(-1, count)
    signs = np.sign((got * white[order]).sum(0))
    np.testing.assert_allclose(got * signs, white[order], atol=1e-8)
    np.testing.assert_allclose(table.explained.to_numpy()[:count], explained, rtol=1e-9)
    assert table.deviation.tolist() == np.repeat(np.array(deviation, object)[order], count).tolist()
    assert set(table.n) == {len(ids)} and table.identity_error.max() < 1e-9


@pytest.mark.parametrize("size, spread", [(3, [5, 2, 1]), (60, [40, 9] + [1] * 58), (90, np.linspace(1, 1.3, 90)),
                                          (80, [3] * 10 + [1] * 69 + [0])])
def test_same_as_the_full_covariance(spark, size, spread):
    rng = np.random.default_rng(size)
    vectors = rng.standard_normal((1500, size)) @ np.diag(spread) @ np.linalg.qr(rng.standard_normal((size, size)))[0]
    rows = [(k * 7 % 1500, v) for k, v in enumerate(vectors.tolist())]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5))
    _check(found, [k for k, _ in rows], vectors)


def test_unusable_vectors_are_left_out(spark):
    good = np.random.default_rng(1).standard_normal((20, 4)).tolist()
    bad = [None, [], [1.0, None, 2.0, 3.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = [(k, v, "x") for k, v in enumerate(good + bad)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id int, embedding array<float>, x string"))
    _check(found, list(range(20)), np.array(good, np.float32))


def test_without_variance_or_rows(spark):
    rows = [(k, [1.0, 2.0]) for k in range(3)]
    same = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {(r.component, r.whitened, r.deviation, r.explained) for r in same.collect()} == {
        (1, None, 0, 0.0), (2, None, 0, 0.0)}
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, embedding array<double>")).collect() == []


def test_stored_embeddings(spark, sf):
    table = spark.read.parquet(f"{sf}/embeddings.parquet").toPandas()
    _check(whitening.whitened_embeddings(spark, sf), table.vec_id.tolist(), np.stack(table.embedding))
