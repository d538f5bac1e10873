import math

import numpy as np
import pytest

from clickflow.llm import jobs, whitening
from tests.conftest import tables_dir

SCHEMA = "vec_id long, embedding array<float>, x string, n int, a string, b string, id string"


def by_hand(vectors):
    """Plain numpy over all rows: exact deviations, variances from the largest, and the share of each."""
    x = np.array([[math.floor(1024 * float(np.float32(c))) + 100000 for c in v] for v in vectors], object)
    n, total = len(x), x.sum(axis=0)
    centred = (x - total / n).astype(float)
    variance = np.sort(np.linalg.eigvalsh(centred.T @ centred / n))[::-1]
    return ((n * x - total) ** 2).sum(axis=1).tolist(), variance, centred


def check(rows, vectors, dimensions):
    deviations, variance, centred = by_hand([v for _, v in vectors])
    found = {}
    for r in rows:
        found.setdefault(r[0], []).append(r)
    for (i, _), deviation in zip(vectors, deviations):
        assert {r["component"] for r in found[i]} == set(range(1, dimensions + 1))
        assert all(int(r["deviation"]) == deviation and r["n"] == len(vectors) for r in found[i])
    assert all(r["explained"] == pytest.approx(variance[r["component"] - 1] / variance.sum(), rel=1e-9) and r["identity_error"] < 1e-9 for r in rows)
    # Whitened rows have unit covariance and lie along the axes of the data.
    y = np.array([[r["whitened"] for r in sorted(found[i], key=lambda r: r["component"])[:dimensions]] for i, _ in vectors])
    assert np.allclose(y.T @ y / len(y), np.eye(dimensions), atol=1e-9)
    assert np.allclose(np.linalg.norm(centred.T @ y / len(y), axis=0) ** 2, variance[:dimensions])


@pytest.mark.parametrize("frequent", [whitening.FREQUENT, 3])
def test_equals_a_plain_computation(spark, monkeypatch, frequent):
    monkeypatch.setattr(whitening, "FREQUENT", frequent)
    rng = np.random.default_rng(4)
    vectors = [(i, rng.normal(size=5).astype(np.float32).tolist()) for i in range(60)] + [(100 + i, [0.5, -0.25, 0.0, 1.0, 2.0]) for i in range(40)]
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0]), (903, [float("nan")] * 5), (904, [math.inf, 0.0, 0.0, 0.0, 0.0])]
    rows = spark.createDataFrame([(i, v, "x", 1, "a", "b", "id") for i, v in vectors + odd], SCHEMA).repartition(3)
    got = whitening.whitened(rows, components=3).collect()
    assert {r["id"] for r in got} == {i for i, _ in vectors} and len(got) == 300
    check(got, vectors, 3)


def test_large_values_stay_exact():
    fitted = whitening.Moments(10**9, np.array([10**14, -(10**14)]), np.eye(2))
    x = np.array([[10**6, 3], [0, 10**5]])
    assert [int(v) for v in whitening._deviations(x, fitted).to_pylist()] == [sum((10**9 * int(v) - s) ** 2 for v, s in zip(row, (10**14, -(10**14)))) for row in x]


def test_repeated_rows_equal_vectors_and_empty_table(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [0.0, 1.0]), (3, [3.0, -1.0])]
    got = whitening.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r["id"] or 0, r["component"]) for r in got) == [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2), (3, 1), (3, 2)]
    for some in ([], rows[:2], [(1, None)]):
        frame = whitening.whitened(spark.createDataFrame(some, "vec_id long, embedding array<double>"))
        assert frame.count() == 0 and frame.columns == ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def test_stored_embeddings(spark):
    stored = spark.read.parquet(tables_dir("odd") + "/embeddings.parquet").select("vec_id", "embedding").collect()
    vectors = [tuple(r) for r in stored if r[1] is not None and all(c is not None and math.isfinite(c) for c in r[1])]
    got = jobs.whitened_embeddings(spark, tables_dir("odd")).collect()
    if len({i for i, _ in vectors}) == len(vectors):
        check(got, vectors, 8)
    assert len(got) == 8 * len(vectors)
