"""Clustering and whitening of vectors against plain numpy versions on small, made-up vectors."""

import hashlib
import math

import numpy as np
import pytest
from linkgraph.llm.centroids import cluster_vectors
from linkgraph.llm.spectrum import characteristic_polynomial, isolate_roots, principal_components
from linkgraph.llm.whitening import whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, chunk int"


def _table(spark, vectors, odd=()):
    rows = [(i, [float(x) for x in v], "x", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame([*rows, *odd], SCHEMA).repartition(5)


def _lloyd(vectors, k, rounds):
    x = [[math.floor(1024 * float(np.float32(v))) for v in row] for row in vectors]
    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [list(x[i]) for i in order[:k]]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (away(v, centroids[c]), c))
    for _ in range(rounds):
        own = [nearest(v) for v in x]
        for c in range(len(centroids)):
            members = [v for v, o in zip(x, own) if o == c]
            if members:
                centroids[c] = [sum(column) // len(members) for column in zip(*members)]
    return {i: (nearest(v), away(v, centroids[nearest(v)])) for i, v in enumerate(x)}, centroids


@pytest.mark.parametrize("dims, width", [(6, 4), (5, 5)])
def test_clusters_equal_those_of_plain_lloyd(spark, dims, width):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, dims))
    vectors = centres[rng.integers(5, size=120)] + 0.2 * rng.normal(size=(120, dims))
    vectors[60:90] = vectors[0]  # a third of the rows are copies
    odd = [(500, None, "x", 1), (501, [1.0] * (dims - 1), "x", 1), (502, [float("nan")] * dims, "x", 1), (503, [None] * dims, "x", 1), (504, [], "x", 1)]
    got = cluster_vectors(_table(spark, vectors, odd), k=4, rounds=3, dims=dims, width=width).collect()
    want, centroids = _lloyd(vectors, 4, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want and len(got) == len(want)
    inertia = {c: sum(d for own, d in want.values() if own == c) for c in range(4)}
    for r in got:
        assert (r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia.values()))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_few_repeated_and_no_vectors(spark):
    rows = [(7, [1.0, 2.0], "x", 1)] * 3 + [(None, [3.0, 4.0], "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted(cluster_vectors(table, dims=2, rounds=2).select("vec_id", "cluster", "distance").collect(), key=str)
    assert [(r.vec_id, r.distance) for r in got] == [(7, 0)] * 3 + [(None, 0)]
    assert len({r.cluster for r in got if r.vec_id == 7}) == 1
    assert cluster_vectors(table.limit(0), dims=2).collect() == []


def test_polynomial_and_repeated_roots(spark):
    # Eigenvalues 9, 9, 4, 1, 0: a rotation by quarter turns and halves keeps the numbers whole.
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]])
    matrix = np.zeros((5, 5), int)
    matrix[:4, :4] = turn @ np.diag([9, 9, 4, 0]) @ turn.T
    matrix[4, 4] = 4
    matrix = matrix.astype(object)
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial == [int(c) for c in np.round(np.poly([36, 36, 16, 4, 0]))[::-1]]
    assert [n for *_, n in isolate_roots(polynomial, 5)] == [2, 1, 1]
    values, axes = principal_components(spark, matrix, 5)
    assert np.allclose(values, [36, 36, 16, 4], rtol=1e-15)
    assert np.allclose(axes.T @ axes, np.eye(4), atol=1e-15)
    assert np.allclose(matrix.astype(float) @ axes, axes * values, atol=1e-13)


@pytest.mark.parametrize("size", [1, 1e9])
def test_whitening_against_numpy(spark, size):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) * size
    vectors[50:120] = vectors[0]
    odd = [(900, None, "x", 1), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x", 1), (902, [float("inf")] * 6, "x", 1)]
    got = whiten_vectors(_table(spark, vectors, odd), components=4).collect()
    x = np.floor(64 * vectors.astype(np.float32).astype(float))
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 4 * len(x)
    z = np.zeros((len(x), 4))
    for r in got:
        z[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 200 and r.identity_error < 1e-9
        assert abs(r.explained - variances[-r.component] / variances.sum()) < 1e-9
    want = (x - x.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    want *= np.sign((want * z).sum(0))
    assert np.allclose(z, want, atol=1e-7)
    whole = [[int(v) for v in row] for row in x]
    sums = [sum(column) for column in zip(*whole)]
    exact = {i: sum((200 * v - s) ** 2 for v, s in zip(row, sums)) for i, row in enumerate(whole)}
    assert {r.vec_id: int(r.deviation) for r in got} == exact


def test_vectors_without_variance_have_no_components(spark):
    rows = [(i, [1.0, 2.0], "x", 1) for i in range(3)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert whiten_vectors(table).collect() == []
    assert whiten_vectors(table.limit(1)).collect() == []
    assert whiten_vectors(table.limit(0)).collect() == []
    line = spark.createDataFrame([*rows, (9, [2.0, 3.0], "x", 1)], SCHEMA)
    assert {r.component for r in whiten_vectors(line).collect()} == {1}
    with pytest.raises(Exception, match="same number of components"):
        whiten_vectors(spark.createDataFrame([*rows, (9, [2.0], "x", 1)], SCHEMA).coalesce(1).repartition(4))
