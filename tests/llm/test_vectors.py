"""Whitening and clustering of embedding vectors against plain versions."""

import hashlib
import math
import random

import numpy as np
import pytest

from adflow.llm import centroids, whitening

SCHEMA = "vec_id bigint, embedding array<double>, label int, x string, component int"


def made_up_vectors() -> list[tuple]:
    """Vectors with copies, a common shift, repeated ids and unusable rows."""
    rng = np.random.default_rng(4)
    spread = rng.standard_normal((64, 64)) * np.linspace(2, 0.1, 64)
    vectors = [[float(x) for x in row] for row in rng.standard_normal((300, 64)) @ spread * 0.05 + 3.0]
    rows = list(enumerate(vectors + [vectors[7]] * 40 + [[0.0] * 64, [-0.0] * 64]))
    rows += [(5, vectors[1]), (None, vectors[2])]
    bad = [None, [], [1.0] * 63, [None] * 64, [math.nan] + [0.0] * 63, [0.0] * 63 + [math.inf], [1e30] * 64]
    return rows + [(1000 + at, vector) for at, vector in enumerate(bad)]


ROWS = made_up_vectors()
GOOD = [row for row in ROWS if (row[0] or 0) < 1000]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame([(i, v, None, "x", 1) for i, v in ROWS], SCHEMA)


def test_whitening_equals_a_dense_solver(table):
    units = [[math.floor(256 * c) for c in vector] for _, vector in GOOD]
    distinct = np.array(sorted(set(map(tuple, units))))
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = (distinct - sums / n).T @ (distinct - sums / n) / n
    values, vectors = np.linalg.eigh(covariance)
    wanted = []
    for (vec_id, _), x in zip(GOOD, units):
        deviation = sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
        for component in range(1, 5):
            projected = (np.array(x) - sums / n) @ vectors[:, -component] / math.sqrt(values[-component])
            wanted.append((vec_id is None, vec_id, component, n, deviation, round(abs(projected), 7), round(values[-component] / values.sum(), 7)))
    rows = whitening.whiten(table).collect()
    got = [(r[0] is None, r[0], r[1], r[2], r[3], round(abs(r["whitened"]), 7), round(r["explained"], 7)) for r in rows]
    assert sorted(got, key=repr) == sorted(wanted, key=repr)
    assert {r["identity_error"] for r in rows}.pop() < 1e-9


def test_leading_components_of_difficult_matrices():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.standard_normal((30, 30)))[0]
    for spectrum in ([5.0] * 3 + [1.0] * 27, [9.0, 9.0 - 1e-10, 4.0] + [0.0] * 27, list(range(30)), [0.0] * 30, [1e12, 1.0] + [1e-3] * 28):
        matrix = turn @ np.diag(np.array(spectrum, float)) @ turn.T
        matrix = (matrix + matrix.T) / 2
        values, vectors = whitening.leading_components(matrix, 4)
        top = [value for value in sorted(spectrum, reverse=True)[:4] if value > 0]
        assert len(values) in (len(top), sum(value > 1e-9 * max(spectrum) for value in top))
        assert np.allclose(values, top[: len(values)], rtol=1e-9, atol=1e-3 * (max(spectrum) > 1e9))
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-10)
        for shift in (0.5, 3.3, 7.5):
            assert whitening.count_above(matrix, shift) == sum(value > shift for value in spectrum)


def test_whitening_of_few_and_equal_vectors(spark, table):
    assert whitening.whiten(table.limit(0)).isEmpty()
    same = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id bigint, embedding array<double>")
    assert whitening.whiten(same).isEmpty()
    line = spark.createDataFrame([(i, [i * 1.0, i * 2.0]) for i in range(5)], "vec_id bigint, embedding array<float>")
    assert sorted({row["component"] for row in whitening.whiten(line).collect()}) == [1]


def plain_clusters(rows, clusters=8, rounds=10):
    kept = [(i, [math.floor(1024 * c) for c in vector]) for i, vector in rows]
    order = sorted(kept, key=lambda row: (row[0] is None, hashlib.sha256(f"3:{row[0]}".encode()).hexdigest()))
    centers = [vector for _, vector in order[:clusters]]

    def assigned():
        found = []
        for _, vector in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(vector, center)) for center in centers]
            found.append((distances.index(min(distances)), min(distances)))
        return found

    for _ in range(rounds):
        groups = {}
        for (k, _), (_, vector) in zip(assigned(), kept):
            groups.setdefault(k, []).append(vector)
        for k, vectors in groups.items():
            centers[k] = [sum(column) // len(vectors) for column in zip(*vectors)]
    found = assigned()
    inertia = [sum(d for k, d in found if k == number) for number in range(len(centers))]
    return [(i, k, d, inertia[k], sum(inertia), centers[k]) for (i, _), (k, d) in zip(kept, found)]


def test_clusters_equal_plain_k_means(spark, table):
    # Id 5 occurs twice, so its rows may start clusters in either order; it does not hash low.
    got = [tuple(row) for row in centroids.cluster_vectors(table).collect()]
    assert sorted(got, key=repr) == sorted(plain_clusters(GOOD), key=repr)
    few = spark.createDataFrame([(i, GOOD[i][1]) for i in range(3)], "vec_id bigint, embedding array<double>")
    assert sorted(tuple(row) for row in centroids.cluster_vectors(few).collect()) == sorted(plain_clusters(GOOD[:3]))
    assert centroids.cluster_vectors(table.limit(0)).isEmpty()


def test_bit_planes_give_exact_products():
    rng = random.Random(2)
    for size in (1, 7, 1 << 20):
        rows = np.array([[rng.randint(-size, size) for _ in range(64)] for _ in range(20)])
        planes = size.bit_length() + 1
        packed = centroids.pack(rows, planes)
        assert (centroids.dots(packed, packed[:, 3]) == rows @ rows[3]).all()
        assert (centroids.plane_sums(packed) == rows.sum(axis=0)).all()
