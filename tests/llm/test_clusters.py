"""Clustering with remembered distances against the plain algorithm."""

import hashlib
import math

import numpy as np

from conversio.llm import clusters

TYPE = "vec_id long, embedding array<float>, label int, cluster string"


def plain(rows, k=16, rounds=3, width=64):
    """Lloyd's algorithm on whole numbers, all distances in every round."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    points = np.array([v for _, v in kept], dtype=object)
    centroids = points[:k].copy()
    for t in range(rounds + 1):
        distance = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        own = np.array([min(range(len(d)), key=lambda c: (d[c], c)) for d in distance])
        if t < rounds:
            for c in set(own.tolist()):
                members = points[own == c]
                centroids[c] = [int(sum(x)) // len(members) for x in members.T]
    best = distance[np.arange(len(points)), own]
    inertia = {c: int(best[own == c].sum()) for c in set(own.tolist())}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((kept[i][0], int(c), int(best[i]), inertia[c], sum(inertia.values()), digest[c]) for i, c in enumerate(own))


def found(spark, rows, **options):
    table = spark.createDataFrame([(i, v, 0, "clash") for i, v in rows], TYPE).repartition(3)
    return sorted(map(tuple, clusters.cluster_vectors(table, **options).collect()))


def test_clusters_equal_the_plain_algorithm(spark):
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(20, 64))
    vectors = [(middles[k % 20] + 0.3 * rng.normal(size=64)).astype("float32").tolist() for k in range(400)]
    odd = [None, [1.0] * 63, [float("nan")] * 64, [None] * 64, [float("inf")] + [0.0] * 63, []]
    rows = list(enumerate(vectors + [vectors[0]] * 60 + [[0.0] * 64] * 3 + odd)) + [(5, vectors[7]), (5, vectors[7])]
    assert found(spark, rows) == plain(rows)


def test_few_large_and_no_vectors(spark):
    rows = [(k, [30000.0 * (k % 3), *[0.5] * 63]) for k in range(7)]
    assert found(spark, rows) == plain(rows)
    assert found(spark, [(1, [1e30] * 64)])[0][:3] == (1, 0, 0)
    assert found(spark, []) == [] and found(spark, [(1, None)]) == []


def test_bounds_spare_most_comparisons_and_change_nothing():
    rng = np.random.default_rng(1)
    vectors = (rng.integers(0, 8, size=(3000, 1)) * 100 + rng.integers(-9, 9, size=(3000, 16))).astype(np.int64)
    history = [vectors[rng.choice(3000, 8, replace=False)]]
    state = [np.zeros(3000, np.int32), np.zeros(3000), np.zeros(3000), np.full(3000, -1, np.int32)]
    compared = []
    for _ in range(8):
        compared.append(int(clusters.reassign(vectors, *state, history).sum()))
        distance = ((vectors[:, None] - history[-1][None]) ** 2).sum(axis=2)
        assert (state[0] == distance.argmin(axis=1)).all()
        history.append(np.array([vectors[state[0] == c].mean(axis=0) if (state[0] == c).any() else history[-1][c] for c in range(8)]).astype(np.int64))
    assert compared[0] == 3000 and min(compared[1:]) < 1000
