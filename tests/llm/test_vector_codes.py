"""Vector codes against plain k-means over integers."""

from __future__ import annotations

import hashlib

import numpy as np

from pluvio.llm import vector_codes
from pluvio.llm.vector_codes import Codebook

SCHEMA = "vec_id long, embedding array<float>, label int, n int"


def test_masks_find_the_nearest_entry():
    rng = np.random.default_rng(1)
    for k, width, spread in ((64, 4, 30), (64, 4, 2), (1, 3, 5), (17, 1, 9), (5, 0, 1), (64, 4, 2**26)):
        entries, x = rng.integers(-spread, spread + 1, (k, width)), rng.integers(-spread, spread + 1, (500, width))
        distances = ((x[:, None] - entries[None]) ** 2).sum(axis=2)
        found, distance = Codebook(entries).nearest(x)
        assert (found == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def plain_codes(rows, parts=4, rounds=2):
    rows = sorted(rows, key=lambda r: (r[0], r[1]))
    x = np.floor(np.array([r[1] for r in rows], np.float64) * 256).astype(np.int64).reshape(len(rows), parts, -1)
    books = [x[:64, p].copy() for p in range(parts)]
    for i in range(rounds + 1):
        distances = [((x[:, p, None] - books[p][None]) ** 2).sum(axis=2) for p in range(parts)]
        nearest = [d.argmin(axis=1) for d in distances]
        for p in range(parts if i < rounds else 0):
            for e in set(nearest[p].tolist()):
                books[p][e] = x[nearest[p] == e, p].sum(axis=0) // (nearest[p] == e).sum()
    errors = sum(d.min(axis=1) for d in distances)
    labels = [r[2] for r in rows]
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel()).encode()).hexdigest()
    return sorted((r[0], "".join(f"{n[i]:02x}" for n in nearest), int(errors[i]),
                   int(sum(e for e, k in zip(errors, labels) if k == r[2])), digest) for i, r in enumerate(rows))


def test_codes_equal_plain_k_means(spark):
    rng = np.random.default_rng(2)
    rows = [(3 * i, rng.normal(size=8).astype("f4").tolist(), [None, 1, 2][i % 3], 0) for i in range(400)]
    rows += rows[:3] + rows[90:95]
    odd = [(1, None, 1, 0), (2, [1.0, None] * 4, 1, 0), (4, [float("nan")] * 8, 1, 0), (5, [float("inf")] * 8, 2, 0),
           (7, [], 1, 0), (8, [1.0], 1, 0)]
    got = vector_codes.compress(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), parts=4)
    assert sorted(map(tuple, got.collect())) == plain_codes(rows)


def test_few_and_no_vectors(spark):
    rows = [(i, [float(i), 2.0, -1.0, 0.5], None, 0) for i in range(3)]
    got = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=2)
    assert sorted(map(tuple, got.collect())) == plain_codes(rows, parts=2)
    assert vector_codes.compress(spark.createDataFrame([], SCHEMA)).collect() == []
