"""Whitening and vector codes against plain Python. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from donorlens.llm import vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors_dir(spark, tmp_path_factory):
    """400 vectors in clusters, with repeats, ties and rows that must be dropped."""
    r = np.random.default_rng(5)
    centres = r.normal(size=(9, 12))
    rows = [(i * 3, [float(v) for v in centres[i % 9] + r.normal(size=12) * 0.2], i % 4 or None) for i in range(400)]
    rows += [(2000 + i, rows[7][1], 1) for i in range(40)] + [rows[3]]
    nan, inf = float("nan"), float("inf")
    rows += [(1, None, 1), (2, [nan] * 12, 1), (4, [1.0] * 11 + [inf], 2), (5, [None] + [1.0] * 11, 2), (7, [], 1), (8, [1.0], 1)]
    rows += [(None, [0.0] * 12, 3)]
    path = tmp_path_factory.mktemp("vectors")
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{path}/embeddings.parquet")
    return str(path), [x for x in rows if x[1] and len(x[1]) == 12 and all(v is not None and math.isfinite(v) for v in x[1])]


def floors(vector, scale):
    return [math.floor(scale * float(np.float32(v))) for v in vector]


def test_cross_products_are_exact():
    x = np.random.default_rng(1).integers(-(1 << 26), 1 << 26, (131, 5))
    whole = np.hstack([x, np.ones((131, 1), np.int64)]).astype(object)
    assert (whitening.cross_products(x) == whole.T @ whole).all()
    assert (whitening.cross_products(np.full((3, 2), -7)) == np.array([[147, 147, -21], [147, 147, -21], [-21, -21, 3]])).all()


def test_whitened_embeddings(spark, vectors_dir):
    path, rows = vectors_dir
    got = whitening.whitened_embeddings(spark, path).collect()
    x = {tuple(floors(v, 256)) for _, v, _ in rows}
    fit = np.array(sorted(x), float)
    n, sums = len(x), [sum(c) for c in zip(*x, strict=True)]
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(rows)
    by_row = {}
    for r in got:
        by_row.setdefault(r.vec_id, {})[r.component] = r
    signs = {}
    for vec_id, vector, _ in rows:
        v = floors(vector, 256)
        for c in range(1, 5):
            r = by_row[vec_id][c]
            assert (r.n, r.deviation) == (n, sum((n * a - s) ** 2 for a, s in zip(v, sums, strict=True)))
            want = (np.array(v) - np.array(sums) / n) @ axes[:, -c] / math.sqrt(values[-c])
            if abs(want) > 1e-6:
                assert signs.setdefault(c, np.sign(want * r.whitened)) == np.sign(want * r.whitened)
            assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-8)
            assert r.explained == pytest.approx(values[-c] / values.sum())
            assert r.identity_error < 1e-9


def test_vector_codes(spark, vectors_dir):
    path, rows = vectors_dir
    got = vector_codes.embedding_codes(spark, path).collect()
    order = sorted(rows, key=lambda r: (r[0] is None, r[0], floors(r[1], 1024)))
    x = np.array([floors(v, 1024) for _, v, _ in order]).reshape(len(order), 4, 3)
    books = x[:256].copy()

    def nearest():
        return ((x[:, None] - books[None]) ** 2).sum(axis=3).argmin(axis=1)

    for _ in range(4):
        codes = nearest()
        for part in range(4):
            for entry in range(256):
                members = x[codes[:, part] == entry, part]
                if len(members):
                    books[entry, part] = members.sum(axis=0) // len(members)
    codes = nearest()
    error = [sum(((x[i, p] - books[codes[i, p], p]) ** 2).sum() for p in range(4)) for i in range(len(x))]
    labels = {}
    for (_, _, label), e in zip(order, error, strict=True):
        labels[label] = labels.get(label, 0) + e
    digest = hashlib.sha256(",".join(str(v) for v in books.transpose(1, 0, 2).ravel()).encode()).hexdigest()
    want = [(r[0], "".join(f"{c:02x}" for c in codes[i]), error[i], labels[r[2]], digest) for i, r in enumerate(order)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("size", [1, 31, 33, 500])
def test_two_trees_assign_like_brute_force(size):
    r = np.random.default_rng(size)
    points, entries = r.integers(-9, 9, (size, 3)), r.integers(-9, 9, (90, 3))
    order = vector_codes.tree_order(points, 8)
    tree = vector_codes.box_tree(points[order], order, 8)
    codes, count, total = vector_codes.assign(tree, vector_codes.entry_tree(entries), 90)
    want = ((points[order][:, None] - entries[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert (codes == want).all() and (count == np.bincount(want, minlength=90)).all()
    assert all((total[e] == points[order][want == e].sum(axis=0)).all() for e in range(90))


def test_codes_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([(1, None, 1)], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.embedding_codes(spark, str(tmp_path)).count() == 0


def test_whitening_without_variance(spark, tmp_path):
    rows = [(i, [0.5, 0.25], 1) for i in range(5)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/same/embeddings.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, f"{tmp_path}/same").count() == 0
    assert whitening.whitened_embeddings(spark, f"{tmp_path}/none").count() == 0
