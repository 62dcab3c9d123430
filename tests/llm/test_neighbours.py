"""Neighbours found along Hilbert curves against an exact search."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import basketry.llm.neighbours as neighbours
from basketry.llm.neighbours import hilbert_keys, nearest


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 3)])
def test_hilbert_curve_moves_one_step_at_a_time(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), axis=-1).reshape(-1, dimensions)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def exact(rows, k):
    out = {}
    for q, v in rows:
        if q % 20 == 0:
            near = sorted((-float(np.dot(np.float64(v), np.float64(w))), i) for i, w in rows if i != q)[:k]
            out[q] = [i for _, i in near]
    return out


def invented_vectors(n):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(25, 8))
    return [(i, [float(c) for c in np.float32(centres[i % 25] + rng.normal(size=8) * 0.3)]) for i in range(n)]


def test_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 60)
    rows = invented_vectors(1200)
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, first int")
    got = nearest(df, F.col("vec_id") % 20 == 0, 10).collect()
    by_query, vectors = {}, dict(rows)
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(np.dot(np.float64(vectors[r.query_id]), np.float64(vectors[r.vec_id])), abs=1e-12)
    truth = exact(rows, 10)
    assert all(len(by_query[q]) == 10 for q in truth)
    assert np.mean([len(set(by_query[q]) & set(t)) / 10 for q, t in truth.items()]) >= 0.9


def test_copies_odd_rows_and_few_candidates(spark):
    v = [1.0, 2.0, 2.0]
    rows = [(i, v) for i in range(50)] + [(60, [3.0, 0.0, 0.0]), (80, None), (100, [0.0] * 3), (120, [float("inf"), 1.0, 1.0]), (None, v)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(df, F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect()
    by_query = {}
    for r in got:
        by_query.setdefault(r.query_id, []).append(r.vec_id)
    assert set(by_query) == {0, 20, 40, 60}
    assert by_query[0] == list(range(1, 21))
    assert by_query[20] == list(range(20))
    assert by_query[60] == list(range(20))
    few = nearest(df.where("vec_id in (0, 1, 60)"), F.col("vec_id") == 0, 20).collect()
    assert [(r.rank, r.vec_id) for r in sorted(few, key=lambda r: r.rank)] == [(1, 1), (2, 60)]
    assert nearest(df.limit(0), F.lit(True)).collect() == []


def test_each_length_is_searched(spark):
    rows = invented_vectors(200)
    rows = [(i, v[:5] if i % 3 else v) for i, v in rows]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 7).collect()
    by_query = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append(r.vec_id)
    assert by_query == exact([r for r in rows if r[0] % 3], 7) | exact([r for r in rows if not r[0] % 3], 7)
