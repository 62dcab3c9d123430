"""Rows as wide as the number of plants, and the work around them that must stay small."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from basketry.operators import incidence as inc
from basketry.operators import kmeans as km

PLANTS = [f"plant {i:02d} é" for i in range(30)] + [""]
HELD = {("aaa", p) for p in PLANTS[::3]} | {("bbb", p) for p in PLANTS[::2]}


@pytest.fixture
def tables(spark):
    """Invented pairs and plants, read in batches of four rows."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 4)
    yield spark.createDataFrame(sorted(HELD), "region string, plant string"), spark.createDataFrame([(p,) for p in PLANTS], "plant string")
    spark.conf.set(setting, before)


def cells_gathered(df) -> bool:
    return "collect_list" in df._jdf.queryExecution().executedPlan().toString()


def test_dense_vectors_are_joined_from_blocks(tables):
    found = inc.dense_vectors(tables[0], ["bbb", "aaa", "none"], tables[1])
    assert not cells_gathered(found)
    assert {r.region: r.vector for r in found.collect()} == {r: [int((r, p) in HELD) for p in sorted(PLANTS)] for r in ("aaa", "bbb", "none")}


@pytest.mark.parametrize("members", [1, 3_000_000, 4_000_000_000])
def test_points_are_placed_exactly_on_arrays(members):
    """Centroids of any size, the last two equally far from everything."""
    cents = {(0, 2): [members, [members, 0, members - 1]], (0, 5): [members, [0, members, 1]], (0, 7): [members, [0, members, 1]]}
    points = [[0], [], [1, 2], [0, 1, 2]]
    flat, sizes = np.array([f for p in points for f in p]), np.array([len(p) for p in points])
    centres = km.Centres(cents, 0, 3)
    far = lambda p, c: sum((int(f in p) - Fraction(s, c[0])) ** 2 for f, s in enumerate(c[1]))
    want = [min((far(p, c), cid) for (_, cid), c in cents.items()) for p in points]
    cids = centres.cids[centres.nearest(flat, sizes)]
    num, den = centres.own(flat, sizes, cids)
    assert [(Fraction(int(a), int(b)), c) for a, b, c in zip(num, den, cids)] == want


def test_presence_maps_are_joined_from_blocks(tables):
    found = inc.presence_maps(tables[0], ["bbb", "aaa", "none"], tables[1])
    assert not cells_gathered(found)
    assert {r.region: r.presence for r in found.collect()} == {r: {p: int((r, p) in HELD) for p in PLANTS} for r in ("aaa", "bbb", "none")}


def test_a_task_keeps_only_leading_rows(spark):
    rows = spark.createDataFrame([(i % 2, (i * 7) % 10, f"p{i:03d}") for i in range(200)], "g int, share int, plant string").coalesce(1)
    kept = inc.leading_rows(rows, "g", {"share": False, "plant": True}, 3)
    best = lambda g: sorted((r for r in map(tuple, rows.collect()) if r[0] == g), key=lambda r: (-r[1], r[2]))[:3]
    assert sorted(map(tuple, kept.collect())) == sorted(best(0) + best(1))
