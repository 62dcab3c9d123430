"""Trees, medoid classes and axes equal plain computations on small point sets."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from basketry.operators import structure
from basketry.plans import regions
from conftest import data_root
from helpers import spark_rows


def invented(spark, n: int, seed: int):
    """Points with few 0/1 coordinates, so that many distances tie and some are 0."""
    rng = np.random.default_rng(seed)
    x = (rng.random((n, 9)) < 0.4).astype(int)
    names = [f"p{i:02d}" for i in rng.permutation(n)]
    d = {(a, b): int(((x[i] - x[j]) ** 2).sum()) for i, a in enumerate(names) for j, b in enumerate(names)}
    return names, x, d, spark.createDataFrame([(*k, v) for k, v in d.items()], "a string, b string, dist2 bigint")


def plain_tree(names, d):
    group, steps = {p: {p} for p in names}, []
    for dist2, a, b in sorted((v, *k) for k, v in d.items() if k[0] < k[1]):
        if group[a] is not group[b]:
            joined = group[a] | group[b]
            group |= dict.fromkeys(joined, joined)
            steps.append((len(steps) + 1, a, b, dist2, len(names) - len(steps) - 1, sorted(joined)))
    return steps


@pytest.mark.parametrize("n", [1, 2, 25])
def test_tree(spark, n):
    names, _, d, df = invented(spark, n, n)
    steps = structure.spanning_tree(df, names)
    expected = plain_tree(names, d)
    assert sorted(map(tuple, steps.collect())) == expected
    points = spark.createDataFrame([(p,) for p in names], "entity string")
    for k in {1, n, (n + 1) // 2}:
        group = {p: {p} for p in names}
        for *_, members in expected[: n - k]:
            group |= dict.fromkeys(members, set(members))
        got = {}
        for r in structure.cut_tree(steps, points, k).collect():
            got.setdefault(r.cid, set()).add(r.entity)
        assert sorted(map(sorted, got.values())) == sorted(map(list, {tuple(sorted(g)) for g in group.values()}))


@pytest.mark.parametrize("n, k", [(22, 4), (9, 1), (5, 5)])
def test_medoids(spark, n, k):
    names, _, d, df = invented(spark, n, 40 + n)
    medoids = set(random.Random(n).sample(names, k))
    seeds = sorted(medoids)
    total = lambda held: sum(min(d[p, m] for m in held) for p in names)
    while True:
        swaps = [(total(medoids - {o} | {i}), o, i) for o, i in itertools.product(medoids, set(names) - medoids)]
        if not swaps or min(swaps)[0] >= total(medoids):
            break
        _, o, i = min(swaps)
        medoids = medoids - {o} | {i}
    want = {(p, p if p in medoids else min((d[p, m], m) for m in medoids)[1]) for p in names}
    got = structure.medoid_classes(df, seeds).collect()
    assert {(r.entity, r.medoid) for r in got} == want
    assert all(r.dist2 == d[r.entity, r.medoid] for r in got)


def test_coordinates(spark):
    names, x, _, df = invented(spark, 20, 3)
    centred = x - x.mean(axis=0)
    _, s, vt = np.linalg.svd(centred)
    got = {(r.entity, r.axis): (r.coordinate, r.share) for r in structure.coordinates(df, names, 3).collect()}
    for axis in range(3):
        along = centred @ vt[axis]
        furthest = min(range(20), key=lambda i: (-round(abs(along[i]), 9), names[i]))
        along *= np.sign(along[furthest])
        assert [got[p, axis + 1][0] for p in names] == pytest.approx(along.tolist(), abs=1e-9)
        assert got[names[0], axis + 1][1] == pytest.approx(s[axis] ** 2 / (s**2).sum())
    same = spark.createDataFrame([(a, b, 0) for a in "xy" for b in "xy"], "a string, b string, dist2 bigint")
    assert structure.coordinates(same, ["x", "y"], 3).collect() == []


def test_region_jobs(spark, scratch):
    data = f"{data_root()}/sf0.001"
    steps = regions.region_tree(spark, data, 4, f"{scratch}/tree").orderBy("step").collect()
    assert len(steps) == 67 and len(steps[-1].members) == 68
    classes = regions.region_medoid_classes(spark, data, out_path=f"{scratch}/medoids")
    assert sorted(m for r in classes.collect() for m in r.members) == steps[-1].members
    for name, k in (("tree", 4), ("medoids", 10)):
        lines = [r.value for r in spark.read.text(f"{scratch}/{name}/report").collect()]
        assert lines[::2] == [f"* Class {i}" for i in range(k)]
        assert sorted(" ".join(lines[1::2]).split()) == steps[-1].members
    assert len(spark_rows(regions.region_coordinates(spark, data))[1]) == 68 * 3
