"""Centroids, the distances to them and new points placed on them equal exact fractions."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

import pytest

from basketry.plans import regions, sightings
from conftest import data_root


def vectors(pairs, codes) -> dict[str, set]:
    out = {c: set() for c in codes}
    for r in pairs.collect():
        if r.region in out:
            out[r.region].add(r.plant)
    return out


def means(held: dict[str, set], classes: dict[str, int]) -> dict[int, dict[str, Fraction]]:
    members, out = defaultdict(list), {}
    for region, cid in classes.items():
        members[cid].append(region)
    for cid, own in members.items():
        plants = set().union(*[held[r] for r in own])
        out[cid] = {p: Fraction(sum(p in held[r] for r in own), len(own)) for p in plants}
    return out


def distance(point: set, mean: dict) -> Fraction:
    return sum((m * m for p, m in mean.items() if p not in point), Fraction()) + sum((1 - mean.get(p, 0)) ** 2 for p in point)


def test_after_one_update(spark):
    data = f"{data_root()}/sf0.001"
    first = {r.region: r.cid for r in regions.assign_nearest(spark, data).collect()}
    held = vectors(regions.declared_pairs(spark, data), first)
    want = means(held, first)
    centroids = regions.update_centroids(spark, data).collect()
    assert {(r.cid, r.plant): Fraction(r.total, r.n) for r in centroids} == {(c, p): m for c, mean in want.items() for p, m in mean.items()}
    assert all(r["mean"] == pytest.approx(r.total / r.n) for r in centroids)
    far = {(r.region, r.cid): r.dist2 for r in regions.centroid_distances(spark, data).collect()}
    assert far.keys() == {(r, c) for r in first for c in want}
    assert all(d == pytest.approx(float(distance(held[r], want[c]))) for (r, c), d in far.items())


def test_new_points_join_the_nearest_centroid(spark):
    data = f"{data_root()}/sf0.001"
    classes = {r.region: r.cid for r in regions.kmeans_assignment(spark, data, k=4).collect()}
    learned = means(vectors(regions.declared_pairs(spark, data), classes), classes)
    new = vectors(sightings.presence_state(spark, data).filter("status = 'present'"), classes)
    got = {r.region: (r.cid, r.dist2) for r in regions.kmeans_assign_new(spark, data, k=4).collect()}
    assert got.keys() == classes.keys()
    for region, point in new.items():
        dist2, cid = min((distance(point, mean), cid) for cid, mean in learned.items())
        assert got[region] == (cid, pytest.approx(float(dist2)))
