"""Presence vectors, distances and seeded k-means on the eight-basket fixture,
and exact k-means against a brute-force run with fractions."""

from __future__ import annotations

import glob
import random
from fractions import Fraction

import pytest

from basketry.operators import kmeans as km
from basketry.plans import orders, regions
from conftest import data_root
from fixtures import EIGHT_BASKETS, EIGHT_CODES, write_lines


@pytest.fixture(scope="module")
def eight(spark, tmp_path_factory):
    return write_lines(spark, str(tmp_path_factory.mktemp("eight-regions")), EIGHT_BASKETS)


def vectors_by_hand():
    plants = sorted(line.split(",")[0] for line in EIGHT_BASKETS)
    has = {c: set() for c in EIGHT_CODES}
    for line in EIGHT_BASKETS:
        plant, *items = line.split(",")
        for i in items:
            has[i].add(plant)
    return plants, has


def test_dense_and_sparse_vectors(spark, eight):
    plants, has = vectors_by_hand()
    dense = {r["region"]: r["vector"] for r in regions.dense_region_vectors(spark, eight).collect()}
    sparse = {r["region"]: (r["indices"], r["d"]) for r in regions.sparse_region_vectors(spark, eight).collect()}
    assert set(dense) == set(EIGHT_CODES)
    for c in EIGHT_CODES:
        assert dense[c] == [1 if p in has[c] else 0 for p in plants]
        assert sparse[c] == ([i for i, p in enumerate(plants) if p in has[c]], len(plants))
    assert dense["aa"] == [0, 0, 0, 0, 0, 0, 1, 0]
    assert dense["gg"] == [0] * 8


def test_distance_matrix_is_hamming_and_symmetric(spark, eight):
    _, has = vectors_by_hand()
    got = {(r["region_a"], r["region_b"]): r["dist2"] for r in regions.region_distance_matrix(spark, eight).collect()}
    assert len(got) == len(EIGHT_CODES) ** 2
    for a in EIGHT_CODES:
        for b in EIGHT_CODES:
            assert got[(a, b)] == len(has[a] ^ has[b]) == got[(b, a)]
    assert got[("aa", "dd")] == 6 and got[("aa", "gg")] == 1 and got[("ee", "gg")] == 6


def test_presence_maps_share_keys(spark, eight):
    maps = {r["region"]: r["presence"] for r in regions.presence_maps(spark, eight).collect()}
    keys = {frozenset(m) for m in maps.values()}
    assert len(keys) == 1 and len(next(iter(keys))) == 8
    assert set(maps["gg"].values()) == {0}


def test_seed_draw_matches_python_sample(spark, eight):
    got = [r["code"] for r in regions.seed_draw(spark, eight, k=2, seed=123).orderBy("cid").collect()]
    assert got == [EIGHT_CODES[p] for p in random.Random(123).sample(range(7), 2)] == ["aa", "cc"]
    with pytest.raises(ValueError):
        regions.seed_draw(spark, eight, k=8, seed=1)
    with pytest.raises(ValueError):
        regions.seed_draw(spark, eight, k=0, seed=1)


def test_first_pass_ties_go_to_lowest_cid(spark, eight):
    got = {r["region"]: (r["cid"], r["dist2"]) for r in regions.assign_nearest(spark, eight, k=2, seed=123).collect()}
    assert {r for r, (c, _) in got.items() if c == 0} == {"aa", "bb", "ff", "gg"}
    assert {r for r, (c, _) in got.items() if c == 1} == {"cc", "dd", "ee"}
    assert got["aa"] == (0, 0) and got["cc"] == (1, 0)


def test_kmeans_converges_on_fixture(spark, eight, scratch):
    classes = regions.kmeans_classes(spark, eight, k=2, seed=123, out_path=scratch).collect()
    assert [(r["class_id"], r["members"]) for r in classes] == [(0, ["aa", "ff", "gg"]), (1, ["bb", "cc", "dd", "ee"])]
    report = "".join(open(p).read() for p in sorted(glob.glob(f"{scratch}/report/part-*")))
    assert report == "* Class 0\naa ff gg \n* Class 1\nbb cc dd ee \n"
    status = spark.read.parquet(f"{scratch}/status").collect()[0]
    assert (status["passes"], status["converged"]) == (3, True)
    dist = {r["region"]: r["dist2"] for r in regions.kmeans_assignment(spark, eight, k=2, seed=123).collect()}
    want = {"aa": Fraction(8, 9), "bb": Fraction(3, 4), "cc": Fraction(5, 4), "dd": Fraction(7, 4),
            "ee": Fraction(5, 4), "ff": Fraction(17, 9), "gg": Fraction(5, 9)}
    for r, f in want.items():
        assert dist[r] == pytest.approx(float(f), abs=1e-12)


def test_kmeans_resumes_after_a_stop(spark, eight, scratch):
    space, universe, codes = regions.region_space(spark, eight)
    seeds = regions.positional_seed_table(spark, universe, len(codes), [(0, 2, 123)])
    state = f"{scratch}/state"
    km.fit(space, seeds, max_iter=100, state_dir=state, stop_after=1)
    resumed = km.fit(space, seeds, max_iter=100, state_dir=state)
    whole = km.fit(space, seeds, max_iter=100)
    def pick(res):
        return sorted((r["entity"], r["cid"]) for r in res.assignment.collect())

    assert pick(resumed) == pick(whole)
    assert resumed.status.collect()[0]["passes"] == 3


def test_identical_points_merge_into_one_class(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("twins"))
    write_lines(spark, folder, ["p,aa,bb", "q,aa,bb", "r,aa,bb"], codes=["aa", "bb"])
    first = regions.first_pass_classes(spark, folder, k=2, seed=1).collect()
    assert len(first) == 2
    final = regions.kmeans_classes(spark, folder, k=2, seed=1, out_path=str(tmp_path_factory.mktemp("twins-out"))).collect()
    assert [r["members"] for r in final] == [["aa", "bb"]]


def exact_lloyd(points: dict, seeds: list, max_iter: int):
    """Lloyd's algorithm with exact fractions; ties to the lowest cid."""
    feats = sorted({f for s in points.values() for f in s})

    def dist(x, cent):
        return sum((Fraction(int(f in x)) - cent[f]) ** 2 for f in feats)

    cents = {cid: {f: Fraction(int(f in points[s])) for f in feats} for cid, s in enumerate(seeds)}
    pins = {s: cid for cid, s in enumerate(seeds)}
    assign = {}
    for e, x in points.items():
        assign[e] = pins.get(e, min(cents, key=lambda c: (dist(x, cents[c]), c)))
    passes = 1
    while passes < max_iter:
        cents = {}
        for cid in sorted(set(assign.values())):
            members = [points[e] for e, c in assign.items() if c == cid]
            cents[cid] = {f: Fraction(sum(f in m for m in members), len(members)) for f in feats}
        new = {e: min(cents, key=lambda c: (dist(x, cents[c]), c)) for e, x in points.items()}
        passes += 1
        if new == assign:
            return new, passes, True
        assign = new
    return assign, passes, False


def test_customer_kmeans_equals_exact_run(spark):
    from conftest import data_root

    data_dir = f"{data_root()}/sf0.001"
    points: dict = {}
    for r in orders.customer_brand_incidence(spark, data_dir).collect():
        points.setdefault(r["entity"], set()).add(r["feature"])
    seeds = [r["o_custkey"] for r in orders.customer_brand_seeds(spark, data_dir).orderBy("cid").collect()]
    want, passes, converged = exact_lloyd(points, seeds, 5)
    got = {r["o_custkey"]: r["cid"] for r in orders.customer_brand_kmeans5(spark, data_dir).collect()}
    assert got == want


def test_sweep_runs_equal_single_runs(spark):
    from conftest import data_root

    data_dir = f"{data_root()}/sf0.001"
    sweep = regions.kmeans_seed_sweep(spark, data_dir, ks=range(2, 5), seeds=range(1, 3)).collect()
    assert len(sweep) == 6
    for row in sweep:
        single = regions.kmeans_cost(spark, data_dir, k=row["k"], seed=row["seed"]).collect()[0]
        assert (row["passes"], row["classes"], row["converged"]) == (
            single["passes"], single["classes"], single["converged"]
        )
        assert row["cost"] == pytest.approx(single["cost"], rel=1e-12)


def test_hashed_jobs_agree_with_exact_ones(spark):
    data = f"{data_root()}/sf0.001"
    exact = {(r.region_a, r.region_b): r.jaccard for r in regions.region_jaccard(spark, data).collect()}
    near = {(r.region_a, r.region_b): r.jaccard for r in regions.minhash_region_neighbors(spark, data, tables=16).collect()}
    close = {pair for pair, j in exact.items() if j is not None and j > 0.4}
    assert all(j == pytest.approx(exact[pair]) for pair, j in near.items()) and near.keys() <= close
    assert len(near) >= 0.95 * len(close)
    classes = regions.standard_kmeans_regions(spark, data, k=5).collect()
    assert len(classes) == 68 and len({r.cid for r in classes}) == 5
