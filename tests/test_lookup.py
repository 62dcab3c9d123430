"""The stored presence index, and counts over more points than one block holds."""

from __future__ import annotations

from collections import Counter
from itertools import combinations_with_replacement

import pytest

from basketry.operators import lookup
from basketry.operators import similarity as sim
from basketry.plans import regions
from fixtures import EIGHT_BASKETS, write_lines


@pytest.fixture
def probed(spark, scratch):
    write_lines(spark, scratch, [*EIGHT_BASKETS, "alder,hh", "iris"])
    probes = [("alder", "bb"), ("alder", "hh"), ("alder", "aa"), ("iris", "aa"), ("nettle", "aa"), (None, "aa"), ("elm", None), ("alder", "bb")]
    rows = [(i, *p) for i, p in enumerate(probes)]
    spark.createDataFrame(rows, "probe_id bigint, plant string, region string").write.parquet(f"{scratch}/lookup_probes.parquet")
    return scratch


def test_the_stored_index_answers_as_the_lines_do(spark, probed):
    answers = lambda df: {r.probe_id: r.present for r in df.collect()}
    first = answers(regions.stored_presence_lookup(spark, probed, f"{probed}/it's an index"))
    assert first == dict(enumerate([1, 1, 0, 0, None, None, None, 1])) == answers(regions.presence_lookup_report(spark, probed))
    later = regions.stored_presence_lookup(spark.newSession(), probed, f"{probed}/it's an index")
    assert answers(later) == first


def test_repeated_lookups_shuffle_only_the_probes(spark, probed):
    regions.stored_presence_lookup(spark, probed, f"{probed}/index")
    index = lookup.open_index(spark, f"{probed}/index")
    probes = spark.read.parquet(f"{probed}/lookup_probes.parquet")
    plan = lookup.look_up(index, probes)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


def by_hand(features: dict[str, list[str]]) -> Counter:
    return Counter(pair for held in features.values() for pair in combinations_with_replacement(sorted(held), 2))


@pytest.mark.parametrize("tile", [1, 2, 3, 50])
def test_shared_counts_are_those_of_all_pairs(spark, tile):
    features = {f"p{i}": [r for j, r in enumerate(["aa", "bb", "cc", "dd", "ee", "ff", "gg"]) if i % (j + 1) == 0] for i in range(60)}
    rows = [(r, p) for p, held in features.items() for r in held] + [(None, "p1")]
    found = sim.shared_counts(spark.createDataFrame(rows, "region string, plant string"), tile)
    assert {(r.region_a, r.region_b): r.shared for r in found.collect()} == by_hand(features)


def test_few_points_make_small_blocks(spark, monkeypatch):
    """A task multiplies blocks of the tile's width for every feature, which takes its square in time."""
    widths, blocks = [], sim._tile_blocks
    monkeypatch.setattr(sim, "_tile_blocks", lambda tile: widths.append(tile) or blocks(tile))
    pairs = spark.createDataFrame([("aa", "p"), ("bb", "p"), ("cc", "q")], "region string, plant string")
    assert sim.shared_counts(pairs).count() == 4 and widths == [3]
    assert sim.shared_counts(pairs.limit(0)).count() == 0


def test_a_matrix_may_have_more_points_than_a_block(spark, monkeypatch):
    features = {line.split(",")[0]: line.split(",")[1:] for line in EIGHT_BASKETS}
    pairs = spark.createDataFrame([(r, p) for p, held in features.items() for r in held], "region string, plant string")
    codes = ["gg", "aa", "dd", "ee", "ff"]
    cells = lambda: sorted(map(tuple, sim.squared_distances(sim.gram(pairs, codes)).collect()))
    whole = cells()
    monkeypatch.setattr(sim, "MAX_GRAM_POINTS", 4)
    assert len(whole) == 25 and cells() == whole
