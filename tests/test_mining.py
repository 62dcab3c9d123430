"""Frequent itemsets, rules, interest and reports on the eight-basket fixture,
on edge cases, and against an exact level-wise count on the odd tables."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from basketry.operators import mining
from basketry.plans import baskets as basket_plans
from basketry.plans import patterns
from fixtures import EIGHT_BASKETS, write_lines


@pytest.fixture(scope="module")
def eight(spark, tmp_path_factory):
    return write_lines(spark, str(tmp_path_factory.mktemp("eight")), EIGHT_BASKETS)


def test_itemsets_of_fixture(spark, eight):
    got = {tuple(r["items"]): r["freq"] for r in patterns.frequent_itemsets(spark, eight, 0.375).collect()}
    assert got == {
        ("ee",): 6, ("dd",): 5, ("bb",): 4, ("ff",): 4, ("bb", "ee"): 4,
        ("cc",): 3, ("bb", "dd"): 3, ("cc", "ee"): 3, ("dd", "ee"): 3, ("dd", "ff"): 3,
        ("ee", "ff"): 3, ("bb", "dd", "ee"): 3,
    }


def test_rules_and_interest_of_fixture(spark, eight):
    got = patterns.interest_report(spark, eight, n=20, min_support=0.375, min_confidence=0.6).collect()
    table = [
        (r["rank"], tuple(r["antecedent"]), tuple(r["consequent"]), r["confidence"], r["freq"], r["interest"])
        for r in got
    ]
    # antecedent, consequent, confidence, consequent freq, interest (exact fractions)
    expected = [
        (("bb", "dd"), ("ee",), Fraction(1), 6, Fraction(1, 4)),
        (("dd", "ee"), ("bb",), Fraction(1), 4, Fraction(1, 2)),
        (("bb", "ee"), ("dd",), Fraction(3, 4), 5, Fraction(1, 8)),
        (("bb",), ("ee",), Fraction(1), 6, Fraction(1, 4)),
        (("cc",), ("ee",), Fraction(1), 6, Fraction(1, 4)),
        (("bb",), ("dd",), Fraction(3, 4), 5, Fraction(1, 8)),
        (("ff",), ("dd",), Fraction(3, 4), 5, Fraction(1, 8)),
        (("ff",), ("ee",), Fraction(3, 4), 6, Fraction(0)),
        (("ee",), ("bb",), Fraction(2, 3), 4, Fraction(1, 6)),
        (("dd",), ("bb",), Fraction(3, 5), 4, Fraction(1, 10)),
        (("dd",), ("ee",), Fraction(3, 5), 6, Fraction(3, 20)),
        (("dd",), ("ff",), Fraction(3, 5), 4, Fraction(1, 10)),
    ]
    assert len(table) == len(expected)
    # ordered by antecedent size, then interest, both descending
    keys = [(-len(a), -i, a, c) for a, c, _, _, i in expected]
    expected = [e for _, e in sorted(zip(keys, expected))]
    for rank, (row, want) in enumerate(zip(table, expected), start=1):
        assert row[0] == rank
        assert row[1:3] == want[:2]
        assert row[3] == pytest.approx(float(want[2]), abs=1e-12)
        assert row[4] == want[3]
        assert row[5] == pytest.approx(float(want[4]), abs=1e-12)


def test_rule_report_order_and_threshold(spark, eight):
    got = patterns.rule_report(spark, eight, n=3, min_support=0.375, min_confidence=0.6).collect()
    assert [(tuple(r["antecedent"]), tuple(r["consequent"])) for r in got] == [
        (("bb", "dd"), ("ee",)), (("dd", "ee"), ("bb",)), (("bb", "ee"), ("dd",))
    ]
    assert [r["rank"] for r in got] == [1, 2, 3]


def test_lift_and_support(spark, eight):
    rows = {
        (tuple(r["antecedent"]), tuple(r["consequent"])): r
        for r in patterns.rules_with_lift(spark, eight, 0.375, 0.6).collect()
    }
    r = rows[(("bb", "dd"), ("ee",))]
    assert r["support"] == pytest.approx(3 / 8)
    assert r["lift"] == pytest.approx(1 / (6 / 8))


def items_frame(spark, baskets):
    return spark.createDataFrame([(b,) for b in baskets], "items array<string>")


def test_support_counts_empty_but_not_null_baskets(spark):
    empty = items_frame(spark, [["a", "b"], ["a"], [], []])
    assert {tuple(r["items"]) for r in mining.mine(empty, 0.5).itemsets.collect()} == {("a",)}
    nulls = items_frame(spark, [["a", "b"], ["a"], None, None])
    mined = mining.mine(nulls.filter(F.col("items").isNotNull()), 0.5)
    assert mined.n_baskets == 2
    assert ("a", "b") in {tuple(r["items"]) for r in mined.itemsets.collect()}


def test_threshold_is_ceiling_in_doubles(spark):
    baskets = [["x"]] * 7 + [["y"]] * 93
    got = {tuple(r["items"]) for r in mining.mine(items_frame(spark, baskets), 0.07).itemsets.collect()}
    assert ("x",) not in got and ("y",) in got


def test_no_baskets_no_rules(spark):
    mined = mining.mine(spark.createDataFrame([], "items array<string>"), 0.1)
    assert mined.rules(0.3).count() == 0


def test_repeated_items_are_mined_once(spark):
    mined = mining.mine(items_frame(spark, [["a", "a"], ["a", "b"]]), 0.5)
    assert {tuple(r["items"]): r["freq"] for r in mined.itemsets.collect()} == {("a",): 2, ("b",): 1, ("a", "b"): 1}


def level_wise(baskets: list[frozenset], min_support: float) -> dict[tuple, int]:
    """Exact frequent itemsets by counting candidates level by level."""
    need = math.ceil(min_support * len(baskets))
    counts: dict[frozenset, int] = {}
    for b in baskets:
        for i in b:
            counts[frozenset([i])] = counts.get(frozenset([i]), 0) + 1
    level = {s: c for s, c in counts.items() if c >= need}
    found = dict(level)
    size = 1
    while level:
        size += 1
        keys = list(level)
        cands = {a | b for a in keys for b in keys if len(a | b) == size}
        cands = {c for c in cands if all(frozenset(s) in level for s in combinations(c, size - 1))}
        tally = dict.fromkeys(cands, 0)
        for b in baskets:
            for c in cands:
                if c <= b:
                    tally[c] += 1
        level = {s: c for s, c in tally.items() if c >= need}
        found.update(level)
    return {tuple(sorted(s)): c for s, c in found.items()}


def test_itemsets_equal_exact_count_on_odd_lines(spark):
    from conftest import data_root

    data_dir = f"{data_root()}/odd"
    baskets = [frozenset(r["items"]) for r in basket_plans.baskets(spark, data_dir).collect()]
    want = level_wise(baskets, 0.1)
    got = {tuple(r["items"]): r["freq"] for r in patterns.frequent_itemsets(spark, data_dir, 0.1).collect()}
    assert got == want


def test_rule_predictions_against_direct_check(spark, eight):
    rules = patterns.association_rules(spark, eight, 0.375, 0.6).collect()
    got = {r["plant"]: r["prediction"] for r in patterns.rule_predictions(spark, eight, 0.375, 0.6).collect()}
    for line in EIGHT_BASKETS:
        plant, *items = line.split(",")
        have = set(items)
        fired = {r["consequent"][0] for r in rules if set(r["antecedent"]) <= have}
        assert got[plant] == sorted(fired - have)
