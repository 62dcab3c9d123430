"""Rule tests equal exact fractions, and corrected values the textbook rule."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest

from basketry.operators import chance, mining


def exactly(drawn: int, held: int, total: int, found: int) -> float:
    ways = {i: math.comb(held, i) * math.comb(total - held, drawn - i) for i in range(max(0, drawn + held - total), min(drawn, held) + 1)}
    tail = min(sum(w for i, w in ways.items() if i <= found), sum(w for i, w in ways.items() if i >= found))
    return float(min(Fraction(1), Fraction(2 * tail, math.comb(total, drawn))))


def test_chances_equal_fractions():
    rng = random.Random(1)
    for total in (1, 2, 10, 300, 5000):
        for _ in range(60):
            drawn, held = rng.randint(1, total), rng.randint(1, total)
            found = rng.randint(max(0, drawn + held - total), min(drawn, held))
            assert chance.chance_of(drawn, held, total, found) == pytest.approx(exactly(drawn, held, total, found), rel=1e-9, abs=1e-300)


def test_step_up_equals_definition(spark):
    rng = random.Random(2)
    values = [round(rng.random() ** 3, 2) for _ in range(300)] + [0.0, 1.0, 1.0, 1e-12]
    got = chance.step_up(spark.createDataFrame([(v,) for v in values], "p_value double")).collect()
    ordered = sorted(values)
    expected = lambda v: min(ordered[j] * len(ordered) / (j + 1) for j in range(ordered.index(v), len(ordered)))
    assert sorted(r.p_value for r in got) == ordered
    assert all(r.q_value == pytest.approx(expected(r.p_value)) for r in got)


def test_rules_against_plain_counts(spark):
    rng = random.Random(3)  # b follows a, c avoids a, d is independent
    baskets = []
    for _ in range(400):
        a = rng.random() < 0.5
        baskets.append([i for i, p in (("a", a), ("b", 0.9 if a else 0.2), ("c", 0.1 if a else 0.6), ("d", 0.5)) if rng.random() < p])
    found = chance.rule_tests(mining.mine(spark.createDataFrame([(b,) for b in baskets], "items array<string>"), 0.02)).collect()
    n = lambda *items: sum(set(items) <= set(b) for b in baskets)
    for r in found:
        assert r.p_value == pytest.approx(exactly(n(*r.antecedent), n(*r.consequent), 400, n(*r.antecedent, *r.consequent)))
        assert r.significant == (r.q_value <= 0.05)
    told = {(tuple(r.antecedent), r.consequent[0]): r.significant for r in found}
    assert told[("a",), "b"] and told[("a",), "c"] and not told[("a",), "d"]
