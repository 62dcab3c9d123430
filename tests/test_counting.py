"""Counts kept current, closed itemsets and top itemsets equal a plain count over every basket."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest

from basketry.operators import bits, counting, mining

ITEMS = "items array<string>"


def all_counts(baskets: list[list[str]]) -> Counter:
    held = [sorted(set(b)) for b in baskets]
    return Counter(s for b in held for n in range(1, len(b) + 1) for s in itertools.combinations(b, n))


def table(df) -> dict[tuple, int]:
    rows = df.collect()
    found = {tuple(r["items"]): r["freq"] for r in rows}
    assert len(found) == len(rows)
    return found


def invented(rng: random.Random, n: int) -> list[list[str]]:
    group = lambda: rng.choice([["a", "b", "c", "d"], ["c", "d", "e"], ["f", "é"], []])
    return [list(dict.fromkeys([i for i in group() if rng.random() < 0.8] + rng.sample("abcdefgh", rng.randint(0, 3)))) for _ in range(n)]


def test_counts_stay_current(spark):
    """Baskets are added, changed and removed; itemsets become frequent and cease to be."""
    rng = random.Random(5)
    now = {i: b for i, b in enumerate(invented(rng, 60)) if b}
    steps = [{i: ([], b) for i, b in now.items()}]
    for share, pool in ((0.1, "abc"), (0.5, "efgh"), (0.9, "")):
        changed = {i: rng.sample(pool, rng.randint(0, len(pool))) for i in range(70) if rng.random() < share}
        steps.append({i: (now.get(i, []), b) for i, b in changed.items() if now.get(i, []) != b})
        now |= changed
    now, counts = {}, spark.createDataFrame([], mining.ITEMSET_SCHEMA)
    for step in steps:
        now |= {i: after for i, (_, after) in step.items()}
        baskets = [b for b in now.values() if b]
        changes = spark.createDataFrame(list(step.values()), "before array<string>, items array<string>")
        counts = counting.update_counts(counts, changes, spark.createDataFrame([(b,) for b in baskets], ITEMS), 0.2).checkpoint()
        least = max(1, math.ceil(0.2 * len(baskets)))
        assert table(counting.frequent(counts, 0.2)) == {s: n for s, n in all_counts(baskets).items() if n >= least}


def test_counts_of_given_itemsets(spark, monkeypatch):
    baskets = invented(random.Random(6), 300) + [["a", "a", None]]
    asked = [["a"], ["a", "b"], ["c", "d", "e"], ["none"], ["a", "none"], ["f", "é"]]
    df, sets = spark.createDataFrame([(b,) for b in baskets], ITEMS), spark.createDataFrame([(a,) for a in asked], ITEMS)
    counts = all_counts([[i for i in b if i] for b in baskets])
    want = {tuple(a): counts[tuple(a)] for a in asked}
    assert table(counting.count_itemsets(counting.baskets_less(df), sets)) == want
    assert set(table(counting.count_itemsets(counting.baskets_less(df, df), sets)).values()) == {0}
    monkeypatch.setattr(counting, "MOST_SHARED", 2)
    monkeypatch.setattr(bits, "MOST_CELLS", 70)
    monkeypatch.setattr(bits, "MOST_WORDS", 2)
    assert table(counting.count_itemsets(counting.baskets_less(df), sets)) == want


def test_closed_itemsets_give_all_frequencies(spark):
    baskets = invented(random.Random(7), 80)
    found = mining.frequent_itemsets(spark.createDataFrame([(b,) for b in baskets], ITEMS), 0.1)
    often, closed = table(found), table(counting.closed(found))
    assert closed == {s: n for s, n in often.items() if not any(set(s) < set(t) and m == n for t, m in often.items())}
    assert all(n == max(m for t, m in closed.items() if set(s) <= set(t)) for s, n in often.items())


@pytest.mark.parametrize("n, min_size", [(10, 3), (25, 1), (5, 2), (10_000, 3)])
def test_most_frequent_itemsets(spark, n, min_size):
    baskets = invented(random.Random(n), 70)
    got = counting.most_frequent(spark.createDataFrame([(b,) for b in baskets], ITEMS), n, min_size).collect()
    want = sorted(((-f, -len(s), s) for s, f in all_counts(baskets).items() if len(s) >= min_size))[:n]
    assert [(r["rank"], tuple(r["items"]), r["freq"]) for r in sorted(got)] == [(i + 1, s, -f) for i, (f, _, s) in enumerate(want)]


@pytest.mark.parametrize("bound", [0, 10, 100_000])
def test_mining_finds_all_frequent_itemsets(spark, monkeypatch, bound):
    """Both ways of mining, and the change between them half way."""
    monkeypatch.setattr(mining, "MOST_CANDIDATES", bound)
    baskets = invented(random.Random(8), 90) + [["a", None, "a", "b"], []]
    found = mining.mine(spark.createDataFrame([(b,) for b in baskets], ITEMS), 0.07)
    counts = all_counts([[i for i in b if i] for b in baskets])
    assert found.n_baskets == 92
    assert table(found.itemsets) == {s: n for s, n in counts.items() if n >= math.ceil(0.07 * 92)}


@pytest.mark.parametrize("bound", [1_000_000, 3])
def test_predictions_equal_rules_one_by_one(spark, monkeypatch, bound):
    monkeypatch.setattr(mining, "MOST_RULES", bound)
    rng = random.Random(9)
    baskets = invented(rng, 120) + [["a", "a", None], [], ["unknown", "a", "b"]]
    rules = [(sorted(rng.sample("abcdef", rng.randint(1, 3))), [rng.choice("aghé")], 0.5) for _ in range(25)]
    rules = [r for r in rules if r[1][0] not in r[0]]
    df = spark.createDataFrame(list(enumerate(baskets)), "id int, items array<string>").repartition(3)
    found = mining.predict_from_rules(df, spark.createDataFrame(rules, mining.RULE_SCHEMA), ["id"])
    assert found.columns == ["id", "items", "prediction"]
    got = {r.id: r.prediction for r in found.collect()}
    assert got == {i: sorted({c[0] for a, c, _ in rules if set(a) <= set(b)} - set(b)) for i, b in enumerate(baskets)}


def test_no_baskets(spark):
    none = spark.createDataFrame([], ITEMS)
    assert counting.most_frequent(none, 5, 3).collect() == []
    changes = spark.createDataFrame([], "before array<string>, items array<string>")
    assert counting.update_counts(spark.createDataFrame([], mining.ITEMSET_SCHEMA), changes, none, 0.1).collect() == []


def test_itemsets_over_time_by_hand(spark):
    """Invented baskets: items come, go and come back, and a basket without any is none."""
    rng = random.Random(5)
    times, baskets = 5, []
    for _ in range(150):
        cuts = [(item, sorted(rng.sample(range(times + 1), 4))) for item in "abcdef" if rng.random() < 0.6]
        baskets.append([(item, at, until) for item, c in cuts for at, until in (c[:2], c[2:])])
    spans = spark.createDataFrame([(b,) for b in baskets if b], "spans array<struct<item: string, at: int, until: int>>")
    want, before = {}, None
    for time in range(times):
        held = [[i for i, at, until in b if at <= time < until] for b in baskets]
        n, counts = sum(map(bool, held)), all_counts(held)
        for items, freq in counts.items():
            if freq >= math.ceil(0.2 * n):
                want[time, items] = (freq, n, None if before is None else before[items])
        before = counts
    found = counting.frequent_over_time(spans, times, 0.2).collect()
    assert {(r["at"], tuple(r["items"])): (r["freq"], r["baskets"], r["freq_before"]) for r in found} == want and len(found) == len(want)
