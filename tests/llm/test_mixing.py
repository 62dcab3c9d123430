"""Targets equal repeated sharing, and what is taken comes near them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from basketry.llm.mixing import mix_sources, mixed_documents, source_targets, with_times


def shared_out(sizes, weights=(5, 2, 1), most=3):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), float(sum(sizes.values()))
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_targets_equal_repeated_sharing(spark):
    rng = random.Random(9)
    for n in (1, 2, 5, 23):
        sizes = {(None if i == 3 else f"s{i}é"): rng.choice([0, 3, 50, 1000, 40_000]) for i in range(n)}
        df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in source_targets(df, (5, 2, 1), 3).collect()}
        assert got == pytest.approx(shared_out(sizes))


def test_taken_sizes_come_near_targets(spark):
    rng = random.Random(8)  # invented texts of 0 to 40 words
    rows = [(i, " ".join("word" for _ in range(rng.randint(0, 40))), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    rows += [(-1, None, "b"), (None, "one two", "c"), (None, "\tone  two three ", "empty"), (-2, " ", "blank")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, size int")
    base, plan = mix_sources(docs)
    got = with_times(base, plan).withColumn("taken", F.col("size") * F.col("times")).collect()
    assert len(got) == len(rows)
    assert sum(r.size for r in got) == sum(len((t or "").split()) for _, t, _ in rows)
    for source in ("a", "b", "c", None):
        own = [r for r in got if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=40)
    assert all(r.taken <= 3 * r.size for r in got)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.times for r in got)
    assert mixed_documents(docs.limit(0)).collect() == []
