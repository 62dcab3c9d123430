"""Shards are exactly even, gapless, and keep equal texts together."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from basketry.llm.sharding import shard


def test_even_shards_keep_copies_together(spark):
    texts = [f"text {i}" for i in range(700)] + [f"copy {i % 60}" for i in range(300)] + ["hot"] * 500 + [None, "", "é"]
    df = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)] + [(None, "x", 3)] * 3, "doc_id long, text string, shard int")
    rows = shard(df, 12).collect()
    assert len(rows) == len(texts) + 3
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(12)) and max(sizes.values()) - min(sizes.values()) <= 1
    slots = defaultdict(list)
    where = defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        where[texts[r.doc_id] if r.doc_id is not None else "x"].add(r.shard)
        data = ((texts[r.doc_id] if r.doc_id is not None else "x") or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(where[f"copy {i}"]) == 1 for i in range(60))
    assert len(where["hot"]) <= 500 // min(sizes.values()) + 3
    again = {(r.doc_id, r.shard, r.slot) for r in shard(df.where("doc_id is not null"), 12).collect()}
    assert again == {(r.doc_id, r.shard, r.slot) for r in shard(df.where("doc_id is not null").repartition(5), 12).collect()}


def test_small_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "doc_id long, text string")
    assert sorted(r.shard for r in shard(df, 40).collect()) == [0, 1, 2]
    assert shard(df.limit(0), 40).collect() == []


def shards_by_text(spark, texts, shards):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    where, sizes = defaultdict(set), Counter()
    for r in shard(df, shards).collect():
        where[texts[r.doc_id]].add(r.shard)
        sizes[r.shard] += 1
    assert sum(sizes.values()) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    return where


def test_groups_with_little_room_beside_others_stay_together(spark):
    texts = [f"pair {i // 2}" for i in range(1500)] + ["a"] * 80 + ["b"] * 100 + ["c"] * 120 + [f"text {i}" for i in range(3200)]
    where = shards_by_text(spark, texts, 40)
    assert [len(where[t]) for t in "abc"] == [1, 1, 1]


def test_copies_stay_together_when_every_text_has_one(spark):
    where = shards_by_text(spark, [f"text {i // 2}" for i in range(5000)], 40)
    assert sum(len(s) > 1 for s in where.values()) < 40
